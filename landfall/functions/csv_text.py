"""Split CSV text into records and fields.

Fields are comma-delimited. A double-quoted field may contain commas, line breaks and doubled
quotes. Backslash is not an escape character and whitespace is not trimmed. Records end at LF, CRLF
or the end of the input. A quote that doesn't open a field, or is never closed, is a literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_FIELD}|"|\r(?!\n))++'
FIELD_AND_COMMA = rf"({QUOTED_FIELD}|[^,]*+),"


def split_records(text: Column) -> Column:
    """Split a file's contents into an array of record strings, skipping empty lines."""
    body = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
    return F.regexp_extract_all(body, F.lit(RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field strings."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(FIELD_AND_COMMA), 1
    )
    unquoted_fields = F.when(record.contains('"'), F.transform(fields, _unquote))
    return unquoted_fields.otherwise(F.split(record, ","))


def empty_to_null(field: Column) -> Column:
    """Convert an empty field to null, whether or not it was quoted."""
    return F.when(field != "", field)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, content).otherwise(field)
