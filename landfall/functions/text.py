"""UTF-8 decoding and validation of binary columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column, replacing each invalid byte or truncated sequence with one U+FFFD."""
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def has_invalid_utf8(column_name: str) -> Column:
    """Return whether a binary column contains an invalid UTF-8 sequence. Null counts as valid."""
    return F.coalesce(~F.is_valid_utf8(F.col(column_name).cast("string")), F.lit(False))
