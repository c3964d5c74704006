"""Strict parsing of strings to typed values.

Spark's casts trim spaces and accept input such as ``yes``, ``+1`` or ``2024-3``. To separate valid
records from invalid ones, a loader needs a single accepted format for each type.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

INTEGER = r"-?[0-9]+"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
BOOLEAN = r"(?i:true|false)"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
SECONDS = DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}"
# Metadata key for a timestamp field's optional custom format, given as a Spark datetime pattern.
FORMAT_KEY = "format"


def _pattern_for_type(data_type: DataType, fraction_digits: int) -> str:
    match data_type:
        case IntegralType():
            return INTEGER
        case FloatType() | DoubleType():
            return NUMBER
        case DecimalType(scale=scale):
            return INTEGER + (rf"(?:\.[0-9]{{1,{scale}}})?" if scale else "")
        case BooleanType():
            return BOOLEAN
        case DateType():
            return DATE
        case TimestampType():
            return rf"{SECONDS}\.[0-9]{{{fraction_digits}}}Z"
        case TimestampNTZType():
            return rf"{SECONDS}\.[0-9]{{{fraction_digits}}}"
    raise TypeError(f"{data_type.simpleString()} has no spelling as text")


def parse_strict(text: Column, data_type: DataType, fraction_digits: int = 6) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is null, malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    pattern = rf"\A{_pattern_for_type(data_type, fraction_digits)}\z"
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_field(text: Column, field: StructField) -> Column:
    """Like :func:`parse_strict`, but use the field's custom format if set, defaulting to UTC."""
    if not (pattern := field.metadata.get(FORMAT_KEY)):
        return parse_strict(text, field.dataType)
    if re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        return F.try_to_timestamp(text, F.lit(pattern))
    return F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
