"""Parse the Schema Registry wire format: magic byte 0, 4-byte big-endian schema id, Avro payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def frame_error(value: Column) -> Column:
    """Return the framing error code for a non-null value, or null if the frame is valid."""
    length_error = F.when(F.length(value) < HEADER_BYTES, "short_frame")
    return length_error.when(value.substr(1, 1) != F.lit(MAGIC_BYTE), "bad_magic")


def frame_schema_id(value: Column) -> Column:
    """Return the frame's unsigned schema id, or null if the value is not a valid frame."""
    schema_id = F.conv(F.hex(value.substr(2, HEADER_BYTES - 1)), 16, 10)
    return F.when(frame_error(value).isNull(), schema_id).cast("bigint")


def frame_payload(value: Column) -> Column:
    return F.substr(value, F.lit(HEADER_BYTES + 1))
