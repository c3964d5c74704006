"""Decode message keys and values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.avro_types import AvroType
from landfall.functions.avro_values import decode_avro_record
from landfall.functions.frames import frame_payload, frame_error, frame_schema_id
from landfall.functions.text import has_invalid_utf8, decode_utf8
from landfall.operators.rows import flatten_record
from landfall.sources.registry import Subject
from landfall.sources.topics import MESSAGE_ORDER, POSITION_COLUMNS

PERMISSIVE = "PERMISSIVE"
FAILFAST = "FAILFAST"


def decode_text(messages: DataFrame) -> DataFrame:
    """Add ``key_text``, ``value_text`` and ``repaired``, which flags invalid UTF-8 in either."""
    return messages.withColumns(
        {
            "key_text": decode_utf8("msg_key"),
            "value_text": decode_utf8("msg_value"),
            "repaired": has_invalid_utf8("msg_key") | has_invalid_utf8("msg_value"),
        }
    )


def decode_avro(
    messages: DataFrame,
    subject: Subject,
    *,
    mode: str = PERMISSIVE,
    version: int | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Decode unframed Avro values, adding ``record`` and ``reason``.

    All values must use the same schema version, by default the latest. Otherwise behaves like
    :func:`decode_framed_avro`, with ``bad_record`` as the only rejection reason.
    """
    writer_version = subject.version(version)
    writer_schemas = {writer_version.schema_id: writer_version.avro}
    reader_schema = _project_record_schema(writer_version.avro, fields)
    record = decode_avro_record(
        F.col("msg_value"),
        F.lit(writer_version.schema_id),
        writer_schemas,
        reader_schema,
    )
    return _with_decode_result(messages, record, F.lit(None), mode)


def decode_framed_avro(
    messages: DataFrame,
    subject: Subject,
    *,
    mode: str = PERMISSIVE,
    version: int | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Decode Avro values in the schema registry wire format, adding ``record`` and ``reason``.

    Each value is read with its writer schema and resolved to ``version``, by default the latest:
    fields match by name or alias and missing ones take their defaults. ``fields`` projects the
    record, though the whole value is still validated.

    Both columns are null for a tombstone. A corrupt value has the reason ``short_frame``,
    ``bad_magic``, ``unknown_schema`` or ``bad_record``, or fails the query in ``FAILFAST`` mode.
    """
    value = F.col("msg_value")
    writer_schemas = {
        registered.schema_id: registered.avro for registered in subject.versions
    }
    reader_schema = _project_record_schema(subject.version(version).avro, fields)
    schema_id = frame_schema_id(value)
    record = decode_avro_record(
        frame_payload(value), schema_id, writer_schemas, reader_schema
    )
    error = frame_error(value).when(~schema_id.isin(*writer_schemas), "unknown_schema")
    return _with_decode_result(messages, record, error, mode)


def select_valid_records(
    decoded_df: DataFrame, keep: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Select the ``keep`` columns followed by the flattened fields of each decoded record."""
    return flatten_record(decoded_df.filter(F.col("record").isNotNull()), keep=keep)


def decode_with_order_columns(
    messages: DataFrame, subject: Subject, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return a framed topic's valid records, with the message columns used to order duplicates."""
    return select_valid_records(
        decode_framed_avro(messages, subject, fields=fields), MESSAGE_ORDER
    )


def _project_record_schema(schema: AvroType, names: Sequence[str] | None) -> AvroType:
    if names is None:
        return schema
    by_name = {field.name: field for field in schema.fields}
    # A struct needs at least one field, so an empty (validation-only) projection keeps the first.
    return replace(
        schema, fields=tuple(by_name[name] for name in names) or schema.fields[:1]
    )


def _with_decode_result(
    messages: DataFrame, record: Column, error: Column, mode: str
) -> DataFrame:
    if mode not in (PERMISSIVE, FAILFAST):
        raise ValueError(f"mode must be {PERMISSIVE} or {FAILFAST}, not {mode!r}")
    is_corrupt = F.col("record").isNull() & F.col("msg_value").isNotNull()
    reason = F.when(is_corrupt, F.coalesce(error, F.lit("bad_record")))
    decoded_df = messages.withColumn("record", record).withColumn("reason", reason)
    if mode == PERMISSIVE:
        return decoded_df
    error_template = "%s in topic %s at partition %d, offset %d"
    failure = F.raise_error(
        F.format_string(error_template, "reason", "topic", *POSITION_COLUMNS)
    )
    return decoded_df.withColumn(
        "record", F.when(is_corrupt, failure).otherwise(F.col("record"))
    )
