"""Streaming jobs that ingest, preview or export Avro topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.avro_types import get_field_defaults
from landfall.functions.names import to_table_name
from landfall.operators.dead_letters import rejected, clear_accepted_payloads
from landfall.operators.decode import (
    PERMISSIVE,
    decode_avro,
    decode_framed_avro,
    select_valid_records,
)
from landfall.operators.rows import as_json, flatten_record, unnest
from landfall.sinks.batches import Batch
from landfall.sinks.lines import read_lines
from landfall.sinks.rejects import open_dead_letter_table
from landfall.sinks.tables import create_table
from landfall.sources.registry import Subject
from landfall.sources.topics import EARLIEST, POSITION_COLUMNS, StartingPosition, Topic
from landfall.streaming.control import preview_stream, run_batches, write_lines
from landfall.streaming.ledger import Ledger


def land_topic(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    checkpoint: str,
    *,
    table: str | None = None,
    dead_letters: str | None = None,
    ledger: str | None = None,
    starting: StartingPosition = EARLIEST,
    group: str | None = None,
    framed: bool = True,
    version: int | None = None,
    add_columns: bool = True,
    mode: str = PERMISSIVE,
    fmt: str = "parquet",
    interval: str | None = "2 seconds",
) -> StreamingQuery:
    """Append each record of an Avro topic, with its partition and offset, to a table exactly once.

    The table is named after the topic unless ``table`` is given. It is created from the subject's
    latest schema, or from a pinned ``version``. An existing table keeps its rows and format, and
    missing columns are added unless ``add_columns`` is false. Corrupt messages go to
    ``dead_letters``, which defaults to ``<table>_dead_letters``, and tombstones are skipped. If
    ``ledger`` is set, each batch's message counts and offset ranges are recorded in that table.
    """
    decode = decode_framed_avro if framed else decode_avro
    messages_df = topic.stream(spark, checkpoint, starting, group)
    decoded_df = clear_accepted_payloads(
        decode(messages_df, subject, mode=mode, version=version)
    )

    schema = select_valid_records(decoded_df).schema
    target = create_table(spark, table or to_table_name(topic.name), schema, fmt=fmt)
    if add_columns:
        target.widen(schema, get_field_defaults(subject.version(version).avro))
    dead_letter_sink = open_dead_letter_table(
        spark, dead_letters or f"{target.name}_dead_letters", fmt
    )
    offset_ledger = Ledger(spark, ledger, fmt) if ledger else None

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        observation = Observation()
        observed_df = batch_df.observe(observation, F.count("reason").alias("damaged"))
        # A replayed batch may skip the write, in which case no metrics are collected.
        is_new_batch = target.append_once(select_valid_records(observed_df), batch)
        dead_letter_sink.take(
            batch_df, batch, observation.get["damaged"] if is_new_batch else None
        )
        if offset_ledger:
            offset_ledger.enter(batch_df, batch)

    return run_batches(decoded_df, process_batch, checkpoint, interval, reuse=True)


def validate_topic(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    dead_letters: str,
    checkpoint: str,
    *,
    framed: bool = True,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Append a topic's corrupt messages to ``dead_letters`` exactly once, ignoring valid ones.

    Run this alongside jobs that skip corrupt messages, such as exports and summaries.
    """
    decode = decode_framed_avro if framed else decode_avro
    corrupt_df = rejected(decode(topic.stream(spark, checkpoint), subject, fields=()))
    dead_letter_sink = open_dead_letter_table(spark, dead_letters, fmt)
    return run_batches(
        corrupt_df, dead_letter_sink.take, checkpoint, interval, reuse=True
    )


def land_nested_topic(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    array_field: str,
    table: str,
    checkpoint: str,
    *,
    parent_fields: Sequence[str] = (),
    framed: bool = True,
    fmt: str = "parquet",
    interval: str | None = "2 seconds",
) -> StreamingQuery:
    """Ingest records into ``table`` and explode ``array_field`` into ``<table>_<array_field>``.

    Each child row includes its parent's partition, offset and ``parent_fields``. Parents are
    written first, so readers never see orphaned child rows.
    """
    decode = decode_framed_avro if framed else decode_avro
    decoded_df = clear_accepted_payloads(
        decode(topic.stream(spark, checkpoint), subject)
    )

    def get_parent_rows(df: DataFrame) -> DataFrame:
        return select_valid_records(df).drop(array_field)

    def get_child_rows(df: DataFrame) -> DataFrame:
        return unnest(
            select_valid_records(df),
            array_field,
            keep=[*POSITION_COLUMNS, *parent_fields],
        )

    parent_table = create_table(
        spark, table, get_parent_rows(decoded_df).schema, fmt=fmt
    )
    child_table = create_table(
        spark, f"{table}_{array_field}", get_child_rows(decoded_df).schema, fmt=fmt
    )
    parent_table.widen(
        get_parent_rows(decoded_df).schema, get_field_defaults(subject.version().avro)
    )
    child_table.widen(get_child_rows(decoded_df).schema)
    dead_letter_sink = open_dead_letter_table(spark, f"{table}_dead_letters", fmt)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        parent_table.append_once(get_parent_rows(batch_df), batch)
        child_table.append_once(get_child_rows(batch_df), batch)
        dead_letter_sink.take(batch_df, batch)

    return run_batches(decoded_df, process_batch, checkpoint, interval, reuse=True)


def preview_topic(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    checkpoint: str,
    *,
    starting: StartingPosition = EARLIEST,
    framed: bool = False,
    mode: str = PERMISSIVE,
    rows_shown: int = 20,
    table: str | None = None,
    fmt: str = "parquet",
    interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Print a topic's schema and the first records of each batch.

    Tombstones and corrupt values appear as rows of nulls. All rows are written to ``table`` if set.
    """
    decode = decode_framed_avro if framed else decode_avro
    records_df = flatten_record(
        decode(topic.stream(spark, checkpoint, starting), subject, mode=mode)
    )
    return preview_stream(records_df, checkpoint, interval, rows_shown, table, fmt)


def export_topic_as_json(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    folder: str,
    checkpoint: str,
    *,
    with_positions: bool = False,
    framed: bool = True,
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Write each valid record to ``folder`` exactly once, in UTF-8 JSON Lines format.

    ``with_positions`` wraps each record as ``{"partition_no":0,"msg_offset":7,"record":{...}}``.
    """
    decode = decode_framed_avro if framed else decode_avro
    decoded_df = decode(topic.stream(spark, checkpoint), subject).filter(
        F.col("record").isNotNull()
    )
    json_line = as_json(
        F.struct(*POSITION_COLUMNS, "record") if with_positions else F.col("record")
    )
    return write_lines(decoded_df.select(json_line), folder, checkpoint, interval)


def read_export_with_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the partition, offset and raw ``json_line`` of records exported ``with_positions``."""
    # The first three colons follow the field names of the JSON envelope.
    parts_df = read_lines(spark, folder).select(
        F.split("document", ":", 4).alias("parts")
    )
    return parts_df.selectExpr(
        "CAST(substring_index(parts[1], ',', 1) AS int) AS partition_no",
        "CAST(substring_index(parts[2], ',', 1) AS bigint) AS msg_offset",
        "left(parts[3], length(parts[3]) - 1) AS json_line",
    )
