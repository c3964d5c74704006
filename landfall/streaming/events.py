"""Streaming jobs that process topics of JSON events."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.dead_letters import clear_accepted_payloads
from landfall.operators.decode import select_valid_records
from landfall.operators.events import (
    ACTION_RESULT,
    Action,
    apply_action,
    decode_app_events,
    parse_json_objects,
)
from landfall.sinks.batches import Batch
from landfall.sinks.rejects import open_dead_letter_table
from landfall.sinks.tables import create_table
from landfall.sources.topics import EARLIEST, POSITION_COLUMNS, StartingPosition, Topic
from landfall.streaming.control import run_batches

UNTYPED_FOLDER = "~untyped"


def dispatch_events(
    spark: SparkSession,
    topic: Topic,
    action: Action | None,
    dead_letters: str,
    checkpoint: str,
    *,
    outcomes: str | None = None,
    retries: int = 0,
    starting: StartingPosition = EARLIEST,
    group: str | None = None,
    fmt: str = "parquet",
    interval: str | None = "2 seconds",
) -> StreamingQuery:
    """Call ``action`` on the executors at least once for every JSON object in a topic.

    Calls that raise are retried up to ``retries`` times. Failed or rejected events and non-object
    values go to ``dead_letters`` without stopping the stream. If given, the ``outcomes`` table gets
    one row per object. If ``action`` is None, messages are only parsed.
    """
    messages = topic.stream(spark, checkpoint, starting, group)
    processed_df = (
        apply_action(messages, action, retries)
        if action
        else parse_json_objects(messages)
    )

    def select_outcomes(df: DataFrame) -> DataFrame:
        return df.filter(F.col("outcome").isNotNull()).select(
            *POSITION_COLUMNS, *ACTION_RESULT.names
        )

    dead_letter_table = open_dead_letter_table(spark, dead_letters, fmt)
    outcomes_table = None
    if action and outcomes:
        outcomes_table = create_table(
            spark, outcomes, select_outcomes(processed_df).schema, fmt=fmt
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if outcomes_table:
            outcomes_table.append_once(select_outcomes(batch_df), batch)
        dead_letter_table.take(batch_df, batch)

    return run_batches(
        clear_accepted_payloads(processed_df),
        write_batch,
        checkpoint,
        interval,
        reuse=True,
    )


def route_events(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    *,
    decode: Callable[[DataFrame], DataFrame] = decode_app_events,
    type_field: str = "event_type",
    starting: StartingPosition = EARLIEST,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Write JSON events as typed rows to a table partitioned by event type.

    ``decode`` adds the ``record`` and ``reason`` columns. Rejected rows go to ``<table>_dead_letters``.
    """
    decoded_df = clear_accepted_payloads(
        decode(topic.stream(spark, checkpoint, starting))
    )

    def prepare_events(df: DataFrame) -> DataFrame:
        return select_valid_records(df).withColumn(
            "type_folder", event_type_folder_name(F.col(type_field))
        )

    schema = prepare_events(decoded_df).schema
    target = create_table(spark, table, schema, fmt=fmt, partition_by=["type_folder"])
    dead_letter_table = open_dead_letter_table(spark, f"{table}_dead_letters", fmt)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.append_once(prepare_events(batch_df), batch)
        dead_letter_table.take(batch_df, batch)

    return run_batches(decoded_df, write_batch, checkpoint, interval, reuse=True)


def event_type_folder_name(event_type: Column) -> Column:
    """Return a unique folder name per type, even on case-insensitive or length-limited file systems.

    Short, path-safe lowercase types are used as is. Others get a sanitized prefix and an MD5 hash.
    """
    prefix = F.regexp_replace(F.lower(event_type), "[^a-z0-9._-]", "_").substr(1, 64)
    return (
        F.when(event_type.isNull(), UNTYPED_FOLDER)
        .when(event_type.rlike(r"\A[a-z][a-z0-9._-]{0,63}\z"), event_type)
        .otherwise(F.concat(prefix, F.lit("~"), F.md5(event_type)))
    )
