"""Streaming jobs that consume file notifications and read the Parquet files they reference.

Paths outside the store's base folder are never opened, and globs are not expanded. A notification
that can't be processed goes to ``<table>_dead_letters`` with a reason and doesn't stop the stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.names import quoted
from landfall.operators.dead_letters import DEAD_LETTER_SCHEMA, filter_accepted
from landfall.operators.joins import broadcast_if_small, join_by_key, semi_join_keys
from landfall.operators.notices import validate_notifications, with_file_errors
from landfall.operators.parquet_files import FILE_COLUMN_SCHEMA
from landfall.operators.per_key import last_per_key
from landfall.operators.rows import as_json, flatten_record, unnest
from landfall.sinks.batches import Batch
from landfall.sinks.keyed import open_keyed_table
from landfall.sinks.rejects import RejectSink, open_quarantine_table
from landfall.sinks.tables import Table, create_table
from landfall.sources.object_store import ObjectStore
from landfall.sources.topics import EARLIEST, MESSAGE_ORDER, StartingPosition, Topic
from landfall.storage import cached, materialize
from landfall.streaming.control import run_batches

FILE_PATH_FIELD = StructField("file_path", StringType())
ROW_NO_FIELD = StructField("row_no", LongType())
LINEAGE_COLUMNS = (FILE_PATH_FIELD.name, ROW_NO_FIELD.name)
NOTICE_FIELDS = (
    StructField("notified_at", TimestampType()),
    StructField("partition_no", IntegerType()),
    StructField("msg_offset", LongType()),
)


def describe_notified_files(
    spark: SparkSession,
    topic: Topic,
    store: ObjectStore,
    table: str,
    checkpoint: str,
    *,
    allowed_prefix: str = "",
    starting: StartingPosition = EARLIEST,
    group: str | None = None,
    fmt: str = "parquet",
    interval: str | None = "2 seconds",
) -> StreamingQuery:
    """Record the column metadata of each referenced file in ``table``, once per file."""
    column_no_field = StructField("column_no", IntegerType())
    target = create_table(
        spark,
        table,
        StructType([FILE_PATH_FIELD, column_no_field, *FILE_COLUMN_SCHEMA]),
        fmt=fmt,
    )
    dead_letter_sink = _create_dead_letter_sink(spark, table, fmt)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        pending_df = _exclude_processed_files(
            store.reached(_get_accepted_names(batch_df)), target
        )
        with cached(store.inspect(pending_df.select("file_path"))) as files_df:
            dead_letter_sink.take(
                with_file_errors(batch_df, pending_df, files_df), batch
            )
            columns_df = unnest(files_df, "columns", keep=["file_path"])
            target.append_once(
                columns_df.withColumnRenamed("element_no", "column_no"), batch
            )

    notifications_df = _parse_notices(
        topic.stream(spark, checkpoint, starting, group), store, allowed_prefix
    )
    return run_batches(
        notifications_df, process_batch, checkpoint, interval, reuse=True
    )


def ingest_notified_files(
    spark: SparkSession,
    topic: Topic,
    store: ObjectStore,
    schema: StructType,
    table: str,
    checkpoint: str,
    *,
    allowed_prefix: str = "",
    wanted_prefix: str = "",
    starting: StartingPosition = EARLIEST,
    group: str | None = None,
    fmt: str = "parquet",
    interval: str | None = "2 seconds",
) -> StreamingQuery:
    """Append the rows of each referenced file to ``table`` once, ignoring duplicate notifications.

    Allowed names outside ``wanted_prefix`` belong to another dataset and are skipped. Ingested
    files are tracked in ``<table>_files``.
    """
    target = create_table(
        spark, table, StructType([FILE_PATH_FIELD, ROW_NO_FIELD, *schema]), fmt=fmt
    )
    processed_files = create_table(
        spark, f"{table}_files", StructType([FILE_PATH_FIELD]), fmt=fmt
    )
    dead_letter_sink = _create_dead_letter_sink(spark, table, fmt)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        pending_df = _exclude_processed_files(
            store.reached(_get_accepted_names(batch_df)), processed_files
        )
        with store.open(pending_df.select("file_path"), schema) as read_result:
            ingested_df = filter_accepted(read_result.files).select("file_path")
            if not target.append_once(
                flatten_record(read_result.rows, keep=LINEAGE_COLUMNS), batch
            ):
                # The attempt that wrote the rows may have found fewer files than this retry.
                ingested_df = semi_join_keys(
                    target.read().select("file_path"), ingested_df
                ).distinct()
            dead_letter_sink.take(
                with_file_errors(batch_df, pending_df, read_result.files), batch
            )
            # Mark files as processed last, so a replay sees them as pending until all writes finish.
            processed_files.append_once(ingested_df, batch)

    messages_df = topic.stream(spark, checkpoint, starting, group)
    notifications_df = _parse_notices(messages_df, store, allowed_prefix, wanted_prefix)
    return run_batches(
        notifications_df, process_batch, checkpoint, interval, reuse=True
    )


def sync_notified_files(
    spark: SparkSession,
    topic: Topic,
    store: ObjectStore,
    schema: StructType,
    keys: Sequence[str],
    table: str,
    checkpoint: str,
    *,
    allowed_prefix: str = "",
    wanted_prefix: str = "",
    starting: StartingPosition = EARLIEST,
    group: str | None = None,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Upsert the rows of referenced files into a keyed table, ordered by notification timestamp.

    The latest notification takes precedence regardless of arrival order, as does the last row for
    a key within a file. Rows with a null key go to ``<table>_quarantine``.
    """
    target_schema = StructType([*schema, FILE_PATH_FIELD, *NOTICE_FIELDS, ROW_NO_FIELD])
    order_by = [field.name for field in (*NOTICE_FIELDS, ROW_NO_FIELD)]
    target = open_keyed_table(spark, table, target_schema, keys, order_by, fmt=fmt)
    dead_letter_sink = _create_dead_letter_sink(spark, table, fmt)
    quarantine = open_quarantine_table(spark, f"{table}_quarantine", fmt)
    has_null_key = reduce(
        or_, [F.col(f"record.{quoted(key)}").isNull() for key in keys]
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        resolved_df = store.reached(_get_accepted_names(batch_df))
        accepted_df = filter_accepted(batch_df).select("name", *MESSAGE_ORDER)
        file_notifications_df = resolved_df.join(
            last_per_key(accepted_df, ["name"], MESSAGE_ORDER), "name"
        )
        latest_df = materialize(
            last_per_key(file_notifications_df, ["file_path"], MESSAGE_ORDER)
        )
        timestamps_df = broadcast_if_small(
            latest_df.withColumnRenamed("msg_time", "notified_at")
        )
        with store.open(latest_df.select("file_path"), schema) as read_result:
            updates_df = join_by_key(
                read_result.rows.filter(~has_null_key),
                timestamps_df,
                ["file_path"],
                "inner",
            )
            target.merge(
                flatten_record(updates_df, keep=["file_path", *order_by]), batch
            )
            dead_letter_sink.take(
                with_file_errors(batch_df, resolved_df, read_result.files), batch
            )
            quarantine.take(
                _to_quarantine_rows(
                    read_result.rows.filter(has_null_key), "missing_key"
                ),
                batch,
            )

    messages_df = topic.stream(spark, checkpoint, starting, group)
    notifications_df = _parse_notices(messages_df, store, allowed_prefix, wanted_prefix)
    return run_batches(
        notifications_df, process_batch, checkpoint, interval, reuse=True
    )


def _create_dead_letter_sink(
    spark: SparkSession, table: str, fmt: str = "parquet"
) -> RejectSink:
    schema = StructType(list(DEAD_LETTER_SCHEMA)).add("file_name", StringType())
    return RejectSink(create_table(spark, f"{table}_dead_letters", schema, fmt=fmt))


def _parse_notices(
    messages_df: DataFrame,
    store: ObjectStore,
    allowed_prefix: str,
    wanted_prefix: str = "",
) -> DataFrame:
    to_relative_path = partial(store.relative, messages_df.sparkSession)
    notifications_df = validate_notifications(
        messages_df, allowed_prefix, to_relative_path
    )
    return notifications_df.filter(
        F.col("reason").isNotNull() | F.col("name").startswith(wanted_prefix)
    )


def _get_accepted_names(notifications_df: DataFrame) -> DataFrame:
    return filter_accepted(notifications_df).select("name").distinct()


def _exclude_processed_files(files_df: DataFrame, processed_files: Table) -> DataFrame:
    """Return the rows whose ``file_path`` is not yet in ``processed_files``."""
    if not processed_files.read().isEmpty():
        processed_df = semi_join_keys(
            processed_files.read().select("file_path"), files_df.select("file_path")
        )
        files_df = files_df.join(processed_df, "file_path", "left_anti")
    return materialize(files_df)


def _to_quarantine_rows(df: DataFrame, reason: str) -> DataFrame:
    quarantine_df = df.select(
        "file_path", "row_no", F.lit(reason), as_json(F.col("record"))
    )
    return quarantine_df.toDF("file_name", "record_no", "reason", "content")
