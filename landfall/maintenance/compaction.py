"""Compact tables and archives that have accumulated many small appends."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from landfall.catalog import describe_table
from landfall.functions.names import quoted
from landfall.functions.times import to_utc_date
from landfall.operators.per_key import last_per_key
from landfall.sinks.tables import Table, create_table
from landfall.sources.topics import MESSAGE_ORDER

TARGET_FILE_BYTES = 256 * 2**20


def compact_by_day(
    source: DataFrame,
    view: str,
    *,
    time_column: str = "event_time",
    day_column: str = "event_day",
    ingest_column: str = "ingested_at",
    target_file_bytes: int = TARGET_FILE_BYTES,
    fmt: str = "parquet",
) -> Table:
    """Compact a file-based table into a new one partitioned by UTC day, and point ``view`` at it.

    Rows that differ only in ``ingest_column`` are replays. They are deduplicated to one row with
    the earliest ingest time and their count in ``copies``. The view is swapped only after verifying
    that ``copies`` sums to the source row count. Until then, or on failure, it is unchanged.
    """
    spark = source.sparkSession
    if spark.catalog.tableExists(view) and not describe_table(spark, view).is_view:
        raise ValueError(
            f"{view} is a table; compact_table rewrites it under its own name"
        )
    compacted, source_count = _build_compacted_rows(
        source, time_column, ingest_column, target_file_bytes
    )
    with_day = compacted.withColumn(day_column, to_utc_date(time_column))

    table_name = f"{view}__{uuid.uuid4().hex[:12]}"
    target = create_table(
        spark, table_name, with_day.schema, fmt=fmt, partition_by=[day_column]
    )
    target.append(with_day)
    written_count = target.read().agg(F.sum("copies")).first()[0]
    if written_count != source_count:
        raise RuntimeError(
            f"{table_name} accounts for {written_count} of {source_count} rows"
        )
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table_name}")
    return target


def compact_table(
    table: Table,
    *,
    time_column: str = "event_time",
    ingest_column: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact a landing table into large files in time order, preserving its name and columns.

    If ``ingest_column`` is set, rows that differ only in that column are deduplicated, keeping its
    earliest value. The new files are swapped in only after their row count is validated. Stop the
    table's streams first; they can resume from their checkpoints afterwards.
    """
    source = table.read()
    compacted, expected_count = _build_compacted_rows(
        source, time_column, ingest_column, target_file_bytes
    )
    if ingest_column:
        expected_count = source.drop(ingest_column, "copies").distinct().count()

    def validate_row_count(written: DataFrame) -> None:
        if (actual_count := written.count()) != (expected_count or 0):
            raise RuntimeError(
                f"the rewrite of {table.name} has {actual_count} of {expected_count} rows"
            )

    table.replace_rows(compacted, validate_row_count)


def _build_compacted_rows(
    source: DataFrame,
    time_column: str,
    ingest_column: str | None,
    target_file_bytes: int,
) -> tuple[DataFrame, int | None]:
    """Return the rows in roughly file-sized range partitions, and the count with duplicates."""
    copies = (
        F.col("copies") if ingest_column and "copies" in source.columns else F.lit(1)
    )
    source_bytes, source_count, num_days = _compute_table_stats(
        source, copies, to_utc_date(time_column)
    )
    df = source
    if ingest_column:
        dedup_columns = map(quoted, source.drop(ingest_column, "copies").columns)
        aggregations = F.min(ingest_column).alias(ingest_column), F.sum(copies).alias(
            "copies"
        )
        df = source.groupBy(*dedup_columns).agg(*aggregations)
    # Equal-sized range partitions give high-volume days many files and low-volume days one. The
    # hash spreads rows with identical or null timestamps. Each day needs a file anyway, so allow
    # one task per day.
    num_partitions = math.ceil((source_bytes or 0) / target_file_bytes)
    num_partitions = max(
        num_partitions,
        min(num_days or 1, source.sparkSession.sparkContext.defaultParallelism),
    )
    hashable_columns = [
        quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    return (
        df.repartitionByRange(
            num_partitions, time_column, F.xxhash64(*hashable_columns)
        ),
        source_count,
    )


def _compute_table_stats(source: DataFrame, copies: Column, day: Column) -> Row:
    """Return a file-based table's size in bytes, row count weighted by ``copies``, and day span."""
    file_stats = source.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        F.sum(copies).alias("rows"), F.min(day).alias("first"), F.max(day).alias("last")
    )
    num_days = F.datediff(F.max("last"), F.min("first")) + 1
    return file_stats.agg(F.sum("file_size"), F.sum("rows"), num_days).first()


def compact_archive(messages: DataFrame, output_path: str) -> DataFrame:
    """Write the latest message for each key to a new archive, and return that archive.

    Values aren't decoded, so tombstones are preserved. ``superseded`` counts the key's earlier
    messages. Messages with a null key are dropped.
    """
    keyed = messages.filter(F.col("msg_key").isNotNull())
    latest = last_per_key(
        keyed, ["msg_key"], MESSAGE_ORDER, superseded=F.count("*") - 1
    )
    latest.write.parquet(output_path)
    return messages.sparkSession.read.schema(latest.schema).parquet(output_path)
