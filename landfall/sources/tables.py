"""Streaming sources for append-only tables."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.catalog import describe_table
from landfall.functions.times import epoch_micros, timestamp_literal
from landfall.storage import SharedPath

# Micro-batch size limit when processing a backlog, in on-disk bytes per cluster core.
BATCH_BYTES_PER_CORE = 256 * 2**20


def file_source_options(
    spark: SparkSession, files_per_batch: int | None = None
) -> dict:
    """Return file source options that limit micro-batch size and disable the file age cutoff.

    The limit spreads a backlog over multiple batches. By default, Spark silently skips new files
    whose modification time is more than a week older than the latest file's.
    """
    num_cores = spark.sparkContext.defaultParallelism
    byte_limit = {"maxBytesPerTrigger": BATCH_BYTES_PER_CORE * num_cores}
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else byte_limit
    return {"maxFileAge": "36500d", **limit}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from a single Parquet file, or from a directory's existing and new files."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    source = SharedPath(spark, path).qualified()
    if source.is_file():
        # The file source requires a directory or glob, so use a glob matching only this file.
        escaped = SharedPath(spark, re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", str(source)))
        source = escaped.parent / f"{{{escaped.name}}}"
    return reader.options(**file_source_options(spark, files_per_batch)).parquet(
        str(source)
    )


def tail_table(
    spark: SparkSession,
    table: str,
    since: datetime | None = None,
    *,
    time_column: str = "ingested_at",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows appended to a catalog table or Parquet path, from ``since`` or the beginning.

    Iceberg tables use snapshot timestamps. Other tables must record the append time in
    ``time_column``, and the filter on it is pushed down to the file scan.
    """
    if "/" in table:
        df = stream_parquet(spark, table, files_per_batch=files_per_batch)
    elif describe_table(spark, table).fmt == "iceberg":
        start_ms = epoch_micros(since) // 1000 if since else 0
        return spark.readStream.option("stream-from-timestamp", start_ms).table(table)
    else:
        df = spark.readStream.options(
            **file_source_options(spark, files_per_batch)
        ).table(table)
    return df.filter(F.col(time_column) >= timestamp_literal(since)) if since else df
