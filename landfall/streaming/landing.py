"""Streaming jobs that ingest each file in a landing folder into a table exactly once.

Rejected data is written to ``<table>_quarantine``, along with the names of files that Spark skips.
The folder is scanned for skipped files at startup and then periodically after a micro-batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from landfall.operators.csv_files import (
    MATCH_BY_POSITION,
    MATCH_EXACT,
    decode_csv,
    is_continuation_part,
)
from landfall.operators.dead_letters import rejected
from landfall.operators.decode import FAILFAST, PERMISSIVE, select_valid_records
from landfall.operators.rows import flatten_record, create_local_dataframe
from landfall.sinks.batches import Batch
from landfall.sinks.rejects import RejectSink, open_quarantine_table
from landfall.sinks.tables import create_table
from landfall.sources.landing import (
    PACKED_TEXT_FILE_SCHEMA,
    Folder,
    LandingFolder,
    read_landing,
    infer_schema_from_sample,
)
from landfall.sources.named_files import decode_file_path
from landfall.storage import SharedPath, cached
from landfall.streaming.control import append_stream, run_batches

SKIPPED_FILE_SCAN_INTERVAL_SECONDS = 600
CORRUPT_RECORD_COLUMN = "_unparsed"


def land_folder(
    spark: SparkSession,
    sample: str,
    folder: Folder,
    table: str,
    checkpoint: str,
    *,
    file_format: str = "csv",
    match: str = MATCH_EXACT,
    ignore_columns: Sequence[str] = (),
    timestamp_format: str | None = None,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Ingest a folder with the schema of a CSV or Parquet ``sample``, excluding ``ignore_columns``.

    When ``match`` is positional, a CSV sample is read without a header or type inference, and every
    record is written to the string columns ``_c0, _c1, ...``.
    """
    match_by_name = match != MATCH_BY_POSITION
    sample_options = {
        "header": match_by_name,
        "infer": match_by_name,
        "timestamp_format": timestamp_format,
    }
    sample_schema = infer_schema_from_sample(spark, sample, **sample_options)
    schema = StructType(
        [field for field in sample_schema if field.name not in ignore_columns]
    )
    write_options = {"fmt": fmt, "interval": interval}
    if file_format == "csv":
        return land_csv_files(
            spark, folder, schema, table, checkpoint, match=match, **write_options
        )
    if file_format == "parquet":
        return land_parquet_files(
            spark, folder, schema, table, checkpoint, **write_options
        )
    return land_generic_files(
        spark, folder, schema, table, checkpoint, file_format, **write_options
    )


def land_csv_files(
    spark: SparkSession,
    folder: Folder,
    schema: StructType,
    table: str,
    checkpoint: str,
    *,
    match: str = MATCH_EXACT,
    source_columns: Sequence[str] = (),
    file_report: str | None = None,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Ingest the CSV records that conform to ``schema`` and quarantine the rest.

    A rejected file produces one quarantine row. If it is large, its remaining content is stored in
    parts in ``<table>_quarantine_parts``. ``source_columns`` selects the metadata columns to include:
    ``file_name``, ``record_no`` or ``arrived_at``. If ``file_report`` is set, each file's record
    count and its missing and dropped columns are appended to that table.
    """

    def build_file_report(df: DataFrame) -> DataFrame:
        parts_df = df.filter(F.col("record_no") == 0).select(
            "file_name", "reason", "file.*"
        )
        by_file = parts_df.groupBy(
            "file_name", "reason", "missing_columns", "dropped_columns"
        )
        return by_file.agg(F.sum("data_records").alias("data_records"))

    def append_to_table(table_name: str, df: DataFrame, batch: Batch) -> None:
        create_table(spark, table_name, df.schema, fmt=fmt).append_once(df, batch)

    source_schema = StructType(list(PACKED_TEXT_FILE_SCHEMA)).add("record_no", "long")
    target_schema = StructType(
        [*(source_schema[name] for name in source_columns), *schema]
    )
    target = create_table(spark, table, target_schema, fmt=fmt)

    def write_batch(batch_df: DataFrame, batch: Batch, quarantine: RejectSink) -> None:
        with folder.open_texts(batch_df) as text_df:
            decoded_df = decode_csv(text_df, schema, match)
            with cached(decoded_df if file_report else decoded_df.drop("file")) as df:
                target.append_once(select_valid_records(df, source_columns), batch)
                quarantine.take(df.filter(~is_continuation_part(df)), batch)
                if not (
                    continuation_df := rejected(df).filter(is_continuation_part(df))
                ).isEmpty():
                    parts_df = continuation_df.select(
                        "file_name", "records_before", "content"
                    )
                    append_to_table(f"{table}_quarantine_parts", parts_df, batch)
                if file_report:
                    append_to_table(file_report, build_file_report(df), batch)

    return _start_landing_stream(
        folder,
        folder.text_arrivals(spark),
        write_batch,
        table,
        checkpoint,
        fmt,
        interval,
    )


def land_parquet_files(
    spark: SparkSession,
    folder: Folder,
    schema: StructType,
    table: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Ingest Parquet files with differing schemas into one schema, adding their ``file_path``."""
    target_schema = StructType([StructField("file_path", StringType()), *schema])
    target = create_table(spark, table, target_schema, fmt=fmt)

    def write_batch(batch_df: DataFrame, batch: Batch, quarantine: RejectSink) -> None:
        with folder.open_parquet(batch_df, schema) as read_result:
            target.append_once(
                flatten_record(read_result.rows, keep=["file_path"]), batch
            )
            quarantine.take(
                read_result.files.withColumnRenamed("file_path", "file_name"), batch
            )

    return _start_landing_stream(
        folder,
        folder.binary_arrivals(spark),
        write_batch,
        table,
        checkpoint,
        fmt,
        interval,
    )


def land_generic_files(
    spark: SparkSession,
    folder: LandingFolder,
    schema: StructType,
    table: str,
    checkpoint: str,
    file_format: str = "json",
    *,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
    **reader_options,
) -> StreamingQuery:
    """Ingest files with Spark's native reader, quarantining corrupt records as ``bad_record``."""
    target = create_table(spark, table, schema, fmt=fmt)
    options = {
        "mode": PERMISSIVE,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        **reader_options,
    }
    read_schema = StructType(list(schema)).add(CORRUPT_RECORD_COLUMN, StringType())
    records_df = read_landing(
        spark,
        folder.path,
        read_schema,
        file_format,
        folder.files_per_batch,
        recursiveFileLookup=True,
        **options,
    )
    root_path = str(SharedPath(spark, folder.path).qualified())
    relative_path = F.substr(
        decode_file_path(F.col("_metadata")), F.lit(len(root_path) + 2)
    )
    validated_df = records_df.select(
        relative_path.alias("file_name"),
        F.when(F.isnull(CORRUPT_RECORD_COLUMN), F.struct("*")).alias("record"),
        F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), "bad_record").alias("reason"),
        F.col(CORRUPT_RECORD_COLUMN).alias("content"),
    )

    def write_batch(batch_df: DataFrame, batch: Batch, quarantine: RejectSink) -> None:
        with cached(batch_df) as df:
            target.append_once(select_valid_records(df, keep=()), batch)
            quarantine.take(df, batch)

    return _start_landing_stream(
        folder, validated_df, write_batch, table, checkpoint, fmt, interval
    )


def land_trusted_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    file_format: str = "csv",
    *,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
    **reader_options,
) -> StreamingQuery:
    """Ingest files of any format with Spark's native reader and sink, without a quarantine.

    This is the fast path for exports that are known to be well-formed. A corrupt record fails the
    job unless ``reader_options`` sets another ``mode``. With ``multiLine=False``, large CSV files
    that have no line breaks in their fields are split across multiple tasks.
    """
    options = {"mode": FAILFAST, **reader_options}
    records_df = read_landing(spark, path, schema, file_format, **options)
    return append_stream(records_df, table, checkpoint, interval, fmt)


def _start_landing_stream(
    folder: Folder,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch, RejectSink], None],
    table: str,
    checkpoint: str,
    fmt: str,
    interval: str | None,
) -> StreamingQuery:
    quarantine = open_quarantine_table(
        stream_df.sparkSession, f"{table}_quarantine", fmt
    )
    next_scan_at = _quarantine_skipped_files(folder, quarantine)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        nonlocal next_scan_at
        write_batch(batch_df, batch, quarantine)
        if time.monotonic() >= next_scan_at:
            next_scan_at = _quarantine_skipped_files(folder, quarantine)

    return run_batches(stream_df, process_batch, checkpoint, interval)


def _quarantine_skipped_files(folder: Folder, quarantine: RejectSink) -> float:
    """Quarantine each skipped file once and return the monotonic time of the next scan."""
    table = quarantine.table
    if skipped_files := [
        (name, 0, reason) for name, reason in folder.passed_over(table.spark)
    ]:
        skipped_df = create_local_dataframe(
            table.spark,
            "file_name string, record_no bigint, reason string",
            skipped_files,
        )
        if not (
            new_files_df := skipped_df.join(table.read(), "file_name", "left_anti")
        ).isEmpty():
            table.append(new_files_df)
    return time.monotonic() + SKIPPED_FILE_SCAN_INTERVAL_SECONDS
