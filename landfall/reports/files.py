"""Audit the files in landing directories and object stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StructType,
    TimestampType,
)

from landfall.functions.csv_text import empty_to_null, split_fields
from landfall.functions.evaluation import evaluate_once
from landfall.functions.strict import parse_strict
from landfall.functions.times import MILLISECOND, elapsed_units
from landfall.operators.csv_files import decode_csv, split_files
from landfall.operators.dead_letters import filter_accepted
from landfall.operators.joins import join_by_key
from landfall.operators.notices import validate_notifications
from landfall.operators.parquet_files import inspect_files
from landfall.storage import keeps_only_result, materialize

# Candidate types for CSV schema inference, narrowest first.
INFERRED_TYPES = (LongType(), DoubleType(), BooleanType(), TimestampType())


@keeps_only_result
def audit_csv_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Report each file's ``status`` and record counts.

    For a duplicate file, ``copy_of`` names the earliest file with identical content.
    """
    decoded = decode_csv(files.withColumn("digest", F.sha2("file_text", 256)), schema)
    is_file_level = F.col("record_no") == 0
    file_stats = materialize(
        decoded.groupBy("file_name", "arrived_at", "digest").agg(
            F.bool_or(is_file_level & F.col("reason").eqNullSafe("empty_file")).alias(
                "is_empty"
            ),
            F.bool_or(is_file_level & F.col("reason").isNotNull()).alias("is_rejected"),
            F.max("file.data_records").alias("data_records"),
            F.count_if(~is_file_level & F.col("reason").isNull()).alias(
                "valid_records"
            ),
        )
    )
    earliest_file = F.min_by("file_name", F.struct("arrived_at", "file_name"))
    originals = file_stats.groupBy("digest").agg(earliest_file.alias("original"))
    status = F.when(F.col("is_empty"), "empty_file").when(
        F.col("is_rejected"), "bad_header"
    )
    return join_by_key(file_stats, originals, ["digest"], "inner").select(
        "file_name",
        status.otherwise("ok").alias("status"),
        "data_records",
        "valid_records",
        F.nullif("original", "file_name").alias("copy_of"),
    )


def infer_csv_columns(files: DataFrame) -> DataFrame:
    """Infer each file's schema, choosing the narrowest type that fits all of a column's values.

    Records whose field count differs from the header's are ignored.
    """
    records = split_files(files).select(
        "file_name",
        F.size("header").alias("width"),
        F.posexplode("records").alias("record_no", "text"),
    )
    cells = (
        records.withColumn("fields", evaluate_once(split_fields(F.col("text"))))
        .filter(F.size("fields") == F.col("width"))
        .select(
            "file_name", "record_no", F.posexplode("fields").alias("place", "field")
        )
        .withColumn("text", empty_to_null(F.col("field")))
    )
    is_header = F.col("record_no") == 0
    value = F.when(~is_header, F.col("text"))
    type_names = [dtype.simpleString() for dtype in INFERRED_TYPES]
    parsed_counts = [
        F.count(parse_strict(value, dtype)).alias(name)
        for dtype, name in zip(INFERRED_TYPES, type_names)
    ]
    # Group header cells separately at first so this large aggregation has only numeric aggregates.
    partial_counts = cells.groupBy(
        "file_name", "place", F.when(is_header, F.col("text")).alias("name")
    ).agg(F.count(value).alias("filled"), *parsed_counts)
    non_null_count = F.sum("filled")
    matching_types = [
        F.when((non_null_count > 0) & (F.sum(name) == non_null_count), name)
        for name in type_names
    ]
    return partial_counts.groupBy(
        "file_name", (F.col("place") + 1).alias("column_no")
    ).agg(
        F.max("name").alias("column_name"),
        F.coalesce(*matching_types, F.lit("string")).alias("column_type"),
        non_null_count.alias("filled"),
    )


def parquet_schema_drift(files: DataFrame, dataset_depth: int = 2) -> DataFrame:
    """Report file counts and first and last seen times by dataset, column name and type.

    A file's ``data_set`` is the first ``dataset_depth`` segments of its path.
    """
    # Append a null sentinel column to every file; its count is the dataset's total file count.
    columns_with_sentinel = F.array_append(F.array_distinct("columns"), F.lit(None))
    column_stats = (
        filter_accepted(inspect_files(files))
        .withColumn("data_set", F.substring_index("file_path", "/", dataset_depth))
        .select("data_set", "modified_at", "file_rows", F.inline(columns_with_sentinel))
        .groupBy("data_set", "column_name", "column_type")
        .agg(
            F.count("*").alias("files"),
            F.sum("file_rows").alias("file_rows"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    in_all_files = F.col("files") == F.max("files").over(Window.partitionBy("data_set"))
    return column_stats.withColumn("in_all_files", in_all_files).filter(
        F.col("column_name").isNotNull()
    )


def notification_coverage(
    files: DataFrame, messages: DataFrame, prefix: str
) -> DataFrame:
    """Report the notification count and time to first notification per file under ``prefix``."""
    notification_stats = (
        filter_accepted(validate_notifications(messages, prefix))
        .groupBy(F.col("file_name").alias("file_path"))
        .agg(F.count("*").alias("notices"), F.min("msg_time").alias("first_notice_at"))
    )
    notification_count = F.zeroifnull("notices")
    status = (
        F.when(notification_count == 0, "unannounced")
        .when(notification_count == 1, "once")
        .otherwise("repeated")
    )
    stored_files = files.filter(F.col("file_path").startswith(prefix))
    return stored_files.join(notification_stats, "file_path", "left").select(
        "file_path",
        notification_count.alias("notices"),
        status.alias("status"),
        "first_notice_at",
        elapsed_units("modified_at", "first_notice_at", MILLISECOND).alias("wait_ms"),
    )
