"""Ingest and audit Parquet files in the object store, using notifications or directory listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from landfall.operators import notices as notice_operators
from landfall.plans.dataset import DataSet, Workspace
from landfall.reports import files
from landfall.sources.landing import PackedFolder
from landfall.sources.object_store import PackedStore
from landfall.sources.topics import POSITION_COLUMNS
from landfall.streaming import notices
from landfall.streaming.control import CATCH_UP
from landfall.streaming.landing import land_parquet_files

LAKE_PREFIX = "lake/"
CHARGES_PREFIX = "lake/charges/"
CHARGE_DETAIL_SCHEMA = StructType().add("sku", StringType()).add("qty", IntegerType())
CHARGE_SCHEMA = (
    StructType()
    .add("charge_id", LongType())
    .add("account_key", StringType())
    .add("status", StringType())
    .add("amount_cents", LongType())
    .add("charged_at", TimestampType())
    .add("currency", StringType())
    .add("details", ArrayType(CHARGE_DETAIL_SCHEMA))
)


def _run_notification_job(spark: SparkSession, folder: str, job, **settings) -> str:
    """Run a file notification job against the data lake and return its output table name."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    job(
        spark,
        dataset.topic("file-notices"),
        PackedStore(dataset.path("stored_files")),
        table=workspace.table("notified"),
        checkpoint=workspace.checkpoint(),
        allowed_prefix=LAKE_PREFIX,
        interval=CATCH_UP,
        **settings,
    ).awaitTermination()
    return workspace.table("notified")


def describe_notified_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns of each readable file referenced by a notification."""
    return spark.table(
        _run_notification_job(spark, folder, notices.describe_notified_files)
    )


def notice_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return dead-lettered notifications with their failure reasons."""
    table = _run_notification_job(spark, folder, notices.describe_notified_files)
    return spark.table(f"{table}_dead_letters").select(
        *POSITION_COLUMNS, "file_name", "reason"
    )


def ingest_notified_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each notified charges file once and return the loaded rows."""
    job = notices.ingest_notified_files
    table = _run_notification_job(
        spark, folder, job, schema=CHARGE_SCHEMA, wanted_prefix=CHARGES_PREFIX
    )
    return spark.table(table)


def sync_notified_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert charges by ``charge_id``, keeping the row from the most recently notified file."""
    settings = {
        "schema": CHARGE_SCHEMA,
        "keys": ["charge_id"],
        "wanted_prefix": CHARGES_PREFIX,
    }
    table = _run_notification_job(
        spark, folder, notices.sync_notified_files, **settings
    )
    return spark.table(table).select(*CHARGE_SCHEMA.names, "file_path", "notified_at")


def order_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return notified file names, ranked by date across all partitions."""
    ranked = notice_operators.order_notifications(
        DataSet(spark, folder).messages("file-notices")
    )
    return ranked.select(
        *POSITION_COLUMNS, "msg_time", "file_name", "ingest_rank", "notice_no"
    )


def landing_parquet_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load every readable file under the charges prefix, with or without a notification."""
    workspace = Workspace(spark)
    source = PackedFolder(
        DataSet(spark, folder).path("stored_files"), prefix=CHARGES_PREFIX
    )
    schema = StructType([field for field in CHARGE_SCHEMA if field.name != "details"])
    table = workspace.table("charges")
    query = land_parquet_files(
        spark, source, schema, table, workspace.checkpoint(), interval=CATCH_UP
    )
    query.awaitTermination()
    return spark.table(table)


def file_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each dataset's column names and types, with first and last seen times."""
    return files.parquet_schema_drift(DataSet(spark, folder).table("stored_files"))


def notification_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the notification count, status and latency for each file in the data lake."""
    dataset = DataSet(spark, folder)
    stored_files = dataset.table("stored_files")
    messages = dataset.messages("file-notices")
    return files.notification_coverage(stored_files, messages, LAKE_PREFIX)
