"""Plans that ingest and audit the folder of CSV exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.times import to_utc_date
from landfall.maintenance import loads
from landfall.operators.csv_files import MATCH_BY_NAME, MATCH_BY_POSITION, decode_csv
from landfall.operators.decode import select_valid_records
from landfall.operators.rows import rows_from_json
from landfall.plans.dataset import DataSet, Workspace
from landfall.reports.files import audit_csv_files, infer_csv_columns
from landfall.reports.tables import summarize_events
from landfall.sinks.csv_export import export_csv
from landfall.sinks.documents import INDEX_COLUMNS
from landfall.sinks.lines import read_lines
from landfall.sinks.tables import create_table
from landfall.sources.landing import PackedFolder, infer_schema_from_sample
from landfall.storage import SharedPath
from landfall.streaming.control import CATCH_UP
from landfall.streaming.exports import export_documents
from landfall.streaming.landing import land_csv_files, land_folder, land_trusted_files

BACKFILL_DAYS = (date(2024, 3, 10), date(2024, 3, 14))


def _ingest_exports(
    dataset: DataSet, workspace: Workspace, sample: str, **options
) -> str:
    """Ingest the exports using the schema of ``sample`` and return the target table name."""
    source = PackedFolder(dataset.path("landing_files"))
    table = workspace.table("web_events")
    land_folder(
        dataset.spark,
        sample,
        source,
        table,
        workspace.checkpoint("loader"),
        ignore_columns=["ingested_at"],
        interval=CATCH_UP,
        **options,
    ).awaitTermination()
    return table


def landing_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and return all valid records, using the schema of ``web_events``."""
    dataset = DataSet(spark, folder)
    return spark.table(
        _ingest_exports(dataset, Workspace(spark), dataset.path("web_events"))
    )


def landing_untyped_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and return all records as strings, matched by position to the standard header."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    sample_path = workspace.path("sample.csv")
    SharedPath(spark, sample_path).write_text(",".join(dataset.export_schema().names))
    return spark.table(
        _ingest_exports(dataset, workspace, sample_path, match=MATCH_BY_POSITION)
    )


def landing_by_header_name(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and return all valid records, matching each file's columns by header name."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    land_csv_files(
        spark,
        PackedFolder(dataset.path("landing_files")),
        dataset.export_schema(),
        workspace.table("web_events"),
        workspace.checkpoint(),
        match=MATCH_BY_NAME,
        source_columns=["file_name", "record_no"],
        file_report=workspace.table("files"),
        interval=CATCH_UP,
    ).awaitTermination()
    return spark.table(workspace.table("web_events"))


def landing_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``events`` as two CSV batches, ingest after each and once more, then summarize."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    landing_path = workspace.path("landing")
    table = workspace.table("events")
    schema = infer_schema_from_sample(spark, dataset.path("events"))

    def ingest() -> None:
        land_trusted_files(
            spark,
            landing_path,
            schema,
            table,
            workspace.checkpoint(),
            interval=CATCH_UP,
            lineSep="\n",
        ).awaitTermination()

    in_first_batch = F.xxhash64("event_id") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        export_csv(dataset.table("events").filter(batch_filter), landing_path)
        ingest()
    ingest()
    return summarize_events(spark.table(table))


LANDING_EVENT_SUMMARY_SQL = """
    SELECT event_type, count(*) AS row_count, count(DISTINCT user_id) AS users,
           sum(CASE WHEN abs(value) < 1e12 THEN round(value * 100)::BIGINT END)::BIGINT AS cents
    FROM events GROUP BY ALL
"""


def landing_to_index(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ingested table to search documents and count the copies of each document."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    table = _ingest_exports(dataset, workspace, dataset.path("web_events"))
    export_path = workspace.path("documents")
    query = export_documents(
        spark, table, export_path, workspace.checkpoint("export"), interval=CATCH_UP
    )
    query.awaitTermination()
    schema = spark.table(table).select(*INDEX_COLUMNS).schema
    documents_df = (
        read_lines(spark, export_path)
        .groupBy("document")
        .agg(F.count("*").alias("copies"))
    )
    return rows_from_json(documents_df, schema).drop("document")


def landing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine files and records that violate the export schema; return locations and reasons."""
    dataset = DataSet(spark, folder)
    decoded_df = decode_csv(dataset.table("landing_files"), dataset.export_schema())
    quarantine = loads.quarantine_new_rejects(
        decoded_df, Workspace(spark).table("quarantine")
    )
    return quarantine.read().drop("content")


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's status, record counts and any earlier upload that it duplicates."""
    dataset = DataSet(spark, folder)
    return audit_csv_files(dataset.table("landing_files"), dataset.export_schema())


def infer_landing_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column names and types from its content."""
    return infer_csv_columns(DataSet(spark, folder).table("landing_files"))


def landing_insert_new_events(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new events from the exports into a copy of ``web_events`` and return them."""
    dataset = DataSet(spark, folder)
    existing_df = dataset.table("web_events").withColumn("existed", F.lit(True))
    target = create_table(
        spark, Workspace(spark).table("web_events"), existing_df.schema
    )
    target.append(existing_df)
    loads.insert_new_records(
        target, dataset.table("landing_files"), dataset.export_schema(), "event_id"
    )
    return target.read().filter(F.col("existed").isNull()).drop("existed")


def backfill_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of ``web_events`` with five daily partitions backfilled from the exports."""
    dataset = DataSet(spark, folder)
    existing_df = dataset.table("web_events").withColumns(
        {"origin": F.lit("kept"), "event_day": to_utc_date("event_time")}
    )
    table = Workspace(spark).table("web_events")
    target = create_table(spark, table, existing_df.schema, partition_by=["event_day"])
    target.append(existing_df.hint("rebalance", "event_day"))
    backfill_df = select_valid_records(
        decode_csv(dataset.table("landing_files"), dataset.export_schema()), keep=()
    )
    loads.backfill_days(
        target, backfill_df.withColumn("origin", F.lit("backfill")), *BACKFILL_DAYS
    )
    return target.read().select(
        "event_id", "event_time", "event_url", "event_day", "origin"
    )
