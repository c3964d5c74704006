"""Export, compact and query the web analytics table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.times import timestamp_literal
from landfall.maintenance.compaction import compact_by_day
from landfall.operators.per_key import last_per_key
from landfall.operators.rows import rows_from_json
from landfall.plans.dataset import DataSet, Workspace
from landfall.reports import bounce, tables
from landfall.sinks.documents import INDEX_COLUMNS, BulkFileSink, with_document_id
from landfall.sinks.lines import read_lines
from landfall.streaming.control import CATCH_UP
from landfall.streaming.exports import copy_appends, export_documents, upsert_documents
from landfall.streaming.scoring import score_entries

TAIL_FROM = datetime(2024, 3, 15, tzinfo=timezone.utc)
TRAINED_UNTIL = datetime(2024, 3, 22, tzinfo=timezone.utc)
IDENTIFIED_COLUMNS = ("event_id", "ingested_at", *INDEX_COLUMNS)


def table_to_index(spark: SparkSession, folder: str) -> DataFrame:
    """Export the table as search documents and return each document with its parsed fields."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    source_path = dataset.path("web_events")
    export_path = workspace.path("documents")
    export_documents(
        spark, source_path, export_path, workspace.checkpoint(), interval=CATCH_UP
    ).awaitTermination()
    schema = dataset.table("web_events").select(*INDEX_COLUMNS).schema
    return rows_from_json(read_lines(spark, export_path), schema)


TABLE_TO_INDEX_SQL = f"""
    SELECT *, to_json(documents)::VARCHAR AS document
    FROM (SELECT {", ".join(INDEX_COLUMNS)} FROM web_events) AS documents
"""


def tail_table_since(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows ingested at or after ``TAIL_FROM``, regardless of event time."""
    workspace = Workspace(spark)
    copy_appends(
        spark,
        DataSet(spark, folder).path("web_events"),
        IDENTIFIED_COLUMNS,
        workspace.table("delivered"),
        workspace.checkpoint(),
        since=TAIL_FROM,
        interval=CATCH_UP,
    ).awaitTermination()
    return spark.table(workspace.table("delivered"))


TAIL_TABLE_SINCE_SQL = f"""
    SELECT event_id, timezone('UTC', ingested_at) AS ingested_at, {", ".join(INDEX_COLUMNS)}
    FROM web_events AS e WHERE e.ingested_at >= TIMESTAMPTZ '{TAIL_FROM}'
"""


def index_upsert_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index state after applying all bulk upserts in order: one document per event."""
    workspace = Workspace(spark)
    source_path = DataSet(spark, folder).path("web_events")
    indexed_table = workspace.table("indexed")
    sink = BulkFileSink(workspace.path("requests"))
    upsert_documents(
        spark,
        source_path,
        ["event_id"],
        sink,
        indexed_table,
        workspace.checkpoint(),
        interval=CATCH_UP,
    ).awaitTermination()
    schema = with_document_id(spark.table(indexed_table), ["event_id"]).schema
    documents = sink.documents(spark).withColumn(
        "id", F.get_json_object("document", "$.id")
    )
    index = rows_from_json(
        last_per_key(documents, ["id"], ["batch"]).select("document"), schema
    )
    return index.select(
        "event_id", F.col("id").alias("doc_id"), "ingested_at", *INDEX_COLUMNS
    )


INDEX_UPSERT_BY_ID_SQL = f"""
    SELECT event_id, sha256('{{"event_id":' || event_id || '}}') AS doc_id,
           timezone('UTC', ingested_at) AS ingested_at, {", ".join(INDEX_COLUMNS)}
    FROM web_events AS e
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY e.ingested_at DESC, {", ".join(f"{c} DESC NULLS LAST" for c in INDEX_COLUMNS)}
    ) = 1
"""


def compact_table_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the table into daily partitions, deduplicating replayed rows."""
    view = Workspace(spark).table("web_events")
    compact_by_day(DataSet(spark, folder).table("web_events"), view)
    return spark.table(view)


COMPACT_TABLE_BY_DAY_SQL = """
    SELECT * EXCLUDE (ingested_at), min(ingested_at) AS ingested_at, count(*) AS copies,
           event_time::DATE AS event_day
    FROM (
        SELECT * REPLACE (
            timezone('UTC', event_time) AS event_time, timezone('UTC', ingested_at) AS ingested_at
        )
        FROM web_events
    )
    GROUP BY ALL
"""


def table_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each string column by ingestion day to help detect broken exports."""
    return tables.profile_text_columns(DataSet(spark, folder).table("web_events"))


TABLE_COLUMN_PROFILE_SQL = """
    SELECT timezone('UTC', ingested_at)::DATE AS ingest_day, column_name, count(*) AS row_count,
           count(*) FILTER (value IS NULL) AS null_values,
           count(*) FILTER (value = '') AS empty_values,
           count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
    FROM web_events UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        visitor_id, event_type__label, event_url, event_title, session_entry_title,
        session_second_title, device, traffic_source
    ))
    GROUP BY ALL
"""


def entry_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the session count, bounce rate and most common next page for each entry page."""
    return tables.summarize_entry_pages(DataSet(spark, folder).table("web_events"))


ENTRY_PAGE_REPORT_SQL = """
    WITH entries AS (
        FROM web_events WHERE is_entry
        QUALIFY row_number() OVER (
            PARTITION BY event_id
            ORDER BY ingested_at DESC, site_id DESC NULLS LAST, session_entry_title DESC NULLS LAST,
                     session_second_title DESC NULLS LAST, is_bounce DESC NULLS LAST
        ) = 1
    ), paths AS (
        SELECT *, count(*) OVER (
            PARTITION BY site_id, session_entry_title, session_second_title
        ) AS taken
        FROM entries
    )
    SELECT site_id, session_entry_title, count(*) AS sessions,
           count(*) FILTER (is_bounce) AS bounces, bounces / sessions AS bounce_rate,
           first(session_second_title ORDER BY taken DESC, session_second_title)
               FILTER (session_second_title IS NOT NULL) AS top_second_title
    FROM paths GROUP BY site_id, session_entry_title
"""


def approx_ingest_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ingestion latency percentiles for each ingestion day."""
    return tables.ingest_delay_percentiles(DataSet(spark, folder).table("web_events"))


def predict_bounce(spark: SparkSession, folder: str) -> DataFrame:
    """Train on entry events before ``TRAINED_UNTIL`` and return bounce scores for the rest."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    model_path = workspace.path("model")
    scores_table = workspace.table("scores")
    in_training_period = F.col("event_time") < timestamp_literal(TRAINED_UNTIL)
    entries = bounce.get_latest_entries(
        bounce.filter_labelled_entries(dataset.table("web_events"))
    )
    bounce.train_bounce_model(entries.filter(in_training_period), model_path)
    score_entries(
        spark,
        dataset.path("web_events"),
        model_path,
        scores_table,
        workspace.checkpoint(),
        interval=CATCH_UP,
    ).awaitTermination()
    return (
        spark.table(scores_table)
        .filter(~in_training_period)
        .select("event_id", "is_bounce", "bounce_score")
    )
