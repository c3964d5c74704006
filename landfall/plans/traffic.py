"""Deduplicated hits, hourly traffic, sessions and page-load times from the tracker's topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.maintenance.search_feeds import build_analytics_table
from landfall.operators.sessions import merge_spans
from landfall.plans.dataset import DataSet, Workspace
from landfall.streaming.control import CATCH_UP
from landfall.streaming.first_copies import land_first_copies
from landfall.streaming.traffic import (
    attach_beacons,
    keep_hourly_traffic,
    keep_session_spans,
)


def _run_hits_job(dataset: DataSet, job, *job_args) -> DataFrame:
    """Run a streaming job on the hits topic and return its output table."""
    workspace = Workspace(dataset.spark)
    topic = dataset.topic("hits")
    subject = dataset.subject("hits")
    table = workspace.table("traffic")
    job(
        dataset.spark,
        topic,
        subject,
        *job_args,
        table,
        workspace.checkpoint(),
        interval=CATCH_UP,
    ).awaitTermination()
    return dataset.spark.table(table)


def stream_dedupe_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate hits by ``hit_id``, keeping the first occurrence."""
    hits = _run_hits_job(DataSet(spark, folder), land_first_copies, "hit_id")
    return hits.select(
        "hit_id", "hit_time", "site_id", "visitor_id", "kind", "url", "revenue"
    )


def stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hits, visitors, purchases and revenue by site and hour."""
    return _run_hits_job(DataSet(spark, folder), keep_hourly_traffic)


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's sessions, including those that are still open."""
    sessions = merge_spans(_run_hits_job(DataSet(spark, folder), keep_session_spans))
    return sessions.select(
        "site_id",
        "visitor_id",
        "session_start",
        "session_end",
        "hits",
        "entry_url",
        "exit_url",
    )


def stream_join_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Left join page-load beacons to their matching hits."""
    dataset = DataSet(spark, folder)
    return _run_hits_job(
        dataset, attach_beacons, dataset.topic("timings"), dataset.subject("timings")
    )


def hits_to_analytics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the seven search index columns for each hit from its session."""
    dataset = DataSet(spark, folder)
    table = Workspace(spark).table("web_events")
    analytics_table = build_analytics_table(
        dataset.messages("hits"), dataset.subject("hits"), table
    )
    return analytics_table.read().drop("ingested_at")
