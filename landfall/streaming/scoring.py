"""Streaming inference that scores newly appended rows with a saved model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.reports.bounce import (
    ENTRY_ORDER,
    filter_labelled_entries,
    with_bounce_score,
)
from landfall.sinks.keyed import bucket_by_id, open_keyed_table
from landfall.sources.tables import tail_table
from landfall.streaming.control import run_batches


def score_entries(
    spark: SparkSession,
    source: str,
    model_path: str,
    table: str,
    checkpoint: str,
    *,
    since: datetime | None = None,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Stream the web analytics table and upsert the bounce score of each entry's latest row."""
    scored_df = with_bounce_score(
        filter_labelled_entries(tail_table(spark, source, since)), model_path
    )
    table_options = {"bucket": bucket_by_id("event_id", scored_df.schema), "fmt": fmt}
    target = open_keyed_table(
        spark, table, scored_df.schema, ["event_id"], ENTRY_ORDER, **table_options
    )
    return run_batches(scored_df, target.merge, checkpoint, interval)
