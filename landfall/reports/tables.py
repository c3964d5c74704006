"""Reporting queries on ingested tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import quoted
from landfall.functions.times import SECOND, elapsed_units, to_utc_date
from landfall.operators.per_key import last_per_key

DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# Amounts of this magnitude or greater are treated as invalid.
AMOUNT_LIMIT = 1e12


def profile_text_columns(
    df: DataFrame, ingest_column: str = "ingested_at"
) -> DataFrame:
    """Compute null, empty and distinct counts and max length per string column and ingest day."""
    string_columns = [
        quoted(name) for name, type_name in df.dtypes if type_name == "string"
    ]
    value, count = F.col("value"), F.col("count")
    return (
        df.select(to_utc_date(ingest_column).alias("ingest_day"), *string_columns)
        .unpivot("ingest_day", string_columns, "column_name", "value")
        .groupBy("ingest_day", "column_name", "value")
        .count()
        .groupBy("ingest_day", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_values"),
            F.sum(F.when(value == "", count).otherwise(0)).alias("empty_values"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def ingest_delay_percentiles(
    df: DataFrame, time_column: str = "event_time", ingest_column: str = "ingested_at"
) -> DataFrame:
    """Compute ingest delay percentiles in seconds per ingest day, with at most 0.1% rank error."""
    delay = elapsed_units(time_column, ingest_column, SECOND)
    quantiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), accuracy=1000
    )
    return (
        df.filter(F.col(time_column).isNotNull())
        .groupBy(to_utc_date(ingest_column).alias("ingest_day"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
            F.max(delay).alias("max_seconds"),
        )
    )


def summarize_entry_pages(web_events: DataFrame) -> DataFrame:
    """Report sessions, bounces and the most common next page for each site and entry page.

    Entry events are deduplicated by ``event_id``, keeping the most recently ingested record.
    """
    page_key = ["site_id", "session_entry_title"]
    order_by = ["ingested_at", *page_key, "session_second_title", "is_bounce"]
    entries = web_events.filter("is_entry").select("event_id", *order_by)
    path_counts = (
        last_per_key(entries, ["event_id"], order_by)
        .groupBy(*page_key, F.col("session_second_title").alias("second"))
        .agg(F.count("*").alias("n"), F.count_if("is_bounce").alias("bounced"))
    )
    by_count_desc = F.when(F.col("second").isNotNull(), F.struct(-F.col("n"), "second"))
    return path_counts.groupBy(*page_key).agg(
        F.sum("n").alias("sessions"),
        F.sum("bounced").alias("bounces"),
        (F.sum("bounced") / F.sum("n")).alias("bounce_rate"),
        F.min_by("second", by_count_desc).alias("top_second_title"),
    )


def summarize_events(events: DataFrame) -> DataFrame:
    """Report the row count, distinct users and total ``value`` in whole cents per event type."""
    cents = F.when(
        F.abs("value") < AMOUNT_LIMIT, F.round(F.col("value") * 100).cast("decimal(20)")
    )
    return events.groupBy("event_type").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.sum(cents).cast("bigint").alias("cents"),
    )
