"""Sessionization: group each visitor's hits on a site into sessions using an inactivity gap."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.times import gap_exceeds, time_bucket
from landfall.operators.sequences import (
    Ordering,
    apply_in_time_order,
    with_forward_fill,
    with_neighbours,
)

SESSION_GAP = timedelta(minutes=30)
VISITOR_KEY = ("visitor_id", "site_id")
HIT_ORDER = ("hit_time", "hit_id")


def span_grouping_keys(gap: timedelta = SESSION_GAP) -> dict[str, Column]:
    """Return a span's grouping keys: the visitor and a time bucket too short for a session gap."""
    return {
        **{name: F.col(name) for name in VISITOR_KEY},
        "slot": time_bucket("hit_time", gap),
    }


def span_aggregates() -> dict[str, Column]:
    """Return the per-span aggregate expressions required by :func:`merge_spans`."""
    hit = F.struct(*HIT_ORDER, "url")
    return {"hits": F.count("*"), "first_hit": F.min(hit), "last_hit": F.max(hit)}


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge adjacent spans into sessions. One span per visitor and time bucket limits skew."""
    window = Window.partitionBy(*VISITOR_KEY).orderBy("slot")
    is_after_gap = gap_exceeds(
        F.lag("last_hit.hit_time").over(window), "first_hit.hit_time", gap
    )
    return (
        spans.withColumn("after_gap", is_after_gap)
        .withColumn("session_no", F.count_if("after_gap").over(window))
        .groupBy(*VISITOR_KEY, "session_no")
        .agg(
            F.min("first_hit.hit_time").alias("session_start"),
            F.max("last_hit.hit_time").alias("session_end"),
            F.sum("hits").alias("hits"),
            F.min_by("first_hit.url", "slot").alias("entry_url"),
            F.max_by("last_hit.url", "slot").alias("exit_url"),
        )
        .drop("session_no")
    )


def with_session_columns(hits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add session boundary flags and the session's first two page titles to deduplicated hits.

    Adds ``is_entry, is_exit, is_bounce, session_entry_title, session_second_title``.
    """
    return apply_in_time_order(
        hits, VISITOR_KEY, HIT_ORDER, partial(_with_session_columns, gap=gap)
    )


def _with_session_columns(
    hits: DataFrame, ordering: Ordering, gap: timedelta
) -> DataFrame:
    is_entry = F.col("is_entry")
    is_exit = F.col("is_exit")
    flagged_df = (
        with_neighbours(hits, ordering, ["hit_time", "page_title"])
        .withColumn(
            "is_entry", _is_session_boundary("previous.hit_time", "hit_time", gap)
        )
        .withColumn(
            "is_exit", _is_session_boundary("hit_time", "following.hit_time", gap)
        )
        .withColumn(
            "_second_title", F.when(is_entry & ~is_exit, F.col("following.page_title"))
        )
        .drop("previous", "following")
    )
    titles = F.struct(
        F.col("page_title").alias("session_entry_title"),
        F.col("_second_title").alias("session_second_title"),
    )
    flagged_df = ordering.settled(flagged_df)
    filled_df = with_forward_fill(
        flagged_df, ordering, "_titles", F.when(is_entry, titles)
    )
    return filled_df.select(
        *hits.columns,
        is_entry,
        is_exit,
        (is_entry & is_exit).alias("is_bounce"),
        "_titles.*",
    )


def _is_session_boundary(earlier_col: str, later_col: str, gap: timedelta) -> Column:
    return F.coalesce(gap_exceeds(earlier_col, later_col, gap), F.lit(True))
