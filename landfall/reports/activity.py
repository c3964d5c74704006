"""Reports on the activity windows written by ``streaming.monitors.track_activity``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.times import gap_exceeds
from landfall.operators.offsets import PARTITION_KEY


def window_sizes(activity: DataFrame) -> DataFrame:
    """Count ``messages`` and ``active_partitions`` per window, treating each window as a batch."""
    return activity.groupBy(F.col("window_start").alias("batch_start")).agg(
        F.sum("messages").alias("messages"), F.count("*").alias("active_partitions")
    )


def find_idle_periods(activity: DataFrame, idle_threshold: timedelta) -> DataFrame:
    """Find periods longer than ``idle_threshold`` in which a partition had no messages.

    The activity windows must be no wider than the threshold. An idle period that extends to the
    topic's latest message is marked ``ongoing``.
    """
    resumed_at = F.lead("first_time").over(
        Window.partitionBy(*PARTITION_KEY).orderBy("window_start")
    )
    latest_times = activity.groupBy("topic").agg(F.max("last_time").alias("newest"))
    periods = activity.withColumn("resumed", resumed_at).join(latest_times, "topic")
    return periods.select(
        *PARTITION_KEY,
        F.col("last_time").alias("silent_from"),
        F.coalesce("resumed", "newest").alias("silent_until"),
        F.col("resumed").isNull().alias("ongoing"),
    ).filter(gap_exceeds("silent_from", "silent_until", idle_threshold))
