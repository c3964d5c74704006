"""Forecast a topic's hourly message volume from its daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.times import (
    HOUR,
    elapsed_units,
    epoch_micros,
    timestamp_literal,
    to_micros,
)

HOURS_PER_WEEK = 168


def forecast_next_week(
    messages: DataFrame, start: datetime, training_weeks: int
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts for the week after the training period.

    Training covers ``training_weeks`` weeks from ``start``. The forecast is the weekday's median
    daily total times the hour's share of daily volume. Using the median keeps a one-off outage or
    spike from recurring in the forecast. The first aggregation reduces each topic to one row per
    hour.
    """
    training_hours = training_weeks * HOURS_PER_WEEK
    end = start + (training_hours + HOURS_PER_WEEK) * HOUR
    hour = F.col("hour")
    counts = (
        messages.filter(
            (F.col("msg_time") >= timestamp_literal(start))
            & (F.col("msg_time") < timestamp_literal(end))
        )
        .groupBy(
            "topic",
            elapsed_units(timestamp_literal(start), "msg_time", HOUR).alias("hour"),
        )
        .count()
    )
    all_hours = F.explode(
        F.sequence(F.lit(0), F.lit(training_hours + HOURS_PER_WEEK - 1))
    )
    hourly_series = (
        counts.groupBy("topic")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "counts"
            )
        )
        .filter(F.array_min(F.map_keys("counts")) < training_hours)
        .select("topic", "counts", all_hours.alias("hour"))
        .select(
            "topic",
            "hour",
            F.zeroifnull(F.try_element_at("counts", hour)).alias("actual"),
        )
    )

    def topic_window(*keys):
        return Window.partitionBy("topic", *keys)

    day = F.floor(hour / 24)
    training_count = F.when(hour < training_hours, F.col("actual"))
    hour_share = F.sum(training_count).over(topic_window(hour % 24)) / F.sum(
        training_count
    ).over(topic_window())
    weekday_median = F.percentile("day_total", 0.5).over(topic_window(day % 7))
    hour_start = F.timestamp_micros(
        hour.cast("bigint") * to_micros(HOUR) + epoch_micros(start)
    )
    return (
        hourly_series.withColumn(
            "day_total", F.sum(training_count).over(topic_window(day))
        )
        .withColumn("forecast", weekday_median * hour_share)
        .filter(hour >= training_hours)
        .select("topic", hour_start.alias("hour_start"), "actual", "forecast")
    )
