"""Approximate key statistics per topic, using memory independent of key cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.frequent import frequent_items
from landfall.functions.times import to_utc_date

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def daily_key_sketches(messages: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of the keys and a ``messages`` count for each topic and day."""
    # Hash the keys first, because HLL sketches ignore empty values.
    key_hash = F.when(F.col("msg_key").isNotNull(), F.xxhash64("msg_key"))
    return messages.groupBy("topic", to_utc_date("msg_time").alias("msg_day")).agg(
        F.count("*").alias("messages"),
        F.hll_sketch_agg(key_hash, SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate daily (``day_keys``) and cumulative (``keys_so_far``) distinct key counts.

    Multiple stored sketches for the same topic and day are merged.
    """
    daily_df = sketches.groupBy("topic", "msg_day").agg(
        F.sum("messages").alias("messages"), F.hll_union_agg("sketch").alias("sketch")
    )
    running_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("topic").orderBy("msg_day")
    )
    return daily_df.select(
        "topic",
        "msg_day",
        "messages",
        F.hll_sketch_estimate("sketch").alias("day_keys"),
        F.hll_sketch_estimate(running_sketch).alias("keys_so_far"),
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all keys that account for at least ``min_share`` of a topic's keyed messages.

    The result may include false positives, but none with less than half of ``min_share``.
    """
    threshold = 0.75 * min_share
    frequent_keys = frequent_items(F.hex("msg_key"), min_share)
    return (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy("topic")
        .agg(frequent_keys.alias("top"), F.count("*").alias("keyed_messages"))
        .select("topic", F.inline("top"), "keyed_messages")
        .filter(F.col("count") >= F.col("keyed_messages") * threshold)
        .select(
            "topic",
            F.unhex("item").alias("msg_key"),
            F.col("count").alias("est_messages"),
            "keyed_messages",
        )
    )
