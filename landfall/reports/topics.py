"""Topic reports: partition skew, late messages, schema versions, sampling and reconciliation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.frames import frame_schema_id
from landfall.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    elapsed_units,
    to_utc_date,
)
from landfall.operators.offsets import PARTITION_KEY
from landfall.operators.sequences import Ordering, with_running_max
from landfall.sources.registry import Subject

LATENESS_THRESHOLDS = {
    "late_any": timedelta(0),
    "late_minute": MINUTE,
    "late_hour": HOUR,
    "late_day": DAY,
}


def partition_skew(messages: DataFrame) -> DataFrame:
    """Report each partition's load relative to the topic mean, and its most frequent key."""
    key_stats = messages.groupBy(*PARTITION_KEY, "msg_key").agg(
        F.count("*").alias("n"),
        F.sum(F.zeroifnull(F.length("msg_value"))).alias("value_bytes"),
    )
    has_key = F.col("msg_key").isNotNull()
    by_count_desc = F.when(has_key, F.struct(-F.col("n"), "msg_key"))
    partition_stats = key_stats.groupBy(*PARTITION_KEY).agg(
        F.sum("n").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.sum(F.when(has_key, 0).otherwise(F.col("n"))).alias("null_keys"),
        F.min_by("msg_key", by_count_desc).alias("top_key"),
        F.max(F.when(has_key, F.col("n")).otherwise(0)).alias("top_key_messages"),
    )
    load_ratio = F.col("messages") / F.avg("messages").over(Window.partitionBy("topic"))
    return partition_stats.select(
        *PARTITION_KEY,
        "messages",
        "value_bytes",
        load_ratio.alias("load_ratio"),
        "null_keys",
        "top_key",
        "top_key_messages",
    )


def late_messages(messages: DataFrame) -> DataFrame:
    """Count out-of-order messages per partition and report how late they are.

    Lateness is measured against the running maximum of ``msg_time`` in offset order.
    """
    timestamps_df = messages.select(*PARTITION_KEY, "msg_offset", "msg_time")
    offset_order = Ordering.by_counter(PARTITION_KEY, "msg_offset")
    running_max_df = with_running_max(
        timestamps_df, offset_order, "newest", F.col("msg_time")
    )
    late_ms = F.col("late_ms")
    late_counts = [
        F.count_if(late_ms > threshold // MILLISECOND).alias(name)
        for name, threshold in LATENESS_THRESHOLDS.items()
    ]
    return (
        running_max_df.withColumn(
            "late_ms", elapsed_units("msg_time", "newest", MILLISECOND)
        )
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count("*").alias("messages"),
            *late_counts,
            F.max(late_ms).alias("max_late_ms"),
        )
    )


def schema_version_usage(messages: DataFrame, subject: Subject) -> DataFrame:
    """Count messages per topic, day and schema id. Ids not in ``subject`` get a null version."""
    counts = (
        messages.withColumn("schema_id", frame_schema_id(F.col("msg_value")))
        .groupBy("topic", to_utc_date("msg_time").alias("msg_day"), "schema_id")
        .agg(F.count("*").alias("messages"))
        .filter(F.col("schema_id").isNotNull())
    )
    versions = [
        F.when(F.col("schema_id") == v.schema_id, v.version_no)
        for v in subject.versions
    ]
    day_total = F.sum("messages").over(Window.partitionBy("topic", "msg_day"))
    return counts.select(
        "topic",
        "msg_day",
        "schema_id",
        F.coalesce(*versions).alias("version_no"),
        "messages",
        (F.col("messages") / day_total).alias("day_share"),
    )


def sample_partitions(
    messages: DataFrame, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` messages per partition, adding its total as ``partition_messages``.

    The sort key depends only on the seed, partition and offset, so ranking doesn't need the
    payloads, and each task shuffles only its local top ``sample_size`` rows per partition.
    """
    sort_key = F.xxhash64(F.lit(seed), "partition_no", "msg_offset")
    rank = F.row_number().over(
        Window.partitionBy(*PARTITION_KEY).orderBy(sort_key, "msg_offset")
    )
    join_keys = [*PARTITION_KEY, "msg_offset"]
    sampled = messages.select(*join_keys, rank.alias("_draw")).filter(
        F.col("_draw") <= sample_size
    )
    totals = messages.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("partition_messages")
    )
    return messages.join(
        F.broadcast(sampled.drop("_draw").join(totals, list(PARTITION_KEY))), join_keys
    )


def reconcile(
    messages: DataFrame, landed: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Reconcile counts per partition: ``messages`` should equal ``landed + dead + tombstones``.

    Stored rows are counted only if their topic and partition appear in ``messages``.
    """
    combined_df = messages.select(
        *PARTITION_KEY, F.isnull("msg_value").alias("is_tombstone")
    )
    for flag_column, df in (("is_landed", landed), ("is_dead", dead_letters)):
        flagged_df = df.select(*PARTITION_KEY, F.lit(True).alias(flag_column)).dropna()
        combined_df = combined_df.unionByName(flagged_df, allowMissingColumns=True)
    counts = combined_df.groupBy(*PARTITION_KEY).agg(
        F.count("is_tombstone").alias("messages"),
        F.count_if("is_landed").alias("landed"),
        F.count_if("is_dead").alias("dead"),
        F.count_if("is_tombstone").alias("tombstones"),
    )
    return counts.filter(F.col("messages") > 0)
