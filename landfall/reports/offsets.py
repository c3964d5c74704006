"""Offset-based reports on missing messages, consumer lag and backfill sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import broadcast_if_small, join_by_key
from landfall.operators.offsets import (
    GROUP_PARTITION_KEY,
    PARTITION_KEY,
    get_latest_commits,
    offset_ranges,
)
from landfall.operators.sequences import Ordering, with_neighbours, with_running_sum
from landfall.storage import keeps_only_result, materialize


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the adjacent messages' timestamps."""
    positions = messages.select(*PARTITION_KEY, "msg_offset", "msg_time")
    offset_order = Ordering.by_counter(PARTITION_KEY, "msg_offset")
    gaps = with_neighbours(positions, offset_order, ["msg_offset", "msg_time"]).select(
        *PARTITION_KEY,
        (F.col("previous.msg_offset") + 1).alias("from_offset"),
        F.col("msg_offset").alias("until_offset"),
        (F.col("msg_offset") - F.col("previous.msg_offset") - 1).alias("missing"),
        F.col("previous.msg_time").alias("time_before"),
        F.col("msg_time").alias("time_after"),
    )
    return gaps.filter(F.col("missing") > 0)


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Report each consumer group's lag in every partition of the topics it has commits for.

    ``status`` is ``no_commit``, ``before_start``, ``past_end``, ``caught_up`` or ``behind``.
    """
    latest_commits = get_latest_commits(commits)
    next_offset = F.col("next_offset")
    backlog = (
        join_by_key(
            messages, broadcast_if_small(latest_commits), PARTITION_KEY, "inner"
        )
        .filter(F.col("msg_offset") >= next_offset)
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(F.count("*").alias("unread"), F.min("msg_time").alias("oldest_unread"))
    )
    status = (
        F.when(next_offset.isNull(), "no_commit")
        .when(next_offset < F.col("from_offset"), "before_start")
        .when(next_offset > F.col("until_offset"), "past_end")
        .when(next_offset == F.col("until_offset"), "caught_up")
        .otherwise("behind")
    )
    subscriptions = commits.select("group_name", "topic").distinct()
    return (
        subscriptions.join(offset_ranges(messages), "topic")
        .join(latest_commits, list(GROUP_PARTITION_KEY), "left")
        .join(backlog, list(GROUP_PARTITION_KEY), "left")
        .select(
            *GROUP_PARTITION_KEY,
            "next_offset",
            F.col("until_offset").alias("end_offset"),
            F.when(next_offset.isNotNull(), F.zeroifnull("unread")).alias("unread"),
            "oldest_unread",
            status.alias("status"),
        )
    )


@keeps_only_result
def commit_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer group's offset and count the messages ``replayed``."""
    commit_order = Ordering.by_counter(GROUP_PARTITION_KEY, "commit_id")
    offset_changes = with_neighbours(
        commits.drop("committed_at"), commit_order, ["next_offset"]
    ).select(
        "commit_id",
        *GROUP_PARTITION_KEY,
        F.col("next_offset").alias("from_offset"),
        F.col("previous.next_offset").alias("until_offset"),
    )
    rewinds = materialize(
        offset_changes.filter(F.col("from_offset") < F.col("until_offset"))
    )
    return count_in_ranges(rewinds, messages, "replayed")


def count_in_ranges(ranges: DataFrame, messages: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with the message count in each ``[from_offset, until_offset)`` range.

    The rows of ``ranges`` must be distinct. Each count is the difference between the prefix sums at
    the two endpoints, so long or overlapping ranges add no cost. Offsets are packed into 64-bit
    bitmap words before the shuffle.
    """
    word_key = (*PARTITION_KEY, "word")
    endpoints_expr = "stack(2, from_offset, -1, until_offset, 1) AS (msg_offset, sign)"
    endpoints = ranges.selectExpr("*", endpoints_expr).withColumn(
        "word", F.shiftright("msg_offset", 6)
    )
    offset_bits = messages.selectExpr(
        *PARTITION_KEY,
        "msg_offset >> 6 AS word",
        "1L << CAST(msg_offset & 63 AS int) AS present",
    )
    bitmaps = (
        offset_bits.unionByName(endpoints.select(*word_key, F.lit(0).alias("present")))
        .groupBy(*word_key)
        .agg(F.bit_or("present").alias("present"))
    )
    word_order = Ordering.by_counter(PARTITION_KEY, "word")
    prefix_sums = with_running_sum(
        materialize(bitmaps), word_order, "so_far", F.bit_count("present")
    )
    count_before = F.expr(
        "so_far - bit_count(present >>> CAST(msg_offset & 63 AS int))"
    )
    joined = join_by_key(endpoints, prefix_sums, word_key, "inner")
    return joined.groupBy(*ranges.columns).agg(
        F.sum(F.col("sign") * count_before).alias(name)
    )


@keeps_only_result
def split_into_ranges(messages: DataFrame, range_bytes: int) -> DataFrame:
    """Split each partition into offset ranges with about ``range_bytes`` of payload each."""
    size = F.zeroifnull(F.length("msg_value")).alias("size")
    # Materialize the sizes first so the payloads are read only once.
    sizes = materialize(messages.select(*PARTITION_KEY, "msg_offset", size))
    offset_order = Ordering.by_counter(PARTITION_KEY, "msg_offset")
    cumulative_sizes = with_running_sum(sizes, offset_order, "so_far", F.col("size"))
    range_no = F.expr(f"(so_far - size) DIV {range_bytes:d}").alias("range_no")
    return cumulative_sizes.groupBy(*PARTITION_KEY, range_no).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count("*").alias("messages"),
        F.sum("size").alias("value_bytes"),
    )


@keeps_only_result
def stop_points(decoded: DataFrame) -> DataFrame:
    """Find the first corrupt message in each partition, where a fail-fast consumer would stop.

    ``decoded_before`` counts the successfully decoded messages before ``stop_offset``, and
    ``held_back`` counts all messages at or after it.
    """
    decode_results = materialize(
        decoded.select(
            *PARTITION_KEY,
            "msg_offset",
            "reason",
            F.isnotnull("record").alias("intact"),
        )
    )
    failures = decode_results.filter(F.col("reason").isNotNull())
    stop_offsets = failures.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("stop_offset")
    )
    is_blocked = F.coalesce(F.col("msg_offset") >= F.col("stop_offset"), F.lit(False))
    return (
        join_by_key(
            decode_results, broadcast_if_small(stop_offsets), PARTITION_KEY, "left"
        )
        .groupBy(*PARTITION_KEY, "stop_offset")
        .agg(
            F.count_if(F.col("intact") & ~is_blocked).alias("decoded_before"),
            F.count_if(is_blocked).alias("held_back"),
        )
    )
