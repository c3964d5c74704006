"""Batch offset ranges and committed consumer group offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

PARTITION_KEY = ("topic", "partition_no")
GROUP_PARTITION_KEY = ("group_name", *PARTITION_KEY)

# Offset commit log. A higher ``commit_id`` is newer; ``next_offset`` is the first unread offset.
COMMIT_SCHEMA = (
    StructType()
    .add("commit_id", LongType())
    .add("group_name", StringType())
    .add("topic", StringType())
    .add("partition_no", IntegerType())
    .add("next_offset", LongType())
    .add("committed_at", TimestampType())
)


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Return ``from_offset``, exclusive ``until_offset`` and ``messages`` count per partition."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        F.count("*").alias("messages"),
    )


def merge_offset_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge the :func:`offset_ranges` of multiple batches into one range per partition."""
    return ranges_df.groupBy(*PARTITION_KEY).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("messages").alias("messages"),
    )


def get_latest_commits(commits_df: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per group and partition, even after a rewind."""
    latest_offset = F.max_by("next_offset", "commit_id")
    return commits_df.groupBy(*GROUP_PARTITION_KEY).agg(
        latest_offset.alias("next_offset")
    )
