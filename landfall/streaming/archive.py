"""Jobs that archive a topic's raw messages. The output can be read as an ``ArchivedTopic``."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.offsets import COMMIT_SCHEMA, get_latest_commits, offset_ranges
from landfall.sinks.batches import Batch
from landfall.sinks.tables import create_table
from landfall.sources.topics import (
    MESSAGE_SCHEMA,
    ArchivedTopic,
    Topic,
    create_offsets_df,
)
from landfall.streaming.control import run_batches


def archive_messages(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    *,
    after_write: Callable[[DataFrame, Batch], None] | None = None,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Append a stream of messages to ``table`` byte for byte and exactly once.

    ``after_write`` is called after each batch is written, before it is committed to the checkpoint.
    """
    archive = create_table(messages.sparkSession, table, MESSAGE_SCHEMA, fmt=fmt)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        archive.append_once(batch_df, batch)
        if after_write:
            after_write(batch_df, batch)

    return run_batches(
        messages, write_batch, checkpoint, interval, reuse=bool(after_write)
    )


class ConsumerGroup:
    """Consumer group offsets, stored in a commits table and unioned with any ``earlier_commits``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        commits_table: str,
        earlier_commits: DataFrame | None = None,
        fmt: str = "parquet",
    ):
        self.name = name
        self._table = create_table(spark, commits_table, COMMIT_SCHEMA, fmt=fmt)
        self._earlier = earlier_commits

    def commits(self) -> DataFrame:
        commits_df = self._table.read()
        return (
            commits_df
            if self._earlier is None
            else commits_df.unionByName(self._earlier)
        )

    def next_offsets(self, topic: str) -> dict[int, int]:
        """Return the next offset to read for each partition in which the group has a commit."""
        group_topic_filter = (F.col("group_name") == self.name) & (
            F.col("topic") == topic
        )
        latest_commits = get_latest_commits(self.commits().filter(group_topic_filter))
        return dict(latest_commits.select("partition_no", "next_offset").collect())

    def commit(self, topic: str, offsets: Mapping[int, int], batch: Batch) -> None:
        """Commit the next offset to read for each partition in ``offsets``."""
        max_commit_id = self.commits().agg(F.max("commit_id")).first()[0] or 0
        commits_df = create_offsets_df(self._table.spark, offsets).withColumns(
            {
                "commit_id": F.col("partition_no").cast("bigint")
                - min(offsets)
                + max_commit_id
                + 1,
                "group_name": F.lit(self.name),
                "topic": F.lit(topic),
                "committed_at": F.current_timestamp(),
            }
        )
        self._table.append_once(commits_df.coalesce(1), batch)


def resume_group(
    spark: SparkSession,
    topic: Topic,
    group: ConsumerGroup,
    table: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    interval: str | None = "2 seconds",
) -> StreamingQuery:
    """Append a consumer group's unread messages to ``table``, committing offsets after each write.

    A partition with no commit starts at its end offset. A committed offset below the earliest
    retained offset fails the job, or logs a warning if the topic's ``fail_on_data_loss`` is False.
    """
    offsets = group.next_offsets(topic.name)
    unread_messages = topic.stream(spark, checkpoint, offsets, group.name)
    if isinstance(topic, ArchivedTopic):
        # Commit the starting offsets too, so a later run doesn't skip new messages in idle partitions.
        offsets = topic.fixed_starts(spark, checkpoint, offsets) | offsets

    def commit_offsets(batch_df: DataFrame, batch: Batch) -> None:
        for offset_range in offset_ranges(batch_df).collect():
            previous_offset = offsets.get(
                offset_range.partition_no, offset_range.until_offset
            )
            offsets[offset_range.partition_no] = max(
                previous_offset, offset_range.until_offset
            )
        if offsets:
            group.commit(topic.name, offsets, batch)

    options = {"after_write": commit_offsets, "fmt": fmt, "interval": interval}
    return archive_messages(unread_messages, table, checkpoint, **options)
