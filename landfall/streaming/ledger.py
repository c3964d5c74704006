"""A ledger of the offset ranges that each batch consumed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.offsets import offset_ranges
from landfall.sinks.batches import Batch
from landfall.sinks.tables import create_table
from landfall.sources.topics import POSITION_COLUMNS, Topic, stream_topics
from landfall.streaming.control import run_batches

LEDGER_SCHEMA = (
    StructType()
    .add("stream_id", StringType())
    .add("batch_no", LongType())
    .add("topic", StringType())
    .add("partition_no", IntegerType())
    .add("from_offset", LongType())
    .add("until_offset", LongType())
    .add("messages", LongType())
)


class Ledger:
    """An audit table with one row per batch, topic and partition. Multiple jobs can share it."""

    def __init__(self, spark: SparkSession, name: str, fmt: str = "parquet"):
        self.table = create_table(spark, name, LEDGER_SCHEMA, fmt=fmt)

    def enter(self, messages_df: DataFrame, batch: Batch) -> None:
        batch_columns = {
            "stream_id": F.lit(batch.stream_id),
            "batch_no": F.lit(batch.number),
        }
        self.table.append_once(
            offset_ranges(messages_df).withColumns(batch_columns), batch
        )

    def batch_stats(self) -> DataFrame:
        """Return the ``messages`` and ``active_partitions`` counts for each batch."""
        by_batch = self.table.read().groupBy("stream_id", "batch_no")
        return by_batch.agg(
            F.sum("messages").alias("messages"), F.count("*").alias("active_partitions")
        )


def record_offset_ranges(
    spark: SparkSession,
    topics: Sequence[Topic],
    ledger: str,
    checkpoint: str,
    *,
    interval: str | None = "2 seconds",
) -> StreamingQuery:
    """Record each batch's offset ranges for ``topics`` in ``ledger``, without reading payloads."""
    offsets_df = stream_topics(spark, topics, checkpoint).select(
        "topic", *POSITION_COLUMNS
    )
    return run_batches(offsets_df, Ledger(spark, ledger).enter, checkpoint, interval)
