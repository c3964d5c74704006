"""Read topics as DataFrames, from Kafka brokers or from a Parquet archive."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from landfall.functions.times import epoch_micros, timestamp_literal
from landfall.sources.tables import stream_parquet
from landfall.storage import SharedPath, load_or_create_json

log = logging.getLogger(__name__)

MESSAGE_SCHEMA = (
    StructType()
    .add("topic", StringType())
    .add("partition_no", IntegerType())
    .add("msg_offset", LongType())
    .add("msg_time", TimestampType())
    .add("time_type", IntegerType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
)
# The corresponding column names in Spark's Kafka source.
KAFKA_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
    "key",
    "value",
)

POSITION_COLUMNS = ("partition_no", "msg_offset")
# Sort key that orders a topic's messages across partitions.
MESSAGE_ORDER = ("msg_time", *POSITION_COLUMNS)

BATCH_MESSAGES_PER_CORE = 1_000_000

EARLIEST = "earliest"
LATEST = "latest"
# Where a new checkpoint starts: EARLIEST, LATEST, the first offsets at or after a timestamp, or the
# next offset to read per partition. A partition with no such offset starts at its end offset.
StartingPosition = str | datetime | Mapping[int, int]


class DataLossError(RuntimeError):
    """Raised when a requested starting offset is no longer retained by the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on Kafka brokers. Requires Spark's Kafka connector on the classpath.

    Set ``partitions`` to the partition count to use starting offsets that omit some partitions.
    """

    name: str
    servers: str
    partitions: int = 0
    fail_on_data_loss: bool = True
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, starting: StartingPosition = EARLIEST, group: str | None = None
    ) -> dict:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if group:
            options["kafka.group.id"] = group
        if isinstance(starting, datetime):
            options["startingTimestamp"] = str(-(-epoch_micros(starting) // 1000))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        elif isinstance(starting, Mapping):
            latest_offsets = dict.fromkeys(range(self.partitions), -1)
            options["startingOffsets"] = json.dumps(
                {self.name: {**latest_offsets, **starting}}
            )
        else:
            options["startingOffsets"] = starting
        return {**options, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""
        options = {
            "minPartitions": spark.sparkContext.defaultParallelism,
            **self.reader_options(),
        }
        return from_kafka(spark.read.format("kafka").options(**options).load())

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        starting: StartingPosition = EARLIEST,
        group: str | None = None,
    ) -> DataFrame:
        """Stream messages from ``starting`` for the query that uses ``checkpoint``."""
        cores = spark.sparkContext.defaultParallelism
        # Split hot partitions across tasks, and backlogs across micro-batches.
        options = {
            "minPartitions": cores,
            "maxOffsetsPerTrigger": cores * BATCH_MESSAGES_PER_CORE,
        }
        options |= self.reader_options(starting, group)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Select and rename the Kafka source columns to match ``MESSAGE_SCHEMA``."""
    return kafka_df.select(*KAFKA_COLUMNS).toDF(*MESSAGE_SCHEMA.names)


@dataclass(frozen=True)
class ArchivedTopic:
    """A topic archived as a single Parquet file, or as a folder that may still receive files."""

    name: str
    path: str
    fail_on_data_loss: bool = True
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the archive as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        starting: StartingPosition = EARLIEST,
        group: str | None = None,
    ) -> DataFrame:
        """Stream messages from ``starting`` for the query that uses ``checkpoint``.

        Starting offsets are saved on the checkpoint's first run, so restarting with ``LATEST`` doesn't
        skip messages that arrived in between. ``group`` is ignored because an archive has no brokers.
        """
        messages = stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )
        if starting == EARLIEST:
            return messages
        offsets_df = create_offsets_df(
            spark, self.fixed_starts(spark, checkpoint, starting)
        )
        return (
            messages.join(F.broadcast(offsets_df), "partition_no", "left")
            .filter(
                F.col("next_offset").isNull()
                | (F.col("msg_offset") >= F.col("next_offset"))
            )
            .select(*MESSAGE_SCHEMA.names)
        )

    def fixed_starts(
        self, spark: SparkSession, checkpoint: str, starting: StartingPosition
    ) -> dict[int, int]:
        """Return the :meth:`start_offsets` saved when ``checkpoint`` was first used."""
        offsets_path = SharedPath(spark, checkpoint) / f"start-of-{self.name}.json"
        offsets = load_or_create_json(
            offsets_path, lambda: self.start_offsets(spark, starting)
        )
        return {int(partition): offset for partition, offset in offsets.items()}

    def start_offsets(
        self, spark: SparkSession, starting: StartingPosition
    ) -> dict[int, int]:
        """Resolve ``starting`` to the first offset to read in each non-empty partition."""
        offset = F.col("msg_offset")
        min_offset = F.min(offset)
        end_offset = F.max(offset) + 1
        requested = starting if isinstance(starting, Mapping) else {}
        if isinstance(starting, datetime):
            start = F.coalesce(
                F.min(F.when(F.col("msg_time") >= timestamp_literal(starting), offset)),
                end_offset,
            )
        elif starting in (EARLIEST, LATEST, requested):
            start = min_offset if starting == EARLIEST else end_offset
        else:
            raise ValueError(f"cannot start a topic from {starting!r}")
        partition_offsets = (
            self.read(spark).groupBy("partition_no").agg(min_offset, start).collect()
        )

        data_loss_errors = [
            f"partition {partition} was to start at {requested[partition]} but begins at {earliest}"
            for partition, earliest, _ in sorted(partition_offsets)
            if requested.get(partition, earliest) < earliest
        ]
        if data_loss_errors:
            error_message = (
                f"topic {self.name} has lost messages: {'; '.join(data_loss_errors)}"
            )
            if self.fail_on_data_loss:
                raise DataLossError(error_message)
            log.warning(error_message)
        return {
            **{partition: resolved for partition, _, resolved in partition_offsets},
            **requested,
        }


Topic = KafkaTopic | ArchivedTopic


def create_offsets_df(spark: SparkSession, offsets: Mapping[int, int]) -> DataFrame:
    """Build a ``partition_no, next_offset`` DataFrame. At 12 bytes per row, it is safe to broadcast."""
    columns = {
        "partition_no": pa.array(offsets.keys(), pa.int32()),
        "next_offset": pa.array(offsets.values(), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def read_topics(spark: SparkSession, topics: Sequence[Topic]) -> DataFrame:
    """Read and union the messages currently in ``topics``."""
    return reduce(DataFrame.unionByName, [topic.read(spark) for topic in topics])


def stream_topics(
    spark: SparkSession, topics: Sequence[Topic], checkpoint: str
) -> DataFrame:
    """Union ``topics`` into a single stream, starting from their earliest offsets."""
    return reduce(
        DataFrame.unionByName, [topic.stream(spark, checkpoint) for topic in topics]
    )
