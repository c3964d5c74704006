"""Streaming jobs that monitor topic health using windowed aggregates of messages.

Counts, minima, maxima and sketches are mergeable, so each batch only appends partial aggregates.
The jobs are stateless, and late messages are always counted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.decode import decode_framed_avro
from landfall.reports.sketches import daily_key_sketches
from landfall.sinks.batches import Batch
from landfall.sinks.tables import create_table
from landfall.sources.registry import Subject
from landfall.sources.topics import Topic, stream_topics
from landfall.streaming.control import run_batches


def track_activity(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    *,
    width: str = "2 seconds",
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Report ``messages, first_time, last_time`` per partition and window in the view ``table``.

    The view merges ``<table>_partials``. ``reports.activity`` uses it for batch sizes and idle gaps.
    """

    def aggregate_activity(df: DataFrame) -> DataFrame:
        windowed_df = df.withColumn(
            "window_start", F.window("msg_time", width)["start"]
        )
        return windowed_df.groupBy("window_start", "topic", "partition_no").agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
        )

    messages_df = topic.stream(spark, checkpoint).select(
        "topic", "partition_no", "msg_time"
    )
    write_partials = _create_partials_writer(
        messages_df, aggregate_activity, f"{table}_partials", fmt
    )
    spark.sql(f"""
        CREATE OR REPLACE VIEW {table} AS
        SELECT window_start, topic, partition_no, sum(messages) AS messages,
            min(first_time) AS first_time, max(last_time) AS last_time
        FROM {table}_partials GROUP BY ALL
    """)
    return run_batches(messages_df, write_partials, checkpoint, interval)


def monitor_corruption_rate(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    table: str,
    checkpoint: str,
    *,
    width: str = "1 hour",
    slide: str = "15 minutes",
    alert_percent: int = 10,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Report a framed Avro topic's corrupt message rate per sliding window, with an ``alert`` flag.

    ``table`` is a view that merges ``<table>_partials``.
    """

    def count_corrupt_messages(df: DataFrame) -> DataFrame:
        windowed_df = df.withColumn(
            "window_start", F.window("msg_time", width, slide)["start"]
        )
        count_exprs = F.count("*").alias("messages"), F.count("reason").alias("damaged")
        return windowed_df.groupBy("window_start").agg(*count_exprs)

    decoded_df = decode_framed_avro(topic.stream(spark, checkpoint), subject, fields=())
    status_df = decoded_df.select("msg_time", "reason")
    write_partials = _create_partials_writer(
        status_df, count_corrupt_messages, f"{table}_partials", fmt
    )
    spark.sql(f"""
        CREATE OR REPLACE VIEW {table} AS
        SELECT window_start, sum(messages) AS messages, sum(damaged) AS damaged,
            sum(damaged) / sum(messages) AS damaged_share,
            sum(damaged) * 100 > sum(messages) * {alert_percent:d} AS alert
        FROM {table}_partials GROUP BY window_start
    """)
    return run_batches(status_df, write_partials, checkpoint, interval)


def sketch_keys(
    spark: SparkSession,
    topics: Sequence[Topic],
    table: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    interval: str | None = "1 hour",
) -> StreamingQuery:
    """Append each batch's daily key sketches to ``table``, for ``reports.sketches`` to read."""
    keys_df = stream_topics(spark, topics, checkpoint).select(
        "topic", "msg_time", "msg_key"
    )
    return run_batches(
        keys_df,
        _create_partials_writer(keys_df, daily_key_sketches, table, fmt),
        checkpoint,
        interval,
    )


def _create_partials_writer(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: str,
    fmt: str,
) -> Callable[[DataFrame, Batch], object]:
    """Create ``table`` if needed and return a batch handler that appends partial aggregates."""
    target = create_table(
        stream_df.sparkSession, table, aggregate(stream_df).schema, fmt=fmt
    )
    return lambda batch_df, batch: target.append_once(aggregate(batch_df), batch)
