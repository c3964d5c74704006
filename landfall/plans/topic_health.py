"""Monitoring and capacity planning for topics and their consumers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.times import HOUR
from landfall.plans.dataset import ALL_MESSAGES_SQL, DataSet, Workspace
from landfall.reports import activity, offsets, sketches, topics
from landfall.reports.forecast import forecast_next_week
from landfall.sources.topics import POSITION_COLUMNS
from landfall.streaming import monitors
from landfall.streaming.control import CATCH_UP

RELOAD_RANGE_BYTES = 65_536
SAMPLE_SIZE = 20
IDLE_THRESHOLD_HOURS = 2
FORECAST_FROM = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _run_hit_activity_job(spark: SparkSession, folder: str, width: str) -> DataFrame:
    workspace = Workspace(spark)
    topic = DataSet(spark, folder).topic("hits")
    table = workspace.table("activity")
    monitors.track_activity(
        spark, topic, table, workspace.checkpoint(), width=width, interval=CATCH_UP
    ).awaitTermination()
    return spark.table(table)


def batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages and active partitions in each two-second batch of hits."""
    return activity.window_sizes(_run_hit_activity_job(spark, folder, "2 seconds"))


BATCH_STATS_SQL = """
    SELECT time_bucket(INTERVAL 2 SECONDS, timezone('UTC', msg_time)) AS batch_start,
           count(*) AS messages, count(DISTINCT partition_no) AS active_partitions
    FROM hit_messages GROUP BY ALL
"""


def stream_partition_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a partition of the hits topic was idle for more than two hours."""
    windows = _run_hit_activity_job(spark, folder, f"{IDLE_THRESHOLD_HOURS} hours")
    return activity.find_idle_periods(windows, IDLE_THRESHOLD_HOURS * HOUR).drop(
        "topic"
    )


PARTITION_SILENCES_SQL = f"""
    SELECT partition_no, timezone('UTC', msg_time) AS silent_from,
           timezone('UTC', coalesce(lead(msg_time) OVER log, max(msg_time) OVER ()))
               AS silent_until,
           lead(msg_time) OVER log IS NULL AS ongoing
    FROM (SELECT DISTINCT partition_no, msg_time FROM hit_messages)
    WINDOW log AS (PARTITION BY partition_no ORDER BY msg_time)
    QUALIFY silent_until > silent_from + INTERVAL {IDLE_THRESHOLD_HOURS} HOURS
"""


def stream_dead_letter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hit decode failure rate per one-hour sliding window and flag rates above 10%."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    topic = dataset.topic("hits")
    subject = dataset.subject("hits")
    table = workspace.table("damage")
    query = monitors.monitor_corruption_rate(
        spark, topic, subject, table, workspace.checkpoint(), interval=CATCH_UP
    )
    query.awaitTermination()
    return spark.table(table)


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the missing offset ranges within each partition of every topic."""
    return offsets.offset_gaps(DataSet(spark, folder).messages())


OFFSET_GAPS_SQL = f"""
    SELECT topic, partition_no, lag(msg_offset) OVER log + 1 AS from_offset,
           msg_offset AS until_offset, msg_offset - lag(msg_offset) OVER log - 1 AS missing,
           timezone('UTC', lag(msg_time) OVER log) AS time_before,
           timezone('UTC', msg_time) AS time_after
    FROM ({ALL_MESSAGES_SQL})
    WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
    QUALIFY missing > 0
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report each consumer group's lag per partition."""
    dataset = DataSet(spark, folder)
    return offsets.consumer_lag(dataset.table("offset_commits"), dataset.messages())


CONSUMER_LAG_SQL = f"""
    WITH commits AS (
        SELECT group_name, topic, partition_no, arg_max(next_offset, commit_id) AS next_offset
        FROM offset_commits GROUP BY ALL
    )
    SELECT group_name, topic, partition_no, next_offset, max(msg_offset) + 1 AS end_offset,
           sum((msg_offset >= next_offset)::INT)::BIGINT AS unread,
           timezone('UTC', min(msg_time) FILTER (msg_offset >= next_offset)) AS oldest_unread,
           CASE WHEN next_offset IS NULL THEN 'no_commit'
                WHEN next_offset < min(msg_offset) THEN 'before_start'
                WHEN next_offset > end_offset THEN 'past_end'
                WHEN next_offset = end_offset THEN 'caught_up'
                ELSE 'behind' END AS status
    FROM (SELECT DISTINCT group_name, topic FROM commits)
    JOIN ({ALL_MESSAGES_SQL}) USING (topic)
    LEFT JOIN commits USING (group_name, topic, partition_no)
    GROUP BY group_name, topic, partition_no, next_offset
"""


def commit_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Find consumer group offset rewinds and count the messages each one replayed."""
    dataset = DataSet(spark, folder)
    return offsets.commit_rewinds(dataset.table("offset_commits"), dataset.messages())


COMMIT_REWINDS_SQL = f"""
    WITH rewinds AS (
        SELECT commit_id, group_name, topic, partition_no, next_offset AS from_offset,
               lag(next_offset) OVER (
                   PARTITION BY group_name, topic, partition_no ORDER BY commit_id
               ) AS until_offset
        FROM offset_commits QUALIFY from_offset < until_offset
    )
    SELECT r.*, count(msg_offset) AS replayed
    FROM rewinds AS r
    LEFT JOIN ({ALL_MESSAGES_SQL}) AS m
        ON m.topic = r.topic AND m.partition_no = r.partition_no
        AND msg_offset >= from_offset AND msg_offset < until_offset
    GROUP BY ALL
"""


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Report each topic's partition skew and the most frequent key in each partition."""
    return topics.partition_skew(DataSet(spark, folder).messages())


PARTITION_SKEW_SQL = f"""
    SELECT topic, partition_no, count(*) AS messages,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
           count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio,
           count(*) - count(msg_key) AS null_keys,
           first(msg_key ORDER BY with_key DESC, msg_key) AS top_key,
           max(with_key) AS top_key_messages
    FROM (
        SELECT *, count(msg_key) OVER (PARTITION BY topic, partition_no, msg_key) AS with_key
        FROM ({ALL_MESSAGES_SQL})
    )
    GROUP BY topic, partition_no
"""


def backfill_work_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the hits topic into offset ranges of similar byte size for a parallel backfill."""
    hits = DataSet(spark, folder).messages("hits")
    return offsets.split_into_ranges(hits, RELOAD_RANGE_BYTES).drop("topic")


BACKFILL_WORK_SPLIT_SQL = f"""
    WITH sizes AS (SELECT *, coalesce(octet_length(msg_value), 0) AS size FROM hit_messages),
    placed AS (
        SELECT *, sum(size) OVER (PARTITION BY partition_no ORDER BY msg_offset) - size AS earlier
        FROM sizes
    )
    SELECT partition_no, (earlier // {RELOAD_RANGE_BYTES})::BIGINT AS range_no,
           min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
           count(*) AS messages, sum(size)::BIGINT AS value_bytes
    FROM placed GROUP BY ALL
"""


def schema_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily writer schema version usage for the hits and accounts topics."""
    dataset = DataSet(spark, folder)
    hits, accounts = (
        topics.schema_version_usage(dataset.messages(name), dataset.subject(name))
        for name in ("hits", "accounts")
    )
    return hits.unionByName(accounts)


SCHEMA_VERSION_USAGE_SQL = """
    WITH counts AS (
        SELECT topic, subject, timezone('UTC', msg_time)::DATE AS msg_day,
               ('0x' || hex(msg_value)[3:10])::BIGINT AS schema_id, count(*) AS messages
        FROM (
            SELECT *, 'hits-value' AS subject FROM hit_messages
            UNION ALL SELECT *, 'accounts-value' FROM account_messages
        )
        WHERE octet_length(msg_value) >= 5 AND hex(msg_value) LIKE '00%'
        GROUP BY ALL
    )
    SELECT topic, msg_day, schema_id, version_no, messages,
           messages / sum(messages) OVER (PARTITION BY topic, msg_day) AS day_share
    FROM counts LEFT JOIN schema_versions USING (subject, schema_id)
"""


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lateness of out-of-order messages in each partition."""
    return topics.late_messages(DataSet(spark, folder).messages())


LATE_MESSAGES_SQL = f"""
    SELECT topic, partition_no, count(*) AS messages,
           count(*) FILTER (late_ms > 0) AS late_any,
           count(*) FILTER (late_ms > 60_000) AS late_minute,
           count(*) FILTER (late_ms > 3_600_000) AS late_hour,
           count(*) FILTER (late_ms > 86_400_000) AS late_day,
           max(late_ms) AS max_late_ms
    FROM (
        SELECT *, (epoch_us(max(msg_time) OVER log) - epoch_us(msg_time)) // 1000 AS late_ms
        FROM ({ALL_MESSAGES_SQL})
        WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
    )
    GROUP BY ALL
"""


def sample_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample from each partition of the hits topic."""
    sample = topics.sample_partitions(
        DataSet(spark, folder).messages("hits"), SAMPLE_SIZE
    )
    return sample.select(
        *POSITION_COLUMNS, "msg_time", "msg_value", "partition_messages"
    )


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct key counts per topic from stored daily sketches."""
    workspace = Workspace(spark)
    all_topics = DataSet(spark, folder).topics()
    table = workspace.table("key_sketches")
    query = monitors.sketch_keys(
        spark, all_topics, table, workspace.checkpoint(), interval=CATCH_UP
    )
    query.awaitTermination()
    return sketches.estimate_distinct_keys(spark.table(table))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that make up at least 1% of the hits, account changes or application events."""
    return sketches.find_hot_keys(
        DataSet(spark, folder).messages("hits", "accounts", "app-events")
    )


def forecast_topic_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each topic's hourly message volume for the fourth week from the first three."""
    return forecast_next_week(
        DataSet(spark, folder).messages(), FORECAST_FROM, training_weeks=3
    )
