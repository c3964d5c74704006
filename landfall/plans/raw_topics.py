"""Plans that read, replay and compact topics without decoding their records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.maintenance.compaction import compact_archive
from landfall.operators.decode import decode_text
from landfall.operators.offsets import merge_offset_ranges
from landfall.plans.dataset import ALL_MESSAGES_SQL, DataSet, Workspace
from landfall.sources.topics import POSITION_COLUMNS
from landfall.streaming.archive import ConsumerGroup, archive_messages, resume_group
from landfall.streaming.control import CATCH_UP
from landfall.streaming.ledger import record_offset_ranges

REPLAY_FROM = datetime(2024, 3, 22, tzinfo=timezone.utc)
HIT_CONSUMER = "groupid"


def _select_message_metadata(messages: DataFrame) -> DataFrame:
    value_bytes = F.length("msg_value").cast("bigint")
    return messages.select(
        *POSITION_COLUMNS, "msg_time", value_bytes.alias("value_bytes")
    )


def read_topic_from_time(spark: SparkSession, folder: str) -> DataFrame:
    """Replay hits from the offsets at ``REPLAY_FROM``, including late ones with earlier timestamps."""
    workspace = Workspace(spark)
    messages_df = (
        DataSet(spark, folder)
        .topic("hits")
        .stream(spark, workspace.checkpoint(), REPLAY_FROM)
    )
    table = workspace.table("replayed")
    archive_messages(
        messages_df, table, workspace.checkpoint(), interval=CATCH_UP
    ).awaitTermination()
    return _select_message_metadata(spark.table(table))


READ_TOPIC_FROM_TIME_SQL = f"""
    SELECT partition_no, msg_offset, timezone('UTC', msg_time) AS msg_time,
           octet_length(msg_value) AS value_bytes
    FROM hit_messages AS m
    QUALIFY msg_offset >= min(msg_offset) FILTER (m.msg_time >= TIMESTAMPTZ '{REPLAY_FROM}')
                          OVER (PARTITION BY partition_no)
"""


def resume_from_group_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hits starting from the consumer group's committed offsets."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    topic = dataset.topic("hits", fail_on_data_loss=False)
    group = ConsumerGroup(
        spark, HIT_CONSUMER, workspace.table("commits"), dataset.table("offset_commits")
    )
    table = workspace.table("delivered")
    query = resume_group(
        spark, topic, group, table, workspace.checkpoint(), interval=CATCH_UP
    )
    query.awaitTermination()
    return _select_message_metadata(spark.table(table))


RESUME_FROM_GROUP_OFFSETS_SQL = f"""
    SELECT partition_no, msg_offset, timezone('UTC', msg_time) AS msg_time,
           octet_length(msg_value) AS value_bytes
    FROM hit_messages
    JOIN (
        SELECT partition_no, arg_max(next_offset, commit_id) AS next_offset
        FROM offset_commits WHERE group_name = '{HIT_CONSUMER}' AND topic = 'hits' GROUP BY ALL
    ) USING (partition_no)
    WHERE msg_offset >= next_offset
"""


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset ranges of all five topics, merged across micro-batches."""
    workspace = Workspace(spark)
    topics = DataSet(spark, folder).topics()
    ledger_table = workspace.table("ledger")
    query = record_offset_ranges(
        spark, topics, ledger_table, workspace.checkpoint(), interval=CATCH_UP
    )
    query.awaitTermination()
    return merge_offset_ranges(spark.table(ledger_table))


OFFSET_RANGES_SQL = f"""
    SELECT topic, partition_no, min(msg_offset) AS from_offset,
           max(msg_offset) + 1 AS until_offset, count(*) AS messages
    FROM ({ALL_MESSAGES_SQL}) GROUP BY ALL
"""


def topic_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archive of account changes to the latest message per key."""
    messages_df = DataSet(spark, folder).messages("accounts")
    compacted_df = compact_archive(messages_df, Workspace(spark).path("archive"))
    return compacted_df.select(
        "msg_key", *POSITION_COLUMNS, "msg_time", "msg_value", "superseded"
    )


TOPIC_LATEST_PER_KEY_SQL = """
    SELECT msg_key, partition_no, msg_offset, timezone('UTC', msg_time) AS msg_time, msg_value,
           count(*) OVER (PARTITION BY msg_key) - 1 AS superseded
    FROM account_messages AS m
    WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msg_key ORDER BY m.msg_time DESC, partition_no DESC, msg_offset DESC
    ) = 1
"""


def decode_text_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the keys and values of the application events as text, replacing invalid bytes."""
    decoded_df = decode_text(DataSet(spark, folder).messages("app-events"))
    return decoded_df.select(*POSITION_COLUMNS, "key_text", "value_text", "repaired")
