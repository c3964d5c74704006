"""Streaming jobs for web tracker hits. Hits are deduplicated and late data is never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.functions.times import DAY, HOUR, SECOND, gap_exceeds, time_bucket_start
from landfall.operators.decode import (
    decode_avro,
    select_valid_records,
    decode_with_order_columns,
)
from landfall.operators.joins import join_by_key
from landfall.operators.sessions import (
    HIT_ORDER,
    SESSION_GAP,
    VISITOR_KEY,
    span_aggregates,
    span_grouping_keys,
)
from landfall.sinks.batches import Batch
from landfall.sinks.keyed import bucket_by_id, bucket_by_range, open_keyed_table
from landfall.sources.registry import Subject
from landfall.sources.topics import MESSAGE_ORDER, POSITION_COLUMNS, Topic
from landfall.storage import cached
from landfall.streaming.control import run_batches
from landfall.streaming.first_copies import create_dedup_table, aggregate_deduplicated

MAX_BEACON_DELAY = timedelta(minutes=10)
BEACON_FIELDS = ("hit_id", "sent_at", "http_status")
JOINED_HIT_FIELDS = ("hit_time", "site_id", "url")


def keep_hourly_traffic(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    table: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Maintain hit, visitor, purchase and revenue totals per site and UTC hour in ``table``."""
    fields = [*HIT_ORDER, *VISITOR_KEY, "kind", "revenue"]
    hits = decode_with_order_columns(topic.stream(spark, checkpoint), subject, fields)
    grouping_keys = {
        "site_id": F.col("site_id"),
        "hour_start": time_bucket_start("hit_time", HOUR),
    }
    aggregates = {
        "hits": F.count("*"),
        "visitors": F.count_distinct("visitor_id"),
        "purchases": F.count_if(F.col("kind") == "purchase"),
        "revenue": F.zeroifnull(F.sum("revenue")),
    }
    day_bucket = bucket_by_range("unix_seconds(hour_start)", DAY // SECOND)
    options = {"bucket": day_bucket, "fmt": fmt, "interval": interval}
    return aggregate_deduplicated(
        hits, "hit_id", grouping_keys, aggregates, table, checkpoint, **options
    )


def keep_session_spans(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    table: str,
    checkpoint: str,
    *,
    gap: timedelta = SESSION_GAP,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Maintain spans in ``table`` for ``operators.sessions.merge_spans`` to merge into sessions.

    A late hit updates only its own span, even if it connects two long sessions.
    """
    hits = decode_with_order_columns(
        topic.stream(spark, checkpoint), subject, [*HIT_ORDER, *VISITOR_KEY, "url"]
    )
    grouping_keys = span_grouping_keys(gap)
    aggregates = span_aggregates()
    options = {
        "bucket": bucket_by_range("slot", max(DAY // gap, 1)),
        "fmt": fmt,
        "interval": interval,
    }
    return aggregate_deduplicated(
        hits, "hit_id", grouping_keys, aggregates, table, checkpoint, **options
    )


def attach_beacons(
    spark: SparkSession,
    hit_topic: Topic,
    hit_subject: Subject,
    beacon_topic: Topic,
    beacon_subject: Subject,
    table: str,
    checkpoint: str,
    *,
    max_delay: timedelta = MAX_BEACON_DELAY,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Upsert each page-load beacon into ``table``, joined to its hit if sent within ``max_delay``.

    Spark's stream-stream outer join drops rows that arrive behind the watermark. This job instead
    writes each beacon immediately, with null hit columns if unmatched, and updates it when its hit
    arrives. Hits are stored in ``<table>_hits`` as join state for later beacons.
    """
    hit_messages = hit_topic.stream(spark, checkpoint)
    hits = decode_with_order_columns(
        hit_messages, hit_subject, ["hit_id", *JOINED_HIT_FIELDS]
    )
    beacon_messages = beacon_topic.stream(spark, checkpoint)
    beacons = select_valid_records(
        decode_avro(beacon_messages, beacon_subject, fields=BEACON_FIELDS)
    )

    hits_table = create_dedup_table(hits, "hit_id", f"{table}_hits", fmt=fmt)
    schema = StructType([*beacons.schema, *hits.select(*JOINED_HIT_FIELDS).schema])
    table_options = {"bucket": bucket_by_id("hit_id", schema), "fmt": fmt}
    target_table = open_keyed_table(
        spark, table, schema, ["hit_id", *POSITION_COLUMNS], **table_options
    )
    exceeds_max_delay = gap_exceeds("hit_time", "sent_at", max_delay)
    in_join_window = (F.col("sent_at") >= F.col("hit_time")) & ~exceeds_max_delay

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_hits = hits_table.merge(_select_join_side(batch_df, "hit"), batch)
        affected_beacons = target_table.read(only=new_hits.touched(["hit_id"])).drop(
            *JOINED_HIT_FIELDS
        )
        with cached(
            _select_join_side(batch_df, "beacon").unionByName(affected_beacons)
        ) as beacons_to_join:
            matching_hits = hits_table.read(
                only=beacons_to_join.select("hit_id").distinct()
            ).drop(*MESSAGE_ORDER)
            joined = join_by_key(beacons_to_join, matching_hits, ["hit_id"], "left")
            hit_columns = {
                name: F.when(in_join_window, F.col(name)) for name in JOINED_HIT_FIELDS
            }
            target_table.merge(joined.withColumns(hit_columns), batch)

    combined_stream = hits.select(F.struct("*").alias("hit")).unionByName(
        beacons.select(F.struct("*").alias("beacon")), allowMissingColumns=True
    )
    return run_batches(combined_stream, upsert_batch, checkpoint, interval, reuse=True)


def _select_join_side(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col(name).isNotNull()).select(f"{name}.*")
