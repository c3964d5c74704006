"""Deduplication jobs for topics whose producers may resend a record, even days later.

For each ID, the earliest record by message time, partition and offset is kept. Spark's
``dropDuplicates`` keeps the first to arrive and evicts IDs older than the watermark, so these jobs
store state in a keyed table, where a late-arriving earlier record can still replace the current one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.avro_types import get_field_defaults
from landfall.operators.changes import DELETED
from landfall.operators.decode import decode_with_order_columns
from landfall.operators.joins import join_by_key
from landfall.operators.per_key import first_per_key
from landfall.operators.rows import conform_rows
from landfall.sinks.batches import Batch
from landfall.sinks.keyed import KeyedTable, bucket_by_id, open_keyed_table
from landfall.sources.registry import Subject
from landfall.sources.topics import MESSAGE_ORDER, POSITION_COLUMNS, Topic
from landfall.streaming.control import run_batches


def land_first_copies(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    id_field: str,
    table: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Deduplicate a Schema Registry-framed topic into ``table``, keeping the earliest record per ID."""
    records = decode_with_order_columns(topic.stream(spark, checkpoint), subject)
    options = {"fmt": fmt, "defaults": get_field_defaults(subject.version().avro)}
    target = create_dedup_table(records, id_field, table, nearby_keys=True, **options)
    return run_batches(records, target.merge, checkpoint, interval)


def create_dedup_table(
    records: DataFrame, id_field: str, table: str, **options
) -> KeyedTable:
    """Open a keyed table that keeps the earliest ``decode_with_order_columns`` record per ID."""
    spark = records.sparkSession
    schema = records.schema
    dedup_options = {"keep_first": True, "bucket": bucket_by_id(id_field, schema)}
    return open_keyed_table(
        spark, table, schema, [id_field], MESSAGE_ORDER, **dedup_options, **options
    )


def aggregate_deduplicated(
    records: DataFrame,
    id_field: str,
    groups: Mapping[str, Column],
    aggregates: Mapping[str, Column],
    table: str,
    checkpoint: str,
    *,
    bucket: str | None = None,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Deduplicate records from ``decode_with_order_columns`` and maintain ``aggregates`` per group.

    Each batch recomputes only the groups that gain a record or lose one to an earlier duplicate, so
    any aggregate works, including distinct counts. Deduplicated records are stored twice: by ID in
    ``<table>_firsts``, and by the groups' ``bucket`` in ``<table>_members``. With daily buckets,
    a batch reads only the affected days, no matter how late its records arrive.
    """
    spark = records.sparkSession
    layout = {"bucket": bucket, "fmt": fmt}
    records = records.withColumns(dict(groups))
    member_keys = [*groups, *POSITION_COLUMNS]

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*groups).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )

    keys_df = records.select(id_field, *groups, *MESSAGE_ORDER)
    dedup_table = create_dedup_table(keys_df, id_field, f"{table}_firsts", fmt=fmt)
    members_table = open_keyed_table(
        spark, f"{table}_members", records.schema, member_keys, **layout
    )
    summary_table = open_keyed_table(
        spark, table, aggregate(records).schema, list(groups), **layout
    )

    def update_aggregates(batch_df: DataFrame, batch: Batch) -> None:
        incoming_df = first_per_key(batch_df, [id_field], MESSAGE_ORDER)
        existing_df = conform_rows(
            dedup_table.read(only=batch_df.select(id_field)), incoming_df.schema
        )
        affected_groups = members_table.merge(
            _get_dedup_changes(incoming_df, existing_df, id_field), batch
        ).touched(groups)
        updates_df = aggregate(members_table.read(only=affected_groups)).withColumn(
            DELETED, F.lit(False)
        )
        if affected_groups is not None:
            # Delete affected groups that have no remaining records.
            updates_df = join_by_key(
                affected_groups, updates_df, list(groups), "left"
            ).fillna({DELETED: True})
        summary_table.merge(updates_df, batch)
        # Update the dedup table last, so a replayed batch reads the same existing records.
        dedup_table.merge(batch_df, batch)

    return run_batches(records, update_aggregates, checkpoint, interval, reuse=True)


def _get_dedup_changes(
    incoming_df: DataFrame, existing_df: DataFrame, id_field: str
) -> DataFrame:
    """Return inserts for new IDs and earlier duplicates, plus deletes for the records they replace."""

    def to_change_struct(df: DataFrame, name: str, is_deleted: bool) -> DataFrame:
        change = F.struct("*", F.lit(is_deleted).alias(DELETED)).alias(name)
        return df.select(
            id_field, change, F.struct(*MESSAGE_ORDER).alias(f"{name}_order")
        )

    joined_df = to_change_struct(incoming_df, "new", False).join(
        to_change_struct(existing_df, "old", True), id_field, "left"
    )
    changed_df = joined_df.filter(
        F.col("old").isNull() | (F.col("new_order") < F.col("old_order"))
    )
    return changed_df.select(F.inline(F.array("new", "old"))).filter(
        F.col(DELETED).isNotNull()
    )
