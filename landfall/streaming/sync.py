"""Streaming jobs that sync keyed tables from a framed Avro change data capture (CDC) topic.

The message key identifies a row, the value holds the full new row, and a tombstone deletes it.
Changes are applied in timestamp, partition and offset order, regardless of how late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.avro_types import get_field_defaults
from landfall.functions.names import quoted
from landfall.functions.times import epoch_micros, from_epoch_micros, to_utc_date
from landfall.operators.changes import (
    CHANGE_ORDER,
    DELETED,
    to_change_records,
    decode_change_topic,
    build_version_history,
)
from landfall.operators.dead_letters import clear_accepted_payloads
from landfall.operators.joins import broadcast_if_small, join_by_key
from landfall.operators.per_key import last_per_key
from landfall.operators.snapshots import (
    changes_after,
    get_snapshot_rows,
    list_snapshot_times,
)
from landfall.sinks.batches import Batch
from landfall.sinks.keyed import KeyedTable, open_keyed_table
from landfall.sinks.rejects import open_dead_letter_table
from landfall.sinks.tables import Table, create_table
from landfall.sources.registry import Subject
from landfall.sources.topics import EARLIEST, StartingPosition, Topic
from landfall.storage import SharedPath, materialize, load_or_create_json
from landfall.streaming.control import run_batches

LOG_DAY_COLUMN = "changed_day"


def sync_topic(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    key: str,
    table: str,
    checkpoint: str,
    *,
    snapshots: DataFrame | None = None,
    dead_letters: str | None = None,
    starting: StartingPosition = EARLIEST,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Merge a topic's inserts, updates and deletes into a table keyed by the column ``key``.

    Each row includes the ``changed_at``, partition and offset of its latest change. With
    ``snapshots``, a new table is bootstrapped from the latest snapshot, whose rows have no partition
    or offset, and only later changes are applied. Corrupt messages and messages without a key go to
    ``dead_letters``, which defaults to ``<table>_dead_letters``.
    """
    messages_df = topic.stream(spark, checkpoint, starting)
    decoded_df = clear_accepted_payloads(decode_change_topic(messages_df, subject))
    schema = to_change_records(decoded_df, key).drop(DELETED).schema
    defaults = get_field_defaults(subject.version().avro)
    target = open_keyed_table(
        spark, table, schema, [key], CHANGE_ORDER, fmt=fmt, defaults=defaults
    )
    dead_letter_sink = open_dead_letter_table(
        spark, dead_letters or f"{table}_dead_letters", fmt
    )
    snapshot_time = (
        None
        if snapshots is None
        else _bootstrap_from_snapshot(target, snapshots, key, checkpoint)
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.merge(
            changes_after(to_change_records(batch_df, key), snapshot_time), batch
        )
        dead_letter_sink.take(batch_df, batch)

    return run_batches(decoded_df, process_batch, checkpoint, interval, reuse=True)


def _bootstrap_from_snapshot(
    target: KeyedTable, snapshots: DataFrame, key: str, checkpoint: str
) -> datetime | None:
    """Pin the latest snapshot on the first run, load it once, and return its timestamp."""

    def get_latest_snapshot_micros() -> int | None:
        return max(map(epoch_micros, list_snapshot_times(snapshots)), default=None)

    state_path = SharedPath(snapshots.sparkSession, checkpoint) / "first-dump.json"
    snapshot_time = from_epoch_micros(
        load_or_create_json(state_path, get_latest_snapshot_micros)
    )
    if snapshot_time and target.is_new():
        target.merge(get_snapshot_rows(snapshots, key, snapshot_time), Batch.unique())
    return snapshot_time


def keep_summary(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    key: str,
    table: str,
    checkpoint: str,
    *,
    groups: Sequence[str],
    sums: Mapping[str, str],
    count: str = "row_count",
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Incrementally maintain the ``count`` and named ``sums`` of active rows per group in ``table``.

    Each batch retracts the previous contributions of the affected rows and adds their new ones, so
    no other rows are read. Groups are deleted when they become empty, and sums ignore nulls.
    The underlying rows are synced to ``<table>_rows``.
    """
    fields = list(dict.fromkeys([*groups, *sums.values()]))
    changes_df = to_change_records(
        decode_change_topic(topic.stream(spark, checkpoint), subject, fields), key
    )
    sum_exprs = [F.sum(name).alias(name) for name in (count, *sums)]

    def compute_deltas(
        df: DataFrame, apply_sign: Callable[[Column], Column]
    ) -> DataFrame:
        measures = [
            apply_sign(F.col(quoted(field))).alias(name) for name, field in sums.items()
        ]
        return df.select(*groups, apply_sign(F.lit(1)).alias(count), *measures)

    row_schema = changes_df.drop(DELETED).schema
    rows_table = open_keyed_table(
        spark, f"{table}_rows", row_schema, [key], CHANGE_ORDER, fmt=fmt
    )
    summary_schema = (
        compute_deltas(changes_df, F.positive).groupBy(*groups).agg(*sum_exprs).schema
    )
    summary_table = open_keyed_table(
        spark, table, summary_schema.add("last_batch", StringType()), groups, fmt=fmt
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        keys_df = batch_df.select(key).distinct()
        retractions_df = compute_deltas(rows_table.read(only=keys_df), F.negative)
        additions_df = compute_deltas(
            rows_table.read(only=keys_df, after=batch_df), F.positive
        )
        deltas_df = materialize(
            retractions_df.union(additions_df).groupBy(*groups).agg(*sum_exprs)
        )
        existing_df = summary_table.read(only=deltas_df.select(*groups))
        updated_df = (
            existing_df.unionByName(deltas_df, allowMissingColumns=True)
            .groupBy(*groups)
            .agg(*sum_exprs, F.max("last_batch").alias("last_batch"))
            .filter(~F.col("last_batch").eqNullSafe(batch.key))
            .withColumns({"last_batch": F.lit(batch.key), DELETED: F.col(count) <= 0})
        )
        summary_table.merge(updated_df, batch)
        # Merge the rows last, so a replayed batch computes the same retractions.
        rows_table.merge(batch_df, batch)

    return run_batches(changes_df, process_batch, checkpoint, interval, reuse=True)


def keep_history(
    spark: SparkSession,
    topic: Topic,
    subject: Subject,
    key: str,
    table: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    interval: str | None = "1 minute",
) -> StreamingQuery:
    """Maintain SCD Type 2 history in ``table``, with ``version_no, valid_from, valid_to``.

    All changes are logged by day in ``<table>_changes``, because a late change can make a previous
    no-op take effect. Each batch rebuilds only the affected keys, using the version before each
    key's earliest change and the log from that change onward. Unless the change is late, that
    version is in ``<table>_latest``. New changes never reduce the version count, so upserts suffice.
    """
    decoded_df = clear_accepted_payloads(
        decode_change_topic(topic.stream(spark, checkpoint), subject)
    )
    change_stream_df = to_change_records(decoded_df, key)
    fields = [
        name
        for name in change_stream_df.columns
        if name not in (key, *CHANGE_ORDER, DELETED)
    ]
    version_starts_df = change_stream_df.drop(DELETED).withColumnRenamed(
        "changed_at", "valid_from"
    )
    history_schema = StructType(list(version_starts_df.schema))
    history_schema.add("valid_to", TimestampType()).add("version_no", LongType())
    log_schema = StructType(list(change_stream_df.schema)).add(
        LOG_DAY_COLUMN, DateType()
    )
    change_log = create_table(
        spark, f"{table}_changes", log_schema, fmt=fmt, partition_by=[LOG_DAY_COLUMN]
    )
    table_options = {"fmt": fmt, "defaults": get_field_defaults(subject.version().avro)}
    change_log.widen(change_stream_df.schema, table_options["defaults"])
    history_table = open_keyed_table(
        spark, table, history_schema, [key, "version_no"], **table_options
    )
    latest_table = open_keyed_table(
        spark, f"{table}_latest", history_schema, [key], **table_options
    )
    dead_letter_sink = open_dead_letter_table(spark, f"{table}_dead_letters", fmt)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        changes_df = to_change_records(batch_df, key)
        log_entries_df = changes_df.withColumn(
            LOG_DAY_COLUMN, to_utc_date("changed_at")
        )
        change_log.append_once(log_entries_df.hint("rebalance", LOG_DAY_COLUMN), batch)
        replay_df = _get_changes_to_replay(
            change_log,
            materialize(_get_replay_points(history_table, latest_table, changes_df)),
            key,
        )
        version_no = F.col("version_no") + F.col("_versions_before")
        rebuilt_df = build_version_history(replay_df, key, fields).withColumn(
            "version_no", version_no
        )
        versions_df = history_table.merge(rebuilt_df, batch).rows.select(
            *map(quoted, history_schema.names)
        )
        latest_table.merge(last_per_key(versions_df, [key], ["version_no"]), batch)
        dead_letter_sink.take(batch_df, batch)

    return run_batches(decoded_df, process_batch, checkpoint, interval, reuse=True)


def _get_replay_points(
    history_table: KeyedTable, latest_table: KeyedTable, changes_df: DataFrame
) -> DataFrame:
    """Return each key's ``_earliest`` change time and the last version before it (``_kept``)."""
    [key] = latest_table.keys
    earliest_df = changes_df.groupBy(key).agg(F.min("changed_at").alias("_earliest"))
    precedes_change = F.col("_kept.valid_from") < F.col("_earliest")

    def join_versions(df: DataFrame, table: KeyedTable) -> DataFrame:
        versions_df = table.read(only=df.select(key)).select(
            key, F.struct("*").alias("_kept")
        )
        return df.join(versions_df, key, "left")

    replay_points_df = materialize(join_versions(earliest_df, latest_table))
    late_df = join_versions(
        replay_points_df.filter(~precedes_change).drop("_kept"), history_table
    )
    base_version = F.max_by(
        "_kept", F.when(precedes_change, F.col("_kept.version_no"))
    ).alias("_kept")
    return replay_points_df.filter(precedes_change | F.isnull("_kept")).union(
        late_df.groupBy(key, "_earliest").agg(base_version)
    )


def _get_changes_to_replay(
    change_log: Table, replay_points_df: DataFrame, key: str
) -> DataFrame:
    """Return each key's logged changes from ``_earliest`` onward, plus its base version's changes.

    Any changes in between were no-ops, except for a delete that closed the base version (``_kept``).
    """
    replay_points_df = replay_points_df.withColumn(
        "_versions_before", F.zeroifnull(F.col("_kept.version_no") - 1)
    )
    min_epoch_day = (
        replay_points_df.agg(F.min(F.unix_date(to_utc_date("_earliest")))).first()[0]
        or 0
    )
    recent_df = change_log.read().filter(
        F.col(LOG_DAY_COLUMN) >= F.date_from_unix_date(F.lit(min_epoch_day))
    )
    start_times_df = broadcast_if_small(replay_points_df.drop("_kept"))
    changes_df = join_by_key(recent_df, start_times_df, [key], "inner").filter(
        "changed_at >= _earliest"
    )

    base_versions_df = replay_points_df.filter(F.isnotnull("_kept")).select(
        "_kept.*", "_earliest", "_versions_before"
    )
    unpivot_expr = (
        f"stack(2, valid_from, false, valid_to, true) AS (changed_at, {DELETED})"
    )
    base_changes_df = base_versions_df.selectExpr("*", unpivot_expr).filter(
        "changed_at < _earliest"
    )
    # A delete with the same timestamp as its version must still sort after it.
    base_changes_df = base_changes_df.withColumn(
        "msg_offset", F.col("msg_offset") + F.col(DELETED).cast("int")
    )
    changes_df = changes_df.drop(LOG_DAY_COLUMN, "_earliest")
    return changes_df.unionByName(
        base_changes_df.select(*map(quoted, changes_df.columns))
    )
