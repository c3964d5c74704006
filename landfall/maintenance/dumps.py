"""Build keyed tables from full snapshots of their source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from landfall.functions.names import quoted
from landfall.functions.times import epoch_micros, timestamp_literal
from landfall.operators.changes import CHANGE_ORDER, DELETED
from landfall.operators.snapshots import (
    get_snapshot_rows,
    list_snapshot_times,
    roll_forward,
)
from landfall.sinks.batches import Batch
from landfall.sinks.keyed import KeyedTable, open_keyed_table
from landfall.sinks.tables import ERROR, Table, create_table
from landfall.storage import materialize, short_lived_scratch

CHANGE_TYPES = ("inserted", "updated", "deleted", "unchanged")


def sync_snapshots(
    snapshots: DataFrame, key: str, table: str, fmt: str = "parquet"
) -> KeyedTable:
    """Merge unapplied snapshots into a table, oldest first, so that it matches the latest one.

    Only changed rows are written. ``inserted_at`` and ``changed_at`` identify the snapshots that
    last inserted and last wrote a row. ``<table>_dumps`` records the inserted, updated, deleted and
    unchanged row counts for each applied snapshot.
    """
    spark = snapshots.sparkSession
    schema = StructType(list(snapshots.drop("snapshot_at").schema))
    schema.add("inserted_at", TimestampType()).add("changed_at", TimestampType())
    target = open_keyed_table(spark, table, schema, [key], fmt=fmt)
    count_fields = [
        StructField(change_type, LongType()) for change_type in CHANGE_TYPES
    ]
    report_schema = StructType([snapshots.schema["snapshot_at"], *count_fields])
    report = create_table(spark, f"{table}_dumps", report_schema, fmt=fmt)

    # The report is written before the merge, while the old rows are still available to diff. The
    # last reported snapshot may therefore not have been merged, so it is reprocessed.
    last_reported_at = max(list_snapshot_times(report.read()), default=None)
    for snapshot_at in list_snapshot_times(snapshots):
        if last_reported_at and snapshot_at < last_reported_at:
            continue
        batch = Batch("dump", epoch_micros(snapshot_at))
        with short_lived_scratch():
            diff = materialize(
                _diff_snapshot(
                    get_snapshot_rows(snapshots, key, snapshot_at), target.read(), key
                )
            )
            counts = diff.agg(
                *[F.count_if(F.col("effect") == t).alias(t) for t in CHANGE_TYPES]
            )
            report.append_once(
                counts.withColumn("snapshot_at", timestamp_literal(snapshot_at)), batch
            )
            target.merge(diff.filter("change IS NOT NULL").select("change.*"), batch)
    return target


def _diff_snapshot(snapshot: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return each key's change type (``effect``) and the ``change`` to merge, null if unchanged."""
    row = F.struct(
        *[quoted(name) for name in snapshot.columns if name not in (key, "changed_at")]
    )
    new, old = F.col("new"), F.col("old")
    joined = snapshot.select(key, row.alias("new"), "changed_at").join(
        current.select(key, row.alias("old"), "inserted_at"), key, "full"
    )
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    change = F.struct(
        key,
        "new.*",
        F.coalesce("inserted_at", "changed_at").alias("inserted_at"),
        "changed_at",
        new.isNull().alias(DELETED),
    )
    return joined.select(change_type, F.when(~new.eqNullSafe(old), change)).toDF(
        "effect", "change"
    )


def restore_as_of(
    snapshots: DataFrame,
    changes: DataFrame,
    key: str,
    as_of: datetime,
    table: str,
    fmt: str = "parquet",
) -> Table:
    """Restore the state at ``as_of`` to a new table from the prior snapshot and later changes."""
    snapshot_at = max(list_snapshot_times(snapshots, until=as_of), default=None)
    state = roll_forward(snapshots, changes, key, snapshot_at, as_of).drop(
        *CHANGE_ORDER
    )
    restored = create_table(
        state.sparkSession, table, state.schema, fmt=fmt, if_exists=ERROR
    )
    restored.append(state)
    return restored
