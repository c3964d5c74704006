"""Full snapshots of a keyed source. Each is identified by ``snapshot_at`` and may have duplicates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import from_epoch_micros, timestamp_literal
from landfall.operators.changes import DELETED, get_current_state


def list_snapshot_times(
    snapshots: DataFrame, until: datetime | None = None
) -> list[datetime]:
    """Return the snapshot timestamps in ascending order, up to and including ``until``."""
    if until:
        snapshots = snapshots.filter(F.col("snapshot_at") <= timestamp_literal(until))
    time_rows = snapshots.select(F.unix_micros("snapshot_at")).distinct().collect()
    return sorted(from_epoch_micros(micros) for (micros,) in time_rows)


def get_snapshot_rows(
    snapshots: DataFrame, key: str, snapshot_at: datetime | None
) -> DataFrame:
    """Return one snapshot, deduplicated by key, with its timestamp as ``changed_at``.

    The result is empty if ``snapshot_at`` is None.
    """
    in_snapshot = (
        F.col("snapshot_at") == timestamp_literal(snapshot_at)
        if snapshot_at
        else F.lit(False)
    )
    snapshot_df = snapshots.filter(in_snapshot).dropDuplicates([key])
    return snapshot_df.withColumnRenamed("snapshot_at", "changed_at")


def changes_after(changes: DataFrame, snapshot_at: datetime | None) -> DataFrame:
    """Return the changes made after ``snapshot_at``, or all changes if it is None."""
    return (
        changes.filter(F.col("changed_at") > timestamp_literal(snapshot_at))
        if snapshot_at
        else changes
    )


def roll_forward(
    snapshots: DataFrame,
    changes: DataFrame,
    key: str,
    snapshot_at: datetime | None,
    until: datetime,
) -> DataFrame:
    """Rebuild the state as of ``until`` by applying later changes to the ``snapshot_at`` snapshot."""
    changes_df = changes_after(changes, snapshot_at).filter(
        F.col("changed_at") <= timestamp_literal(until)
    )
    base_df = get_snapshot_rows(snapshots, key, snapshot_at).withColumn(
        DELETED, F.lit(False)
    )
    return get_current_state(
        changes_df.unionByName(base_df, allowMissingColumns=True), key
    )
