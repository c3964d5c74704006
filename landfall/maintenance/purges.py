"""Propagate source deletes to an append-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import quoted
from landfall.operators.changes import CHANGE_ORDER, DELETED
from landfall.operators.joins import broadcast_if_small
from landfall.operators.per_key import last_per_key
from landfall.sinks.tables import Table
from landfall.storage import materialize, short_lived_scratch


@short_lived_scratch()
def purge_deleted_keys(table: Table, changes: DataFrame, key: str) -> int:
    """Purge the rows of each ``key`` whose latest change is a delete, and return their count.

    Rows whose key is null or has no changes are retained. The new files are swapped in only after
    their row count is validated, so a failed purge leaves the table unchanged and is safe to retry.
    Nothing is written if no rows match. Stop the streams that write to the table first.
    The replaced files are no longer part of the table, but the data is not physically erased until
    your retention job deletes them.
    """
    latest_changes = last_per_key(
        changes.select(quoted(key), DELETED, *CHANGE_ORDER), [key], CHANGE_ORDER
    )
    deleted_keys = broadcast_if_small(
        materialize(latest_changes.filter(F.col(DELETED)).select(quoted(key)))
    )
    df = table.read()
    purged_count = df.join(deleted_keys, key, "left_semi").count()

    def validate_row_count(written: DataFrame) -> None:
        if (retained_count := written.count()) + purged_count != (
            original_count := df.count()
        ):
            raise RuntimeError(
                f"removing {purged_count} of {original_count} rows of {table.name} left {retained_count}"
            )

    if purged_count:
        table.replace_rows(df.join(deleted_keys, key, "left_anti"), validate_row_count)
    return purged_count
