"""Change data capture (CDC): current state, drift detection, change feeds and version history.

A change record has a key, the full after image, the ``CHANGE_ORDER`` columns and a ``_deleted``
flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import quoted
from landfall.functions.text import decode_utf8
from landfall.functions.times import EPOCH, timestamp_literal
from landfall.operators.dead_letters import filter_accepted, reject_where
from landfall.operators.decode import decode_framed_avro
from landfall.operators.per_key import last_per_key
from landfall.operators.sequences import (
    Ordering,
    apply_in_time_order,
    with_forward_fill,
    with_neighbours,
    with_running_sum,
)
from landfall.sources.registry import Subject
from landfall.sources.topics import POSITION_COLUMNS
from landfall.storage import keeps_only_result

DELETED = "_deleted"
CHANGE_ORDER = ("changed_at", *POSITION_COLUMNS)


def decode_change_topic(
    messages: DataFrame, subject: Subject, fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode a framed Avro CDC topic, also rejecting null-key messages as ``missing_key``."""
    decoded_df = decode_framed_avro(messages, subject, fields=fields)
    return reject_where(decoded_df, F.col("msg_key").isNull(), "missing_key")


def to_change_records(decoded_df: DataFrame, key: str) -> DataFrame:
    """Convert accepted messages to change records, treating tombstones as deletes.

    The ``key`` column holds the message key decoded as text.
    """
    fields = [
        name for name in decoded_df.schema["record"].dataType.names if name != key
    ]
    return filter_accepted(decoded_df).select(
        decode_utf8("msg_key").alias(key),
        *[f"record.{quoted(name)}" for name in fields],
        F.col("msg_time").alias("changed_at"),
        *POSITION_COLUMNS,
        F.col("record").isNull().alias(DELETED),
    )


def get_current_state(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, excluding keys whose latest change is a delete."""
    return (
        last_per_key(changes, [key], CHANGE_ORDER).filter(~F.col(DELETED)).drop(DELETED)
    )


def differing_fields(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Return the names of fields that differ between two structs; empty if either is null."""
    both_present = left.isNotNull() & right.isNotNull()
    names = [
        F.when(both_present & ~left[name].eqNullSafe(right[name]), name)
        for name in fields
    ]
    return F.array_compact(F.array(*names))


def compare_states(
    source_df: DataFrame, target_df: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two snapshots, with their ``differing_fields``.

    ``drift`` is ``missing`` (source only), ``extra`` (target only) or ``different``.
    """
    expected, actual = F.col("wanted"), F.col("found")
    row = F.struct(*map(quoted, fields))
    joined_df = source_df.select(key, row.alias("wanted")).join(
        target_df.select(key, row.alias("found")), key, "full"
    )
    drift = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("different")
    )
    return joined_df.filter(~expected.eqNullSafe(actual)).select(
        key,
        drift.alias("drift"),
        differing_fields(expected, actual, fields).alias("differing_fields"),
    )


def compute_net_commands(
    changes: DataFrame, key: str, fields: Sequence[str], since: datetime
) -> DataFrame:
    """Return each key's net change after ``since`` as an ``add`` or ``delete`` command.

    A single aggregation computes both the state at ``since`` and the latest state. Keys with no
    net change are omitted.
    """
    sort_key = F.struct(*CHANGE_ORDER)
    baseline_sort_key = F.when(
        F.col("changed_at") <= timestamp_literal(since), sort_key
    )
    states_df = changes.groupBy(key).agg(
        F.max_by(_after_image(fields), baseline_sort_key).alias("before"),
        F.max_by(_after_image(fields), sort_key).alias("after"),
    )
    command = F.when(F.col("after").isNull(), "delete").otherwise("add")
    changed_df = states_df.filter(~F.col("before").eqNullSafe(F.col("after")))
    return changed_df.select(key, command.alias("command"), "after.*")


@keeps_only_result
def effective_changes(changes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Drop no-op changes and add ``change_type`` and ``changed_fields``.

    Assumes the table is initially empty.
    """
    return apply_in_time_order(
        changes, [key], CHANGE_ORDER, partial(_filter_effective_changes, fields=fields)
    )


def build_version_history(
    changes: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no``, ``valid_from`` and ``valid_to``."""
    return apply_in_time_order(
        changes, [key], CHANGE_ORDER, partial(_assign_versions, fields=fields)
    )


@keeps_only_result
def join_as_of(
    rows: DataFrame, changes: DataFrame, key: str, time: str, fields: Sequence[str]
) -> DataFrame:
    """Join each row to the ``fields`` of its key's latest change at or before the row's ``time``.

    The fields are null if there is no such change or it is a delete. Rows and changes are unioned
    into one timeline per key, so a hot key's cost scales with the sum of the two row counts rather
    than their product.
    """
    states_df = changes.filter(F.col(key).isNotNull()).select(
        key,
        *CHANGE_ORDER,
        F.lit(False).alias("is_row"),
        F.array(_after_image(fields)).alias("state"),
    )
    can_match = F.col(key).isNotNull() & F.col(time).isNotNull()
    probe_df = rows.select(
        key,
        F.coalesce(time, timestamp_literal(EPOCH)).alias("changed_at"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.lit(True).alias("is_row"),
        F.struct("*").alias("row"),
        # Salt rows with a null key or time so they don't form a single hot key.
        F.when(~can_match, F.monotonically_increasing_id()).alias("salt"),
    )

    def forward_fill_state(df: DataFrame, ordering: Ordering) -> DataFrame:
        # A delete has a null state. The array wrapper lets it still overwrite the previous state.
        filled_df = with_forward_fill(
            df.filter("salt IS NULL"), ordering, "state", F.col("state")
        )
        return filled_df.unionByName(df.filter("salt IS NOT NULL"))

    timeline_df = states_df.unionByName(probe_df, allowMissingColumns=True)
    # Sort changes before rows on timestamp ties so that the match is inclusive.
    joined_df = apply_in_time_order(
        timeline_df,
        [key, "salt"],
        ["changed_at", "is_row", *POSITION_COLUMNS],
        forward_fill_state,
    )
    return joined_df.filter("is_row").select("row.*", F.inline_outer("state"))


def _filter_effective_changes(
    changes: DataFrame, ordering: Ordering, fields: Sequence[str]
) -> DataFrame:
    before = F.col("previous._state")
    after = F.col("_state")
    states_df = changes.withColumn("_state", _after_image(fields)).drop(*fields)
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    effective_df = with_neighbours(states_df, ordering, ["_state"]).filter(
        ~before.eqNullSafe(after)
    )
    return effective_df.select(
        *[
            after[name].alias(name) if name in fields else quoted(name)
            for name in changes.columns
        ],
        change_type.alias("change_type"),
        differing_fields(before, after, fields).alias("changed_fields"),
    )


def _assign_versions(
    changes: DataFrame, ordering: Ordering, fields: Sequence[str]
) -> DataFrame:
    effective_df = _filter_effective_changes(changes, ordering, fields).drop(
        "change_type", "changed_fields"
    )
    versions_df = (
        with_neighbours(ordering.settled(effective_df), ordering, ["changed_at"])
        .filter(~F.col(DELETED))
        .withColumn("valid_to", F.col("following.changed_at"))
        .drop("previous", "following", DELETED)
    )
    numbered_df = with_running_sum(
        ordering.settled(versions_df), ordering, "version_no", F.lit(1)
    )
    return numbered_df.withColumnRenamed("changed_at", "valid_from")


def _after_image(fields: Sequence[str]) -> Column:
    """Return the row's state after a change as a struct, or null for a delete."""
    return F.when(~F.col(DELETED), F.struct(*map(quoted, fields)))
