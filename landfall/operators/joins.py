"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from landfall.functions.names import quoted

BROADCAST_BYTES = 32 * 2**20
# Types for which a Parquet scan can prune row groups using min/max statistics.
RANGE_TYPES = ("int", "bigint", "string", "date", "timestamp")


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``rows`` is at most ``max_bytes``.

    Adaptive query execution (AQE) detects a small side only after shuffling the other, so the extra
    job is worthwhile when joining a large table. Above the threshold, the join shuffles as usual.
    """
    return (
        F.broadcast(rows)
        if rows.select(_total_bytes()).first()[0] <= max_bytes
        else rows
    )


def join_by_key(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup`` using null-safe key equality.

    Comparing the keys as one struct forces a separate shuffle on each side, even one that was just
    grouped by those keys. Adaptive query execution needs this to split a skewed partition.
    """
    join_key = F.struct(*map(quoted, keys))
    keyed_lookup_df = lookup.withColumn("_lookup_key", join_key).drop(*keys)
    return rows.join(keyed_lookup_df, join_key == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, stats: Row | None = None
) -> DataFrame:
    """Semi-join the large table ``rows`` to ``keys`` on all columns of ``keys``.

    One pass computes the keys' size and min/max bounds. Small key sets are broadcast, and the
    bounds are pushed down to the scan, so a batch of recent IDs, hours or paths skips old files.
    Provide precomputed ``stats`` from :func:`key_stats` to avoid that pass.
    """
    range_columns = _get_range_columns(keys)
    size_bytes, *bounds = stats or keys.select(key_stats(keys)).first()[0]
    for condition in map(_within_bounds, range_columns, range_columns.values(), bounds):
        rows = rows.filter(condition)
    lookup = F.broadcast(keys) if size_bytes <= BROADCAST_BYTES else keys
    return join_by_key(rows, lookup, keys.columns, "left_semi")


def key_stats(keys: DataFrame, where: Column | None = None) -> Column:
    """Build an aggregate of the key columns' estimated ``size`` in bytes and per-column bounds.

    If ``where`` is given, only matching rows are included.
    """
    where = F.lit(True) if where is None else where
    size_bytes = F.sum(
        F.when(where, estimate_row_bytes(F.struct(*map(quoted, keys.columns))))
    )
    bounds = [
        _column_bounds(name, dtype, where)
        for name, dtype in _get_range_columns(keys).items()
    ]
    return F.struct(F.zeroifnull(size_bytes).alias("size"), *bounds)


def estimate_row_bytes(row: Column) -> Column:
    """Estimate a struct's size in a hash table as its JSON byte length plus a fixed overhead."""
    return F.octet_length(F.to_json(row)) + 16


def _total_bytes() -> Column:
    return F.zeroifnull(F.sum(estimate_row_bytes(F.struct("*"))))


def _get_range_columns(keys: DataFrame) -> dict[str, str]:
    return {quoted(name): dtype for name, dtype in keys.dtypes if dtype in RANGE_TYPES}


def _column_bounds(name: str, kind: str, where: Column) -> Column:
    # Use epoch microseconds: timestamps are collected in local time, ambiguous at DST transitions.
    values = F.when(where, F.unix_micros(name) if kind == "timestamp" else F.col(name))
    return F.struct(F.min(values), F.max(values), F.bool_or(where & values.isNull()))


def _within_bounds(name: str, kind: str, extent: Row) -> Column:
    *bounds, has_null = extent
    lower, upper = (
        F.timestamp_micros(F.lit(b)) if kind == "timestamp" else b for b in bounds
    )
    in_range = F.col(name).between(lower, upper)
    return in_range | F.isnull(name) if has_null else in_range
