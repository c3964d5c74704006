"""Deduplicate rows by key.

These use aggregations rather than windows: partial aggregation keeps one candidate per key in each
task before the shuffle, so hot keys don't cause skew. Nulls sort first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import quoted


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, plus ``extra`` aggregates over all its rows."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by, extra)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus ``extra`` aggregates over all its rows."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by, extra)


def _deduplicate_by_key(
    rows, keys, order_by, agg_func: Callable, extra: dict[str, Column]
) -> DataFrame:
    value_struct = F.struct(
        *[quoted(name) for name in rows.columns if name not in keys]
    )
    selected_row = agg_func(value_struct, F.struct(*map(quoted, order_by))).alias(
        "_chosen"
    )
    aggregates = [value.alias(name) for name, value in extra.items()]
    grouped_df = rows.groupBy(*map(quoted, keys)).agg(selected_row, *aggregates)
    columns = [
        ("" if name in keys else "_chosen.") + quoted(name) for name in rows.columns
    ]
    return grouped_df.select(*columns, *extra)
