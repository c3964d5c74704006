"""Skew-resistant window calculations over the ordered rows of each key.

A window partitioned by an account or a topic partition sorts all of its rows in a single task.
To avoid this, hot keys are split into contiguous slices of their sort order. Rows are windowed
within their slice, and only one or two rows per slice go through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from landfall.functions.frequent import frequent_items
from landfall.functions.names import quoted
from landfall.functions.times import DAY, MINUTE, SECOND, time_bucket
from landfall.storage import materialize

SLICE_WIDTHS = (DAY, 15 * MINUTE, 10 * SECOND)
# A counter-based slice holds at most 2**14 rows.
COUNTER_SLICE_BITS = 14
# A group is hot when it exceeds both this fraction of the average rows per task and this row count.
HOT_KEY_FRACTION = 0.5
CROWDED_ROWS = 2_000


@dataclass(frozen=True, eq=False)
class Ordering:
    """A sort order without ties for each key's rows, with optional slice expressions (``cuts``)."""

    keys: Sequence[str]
    order_by: Sequence[str]
    cuts: Sequence[Column] = ()

    @classmethod
    def by_counter(cls, keys: Sequence[str], counter_col: str) -> Ordering:
        """Order by an integer column that is unique within each key, such as an offset."""
        return cls(keys, [counter_col], [F.shiftright(counter_col, COUNTER_SLICE_BITS)])

    def settled(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if the ordering is sliced, as sliced calculations read them twice."""
        return materialize(rows) if self.cuts else rows

    @property
    def slice_columns(self) -> list[str]:
        return [f"_cut{depth}" for depth in range(len(self.cuts))]

    def sliced(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(dict(zip(self.slice_columns, self.cuts)))

    def window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*extra_keys, *map(quoted, self.keys)).orderBy(
            *self.order_by
        )


def apply_in_time_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with an ordering that starts with a timestamp and ends with a counter.

    Only hot keys incur the cost of slicing. Other keys use plain windows, which share one shuffle.
    The timestamp must not be null.
    """
    rows = materialize(rows)
    slice_exprs = _split_hot_keys(rows, keys, order_by)
    if not slice_exprs:
        return transform(rows, Ordering(keys, order_by))
    is_hot = slice_exprs[0].isNotNull()
    regular_df = transform(rows.filter(~is_hot), Ordering(keys, order_by))
    return regular_df.unionByName(
        transform(rows.filter(is_hot), Ordering(keys, order_by, slice_exprs))
    )


def with_neighbours(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``following``: the lag and lead of ``columns``, null at key boundaries."""
    value = F.struct(*map(quoted, columns))

    def lag_and_lead(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.lag(value).over(window),
            "following": F.lead(value).over(window),
        }

    key_exprs = lag_and_lead(ordering.window())
    if not ordering.cuts:
        return rows.withColumns(key_exprs)
    sliced_df = ordering.sliced(rows).withColumns(
        lag_and_lead(ordering.window(*ordering.slice_columns))
    )
    is_edge = F.col("previous").isNull() | F.col("following").isNull()
    edges_df = sliced_df.filter(is_edge).withColumns(
        {c: F.coalesce(c, expr) for c, expr in key_exprs.items()}
    )
    return (
        sliced_df.filter(~is_edge).unionByName(edges_df).drop(*ordering.slice_columns)
    )


def with_running_sum(
    rows: DataFrame, ordering: Ordering, name: str, value: Column
) -> DataFrame:
    """Add the running sum of ``value``, including the current row."""
    return _with_running_aggregate(rows, ordering, name, value, F.sum)


def with_running_max(
    rows: DataFrame, ordering: Ordering, name: str, value: Column
) -> DataFrame:
    """Add the running maximum of ``value``, including the current row."""
    return _with_running_aggregate(rows, ordering, name, value, F.max)


def with_forward_fill(
    rows: DataFrame, ordering: Ordering, name: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` up to and including the current row."""
    ranked_value = F.struct(
        F.struct(*ordering.order_by).alias("rank"), value.alias("value")
    )
    filled_df = with_running_max(
        rows, ordering, name, F.when(value.isNotNull(), ranked_value)
    )
    return filled_df.withColumn(name, F.col(name)["value"])


def _with_running_aggregate(
    rows: DataFrame, ordering: Ordering, name: str, value: Column, agg_func: Callable
) -> DataFrame:
    slice_cols = ordering.slice_columns
    keys = list(map(quoted, ordering.keys))
    running_window = ordering.window(*slice_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    if not slice_cols:
        return rows.withColumn(name, agg_func(value).over(running_window))

    sliced_df = ordering.sliced(rows).withColumn(name, value)
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(*slice_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each slice with a row aggregating all prior slices. Its null order columns sort first.
    seeds_df = (
        sliced_df.groupBy(*keys, *slice_cols)
        .agg(agg_func(name).alias(name))
        .withColumns({name: agg_func(name).over(prior_window), "_opener": F.lit(True)})
    )
    return (
        sliced_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(name, agg_func(name).over(running_window))
        .filter(F.col("_opener").isNull())
        .drop("_opener", *slice_cols)
    )


def _split_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Build expressions that slice hot keys by day, subdividing hot slices down to one timestamp.

    An expression is null where no split is needed. Each pass scans only the key and order columns.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fraction = HOT_KEY_FRACTION / max(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    time_col, *tiebreakers, counter_col = order_by
    levels = [time_bucket(time_col, width) for width in SLICE_WIDTHS]
    levels += [
        F.col(time_col),
        F.struct(*tiebreakers, F.shiftright(counter_col, COUNTER_SLICE_BITS)),
    ]

    slice_exprs, is_hot, threshold = [], F.lit(True), None
    for depth, level in enumerate(levels):
        group_hash = F.xxhash64(*map(quoted, keys), *levels[:depth])
        total, top_groups = (
            rows.filter(is_hot)
            .agg(F.count("*"), frequent_items(group_hash, fraction))
            .first()
        )
        threshold = threshold or max(CROWDED_ROWS, total * fraction)
        hot_hashes = [item for item, count in top_groups if count > threshold]
        if not hot_hashes:
            break
        is_hot &= group_hash.isin(hot_hashes)
        slice_exprs.append(F.when(is_hot, level))
    return slice_exprs
