"""Mergeable quantile sketches as plain tables (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts non-negative values in buckets with geometrically growing boundaries, so quantile
estimates have at most 1% relative error. Its schema is ``keys..., bucket, count``, with a few
hundred rows per key. Summing counts merges sketches exactly: the result is independent of
partitioning, and a stored sketch can be updated incrementally with new documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Bucket for zero and all other values below about 1e-6.
ZERO_BUCKET = -700


def build_sketches(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Build a sketch of the ``value`` column for each key, ignoring null values."""
    bucket = F.greatest(
        F.ceil(F.log(BUCKET_GROWTH_FACTOR, value)), F.lit(ZERO_BUCKET)
    ).alias("bucket")
    return df.filter(F.isnotnull(value)).groupBy(*keys, bucket).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, which may be a subset of the original grouping columns."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's total ``count`` and an estimate column for each name in ``quantiles``."""
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(key_window)
    bucket_estimate = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (1 + BUCKET_GROWTH_FACTOR)
    )
    value = F.when(F.col("bucket") > ZERO_BUCKET, bucket_estimate).otherwise(0.0)
    quantile_exprs = [
        F.min(F.when(F.col("reached") >= q, value)).alias(name)
        for name, q in quantiles.items()
    ]
    grouped = sketches_df.withColumn("reached", cumulative_fraction).groupBy(*keys)
    return grouped.agg(F.sum("count").alias("count"), *quantile_exprs)
