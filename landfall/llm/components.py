"""Connected components for distributed graphs and for in-memory edges within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import join_by_key
from landfall.storage import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node. A component's root is its smallest node.

    ``df`` is an edge list with two node columns. In each iteration a node's parent is its smallest
    neighbour. The edge to the parent is redirected to the grandparent and every other edge moves to
    the parents of its endpoints, until only star graphs remain. The edge count never grows, and no
    task needs to hold a whole component.
    """
    edges_df = _deduplicate_edges(df, *map(F.col, df.columns), moved=F.lit(True))
    while not edges_df.filter("moved").isEmpty():
        parents_df = edges_df.groupBy("high").agg(F.min("low"))
        joined_df = join_by_key(
            edges_df, parents_df.toDF("high", "above_high"), ["high"], "inner"
        )
        joined_df = join_by_key(
            joined_df, parents_df.toDF("low", "above_low"), ["low"], "left"
        )
        is_parent_edge = F.col("low") == F.col("above_high")
        edges_df = _deduplicate_edges(
            joined_df,
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high")),
            F.coalesce("above_low", "low"),
            moved=~is_parent_edge | F.col("above_low").isNotNull(),
        )
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _deduplicate_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return materialize(
        df.filter(src != dst).groupBy(*endpoints).agg(F.bool_or(moved).alias("moved"))
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair of nodes. Input and output labels are the smallest node in each component."""
    labels = labels.copy()
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels
