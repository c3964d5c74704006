"""Resolve chains of linked rows to their root nodes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from landfall.operators.joins import BROADCAST_BYTES, estimate_row_bytes
from landfall.storage import keeps_only_result, materialize

ROOTED = "rooted"
BROKEN = "broken"
LOOP = "loop"


@keeps_only_result
def follow_links(links: DataFrame, node: str, link: str) -> DataFrame:
    """Follow ``link`` transitively and return ``status, root, depth`` for each distinct ``node``.

    The status is ``rooted`` if the chain ends at a node with a null link, ``broken`` if it links to
    a missing node, or ``loop`` if it enters a cycle. Only rooted nodes have a root and a depth.

    Uses pointer jumping: each iteration replaces every unresolved node's pointer with its target's
    pointer, doubling the distance covered, so a chain of length n needs about log2(n) joins.
    Resolved nodes are not updated again. If an iteration resolves none, the rest lead into cycles.
    """
    is_root = F.col(link).isNull()
    pointers = links.select(
        F.col(node).alias("node"),
        F.coalesce(link, node).alias("target"),
        (~is_root).cast("bigint").alias("depth"),
        F.when(is_root, ROOTED).alias("status"),
    )
    is_unresolved = F.col("status").isNull()
    metrics = (
        F.count("status").alias("done"),
        F.sum(F.when(is_unresolved, estimate_row_bytes(F.struct("target")))).alias(
            "open_bytes"
        ),
    )
    resolved_dfs = []
    while True:
        observation = Observation()
        pointers = materialize(pointers.observe(observation, *metrics))
        resolved_count = observation.get["done"]
        unresolved_bytes = observation.get["open_bytes"]
        unresolved = pointers.filter(is_unresolved)
        all_nodes = reduce(DataFrame.unionByName, resolved_dfs, pointers)
        resolved_dfs.append(pointers.filter(~is_unresolved))
        if not unresolved_bytes or (len(resolved_dfs) > 1 and not resolved_count):
            break
        pointers = _jump_pointers(
            unresolved, all_nodes, few_left=unresolved_bytes <= BROADCAST_BYTES
        )

    result = reduce(
        DataFrame.unionByName,
        resolved_dfs,
        unresolved.withColumn("status", F.lit(LOOP)),
    )
    is_rooted = F.col("status") == ROOTED
    return result.select(
        F.col("node").alias(node),
        "status",
        F.when(is_rooted, F.col("target")).alias("root"),
        F.when(is_rooted, F.col("depth")).alias("depth"),
    )


def _jump_pointers(
    unresolved: DataFrame, all_nodes: DataFrame, few_left: bool
) -> DataFrame:
    """Advance each unresolved node's pointer to its target's target.

    Both join sides are read directly from files, so adaptive query execution can split skewed keys.
    """
    targets = all_nodes.select(
        F.col("node").alias("target"), F.struct("*").alias("ahead")
    )
    if few_left:
        # Only a few long chains remain in the final iterations, so prefilter with a broadcast
        # semi-join to avoid shuffling all the other nodes.
        targets = targets.join(
            F.broadcast(unresolved.select("target")), "target", "left_semi"
        )
    return unresolved.join(targets, "target", "left").select(
        "node",
        "ahead.target",
        (F.col("depth") + F.col("ahead.depth")).alias("depth"),
        F.when(F.col("ahead").isNull(), BROKEN)
        .otherwise(F.col("ahead.status"))
        .alias("status"),
    )
