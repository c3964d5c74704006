"""BK-trees over 64-bit values under Hamming distance (Burkhard and Keller, 1973).

A node has at most one child per distance, and every value in that child's subtree is at exactly
that distance from the node. By the triangle inequality, a query at distance ``d`` from a node only
needs to follow the edges from ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import find_sorted, ragged_indices

FINGERPRINT_BITS = 64
EDGES_PER_NODE = FINGERPRINT_BITS + 1


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKForest:
    """One BK-tree per bucket, stored in flat arrays and built and searched level by level.

    Nodes are numbered breadth first, so node ``i`` is the root for ``buckets[i]``. ``values`` holds
    each node's value. ``edges`` holds ``parent * 65 + distance`` for each non-root node. It is
    sorted ascending, so the children within a distance range are contiguous.
    """

    buckets: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, values: np.ndarray) -> BKForest:
        unique_buckets, inserted_indices, parents = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        levels = [values[inserted_indices]]
        edges = []
        level_start = 0
        while len(values):
            values = np.delete(values, inserted_indices)
            parents = np.delete(parents, inserted_indices)
            distances = hamming_distances(values, levels[-1][parents])
            edge_keys = (level_start + parents) * EDGES_PER_NODE + distances
            # The first value for each edge becomes the child; the rest go into its subtree.
            level_edges, inserted_indices, parents = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            level_start += len(levels[-1])
            levels.append(values[inserted_indices])
            edges.append(level_edges)
        return cls(
            unique_buckets,
            np.concatenate(levels),
            np.concatenate([unique_buckets[:0], *edges]),
        )

    def search(
        self, buckets: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, indices into ``values`` and the same-bucket nodes within ``radius``."""
        query_indices, nodes = find_sorted(self.buckets, buckets)
        while len(query_indices):
            distances = hamming_distances(values[query_indices], self.values[nodes])
            within_radius = distances <= radius
            yield query_indices[within_radius], nodes[within_radius]
            base_keys = nodes * EDGES_PER_NODE
            starts = self.edges.searchsorted(
                base_keys + np.maximum(distances - radius, 0)
            )
            stops = self.edges.searchsorted(
                base_keys + np.minimum(distances + radius, FINGERPRINT_BITS) + 1
            )
            parent_indices, positions = ragged_indices(stops - starts)
            query_indices = query_indices[parent_indices]
            nodes = len(self.buckets) + starts[parent_indices] + positions
