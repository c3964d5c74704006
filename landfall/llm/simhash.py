"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance ``r`` differ in at
most ``r`` bit blocks, so each is assigned to one bucket per combination of blocks that could match
(Manku, Jain and Das Sarma, 2007). Buckets are hash-partitioned into shards, each shard is indexed
as a forest of BK-trees on an executor, and the forests are joined to their query fingerprints.
The search is exact: any two fingerprints within the distance end up in the same component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import quoted
from landfall.llm.bk_trees import FINGERPRINT_BITS, BKForest
from landfall.llm.components import connected_components, merge_labels
from landfall.llm.frames import BROADCAST_BYTES, join_results, row_key, temp_column_name
from landfall.llm.texts import map_batches, map_texts, text_bytes
from landfall.operators.joins import broadcast_if_small, join_by_key
from landfall.storage import keeps_only_result, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Bucket keys use more bits as the corpus grows, to keep a tree of unrelated texts below this size.
TREE_NODES = 256
# Average number of nodes per shard. Shards with more than twice this many are split into parts.
SHARD_NODES = 1024
QUERY_BATCH_SIZE = 256

EDGE_SCHEMA = "one bigint, other bigint"
FOREST_TYPE = "struct<buckets:array<bigint>,values:array<bigint>,edges:array<bigint>>"


def simhash(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text shorter than a shingle is treated as one shingle; a null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            "int64",
        )

    return map_texts(text_bytes(text_column), compute_fingerprints, "bigint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every row in ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Null and empty texts have fingerprint zero, so they share
    a component. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored.
    """
    members = _members(docs, shingle_words, max_distance, id_column, text_column)
    component_ids = members.groupBy("root").agg(F.min("id").alias("component_id"))
    return join_by_key(members, component_ids, ["root"], "inner").select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the minimum id is kept. Ties between equal or null ids are broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    duplicate_keys = _find_duplicate_keys(
        docs, shingle_words, max_distance, id_column, text_column
    )
    key_column = temp_column_name()
    keep_one_column = temp_column_name()
    keyed_docs = docs.withColumn(key_column, row_key(id_column, text_column))
    flagged_docs = join_results(
        keyed_docs, F.col(key_column), duplicate_keys.toDF("key", keep_one_column)
    )
    deduplicated = flagged_docs.filter(F.col(keep_one_column).isNull())
    if not duplicate_keys.filter("keep_one").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter(keep_one_column).dropDuplicates([key_column])
        )
    return deduplicated.drop(key_column, keep_one_column)


@keeps_only_result
def _find_duplicate_keys(docs: DataFrame, *settings) -> DataFrame:
    """Return the keys that have rows to drop, with ``keep_one`` set if one row must be kept."""
    key_counts = _members(docs, *settings).groupBy("root", "id", "key").count()
    sort_key = F.struct(F.col("id").isNull(), "id", "key")
    canonical_keys = key_counts.groupBy("root").agg(
        F.min(sort_key)["key"].alias("winner")
    )
    is_canonical = F.col("key") == F.col("winner")
    joined = join_by_key(key_counts, canonical_keys, ["root"], "inner")
    return joined.filter(~is_canonical | (F.col("count") > 1)).select(
        "key", is_canonical.alias("keep_one")
    )


def _members(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``id, key, fingerprint`` and ``root``, its component's minimum fingerprint."""
    rows = materialize(
        docs.select(
            F.col(quoted(id_column)).alias("id"),
            row_key(id_column, text_column).alias("key"),
            simhash(text_column, shingle_words).alias("fingerprint"),
        )
    )
    edges = find_spanning_edges(rows.select("fingerprint"), max_distance)
    return _with_roots(rows, connected_components(edges))


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give the same components as all ``fingerprint`` pairs within the distance.

    Each search returns a spanning forest of its matches, so a dense cluster produces roughly one
    edge per member. The trees are broadcast if their measured size is small enough. Otherwise,
    each tree is shuffled to the queries for its shard.

    Each part of a skewed shard first searches only its own trees and those of the previous part,
    which connects most of a dense cluster. Only fingerprints outside their bucket's largest
    component then search all of its trees, since edges within that component would be redundant.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    entries = _assign_buckets(materialize(fingerprints.distinct()), max_distance)
    build_forests_udf = F.arrow_udf(_build_forests, FOREST_TYPE)
    parts = materialize(
        _split_shards(entries).withColumn("forest", build_forests_udf("entries"))
    )
    forests = broadcast_if_small(
        parts.select("shard", "part", "forest"), BROADCAST_BYTES
    )

    def search_parts(
        queries: DataFrame, first_part: Column, last_part: Column
    ) -> DataFrame:
        target_part = F.explode(F.sequence(first_part, last_part)).alias("part")
        return (
            queries.select("shard", "entries", target_part)
            .repartition("shard", "part")
            .join(forests, ["shard", "part"])
            .select("entries", "forest")
            .transform(
                map_batches, partial(_search_forests, radius=max_distance), EDGE_SCHEMA
            )
        )

    edges = search_parts(parts, F.greatest(F.col("part") - 1, F.lit(0)), F.col("part"))
    if (skewed_parts := parts.filter("parts > 2")).isEmpty():
        return edges
    roots = connected_components(edges)
    remaining_queries = _split_shards(
        materialize(_exclude_largest_component(skewed_parts, roots)), "last_part"
    )
    return roots.union(search_parts(remaining_queries, F.lit(0), F.col("last_part")))


def bucket_masks(count: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two near-duplicate fingerprints match under at least one."""
    num_blocks = max_distance + 1
    while num_blocks < FINGERPRINT_BITS and count > TREE_NODES * 2 ** (
        FINGERPRINT_BITS * (1 - max_distance / num_blocks)
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and ``bucket``, with the bucket's ``shard``."""
    count = distinct_fingerprints.count()
    fingerprint = F.col("fingerprint")
    masks = bucket_masks(count, max_distance)
    buckets = [F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks]
    num_shards = max(1, ceil(count * len(masks) / SHARD_NODES))
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    return entries.withColumn("shard", F.pmod("bucket", F.lit(num_shards)))


def _split_shards(entries: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Collect each shard's ``entries`` into enough ``parts`` to bound the size of each list."""
    num_parts = F.ceil(F.count("*") / (2 * SHARD_NODES)).alias("parts")
    skewed_shards = (
        entries.groupBy(F.col("shard").alias("key")).agg(num_parts).filter("parts > 1")
    )
    return (
        join_results(entries, F.col("shard"), materialize(skewed_shards))
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("shard", "parts", "part", *extra_group_columns)
        .agg(F.collect_list(F.struct("bucket", "fingerprint")).alias("entries"))
    )


def _exclude_largest_component(parts: DataFrame, roots: DataFrame) -> DataFrame:
    last_part = (F.col("parts") - 1).alias("last_part")
    entries = _with_roots(parts.select("shard", last_part, F.inline("entries")), roots)
    component_sizes = entries.groupBy("bucket", "root").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    return join_by_key(entries, largest_components, ["bucket", "root"], "left_anti")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_results(df, F.col("fingerprint"), roots.toDF("key", "root"))
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _to_numpy_columns(entries: pa.ListScalar) -> list[np.ndarray]:
    return [column.to_numpy() for column in entries.values.flatten()]


def _build_forests(parts: pa.Array) -> pa.Array:
    forests = [vars(BKForest.build(*_to_numpy_columns(entries))) for entries in parts]
    fields = [(name, pa.list_(pa.int64())) for name in ("buckets", "values", "edges")]
    return pa.array(forests, pa.struct(fields))


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entries, forest_struct in zip(*batch.columns):
            forest = BKForest(
                *(array.values.to_numpy() for array in forest_struct.values())
            )
            yield _spanning_forest(forest, *_to_numpy_columns(entries), radius)


def _spanning_forest(
    forest: BKForest, buckets: np.ndarray, queries: np.ndarray, radius: int
) -> pa.RecordBatch:
    vertices, vertex_ids = np.unique(
        np.concatenate([queries, forest.values]), return_inverse=True
    )
    labels = np.arange(len(vertices))
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + QUERY_BATCH_SIZE)
        for query_indices, match_indices in forest.search(
            buckets[batch_slice], queries[batch_slice], radius
        ):
            labels = merge_labels(
                labels,
                vertex_ids[start + query_indices],
                vertex_ids[len(queries) + match_indices],
            )
    is_non_root = labels != np.arange(len(vertices))
    return pa.record_batch(
        {"one": vertices[is_non_root], "other": vertices[labels[is_non_root]]}
    )
