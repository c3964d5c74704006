import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import bk_trees, frames, simhash
from landfall.llm.bk_trees import BKForest
from landfall.llm.components import connected_components
from landfall.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    replace_words,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, physical_plan, collect_rows


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in bits))


def reference_cluster_roots(values, radius: int) -> dict[int, int]:
    roots = {}
    for root in sorted(set(values)):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for value in queue:
            neighbors = {
                v
                for v in values
                if v not in roots and hamming_distance(v, value) <= radius
            }
            roots.update(dict.fromkeys(neighbors, root))
            queue.extend(neighbors)
    return roots


def flip_bits(value: int, bits) -> int:
    return to_signed_int64(value % 2**64 ^ sum(1 << bit for bit in bits))


sparse_fingerprints = st.sets(st.sampled_from([0, 1, 2, 3, 30, 31, 62, 63])).map(
    lambda b: flip_bits(0, b)
)
fingerprint_entries = st.lists(
    st.tuples(st.integers(0, 2), sparse_fingerprints), min_size=1, max_size=60
)


@given(fingerprint_entries, fingerprint_entries, st.integers(0, 5))
def test_bk_forest_search_matches_brute_force_within_bucket(
    indexed_entries, query_entries, radius
):
    forest = BKForest.build(*np.array(indexed_entries).T)
    actual = Counter()
    for query_ids, nodes in forest.search(*np.array(query_entries).T, radius):
        actual.update(zip(query_ids.tolist(), forest.values[nodes].tolist()))
    assert actual == Counter(
        (query_id, value)
        for query_id, (query_bucket, query_value) in enumerate(query_entries)
        for bucket, value in indexed_entries
        if bucket == query_bucket and hamming_distance(query_value, value) <= radius
    )


def test_bk_forest_search_prunes_edges_outside_radius(monkeypatch):
    values = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    forest = BKForest.build(np.zeros_like(values), values)
    original_hamming_distances = bk_trees.hamming_distances
    visit_counts = []

    def hamming_distances_spy(left, right):
        visit_counts.append(len(left))
        return original_hamming_distances(left, right)

    monkeypatch.setattr(bk_trees, "hamming_distances", hamming_distances_spy)
    assert sum(len(q) for q, _ in forest.search(np.zeros(1, int), values[-1:], 2)) == 1
    assert sum(visit_counts) < len(values) / 10


@pytest.mark.parametrize(
    "count, tables", [(0, 5), (10**6, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_near_duplicate_fingerprints_share_a_bucket_at_every_corpus_size(count, tables):
    masks = bucket_masks(count, 4)
    rng = random.Random(count)
    assert len(masks) == tables
    for _ in range(2000):
        difference = flip_bits(0, rng.sample(range(64), 4))
        assert any(difference & mask == 0 for mask in masks)


def test_connected_components_of_chains_stars_and_cycles(spark):
    shuffled = random.Random(3).sample(range(200, 260), 60)
    edges = [*zip(range(40), range(1, 41)), *zip(shuffled, shuffled[1:])]
    edges += [(199, leaf) for leaf in range(100, 199)] + [
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    components = (range(41), range(100, 200), range(200, 260), range(600, 602))
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        [(node, component[0]) for component in components for node in component[1:]],
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_splitting_skewed_bucket_preserves_connectivity(
    spark, monkeypatch, settings, broadcast
):
    monkeypatch.setattr(simhash, "SHARD_NODES", 32)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    for module in () if broadcast else (simhash, frames):
        monkeypatch.setattr(module, "BROADCAST_BYTES", -1)
    rng = random.Random(5)
    values = [
        flip_bits(77, rng.sample(range(64), rng.randint(0, 6))) for _ in range(700)
    ]
    values += [to_signed_int64(rng.getrandbits(64)) for _ in range(300)]
    for _ in range(12):
        values.append(flip_bits(values[-1], rng.sample(range(64), 4)))

    edges = find_spanning_edges(
        spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 4
    )

    assert ("BroadcastHashJoin" in physical_plan(edges)) == broadcast
    expected = [
        pair
        for pair in reference_cluster_roots(values, 4).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(connected_components(edges), expected)


@pytest.fixture(scope="module")
def odd_rows():
    long_text = prose(3000, "long")
    texts = [
        long_text,
        *(replace_words(long_text, 900, seed) for seed in range(12)),
        prose(30_000, "very long"),
    ]
    texts += [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "two  words",
        "two\x0bwords",
        "É é",
        "é é",
    ]
    texts += [
        "no\xa0break here at all",
        "a b c d " * 50,
        *(prose(60, n % 20) for n in range(30)),
    ]
    rows = list(enumerate(texts, start=-3))
    return rows + [
        rows[0],
        rows[0],
        rows[5],
        (2, prose(50, "same id")),
        (None, long_text),
        (None, "x"),
    ]


def test_near_duplicate_groups_match_all_pairs_comparison(spark, odd_rows):
    fingerprints = [reference_fingerprint(text) for _, text in odd_rows]
    roots = reference_cluster_roots(fingerprints, 4)
    ids_by_root = {}
    for (doc_id, _), fingerprint in zip(odd_rows, fingerprints):
        ids_by_root.setdefault(roots[fingerprint], set()).add(doc_id)
    assert len(set(roots.values())) < len(roots)

    docs = with_clashing_columns(
        spark.createDataFrame(odd_rows, DOCUMENT_SCHEMA), "fingerprint", "root"
    )
    assert_same_rows(
        near_duplicate_groups(docs),
        [
            (
                doc_id,
                fingerprint,
                min(ids_by_root[roots[fingerprint]] - {None}, default=None),
            )
            for (doc_id, _), fingerprint in zip(odd_rows, fingerprints)
        ],
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual_rows = collect_rows(deduplicated, "doc_id", "text", "root", "key")
    assert Counter(
        (roots[reference_fingerprint(text)], i, *rest) for i, text, *rest in actual_rows
    ) == {
        (root, min(group - {None}, default=None), "root", "key"): 1
        for root, group in ids_by_root.items()
    }


def test_empty_input_yields_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
