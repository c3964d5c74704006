import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import packing, tokens
from landfall.llm.configurations import (
    best_fit_decreasing,
    knapsack_values,
    plan_bins,
    solve_lp_relaxation,
)
from landfall.llm.packing import assemble_sequences, pack_pieces
from landfall.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    prose,
    read_tokenizer_definition,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

FRAGMENTS = [
    *"aZ7.,'é€日🧭 \n\t\r\x1c\x85\xa0\u2003\u3000",
    "'s",
    " the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module", params=[tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    definition = read_tokenizer_definition(request.param)
    return Encoder(definition), Tokenizer.from_str(definition)


def assert_same_token_ids(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_cached_chunks_match_tokenizer_ids(encoders, texts):
    assert_same_token_ids(*encoders, texts)


def test_token_ids_are_correct_after_cache_eviction(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 3000)
    for seed in range(4):
        assert_same_token_ids(*encoders, [prose(900, seed)])


def histogram(lengths, capacity: int) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def test_knapsack_is_unbounded():
    prices = np.array([-np.inf, -np.inf, 2.0, 3.5, -np.inf, 5.0, -np.inf, -np.inf])
    assert knapsack_values(prices).tolist() == [0, 0, 2, 3.5, 4, 5.5, 7, 7.5]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 24), max_size=80), st.sampled_from([1, 3, 10**9]))
def test_bin_plan_has_exactly_one_slot_per_item(lengths, scale):
    slots = Counter()
    for configuration, num_bins in plan_bins(histogram(lengths, 24) * scale).items():
        assert 0 < sum(configuration) <= 24 and num_bins > 0
        for length in configuration:
            slots[length] += num_bins
    assert slots == {
        length: count * scale for length, count in Counter(lengths).items()
    }


def test_linear_program_uses_fewer_bins_than_best_fit_decreasing():
    # Classic worst case for best-fit decreasing: it uses 11/9 of the optimal number of bins.
    counts = histogram([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100) * 1000
    assert best_fit_decreasing(Counter(), counts).total() == 11_000
    assert solve_lp_relaxation(counts).total() < 9_100
    assert plan_bins(counts).total() < 9_050


def test_packing_is_near_optimal_for_typical_lengths():
    lengths = (
        np.random.default_rng(1).lognormal(5, 0.5, 30_000).clip(1, 512).astype(int)
    )
    assert plan_bins(histogram(lengths, 512)).total() <= 1.001 * lengths.sum() / 512


def assert_gapless(placements, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )


def test_splitting_packing_and_assembly_are_lossless(spark):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    capacity = 64
    texts = [
        None,
        "",
        "a" + " a" * 62,
        "a" + " a" * 63,
        "a" + " a" * 126,
        prose(30_000, "long"),
    ]
    rows = list(enumerate(texts + [prose(n % 40, n) for n in range(200)]))
    rows += [rows[9], rows[9], (None, "no id")]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )

    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "id", "length"
    )
    packed = pack_pieces(
        tokenize_into_pieces(docs, capacity=capacity), capacity=capacity
    )

    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert_gapless(collect_rows(packed, "sequence_id", "offset", "length"), capacity)
    sequences = dict(
        collect_rows(assemble_sequences(packed), "sequence_id", "token_ids")
    )
    for sequence_id, offset, ids in collect_rows(
        packed, "sequence_id", "offset", "token_ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_ranks_skewed_length_in_groups_and_leaves_invalid_lengths_unassigned(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "GROUP_ROWS", 20)
    lengths = (
        [3] * 500 + random.Random(1).choices(range(1, 11), k=200) + [None, 0, -1, 11]
    )
    pieces = spark.createDataFrame([(length,) for length in lengths], "length int")
    pieces = with_clashing_columns(pieces, "offset", "first_rank")

    packed = pack_pieces(pieces, capacity=10)

    assert packed.columns == [*pieces.columns, "sequence_id"]
    placements = collect_rows(packed, "sequence_id", "offset", "length")
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert {length for sequence_id, _, length in placements if sequence_id is None} == {
        None,
        0,
        -1,
        11,
    }
    assert_gapless([row for row in placements if row[0] is not None], 10)


def test_empty_input_yields_no_sequences(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).isEmpty()
