import os
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.llm import induced_sorting, repeated_spans
from landfall.llm.induced_sorting import build_plcp_array, build_suffix_array
from landfall.llm.repeated_spans import (
    remove_byte_spans,
    find_repeated_spans,
    remove_repeated_spans,
)
from landfall.llm.texts import text_bytes
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    replace_words,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_same_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"aba", b"a" * 20])
).map(b"".join)


@given(st.one_of(st.binary(), repetitive_bytes), st.integers(1, 3))
def test_suffix_and_plcp_arrays_match_naive_sort(part, repeats):
    text = part * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


@given(st.lists(st.sampled_from([0, 1, 256, 2**24, 2**32 - 1])), st.integers(1, 3))
def test_suffix_and_plcp_arrays_support_uint32_symbols(part, repeats):
    text = part * repeats
    data = np.array(text, "<u4")
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


def assert_suffixes_are_sorted(text: bytes) -> None:
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert sorted(suffix_array) == list(range(len(text)))
    assert all(text[a:] < text[b:] for a, b in zip(suffix_array, suffix_array[1:]))


@given(
    st.lists(
        st.tuples(st.sampled_from([b"\x00", b"a", b"ba", b"\xff"]), st.integers(1, 40))
    )
)
def test_sorts_suffixes_of_runs_and_periodic_text(parts):
    assert_suffixes_are_sorted(b"".join(part * repeats for part, repeats in parts) * 2)


@pytest.mark.parametrize("unit", [b"-", b"ha ", b"buy it now "])
def test_scan_step_count_is_independent_of_run_length(monkeypatch, unit):
    original_place = induced_sorting._place
    step_counts = []
    for repeats in (50, 1000):
        monkeypatch.setattr(
            induced_sorting, "_place", place_spy := Mock(wraps=original_place)
        )
        assert_suffixes_are_sorted(unit * repeats + b"~" + unit * (repeats - 7) + b"\n")
        step_counts.append(place_spy.call_count)
    assert step_counts[0] == step_counts[1]


def test_induced_sort_processes_mostly_distinct_text_about_once(monkeypatch):
    monkeypatch.setattr(
        induced_sorting, "_induce", induce_spy := Mock(wraps=induced_sorting._induce)
    )
    random_bytes = random.Random(1).randbytes(10_000)
    text = random_bytes + random_bytes[:500]
    assert_suffixes_are_sorted(text)
    assert sum(len(call.args[0]) for call in induce_spy.call_args_list) < 1.1 * len(
        text
    )


def mark_repeated_windows(sequences: list, size: int) -> list[bytearray]:
    """Return a mask per sequence, with "x" for elements in a repeated window and "." elsewhere."""
    counts = Counter(
        s[i : i + size] for s in sequences for i in range(len(s) - size + 1)
    )
    masks = [bytearray(b"." * len(sequence)) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for i in range(len(sequence) - size + 1):
            if counts[sequence[i : i + size]] > 1:
                mask[i : i + size] = b"x" * size
    return masks


def brute_force_repeated_spans(
    rows, min_bytes: int, min_words: int | None
) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    byte_masks = mark_repeated_windows(texts, min_bytes)
    if min_words:
        word_masks = mark_repeated_windows(
            [tuple(text.split()) for text in texts], min_words
        )
        for text, byte_mask, word_mask in zip(texts, byte_masks, word_masks):
            word_matches = list(re.finditer(rb"\S+", text))
            for run in re.finditer(b"x+", word_mask):
                start = word_matches[run.start()].start()
                end = word_matches[run.end() - 1].end()
                byte_mask[start:end] = b"x" * (end - start)
    expected = []
    for (doc_id, _), text, byte_mask in zip(rows, texts, byte_masks):
        remaining_bytes = bytes(
            byte for byte, flag in zip(text, byte_mask) if flag == ord(".")
        )
        expected.append(
            (
                doc_id,
                [run.span() for run in re.finditer(b"x+", byte_mask)],
                remaining_bytes,
            )
        )
    return expected


def assert_spans_are_exact(
    spark, rows, min_bytes: int, min_words: int | None = None
) -> None:
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    docs = with_clashing_columns(docs, "data", "start", "copies", "repeated_spans")
    actual = find_repeated_spans(docs, min_bytes=min_bytes, min_words=min_words)
    assert actual.columns == docs.columns
    remaining_bytes = remove_byte_spans(text_bytes("text"), F.col("repeated_spans"))
    expected = brute_force_repeated_spans(rows, min_bytes, min_words)
    assert_same_rows(
        actual.select("doc_id", "repeated_spans", remaining_bytes), expected
    )


def test_finds_spans_in_edge_case_documents(spark):
    passage = prose(90, "passage")
    long_text = prose(30_000, "very long")
    randbytes = random.Random(1).randbytes
    at_threshold = randbytes(200).hex()
    too_short = randbytes(200).hex()[:399]
    full_text = randbytes(300).hex()
    texts = [
        None,
        "",
        "short",
        "short",
        long_text,
        replace_words(long_text[60_000:90_000], 100, 1),
    ]
    texts += [f"{prose(n * 7, n)} {passage} {prose(40, -n)}" for n in range(6)]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "ü" * 9000,
        prose(30, "loop") * 9,
        prose(99, "twice") * 2,
    ]
    # Matches must not cross document boundaries: concatenated, the halves would duplicate full_text.
    texts += [full_text[:300], full_text[300:], full_text]
    rows = list(enumerate(texts))
    rows += [(50, prose(80, "row"))] * 3 + [(4, prose(80, "same id")), (None, passage)]
    assert_spans_are_exact(spark, rows + [(None, prose(80, "no id"))], 400)


@pytest.mark.parametrize("size", [1, 13])
def test_finds_spans_over_binary_alphabet(spark, size):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(80)]
    assert_spans_are_exact(spark, list(enumerate([*texts, "c"])), size)


def test_finds_passages_of_short_words_by_word_count(spark):
    def make_short_words(count: int, seed) -> str:
        return " ".join(word[:2] for word in words(count, seed))

    at_threshold = make_short_words(51, 1)
    too_short = make_short_words(50, 2)
    repeated = make_short_words(60, 3)
    long_words = " ".join(word * 9 for word in words(20, 4))
    assert len(repeated.encode()) < 400 < len(long_words)
    texts = [
        None,
        "",
        " \n",
        f"A {at_threshold} B",
        f"Ç\t{at_threshold.replace(' ', '\r\n ')}",
        at_threshold,
    ]
    texts += [
        f"C {too_short} D",
        f"E {too_short} F",
        f"{repeated} G {repeated}",
        "o " * 51,
        "u " * 52,
    ]
    texts += [
        f"H{long_words}I {at_threshold} J",
        f"K{long_words}L",
        f"{prose(30_000, 5)} {at_threshold}",
    ]
    rows = [
        *enumerate(texts),
        (None, at_threshold),
        (3, too_short),
        *[(50, make_short_words(70, 6))] * 2,
    ]
    assert_spans_are_exact(spark, rows, 400, min_words=51)


@pytest.mark.parametrize("min_words", [1, 7])
def test_merges_byte_and_word_spans(spark, min_words):
    rng = random.Random(min_words)
    texts = ["".join(rng.choices("aé  \n", k=rng.randint(0, 90))) for _ in range(120)]
    assert_spans_are_exact(spark, list(enumerate(texts)), 16, min_words)


def test_resegments_skewed_anchors_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWDED_ANCHOR_BYTES", 2000)
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 8000)
    original_anchored_segments = repeated_spans.anchored_segments
    anchor_sizes = []

    def anchored_segments_spy(texts, window, anchor_bytes):
        anchor_sizes.append(anchor_bytes)
        return original_anchored_segments(texts, window, anchor_bytes)

    monkeypatch.setattr(repeated_spans, "anchored_segments", anchored_segments_spy)
    common = prose(60, "common")
    line = prose(12, "line")
    texts = [f"{prose(20, n % 50)}{n} {common} {n}{prose(20, -n)}" for n in range(80)]
    texts += [f"{prose(20, n % 30)} {line} {prose(20, n + 500)}" for n in range(60)]
    texts += [replace_words(common, 60, n) for n in range(40)]
    texts += [f"{n} {'again ' * (20 + n)}{n % 30}" for n in range(60)]
    assert_spans_are_exact(spark, list(enumerate(texts)) + [(0, texts[0])], 100)
    assert anchor_sizes == [25, 90, 100]


def test_word_spans_are_exact_with_skewed_anchors(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWDED_ANCHOR_BYTES", 2000)
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 80_000)
    prefix, suffix = (" ".join(words(12, seed)) for seed in ("before", "after"))
    # With this many distinct words, some word codes partially collide. Only the first 100 repeat.
    texts = [f"{prefix} {n % 3000} {suffix}" for n in range(3100)]
    assert_spans_are_exact(spark, list(enumerate(texts)), 400, min_words=12)


def test_removal_preserves_multibyte_characters_and_other_columns(spark):
    shared = "0123456789"
    # In UTF-8, é and ĩ share their last byte, and é and è share their first byte.
    texts = [f"aé{shared}éb", f"cĩ{shared}èd", shared, "untouched", None, ""]
    docs = with_clashing_columns(documents(spark, texts), "repeated_spans")
    cleaned = remove_repeated_spans(docs, min_bytes=10)
    assert cleaned.columns == docs.columns
    expected_texts = ["aéb", "cĩd", "", "untouched", None, ""]
    assert_same_rows(
        cleaned.select("doc_id", "text", "repeated_spans"),
        [
            (doc_id, text, "repeated_spans")
            for doc_id, text in enumerate(expected_texts)
        ],
    )


@pytest.mark.parametrize("min_words", [None, 51])
def test_empty_input_yields_no_spans(spark, min_words):
    assert remove_repeated_spans(documents(spark, []), min_words=min_words).isEmpty()
