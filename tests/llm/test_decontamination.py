import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import alignment, decontamination, frames
from landfall.llm.alignment import (
    GAP_SCORE,
    MATCH_SCORE,
    MISMATCH_SCORE,
    find_best_local_alignment,
)
from landfall.llm.decontamination import drop_contaminated, score_contamination
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    replace_words,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    prose(size, f"item {size}").replace("\n", " ") for size in (16, 30, 45, 200)
]


def reference_score(item, passage) -> int:
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = table[i, j] + (
            MATCH_SCORE if item[i] == passage[j] else MISMATCH_SCORE
        )
        table[i + 1, j + 1] = max(
            0, diagonal, table[i, j + 1] + GAP_SCORE, table[i + 1, j] + GAP_SCORE
        )
    return table.max()


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = find_best_local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@given(
    st.lists(st.integers(0, 5), max_size=12), st.lists(st.integers(0, 8), max_size=25)
)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert alignment.score_upper_bound(
        np.array(item), np.array(passage)
    ) >= reference_score(item, passage)


def within(text: str, seed) -> str:
    return f"{prose(50, seed)} {text} {prose(70, f'after {seed}')}"


@pytest.fixture(scope="module")
def benchmark(spark):
    edge_cases = [
        (7, None),
        (8, ""),
        (9, "two words"),
        (10, BENCHMARK_ITEMS[1]),
        (0, BENCHMARK_ITEMS[0]),
    ]
    return spark.createDataFrame(
        [*enumerate(BENCHMARK_ITEMS), *edge_cases, (None, prose(20, "no id"))],
        BENCHMARK_SCHEMA,
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_flags_verbatim_and_edited_leaks_and_keeps_clean_documents(
    spark, benchmark, monkeypatch, broadcast
):
    for module in () if broadcast else (decontamination, frames):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 0)
    words = BENCHMARK_ITEMS[2].split()
    leaks = {
        BENCHMARK_ITEMS[0]: 0,
        within(BENCHMARK_ITEMS[1], 1): 1,
        within(f"“{BENCHMARK_ITEMS[1].upper().replace(' ', ' —\n')}”", 2): 1,
        within(replace_words(BENCHMARK_ITEMS[2], 5, 3), 3): 2,
        within(
            " ".join(words[:12] + ["one", "more"] + words[12:25] + words[28:]), 4
        ): 2,
        within(" ".join(BENCHMARK_ITEMS[3].split()[90:125]), 5): 3,
        prose(60_000, "very long") + " " + BENCHMARK_ITEMS[0]: 0,
        within(prose(20, "no id"), 6): None,
    }
    clean_texts = [
        None,
        "",
        "two words",
        within(" ".join(words[:7]), 7),
        " ".join(words[::-1]),
    ]
    clean_texts += [prose(300, seed) for seed in range(30)]
    rows = list(enumerate([*leaks, *clean_texts]))
    rows += [rows[1], (1, "clean under a leak's id"), (None, BENCHMARK_ITEMS[0])]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "score", "gram"
    )

    scored = score_contamination(docs, benchmark)

    expected = [(doc_id, leaks[text]) for doc_id, text in rows if text in leaks]
    assert_same_rows(
        scored.filter("contaminated").select("doc_id", "item_id"), expected
    )
    verbatim = scored.filter("doc_id = 1 AND contaminated").select(
        "score", "first_word", "end_word"
    )
    assert_same_rows(verbatim, [(1.0, 50, 80)] * 2)
    assert_same_rows(
        drop_contaminated(docs, benchmark),
        [row for row in collect_rows(docs) if row[1] not in leaks],
    )


def test_skips_frequent_phrase_as_seed_but_detects_frequent_leak(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "RARE_COUNT", 5)
    phrase = "which of the following is true"
    items = spark.createDataFrame(
        [(0, f"{phrase} {BENCHMARK_ITEMS[0]}"), (1, BENCHMARK_ITEMS[1])],
        BENCHMARK_SCHEMA,
    )
    texts = [
        within(phrase if seed % 2 else BENCHMARK_ITEMS[1], seed) for seed in range(60)
    ]
    scored = score_contamination(documents(spark, texts), items)
    assert_same_rows(scored.select("item_id", "score"), [(1, 1.0), (None, 0.0)] * 30)


def test_shared_template_alone_matches_no_item(spark):
    template = "answer the question below in one word"
    items = [(n, f"{template} {prose(20, f'item {n}')}") for n in range(30)]
    docs = documents(spark, [within(template, 1), within(items[7][1], 2)])
    scored = score_contamination(docs, spark.createDataFrame(items, BENCHMARK_SCHEMA))
    assert_same_rows(scored.select("item_id", "score"), [(None, 0.0), (7, 1.0)])


@pytest.mark.parametrize("distinct_texts", [1, 2000])
def test_detects_edited_and_partial_leaks_in_thousands_of_documents(
    spark, distinct_texts
):
    # These synthetic leaks retain fewer than half of their benchmark items' trigrams.
    leaks = replace_words(BENCHMARK_ITEMS[2], 5, 3), " ".join(
        BENCHMARK_ITEMS[3].split()[90:125]
    )
    items = spark.createDataFrame(list(enumerate(BENCHMARK_ITEMS)), BENCHMARK_SCHEMA)
    texts = [within(leak, n % distinct_texts) for leak in leaks for n in range(2000)]
    contaminated = score_contamination(documents(spark, texts), items).filter(
        "contaminated"
    )
    assert_same_rows(contaminated.groupBy("item_id").count(), [(2, 2000), (3, 2000)])


def test_detects_leaked_passage_shared_by_many_items(spark):
    items = [
        (n, f"{BENCHMARK_ITEMS[2]} {prose(80, f'question {n}')}") for n in range(30)
    ]
    docs = documents(spark, [within(BENCHMARK_ITEMS[2], 1)])
    scored = score_contamination(docs, spark.createDataFrame(items, BENCHMARK_SCHEMA))
    assert_same_rows(scored.select("item_id", "score"), [(0, 1.0)])


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert score_contamination(documents(spark, []), benchmark).isEmpty()
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark.limit(0)
    ).count() == len(BENCHMARK_ITEMS)
