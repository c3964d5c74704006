"""Tests for the predefined plans and the corpus pipeline, using the dataset and handcrafted documents."""

import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from landfall.llm import plans
from landfall.storage import materialize
from tests.llm.support import prose, read_tokenizer_definition, with_clashing_columns
from tests.support.compare import assert_same_as_sql, assert_same_rows, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def test_word_counts_match_reference_sql(spark, folder):
    decisions = plans.adaptive_quality_rules(spark, folder)
    assert_same_as_sql(
        decisions.drop("kept", "failed_rules"), plans.WORD_COUNTS_SQL, folder
    )
    labelled = decisions.toPandas().merge(pd.read_parquet(f"{folder}/labels.parquet"))
    adaptive = labelled[~labelled.base_failed]
    assert (adaptive.kept == adaptive.quality).mean() > 0.98


def test_url_rules_match_reference_sql(spark, folder):
    decisions = plans.url_filter_decisions(spark, folder)
    assert_same_as_sql(
        decisions.drop("verdict", "block_chance"), plans.URL_RULE_MATCHES_SQL, folder
    )


@pytest.mark.parametrize(
    "plan, label", [(plans.quality_scores, "quality"), (plans.toxicity_scores, "toxic")]
)
def test_classifies_held_out_documents_accurately(spark, data_root, plan, label):
    scored = plan(spark, str(data_root / "sf0.1")).toPandas()
    assert (
        scored.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id]
    ).all()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(data_root / "sf0.1/labels.parquet")
    )
    assert (held_out.predicted == held_out[label]).mean() > 0.98


def test_main_text_starts_with_heading_and_excludes_footer(spark, folder):
    extracted = plans.main_text_extraction(spark, folder).toPandas()
    pages = extracted.merge(pd.read_parquet(f"{folder}/pages.parquet"), how="right")
    assert (pages.text.str[:1] == pages.html.str.extract(r"<h1>\s*(.)")[0]).all()
    assert (
        not pages.text.str.contains("©").any()
        and (pages.text.str.len() == pages.n_chars).all()
    )


@pytest.fixture(scope="module")
def good_texts(folder) -> list[str]:
    """Return dataset texts that are labelled high quality and share no line with another document."""
    docs = pd.read_parquet(f"{folder}/documents.parquet")
    lines = docs.text.str.split("\n").explode()
    docs = docs[~lines.duplicated(keep=False).groupby(level=0).any()]
    high_quality = docs.merge(pd.read_parquet(f"{folder}/labels.parquet")).query(
        "quality == 1"
    )
    items = pd.read_parquet(f"{folder}/benchmark.parquet").text
    return [
        t
        for t in high_quality.text
        if len(t) > 1000 and not any(i[20:60] in t for i in items)
    ]


def test_every_stage_takes_effect_and_handles_edge_case_rows(spark, folder, good_texts):
    clean, duplicated, first, second, contaminated, passage, without_id, *_ = good_texts
    item = pd.read_parquet(f"{folder}/benchmark.parquet").text[0]
    texts = {
        1: clean,
        # Synthetic low-quality text.
        2: clean.upper().replace(" ", "!! "),
        3: duplicated,
        4: duplicated.replace(" ", "  ", 1),
        5: f"{first}0{passage}",
        6: f"{passage}1{second}",
        7: f"{contaminated} {item}",
        8: None,
        9: "",
        None: without_id,
    }
    rows = [
        (doc_id, text, None, None, 0) for doc_id, text in [*texts.items(), (1, clean)]
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "score", "length"
    )

    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    remaining_ids = []
    for _, stage in filters:
        docs, input_dtypes = materialize(stage(spark, docs, folder)), docs.dtypes
        assert docs.dtypes == input_dtypes
        remaining_ids.append(
            sorted(n for (n,) in collect_rows(docs, "doc_id") if n not in (None, 8, 9))
        )
    assert remaining_ids == [
        [1, 1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 6],
    ]
    assert docs.where("n_chars != length(text)").isEmpty()

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, packed in collect_rows(
        pack(spark, docs, folder).sort("piece"), "doc_id", "token_ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(packed, "<u4").tolist()
    expected = {
        1: clean,
        3: duplicated,
        5: f"{first}0",
        6: f"1{second}",
        None: without_id,
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.keep_one_of_near_copies, {0, 2}),
        (corpus_pipeline.cut_repeated_passages, {2}),
        (corpus_pipeline.drop_benchmark_leaks, {0, 1, 2}),
        (corpus_pipeline.pack_into_sequences, {0, 1, 2}),
    ],
)
def test_downstream_stages_handle_null_empty_and_long_texts(spark, folder, stage, kept):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([None, "", prose(100_000, 1)])
    ]
    result = stage(spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), folder)
    assert {doc_id for (doc_id,) in collect_rows(result, "doc_id")} == kept


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, folder
):
    over_limit, at_limit = (
        " ".join(map(str, numbers)) for numbers in (range(51), range(100, 150))
    )
    texts = [
        f"a {over_limit} b",
        f"c {over_limit} d",
        f"e {at_limit} f",
        f"g {at_limit} h",
    ]
    docs = spark.createDataFrame(
        [(n, t, None, None, 0) for n, t in enumerate(texts)], DOCUMENT_SCHEMA
    )
    deduplicated = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert sorted(text for (text,) in collect_rows(deduplicated, "text")) == [
        "a  b",
        "c  d",
        *texts[2:],
    ]


def test_deduplication_reports_byte_level_and_combined_results(spark, tmp_path):
    over_limit, at_limit = (
        " ".join(map(str, numbers)) for numbers in (range(51), range(100, 150))
    )
    long_span = "é".join(map(str, range(200, 300)))
    # Each case is (input text, text after the 400-byte rule, text after both the byte and word rules).
    cases = [
        (f"a {over_limit} b", f"a {over_limit} b", "a  b"),
        (f"c {over_limit} d{long_span}e", f"c {over_limit} de", "c  de"),
        (f"f{long_span}g", "fg", "fg"),
        (f"h {at_limit} i",) * 3,
        (f"j {at_limit} k",) * 3,
        (None, "", ""),
    ]
    rows = [(n, text, None, None, 0) for n, (text, *_) in enumerate(cases)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for n, case in enumerate(cases):
        raw, byte_deduped, cleaned = ((text or "").encode() for text in case)
        byte_stats = (
            len(raw) - len(byte_deduped),
            int(byte_deduped != raw),
            sha256(byte_deduped).hexdigest(),
        )
        expected.append(
            (n, len(raw), *byte_stats, len(raw) - len(cleaned), cleaned.decode())
        )
    assert_same_rows(plans.suffix_array_dedup(spark, str(tmp_path)), expected)


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        df.limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
