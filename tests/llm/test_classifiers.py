"""The texts, the insults and the junk here are all made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.boosted_trees import BoostedTrees
from landfall.llm.ftrl import Ftrl
from landfall.llm.quality_classifier import (
    STATISTIC_NAMES,
    QualityClassifier,
    compute_text_statistics,
)
from landfall.llm.toxicity import ToxicityClassifier
from landfall.llm.training import sample_labelled_docs, sigmoid
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows

LABEL_SCHEMA = "doc_id bigint, label int"
LOW_QUALITY_TRANSFORMS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:5] * 30),
]


def train_model(spark, classifier_cls, examples, **train_options):
    """Train a model on ``(text, label)`` examples, adding null, duplicate and unmatched rows."""
    texts = list(enumerate(text for text, _ in examples))
    labels = list(enumerate(label for _, label in examples))
    docs_df = spark.createDataFrame(
        [*texts, *texts[:3], (None, "x"), (-1, "y")], DOCUMENT_SCHEMA
    )
    labels_df = spark.createDataFrame(
        [*labels, *labels[:3], (None, 1), (-1, None), (-2, 1)], LABEL_SCHEMA
    )
    docs_df = with_clashing_columns(docs_df, "label", "turn", "id")
    return classifier_cls.train(
        docs_df, labels_df, label_column="label", **train_options
    )


def score_texts(spark, model, texts) -> np.ndarray:
    return documents(spark, texts).select(model.score()).toArrow()[0].to_numpy()


def test_sample_is_bounded_and_deduplicated_by_id(spark):
    docs_df = spark.createDataFrame(
        [(n % 50, f"text {n}") for n in range(100)], DOCUMENT_SCHEMA
    )
    labels_df = spark.createDataFrame(
        [(n % 50, n // 50) for n in range(150)], LABEL_SCHEMA
    )
    sample_df = sample_labelled_docs(docs_df, labels_df, "label", 20)
    assert_same_rows(sample_df.groupBy("label").count(), [(1, 20)])
    assert_same_rows(
        sample_labelled_docs(docs_df.repartition(5), labels_df, "label", 20),
        collect_rows(sample_df),
    )


def test_ftrl_zeroes_noise_feature_weights():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 2000)
    examples = [np.unique([label, *rng.integers(2, 300, 10)]) for label in labels]
    weights, bias = Ftrl(l1=2, dropout=0).fit(examples, labels, 300)
    assert bias + weights[0] < -3 < 3 < bias + weights[1]
    dense_weights, _ = Ftrl(l1=0, dropout=0).fit(examples, labels, 300)
    assert np.count_nonzero(weights) < 15 < np.count_nonzero(dense_weights)


def make_toxicity_example(seed: int) -> tuple[str, int]:
    """Build an example with a toxic unigram, bigram or skip-gram, or a similar harmless one."""
    filler = words(3, f"filler {seed}")
    toxic = ["You GLORPH!", "mud eater", f"drop {filler[0]} dead"]
    harmless = ["", f"eater {' '.join(filler)} mud", f"dead {' '.join(filler)} drop"]
    label = seed % 2
    return (
        f"{prose(20, seed)} {(harmless, toxic)[label][seed % 3]} {prose(20, -seed)}",
        label,
    )


def test_toxicity_classifier_learns_unigrams_bigrams_and_skip_grams(spark):
    model = train_model(
        spark,
        ToxicityClassifier,
        [make_toxicity_example(seed) for seed in range(600)] + [(None, 0)],
    )
    texts, labels = zip(*(make_toxicity_example(seed) for seed in range(1000, 1300)))
    assert ((score_texts(spark, model, texts) >= 0.5) == labels).mean() > 0.97
    assert len(model.features) < 100 and (model.weights > 0).all()

    text_with_toxic_suffix = " ".join(f"w{n}" for n in range(200_000)) + " you glorph"
    edge_cases = [
        None,
        "",
        " \n",
        "drop",
        "it dead",
        text_with_toxic_suffix,
        texts[1],
        texts[1],
    ]
    scores = score_texts(spark, model, edge_cases)
    assert scores[0] == scores[1] == scores[2] == sigmoid(model.bias)
    assert (scores >= 0.5).tolist() == [False] * 5 + [True] * 3
    docs_df = with_clashing_columns(documents(spark, edge_cases), "score")
    assert_same_rows(model.keep_harmless(docs_df), collect_rows(docs_df)[:5])


def test_boosted_trees_match_naive_traversal_and_learn_feature_interaction():
    rows = np.random.default_rng(3).normal(size=(3000, 5))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 3] > -0.2)).astype(int)
    model = BoostedTrees.fit(rows[:2000], labels[:2000])
    assert ((model.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.96

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    margins = [
        model.base_margin + sum(traverse_tree(row, *tree) for tree in trees)
        for row in rows[:40]
    ]
    assert model.predict(rows[:40]) == pytest.approx(sigmoid(np.array(margins)))


def test_text_statistics_are_computed_independently_per_document():
    texts = ["Go go go!\nGo go go!\nÉ 12", "", "go", "go", prose(100, 1)]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert (
        batch_stats
        == np.vstack([compute_text_statistics(pa.array([text])) for text in texts])
    ).all()
    assert not batch_stats[1].any()
    expected = {
        "bytes": 25,
        "words": 8,
        "upper_case": 2 / 25,
        "non_ascii": 1 / 25,
        "repeated_1_grams": 3 / 8,
        "repeated_2_grams": 2 / 7,
        "repeated_lines": 1 / 3,
        "words_ending_in_a_mark": 2 / 8,
    }
    assert expected.items() <= dict(zip(STATISTIC_NAMES, batch_stats[0])).items()


def make_quality_example(seed: int) -> tuple[str, int]:
    text = prose(random.Random(seed).randint(10, 300), seed)
    return (text, 1) if seed % 4 else (LOW_QUALITY_TRANSFORMS[seed % 3](text), 0)


def test_quality_classifier_learns_from_text_statistics(spark):
    model = train_model(
        spark,
        QualityClassifier,
        [make_quality_example(seed) for seed in range(400)] + [(None, 0)],
    )
    texts, labels = zip(*(make_quality_example(seed) for seed in range(1000, 1300)))
    assert ((score_texts(spark, model, texts) >= 0.3) == labels).mean() > 0.98

    scores = score_texts(spark, model, [None, "", prose(200_000, "very long")])
    assert scores[0] == scores[1] and ((0 < scores) & (scores < 1)).all()
    text_with_low_quality_suffix = prose(100, 1) + LOW_QUALITY_TRANSFORMS[0](
        prose(100_000, 2)
    )
    docs_df = documents(
        spark, [texts[1], texts[1], texts[0], text_with_low_quality_suffix]
    )
    docs_df = with_clashing_columns(docs_df, "score")
    assert_same_rows(model.keep_good(docs_df), collect_rows(docs_df)[:2])


@pytest.mark.parametrize("kind", [ToxicityClassifier, QualityClassifier])
def test_handles_empty_training_set_single_class_and_empty_input(spark, kind):
    empty_model = train_model(spark, kind, [])
    assert score_texts(spark, empty_model, ["some text", None]).tolist() == [0.5, 0.5]
    assert not len(score_texts(spark, empty_model, []))
    single_class_model = train_model(
        spark, kind, [(prose(20, seed), 1) for seed in range(20)]
    )
    assert score_texts(spark, single_class_model, ["some text"])[0] > 0.9
