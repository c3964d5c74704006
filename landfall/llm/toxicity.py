"""Toxicity scoring using sparse logistic regression over hashed word n-grams and skip-grams.

Features are binary and weights are non-negative, so an insult contributes equally regardless of
document length, and adding non-toxic text cannot dilute the score.

Training has two steps. Spark counts each feature in the sample by label and selects those associated
with toxic texts. FTRL-proximal then fits their weights, and L1 regularization zeroes most of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import to_list_array, find_sorted
from landfall.llm.ftrl import Ftrl
from landfall.llm.texts import (
    HashedWords,
    map_batches,
    map_texts,
    text_slices,
    sanitize_text,
)
from landfall.llm.training import sample_labelled_docs, sigmoid
from landfall.storage import materialize, short_lived_scratch

MAX_TRAINING_ROWS = 10_000
MAX_FEATURES = 2**16
TOXICITY_THRESHOLD = 0.5

# Word prefixes of these byte lengths are also features, so that inflected forms match.
STEM_BYTES = (4, 6)
# Word offsets for pair features: bigrams, and skip-grams that skip one word.
PAIR_OFFSETS = ((0, 1), (0, 2))
# G-statistic thresholds for feature selection. Pairs far outnumber words, so more pass by chance.
MIN_WORD_G_STATISTIC = 7.0
MIN_PAIR_G_STATISTIC = 20.0
PREFILTER_SLOTS = 2**20


@dataclass(frozen=True)
class ToxicityClassifier:
    """Sparse linear classifier storing feature hashes in ascending order and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label_column: str = "toxic",
        max_rows: int = MAX_TRAINING_ROWS,
        max_features: int = MAX_FEATURES,
        learner: Ftrl = Ftrl(monotone=True),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> ToxicityClassifier:
        """Train on up to ``max_rows`` documents labelled 1 (toxic) or 0 in ``labels``.

        The model has at most ``max_features`` weights. Null labels and ids are ignored, and
        duplicate ids count once. If there are no labelled rows, every text scores 0.5.
        """
        with short_lived_scratch():
            sample = materialize(
                sample_labelled_docs(
                    docs, labels, label_column, max_rows, id_column, text_column
                )
            )
            features = _select_features(sample, max_features)

            def vectorize(texts: pa.Array) -> pa.Array:
                doc_indices, feature_indices = _find_feature_occurrences(
                    texts, features
                )
                return to_list_array(
                    np.bincount(doc_indices, minlength=len(texts)),
                    feature_indices.astype(np.int32),
                )

            active_features = map_texts(F.col("text"), vectorize, "array<int>").alias(
                "present"
            )
            training_table = (
                sample.select("turn", "label", active_features)
                .toArrow()
                .sort_by("turn")
            )

        examples = [row.values.to_numpy() for row in training_table["present"]]
        weights, bias = learner.fit(
            examples, training_table["label"].to_numpy(), len(features)
        )
        return cls(features[weights != 0], weights[weights != 0], bias)

    def score(self, text_column: str = "text") -> Column:
        """Return each text's toxicity probability, independent of other rows. Null counts as empty."""
        features = self.features
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            doc_indices, feature_indices = _find_feature_occurrences(texts, features)
            return pa.array(
                sigmoid(
                    bias
                    + np.bincount(doc_indices, weights[feature_indices], len(texts))
                )
            )

        return map_texts(sanitize_text(text_column), score_batch, "double")

    def keep_harmless(
        self,
        docs: DataFrame,
        threshold: float = TOXICITY_THRESHOLD,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        return docs.filter(self.score(text_column) < threshold)


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every feature occurrence. Only pair hashes are odd."""
    words = HashedWords.normalized(texts)
    word_features = [words.grams((0,)), *map(words.stems, STEM_BYTES)]
    tagged_features = [
        (hashes << 1, word_indices) for hashes, word_indices in word_features
    ]
    tagged_features += [
        (hashes << 1 | 1, word_indices)
        for hashes, word_indices in map(words.grams, PAIR_OFFSETS)
    ]
    hashes, word_indices = map(np.concatenate, zip(*tagged_features))
    return words.owners[word_indices], hashes.view(np.int64)


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, feature index) pairs for ``features`` found in ``texts``."""
    doc_indices, hashes = _hash_features(texts)
    prefilter = np.zeros(PREFILTER_SLOTS, bool)
    prefilter[features & (PREFILTER_SLOTS - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (PREFILTER_SLOTS - 1)])
    matches, feature_indices = find_sorted(features, hashes[candidates])
    stride = len(features) + 1
    return np.divmod(
        np.unique(doc_indices[candidates[matches]] * stride + feature_indices), stride
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    # Normalize by bytes, or every common word would correlate with the label that has longer texts.
    bytes_by_label = dict(
        sample.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    nontoxic_total = float(bytes_by_label.get(0, 0))
    toxic_total = float(bytes_by_label.get(1, 0))
    counts = (
        sample.select("label", "text")
        .transform(
            map_batches, _count_features, "feature bigint, texts bigint, toxic bigint"
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    nontoxic_count = F.col("texts") - F.col("toxic")
    toxic_count = F.col("toxic")
    g_statistic = _g_statistic(nontoxic_count, toxic_count, nontoxic_total, toxic_total)
    threshold = F.when(F.col("feature") % 2 == 0, MIN_WORD_G_STATISTIC).otherwise(
        MIN_PAIR_G_STATISTIC
    )
    candidates = counts.filter(
        (toxic_count * nontoxic_total > nontoxic_count * toxic_total)
        & (g_statistic >= threshold)
    )
    top_features = candidates.orderBy(g_statistic.desc(), "feature").limit(max_features)
    return np.sort(top_features.select("feature").toArrow()["feature"].to_numpy())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per slice, both overall and among toxic texts."""
    for batch in batches:
        for batch_slice in text_slices(batch["text"]):
            doc_indices, hashes = _hash_features(batch["text"][batch_slice])
            labels = batch["label"][batch_slice].to_numpy()[doc_indices]
            occurrences = pa.table(
                {"feature": hashes, "text": doc_indices, "label": labels}
            )
            distinct_occurrences = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([])
            counts = distinct_occurrences.group_by(
                "feature", use_threads=False
            ).aggregate([("label", "count"), ("label", "sum")])
            yield from counts.rename_columns(["feature", "texts", "toxic"]).to_batches()


def _g_statistic(
    nontoxic_count: Column,
    toxic_count: Column,
    nontoxic_total: float,
    toxic_total: float,
) -> Column:
    """Compute the G statistic: twice the log-likelihood gain of per-label rates over a pooled rate."""

    def n_log_n(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def log_lik(negatives: Column, positives: Column) -> Column:
        return n_log_n(negatives) + n_log_n(positives) - n_log_n(negatives + positives)

    alt_log_lik = log_lik(nontoxic_count, toxic_count) + log_lik(
        nontoxic_total - nontoxic_count, toxic_total - toxic_count
    )
    return 2 * (alt_log_lik - log_lik(F.lit(nontoxic_total), F.lit(toxic_total)))
