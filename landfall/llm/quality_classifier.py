"""Document quality scoring with boosted trees over document-level text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import to_list_array
from landfall.llm.boosted_trees import BoostedTrees
from landfall.llm.texts import TextBatch, HashedWords, map_texts, sanitize_text
from landfall.llm.training import sample_labelled_docs

MAX_TRAINING_ROWS = 30_000
MIN_QUALITY = 0.3

# The fraction of a text's bytes in each class is used as a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\x0b\x0c\r",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~=+_\\",
    "bars": b"|",
    "brackets": b"<>{}[]()",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
# Word n-gram sizes for the repeated n-gram fraction features.
REPEAT_NGRAM_SIZES = (1, 2, 5)
STATISTIC_NAMES = (
    *BYTE_CLASSES,
    *(f"repeated_{size}_grams" for size in REPEAT_NGRAM_SIZES),
    "bytes",
    "words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "words_ending_in_a_mark",
    "doubled_words",
    "words_per_line",
    "repeated_lines",
)


@dataclass(frozen=True)
class QualityClassifier:
    trees: BoostedTrees

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        labels: DataFrame,
        *,
        label_column: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityClassifier:
        """Train on up to ``max_rows`` documents labelled 0 (low quality) or 1 in ``labels``.

        Only their statistics are collected to the driver. Null labels and ids are ignored, and
        duplicate ids count once. With no labelled rows, every text scores 0.5.
        """

        def extract_features(texts: pa.Array) -> pa.Array:
            return to_list_array(
                np.full(len(texts), len(STATISTIC_NAMES)),
                compute_text_statistics(texts).ravel(),
            )

        sample_df = sample_labelled_docs(
            docs_df, labels, label_column, max_rows, id_column, text_column
        )
        statistics = map_texts(F.col("text"), extract_features, "array<double>").alias(
            "statistics"
        )
        table = sample_df.select("turn", "label", statistics).toArrow().sort_by("turn")
        features = table["statistics"].combine_chunks().flatten().to_numpy()
        return cls(
            BoostedTrees.fit(
                features.reshape(-1, len(STATISTIC_NAMES)), table["label"].to_numpy()
            )
        )

    def score(self, text_column: str = "text") -> Column:
        """Return the probability of high quality, scored per text. Null is treated as empty."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.trees.predict(compute_text_statistics(texts)))

        return map_texts(sanitize_text(text_column), predict_batch, "double")

    def keep_good(
        self,
        docs_df: DataFrame,
        min_score: float = MIN_QUALITY,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with all columns unchanged."""
        return docs_df.filter(self.score(text_column) >= min_score)


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTIC_NAMES`` features per text. Ratios with a zero denominator are 0."""
    texts = TextBatch.of(column)
    byte_lengths = np.diff(texts.bounds)
    data = texts.data
    starts, ends = texts.runs(data > ord(" "))
    words = HashedWords(texts, starts, ends)
    lines = HashedWords(texts, *texts.runs(data != ord("\n")))

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(byte_lengths)) / np.maximum(
            words.counts, 1
        )

    matches_previous = np.zeros(len(starts), bool)
    matches_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        np.diff(words.owners) == 0
    )
    features = {
        **dict(
            zip(BYTE_CLASSES, _count_byte_classes(texts) / np.maximum(byte_lengths, 1))
        ),
        **{
            f"repeated_{size}_grams": _repeated_ngram_fraction(words, size)
            for size in REPEAT_NGRAM_SIZES
        },
        "bytes": byte_lengths,
        "words": words.counts,
        "mean_word_bytes": average_over_words(ends - starts),
        "short_words": average_over_words(ends - starts <= 3),
        "long_words": average_over_words(ends - starts >= 20),
        "words_ending_in_a_mark": average_over_words(
            np.isin(data[ends - 1], _to_byte_array(string.punctuation))
        ),
        "doubled_words": average_over_words(matches_previous),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "repeated_lines": _repeated_ngram_fraction(lines, 1),
    }
    return np.column_stack([features[name] for name in STATISTIC_NAMES])


def _to_byte_array(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


def _count_byte_classes(texts: TextBatch) -> np.ndarray:
    byte_arrays = np.split(texts.data, texts.bounds[1:-1])
    counts = np.array(
        [np.bincount(byte_array, minlength=256) for byte_array in byte_arrays]
    )
    return np.array(
        [
            counts[:, list(class_bytes)].sum(axis=1)
            for class_bytes in BYTE_CLASSES.values()
        ]
    )


def _repeated_ngram_fraction(tokens: HashedWords, ngram_size: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that duplicate an earlier one in the same text."""
    hashes, ngram_starts = tokens.grams(range(ngram_size))
    # Pack the text index into the high bits so a single sort groups duplicates within each text.
    index_bits = np.uint64(len(tokens.counts).bit_length())
    text_indices = tokens.owners[ngram_starts].astype(np.uint64)
    keys = np.sort(text_indices << (64 - index_bits) | hashes >> index_bits)
    duplicate_text_indices = (
        keys[1:][keys[1:] == keys[:-1]] >> (64 - index_bits)
    ).astype(np.intp)
    duplicate_counts = np.bincount(duplicate_text_indices, minlength=len(tokens.counts))
    return duplicate_counts / np.maximum(tokens.counts - ngram_size + 1, 1)
