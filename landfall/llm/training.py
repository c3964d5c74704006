"""Shared classifier utilities: size-limited sampling of labelled rows and the sigmoid function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import quoted
from landfall.llm.texts import sanitize_text

NUM_FOLDS = 5


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row is in the 20% test split, based on the CRC-32 of its id as a string."""
    return (
        F.crc32(F.col(quoted(id_column)).cast("string").cast("binary")) % NUM_FOLDS == 0
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids and return their ``turn, label, text``.

    ``turn`` is the hash of the id and determines the sampling order. Null ids and labels other
    than 0 and 1 are ignored. An id with multiple labels gets the maximum, and an id with multiple
    texts is deduplicated to one row.
    """
    doc_id = F.col(quoted(id_column))
    label = F.col(quoted(label_column)).try_cast("int")
    sampled_labels = (
        labels.filter(doc_id.isNotNull() & label.isin(0, 1))
        .groupBy(doc_id.alias("id"))
        .agg(F.max(label).alias("label"))
        .withColumn("turn", F.xxhash64("id"))
        .orderBy("turn")
        .limit(max_rows)
    )
    texts = docs.select(doc_id.alias("id"), F.col(quoted(text_column)).alias("text"))
    sample = texts.join(F.broadcast(sampled_labels), "id")
    return sample.groupBy("turn", "label").agg(
        F.max(sanitize_text("text")).alias("text")
    )
