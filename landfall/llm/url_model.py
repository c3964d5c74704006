"""Score URLs by the log-likelihood ratio of the rejected class to the accepted class.

Each class has a Markov model that predicts the next byte from up to five preceding bytes. Orders
are interpolated with Witten-Bell smoothing: the more distinct bytes follow a context, the more
weight goes to the next lower order, so the effective order depends on the context's training data.

N-grams are never pruned. Small models are serialized with the tasks, while large models are stored
as a table and joined to the URLs' n-grams. Both strategies produce the same scores.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.names import quoted
from landfall.llm.arrays import (
    to_list_array,
    read_uint64_windows,
    find_sorted,
    ragged_indices,
)
from landfall.llm.frames import join_results
from landfall.llm.texts import (
    TextBatch,
    map_batches,
    map_texts,
    text_bytes,
    text_slices,
)
from landfall.llm.training import NUM_FOLDS
from landfall.operators.joins import broadcast_if_small, join_by_key
from landfall.storage import cached, keeps_only_result, materialize, short_lived_scratch

MAX_CONTEXT_BYTES = 5
# Models with more n-grams than this are stored as a table instead of in memory.
MAX_NGRAMS = 500_000
MIN_ESCAPE_PROBABILITY = float(np.finfo(float).eps)
# Sentinels for the start and end of a URL. These bytes never occur in UTF-8.
BEGIN, END = b"\xff", b"\xfe"
# Number of calibration histogram bins per unit of log-likelihood ratio.
BINS_PER_NAT = 200
NEUTRAL_CALIBRATION_CURVE = np.array([[0.0], [0.5]])

CLASSES = ("accepted", "rejected")


@dataclass(frozen=True)
class UrlModel(ABC):
    """Base class for byte n-gram URL classifiers.

    An n-gram is encoded as an integer, a 1 followed by its bytes, so ``gram >> 8`` is its context.
    ``curve`` is the calibration curve that maps log-likelihood ratios to rejection probabilities.
    """

    curve: np.ndarray

    @abstractmethod
    def with_difference(
        self, df: DataFrame, name: str, url_column: str = "url"
    ) -> DataFrame:
        """Add the per-byte log-likelihood ratio (rejected to accepted), treating null as empty."""

    def with_chance(
        self, df: DataFrame, name: str, url_column: str = "url"
    ) -> DataFrame:
        """Add the rejection probability, calibrated on held-out URLs with similar scores."""
        curve = self.curve

        @F.arrow_udf("double")
        def calibrate(log_ratios: pa.Array) -> pa.Array:
            return pa.array(np.interp(log_ratios, *curve))

        scored = self.with_difference(df, name, url_column)
        return scored.withColumn(name, calibrate.asNondeterministic()(quoted(name)))


@dataclass(frozen=True)
class InMemoryUrlModel(UrlModel):
    """A URL model backed by in-memory arrays.

    For both classes, ``shares`` holds each n-gram's discounted probability and ``escapes`` holds
    each context's escape probability, the weight given to the next lower order.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    def with_difference(
        self, df: DataFrame, name: str, url_column: str = "url"
    ) -> DataFrame:
        return df.withColumn(
            name, map_texts(text_bytes(url_column), self._differences, "double")
        )

    def next_byte_chances(self, longest_ngrams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each n-gram's last byte given its context."""
        probs = np.full((len(longest_ngrams), len(CLASSES)), 1 / 256)
        for ngrams in _suffixes(longest_ngrams):
            found, indices = find_sorted(self.contexts, ngrams >> 8)
            probs[found] *= self.escapes[indices]
            found, indices = find_sorted(self.grams, ngrams)
            probs[found] += self.shares[indices]
        return probs

    def _differences(self, urls: pa.Array) -> pa.Array:
        url_indices, ngrams = _extract_longest_ngrams(urls)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        logp_accepted, logp_rejected = np.log(self.next_byte_chances(unique_ngrams)).T
        return pa.array(
            np.bincount(url_indices, (logp_rejected - logp_accepted)[inverse])
            / np.bincount(url_indices)
        )


@dataclass(frozen=True)
class DistributedUrlModel(UrlModel):
    """A URL model backed by ``shares``, a ``gram, accepted, rejected`` probability table."""

    shares: DataFrame

    def with_difference(
        self, df: DataFrame, name: str, url_column: str = "url"
    ) -> DataFrame:
        urls = df.select(text_bytes(url_column).alias("url"))
        log_ratios = _compute_log_ratios_by_join(urls, self).toDF("key", name)
        return join_results(df, _url_key(text_bytes(url_column)), log_ratios)

    def next_byte_chances(self, longest_ngrams: DataFrame) -> DataFrame:
        """Return each distinct n-gram's last-byte probabilities as ``gram, accepted, rejected``.

        Each order is joined only to the next lower one, so no join key has more than 256 rows.
        """
        ngram = F.col("gram")
        orders = range(1, MAX_CONTEXT_BYTES + 2)

        def get_suffix(order: int) -> Column:
            return ngram % 256**order + 256**order

        def compute_escape_prob(name: str) -> Column:
            return F.greatest(1 - F.sum(name), F.lit(MIN_ESCAPE_PROBABILITY)).alias(
                name
            )

        def interpolate(name: str, lower_order_prob: Column) -> Column:
            backoff_prob = lower_order_prob * F.coalesce(
                F.col("escapes")[name], F.lit(1.0)
            )
            return (backoff_prob + F.zeroifnull(name)).alias(name)

        context = F.shiftright(ngram, 8).alias("context")
        escape_probs = self.shares.groupBy(context).agg(
            F.struct(*map(compute_escape_prob, CLASSES)).alias("escapes")
        )
        suffixes = F.explode(F.array(*map(get_suffix, orders))).alias("gram")
        required_ngrams = (
            longest_ngrams.select(ngram).distinct().select(suffixes).distinct()
        )
        ngram_probs = required_ngrams.join(self.shares, "gram", "left").select(
            "*", context
        )
        smoothing_terms = materialize(
            ngram_probs.join(escape_probs, "context", "left").drop("context")
        )

        def filter_by_order(order: int) -> DataFrame:
            return smoothing_terms.filter(ngram.between(256**order, 2 * 256**order - 1))

        probs = filter_by_order(1).select(
            ngram, *(interpolate(name, F.lit(1 / 256)) for name in CLASSES)
        )
        for order in orders[1:]:
            lower_order = probs.select(
                ngram.alias("suffix"), F.struct(*CLASSES).alias("shorter")
            )
            joined = (
                filter_by_order(order)
                .withColumn("suffix", get_suffix(order - 1))
                .join(lower_order, "suffix")
            )
            probs = joined.select(
                ngram, *(interpolate(n, F.col("shorter")[n]) for n in CLASSES)
            )
        return probs.withColumn("gram", ngram - 256 ** orders[-1])


def train_url_model(
    examples: DataFrame,
    *,
    url_column: str = "url",
    rejected_column: str = "rejected",
    max_grams: int = MAX_NGRAMS,
) -> UrlModel:
    """Train a model on all rows that have a boolean label, without pruning n-grams.

    Rows are split 80/20 into training and calibration sets by URL hash, so duplicates never leak
    across the split. If the calibration set is missing either class, every URL gets 0.5.

    A model with more than ``max_grams`` n-grams is stored as a table in the shared folder.
    """
    label = F.col(quoted(rejected_column)).cast("int")
    labelled = examples.filter(label.isNotNull())
    labelled = labelled.select(
        F.col(quoted(url_column)).alias("url"), label.alias("label")
    )
    held_out = F.pmod(F.xxhash64("url"), F.lit(NUM_FOLDS)) == 0
    model = _train_uncalibrated_model(labelled.filter(~held_out), max_grams)
    with short_lived_scratch():
        scored = model.with_difference(labelled.filter(held_out), "difference")
        binned = scored.groupBy(F.round(F.col("difference") * BINS_PER_NAT))
        histogram = sorted(binned.agg(F.sum("label"), F.count("*")).collect())
    return replace(
        model, curve=_fit_calibration_curve(np.array(histogram).reshape(-1, 3))
    )


def _extract_longest_ngrams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the URL index and the highest-order n-gram ending at each byte and end sentinel."""
    padded = TextBatch.of(
        pc.binary_join_element_wise(BEGIN * MAX_CONTEXT_BYTES, urls, END, b"")
    )
    url_indices, offsets = ragged_indices(np.diff(padded.bounds) - MAX_CONTEXT_BYTES)
    windows = read_uint64_windows(padded.data)[
        padded.bounds[url_indices] + offsets
    ].byteswap()
    return url_indices, (windows >> np.uint64(8 * (7 - MAX_CONTEXT_BYTES))).view(
        np.int64
    )


def _suffixes(longest_ngrams: np.ndarray) -> Iterator[np.ndarray]:
    for order in range(1, MAX_CONTEXT_BYTES + 2):
        yield longest_ngrams % 256**order + 256**order


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sum_by_ngram(ngrams: np.ndarray, weights: list) -> tuple[np.ndarray, list]:
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return unique_ngrams, [
            np.bincount(inverse, w).astype(np.int64) for w in weights
        ]

    for batch in batches:
        for chunk in text_slices(batch["url"]):
            url_indices, ngrams = _extract_longest_ngrams(batch["url"][chunk])
            labels = batch["label"][chunk].to_numpy()[url_indices]
            longest_ngrams, counts = sum_by_ngram(ngrams, [1 - labels, labels])
            for suffixes in _suffixes(longest_ngrams):
                unique_suffixes, totals = sum_by_ngram(suffixes, counts)
                yield pa.record_batch([unique_suffixes, *totals], ["gram", *CLASSES])


def _train_uncalibrated_model(df: DataFrame, max_grams: int) -> UrlModel:
    with cached(_compute_ngram_probabilities(df)) as probs:
        if probs.count() > max_grams:
            return DistributedUrlModel(NEUTRAL_CALIBRATION_CURVE, materialize(probs))
        return InMemoryUrlModel(
            NEUTRAL_CALIBRATION_CURVE,
            *_build_smoothing_arrays(probs.toArrow().sort_by("gram")),
        )


def _compute_ngram_probabilities(df: DataFrame) -> DataFrame:
    """Return every n-gram's Witten-Bell discounted probability given its context, per class."""
    counts = (
        df.select(text_bytes("url").alias("url"), "label")
        .transform(
            map_batches, _count_ngrams, "gram bigint, accepted bigint, rejected bigint"
        )
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in CLASSES))
    )

    def compute_discounted_prob(name: str) -> Column:
        # Each window partition has at most 256 rows, one per byte that follows the context.
        context_window = Window.partitionBy(F.shiftright("gram", 8))
        total_plus_distinct = F.sum(F.col(name) + F.sign(name)).over(context_window)
        return (F.col(name) / F.greatest(total_plus_distinct, F.lit(1))).alias(name)

    return counts.select("gram", *map(compute_discounted_prob, CLASSES))


def _build_smoothing_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
    ngrams = table["gram"].to_numpy()
    probs = np.column_stack([table[name].to_numpy() for name in CLASSES])
    contexts, inverse = np.unique(ngrams >> 8, return_inverse=True)
    escape_probs = 1 - np.column_stack([np.bincount(inverse, p) for p in probs.T])
    return ngrams, probs, contexts, escape_probs.clip(min=MIN_ESCAPE_PROBABILITY)


def _url_key(url: Column) -> Column:
    return F.unhex(F.md5(url))


@keeps_only_result
def _compute_log_ratios_by_join(
    urls: DataFrame, model: DistributedUrlModel
) -> DataFrame:
    """Return each distinct URL's hash and per-byte log-likelihood ratio as ``key, difference``."""
    url = F.col("url")
    ngram_counts = map_texts(
        url, _count_ngrams_per_url, "array<struct<gram:bigint,times:bigint>>"
    )
    ngrams = materialize(urls.distinct()).select(
        _url_key(url).alias("key"), F.inline(ngram_counts)
    )
    log_ratio = (F.log("rejected") - F.log("accepted")).alias("ratio")
    log_ratios = materialize(model.next_byte_chances(ngrams).select("gram", log_ratio))
    mean_log_ratio = (F.sum(F.col("times") * F.col("ratio")) / F.sum("times")).alias(
        "difference"
    )
    joined = join_by_key(ngrams, broadcast_if_small(log_ratios), ["gram"], "inner")
    return joined.groupBy("key").agg(mean_log_ratio)


def _count_ngrams_per_url(urls: pa.Array) -> pa.Array:
    """Return each URL's distinct highest-order n-grams with their counts."""
    url_indices, ngrams = _extract_longest_ngrams(urls)
    unique_ngrams, ngram_ids = np.unique(ngrams, return_inverse=True)
    pair_keys, counts = np.unique(
        url_indices * len(unique_ngrams) + ngram_ids, return_counts=True
    )
    url_indices, ngram_ids = np.divmod(pair_keys, len(unique_ngrams))
    entries = pa.StructArray.from_arrays(
        [unique_ngrams[ngram_ids], counts], ["gram", "times"]
    )
    return to_list_array(np.bincount(url_indices, minlength=len(urls)), entries)


def _fit_calibration_curve(histogram: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression to ``bin, rejected, total`` rows in ascending bin order.

    Adjacent bins are pooled wherever the rejection rate would decrease (pool adjacent violators).
    """
    _, rejected, total = histogram.sum(axis=0)
    if rejected in (0, total):
        return NEUTRAL_CALIBRATION_CURVE
    pools = []
    for last_bin, rejected, total in histogram.tolist():
        first_bin = last_bin
        while pools and pools[-1][2] * total >= rejected * pools[-1][3]:
            first_bin, _, prev_rejected, prev_total = pools.pop()
            rejected = rejected + prev_rejected
            total = total + prev_total
        pools.append((first_bin, last_bin, rejected, total))
    edges, rejected, total = np.split(np.array(pools), [2, 3], axis=1)
    return np.array([edges.ravel() / BINS_PER_NAT, np.repeat(rejected / total, 2)])
