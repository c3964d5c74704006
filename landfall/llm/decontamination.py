"""Detect training documents that contain a verbatim, edited or paraphrased benchmark item.

Every word n-gram of a benchmark item is a seed. A join on the seeds finds candidate positions in
each distinct text, and Smith-Waterman alignment scores the surrounding passages. Candidates with
rare seeds are reported at any score. Those with only common seeds are pruned if an upper bound on
their score rules out contamination, so the verdict never depends on how often a text is duplicated.

Neither the corpus nor the benchmark needs to fit in memory: tasks receive only a bounded-size
bitset, which filters out nearly all non-seed n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.alignment import (
    MATCH_SCORE,
    find_best_local_alignment,
    score_upper_bound,
)
from landfall.llm.arrays import to_list_array, sizes_to_offsets
from landfall.llm.frames import BROADCAST_BYTES, join_results, row_key, temp_column_name
from landfall.llm.texts import HashedWords, map_texts, text_slices, sanitize_text
from landfall.operators.joins import broadcast_if_small, join_by_key
from landfall.storage import keeps_only_result, materialize

SEED_WORDS = 3
MIN_SCORE = 0.5
# A score of 1 requires matching the whole item, or this many words of a longer item.
FULL_SCORE_WORDS = 40
# A seed is rare if it occurs at most max(RARE_COUNT, RARE_FRACTION * document count) times in the
# distinct texts and at most RARE_ITEMS times in the benchmark. Each limit is raised to RARE_MULTIPLE
# times the median count of the item's seeds if that is higher. Rarity only determines whether a
# match below the contamination threshold is reported.
RARE_COUNT = 50
RARE_FRACTION = 0.001
RARE_ITEMS = 20
RARE_MULTIPLE = 4
MAX_FILTER_BLOCKS = 2**22

NGRAMS_TYPE = "array<struct<gram:bigint,position:int>>"
ALIGNMENTS_TYPE = "array<struct<score:double,first_word:int,end_word:int>>"


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_score: float = MIN_SCORE,
    seed_words: int = SEED_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and the best match's ``score, item_id, first_word, end_word``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation.
    The alignment score is normalized to [0, 1] by the score of a perfect match of the whole item,
    or of ``FULL_SCORE_WORDS`` words for longer items. Ties are broken by the lowest item id.

    A document with a null or empty text, or without two seeds from any one item, gets a score of 0
    and a null ``item_id``. A match below ``min_score`` is reported only if it has two rare seeds,
    since common phrases are not evidence of contamination. Items that are null or shorter than a
    seed never match. Ids may be null or duplicated; each row is scored on its own text. Existing
    columns with the output names are overwritten.
    """
    matches = _find_best_matches(
        _texts(docs, id_column, text_column), benchmark, seed_words, min_score
    )
    scored = join_results(docs, _text_key(text_column), matches)
    score = F.coalesce("score", F.lit(0.0))
    return scored.withColumns({"score": score, "contaminated": score >= min_score})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_score: float = MIN_SCORE,
    seed_words: int = SEED_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`score_contamination` would flag, leaving all columns unchanged."""
    join_key = _text_key(text_column)
    score_column = temp_column_name()
    matches = _find_best_matches(
        _texts(docs, id_column, text_column), benchmark, seed_words, min_score
    )
    contaminated = matches.filter(F.col("score") >= min_score)
    flagged = join_results(
        docs, join_key, contaminated.select("key", F.col("score").alias(score_column))
    )
    return flagged.filter(F.isnull(score_column)).drop(score_column)


def _text_key(text_column: str) -> Column:
    return F.unhex(F.md5(sanitize_text(text_column)))


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    columns = (
        row_key(id_column, text_column),
        _text_key(text_column),
        sanitize_text(text_column),
    )
    return docs.select(*columns).toDF("row", "key", "text")


@keeps_only_result
def _find_best_matches(
    texts: DataFrame, benchmark: DataFrame, seed_words: int, min_score: float
) -> DataFrame:
    items = materialize(
        benchmark.select("item_id", row_key("item_id", "text").alias("item"), "text")
        .distinct()
        .withColumn(
            "words",
            map_texts(sanitize_text("text"), _to_word_hash_lists, "array<bigint>"),
        )
        .withColumn("grams", _grams(sanitize_text("text"), seed_words))
    )
    hits = materialize(_hits(texts, items, seed_words))
    seeds = materialize(
        _build_seeds(hits, items, max(RARE_COUNT, RARE_FRACTION * texts.count()))
    )
    candidates = broadcast_if_small(
        materialize(_find_candidates(hits, items, seeds, min_score))
    )

    align_udf = F.arrow_udf(_align_batch, ALIGNMENTS_TYPE).asNondeterministic()
    alignments = align_udf(
        "text", "candidates.words", "candidates.diagonals", "candidates.least"
    )
    aligned = texts.join(candidates, "row").select(
        "key", "candidates.item_id", alignments.alias("alignments")
    )

    def build_sort_key(alignment: Column, item_id: Column) -> Column:
        return F.when(
            alignment.isNotNull(), F.struct(-alignment["score"], item_id, alignment)
        )

    best_match = F.array_min(F.zip_with("alignments", "item_id", build_sort_key)).alias(
        "best"
    )
    matched = (
        aligned.select("key", best_match)
        .filter(F.isnotnull("best"))
        .select("key", "best.*")
    )
    renamed = matched.toDF("key", "rank", "item_id", "found")
    # Deduplicate, since rows with the same id and text were each aligned separately.
    return renamed.select("key", "item_id", "found.*").distinct()


def _hits(texts: DataFrame, items: DataFrame, seed_words: int) -> DataFrame:
    """Return ``row, gram, position`` for n-grams that pass the seed filter, deduplicated by text."""
    ngrams = _grams(
        F.col("text"), seed_words, _build_bitset(items.select(F.inline("grams")))
    )
    hits = texts.select("key", "row", F.inline(ngrams))
    return (
        hits.groupBy("key", "gram", "position")
        .agg(F.min("row").alias("row"))
        .drop("key")
    )


def _build_seeds(hits: DataFrame, items: DataFrame, rare_threshold: float) -> DataFrame:
    """Return ``gram, item, item_position, rare`` with per-item ``seeds, rare_seeds`` counts."""
    ngrams = items.select("item", F.inline("grams"))
    corpus_counts = hits.groupBy("gram").agg(F.count("*").alias("in_corpus"))
    benchmark_counts = ngrams.groupBy("gram").agg(F.count("*").alias("in_items"))
    seed_counts = (
        ngrams.join(benchmark_counts, "gram")
        .join(corpus_counts, "gram", "left")
        .fillna({"in_corpus": 0})
    )
    item_window = Window.partitionBy("item")

    def is_rare(count_column: str, threshold: float) -> Column:
        median_count = F.median(count_column).over(item_window)
        return F.col(count_column) <= F.greatest(
            F.lit(threshold), RARE_MULTIPLE * median_count
        )

    is_rare_seed = is_rare("in_corpus", rare_threshold) & is_rare(
        "in_items", RARE_ITEMS
    )
    return seed_counts.withColumn("rare", is_rare_seed).select(
        "gram",
        "item",
        F.col("position").alias("item_position"),
        "rare",
        F.size(F.collect_set("gram").over(item_window)).alias("seeds"),
        F.size(F.collect_set(_rare_ngram()).over(item_window)).alias("rare_seeds"),
    )


def _rare_ngram() -> Column:
    return F.when(F.col("rare"), F.col("gram"))


def _find_candidates(
    hits: DataFrame, items: DataFrame, seeds: DataFrame, min_score: float
) -> DataFrame:
    """Return ``row, candidates``: items with their implied start offsets and minimum scores.

    A single shared n-gram is usually coincidental, so an item needs two distinct seeds in a text
    unless it has only one.
    """

    def has_enough_seeds(ngram: Column, seed_count_column: str) -> Column:
        return (F.min(ngram) < F.max(ngram)) | (
            (F.count(ngram) > 0) & (F.max(seed_count_column) == 1)
        )

    score_threshold = F.when(
        has_enough_seeds(_rare_ngram(), "rare_seeds"), 0.0
    ).otherwise(min_score)
    pairs = (
        hits.join(broadcast_if_small(seeds, BROADCAST_BYTES), "gram")
        .groupBy("row", "item")
        .agg(
            F.collect_set(F.col("position") - F.col("item_position")).alias(
                "diagonals"
            ),
            has_enough_seeds(F.col("gram"), "seeds").alias("likely"),
            score_threshold.alias("least"),
        )
    )
    item_words = broadcast_if_small(
        items.select("item", "item_id", "words"), BROADCAST_BYTES
    )
    return (
        join_by_key(pairs.filter("likely"), item_words, ["item"], "inner")
        .groupBy("row")
        .agg(
            F.collect_list(F.struct("item_id", "words", "diagonals", "least")).alias(
                "candidates"
            )
        )
    )


def _build_bitset(ngrams: DataFrame) -> np.ndarray:
    """Build a bitset of 64-bit blocks, setting the bit at each ``gram`` modulo the bitset size."""
    blocks = np.zeros(
        min(MAX_FILTER_BLOCKS, 16 << ngrams.count().bit_length()), np.int64
    )
    block_index = F.shiftright("gram", 6).bitwiseAND(len(blocks) - 1)
    block_masks = (
        ngrams.groupBy(block_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(gram & 63)))"))
        .toArrow()
    )
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return blocks


def _grams(text: Column, size: int, bitset: np.ndarray | None = None) -> Column:
    """Return a text's hashed n-grams and their positions, optionally filtered by ``bitset``."""

    def extract_ngrams(texts: pa.Array) -> pa.Array:
        words = HashedWords.normalized(texts)
        hashes, starts = words.grams(range(size))
        hashes = hashes.view(np.int64)
        if bitset is not None:
            blocks = bitset[(hashes >> 6) & (len(bitset) - 1)]
            hit_indices = np.flatnonzero(blocks >> (hashes & 63) & 1)
            hashes = hashes[hit_indices]
            starts = starts[hit_indices]
        text_indices = words.owners[starts]
        positions = (starts - sizes_to_offsets(words.counts)[text_indices]).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays([hashes, positions], ["gram", "position"])
        return to_list_array(np.bincount(text_indices, minlength=len(texts)), entries)

    return map_texts(text, extract_ngrams, NGRAMS_TYPE)


def _to_word_hash_lists(texts: pa.Array) -> pa.Array:
    words = HashedWords.normalized(texts)
    return to_list_array(words.counts, words.hashes.view(np.int64))


def _align_batch(
    texts: pa.Array, items: pa.Array, diagonals: pa.Array, least_scores: pa.Array
) -> pa.Array:
    def to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
        return [row.values.to_numpy() for row in list_array]

    results = [
        [
            _align(words, *candidate)
            for candidate in zip(
                to_numpy_arrays(row_items.values),
                to_numpy_arrays(row_diagonals.values),
                min_scores.as_py(),
            )
        ]
        for chunk in text_slices(texts)
        for words, row_items, row_diagonals, min_scores in zip(
            to_numpy_arrays(_to_word_hash_lists(texts[chunk])),
            items[chunk],
            diagonals[chunk],
            least_scores[chunk],
        )
    ]
    fields = {"score": pa.float64(), "first_word": pa.int32(), "end_word": pa.int32()}
    return pa.array(results, pa.list_(pa.struct(fields)))


def _align(
    words: np.ndarray, item: np.ndarray, diagonals: np.ndarray, min_score: float
) -> tuple[float, int, int] | None:
    """Find the best alignment in the passages around the seeds, padded by the item's length.

    Return None if its normalized score is below ``min_score``.
    """
    diagonals = np.sort(diagonals)
    best = (0, 0, 0)
    full_score = MATCH_SCORE * min(len(item), FULL_SCORE_WORDS)
    for cluster in np.split(
        diagonals, np.flatnonzero(np.diff(diagonals) > 3 * len(item)) + 1
    ):
        offset = max(int(cluster[0]) - len(item), 0)
        passage = words[offset : cluster[-1] + 2 * len(item)]
        upper_bound = score_upper_bound(item, passage)
        if upper_bound > best[0] and upper_bound / full_score >= min_score:
            score, start, end = find_best_local_alignment(item, passage)
            if score > best[0]:
                best = score, offset + start, offset + end
    return (
        (min(best[0] / full_score, 1.0), *best[1:])
        if best[0] / full_score >= min_score
        else None
    )
