"""Find and remove long repeated substrings in a corpus using suffix arrays.

A suffix array of the whole corpus would not fit in a single task. Instead, texts are split into
segments by anchor (see :mod:`landfall.llm.anchors`) and the segments are sharded by anchor, so all
occurrences of a window land in the same shard's suffix array. Three optimizations keep the shards
small without missing a match:

* a segment whose anchor occurs only once cannot repeat, so its bytes are never shuffled;
* identical segments are deduplicated and carry an occurrence count;
* a skewed anchor with too many distinct segments, e.g. at the boundary of a very common passage,
  is spread over several shards. Each shard emits its distinct windows, which are searched again
  with longer anchors, and finally with the whole window as the anchor.

Word-level matching runs the same search over the encoding in :mod:`landfall.llm.word_codes`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.evaluation import bind_value
from landfall.functions.names import quoted
from landfall.llm.anchors import Window, anchored_segments
from landfall.llm.arrays import find_true_runs
from landfall.llm.frames import join_results, row_key, temp_column_name
from landfall.llm.induced_sorting import build_plcp_array, build_suffix_array
from landfall.llm.texts import TextBatch, map_batches, text_bytes
from landfall.llm.word_codes import CODE_BYTES, SPANS_TYPE, to_byte_spans, encode_words
from landfall.operators.joins import join_by_key
from landfall.storage import keeps_only_result, materialize

MIN_BYTES = 400
SHARD_BYTES = 2**20
CROWDED_ANCHOR_BYTES = 2**18
# Anchor length for each successive search pass, as a fraction of the window size.
ANCHOR_FRACTIONS = (0.25, 0.9, 1.0)

# Never occurs in UTF-8 text or word codes, so runs of a repeated byte stop at the segment boundary.
SEPARATOR = b"\xff"
DIGEST_BYTES = 16


def find_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    min_words: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    spans_column: str = "repeated_spans",
    byte_spans_column: str | None = None,
) -> DataFrame:
    """Add ``spans_column`` with the sorted, maximal ``start, end`` ranges of repeated bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere,
    in the same text or another. All occurrences count, including overlapping ones, and matches
    never cross text boundaries. Null, empty and shorter texts have no spans. Duplicate rows match
    each other; ids may be null or duplicated. Other columns are preserved, but an existing
    ``spans_column`` is overwritten.

    If ``min_words`` is set, passages of that many words also match, even if they have fewer bytes
    or differ in whitespace, and whitespace between two such passages is included. This requires a
    second search; both run on the original texts. If ``byte_spans_column`` is set, it receives the
    spans found by ``min_bytes`` alone.
    """
    if min_bytes < 1 or (min_words is not None and min_words < 1):
        raise ValueError("a repeated string has at least one byte or word")
    key = row_key(id_column, text_column)
    data = text_bytes(text_column)
    texts = docs.select(key.alias("key"), data.alias("data"))
    byte_temp_column = temp_column_name()
    code_temp_column = temp_column_name()
    byte_matches = _find_spans_by_key(
        texts, Window(min_bytes), _anchor_sizes(min_bytes)
    ).toDF("key", byte_temp_column)
    if min_words is None:
        output_names = filter(None, [byte_spans_column, spans_column])
        output_columns = dict.fromkeys(output_names, _spans_or_empty(byte_temp_column))
        return (
            join_results(docs, key, byte_matches)
            .withColumns(output_columns)
            .drop(byte_temp_column)
        )

    word_matches = _find_code_spans_by_key(texts, min_words).toDF(
        "key", code_temp_column
    )
    word_spans = to_byte_spans(data, _spans_or_empty(code_temp_column), min_words)
    extra_columns = (
        {byte_spans_column: _spans_or_empty(byte_temp_column)}
        if byte_spans_column
        else {}
    )
    return (
        join_results(
            docs, key, materialize(byte_matches.join(word_matches, "key", "full"))
        )
        .withColumn(
            code_temp_column, F.concat(_spans_or_empty(byte_temp_column), word_spans)
        )
        .withColumns(
            {**extra_columns, spans_column: _merge_ranges(F.col(code_temp_column))}
        )
        .drop(byte_temp_column, code_temp_column)
    )


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    min_words: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each text, keeping all rows.

    A character is removed if its first byte is, so texts remain valid UTF-8. Null texts stay null.
    """
    spans_column = temp_column_name()
    column_kwargs = {
        "id_column": id_column,
        "text_column": text_column,
        "spans_column": spans_column,
    }
    docs_with_spans = find_repeated_spans(
        docs, min_bytes=min_bytes, min_words=min_words, **column_kwargs
    )
    cleaned_bytes = remove_byte_spans(
        text_bytes(text_column), F.col(spans_column), whole_characters=True
    )
    text = F.when(F.size(spans_column) > 0, cleaned_bytes.cast("string")).otherwise(
        F.col(quoted(text_column))
    )
    return docs_with_spans.withColumn(text_column, text).drop(spans_column)


def remove_byte_spans(
    data: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return ``data`` without the byte ranges in ``spans``, which must be sorted."""

    def extract_gaps(data: Column) -> Column:
        def align_offset(offset: Column) -> Column:
            if not whole_characters:
                return offset
            lookahead_hex = F.hex(F.substring(data, offset + 1, 3))
            return offset + F.length(
                F.unhex(F.regexp_extract(lookahead_hex, "^([89AB].)*", 0))
            )

        starts = F.array_prepend(F.transform(spans["end"], align_offset), 0)
        ends = F.array_append(F.transform(spans["start"], align_offset), F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(bind_value(data, extract_gaps), "").cast("binary")


def _spans_or_empty(spans_column: str) -> Column:
    return F.coalesce(spans_column, F.array().cast(SPANS_TYPE))


def _anchor_sizes(window: int) -> list[int]:
    return sorted({ceil(fraction * window) for fraction in ANCHOR_FRACTIONS})


@keeps_only_result
def _find_code_spans_by_key(texts: DataFrame, min_words: int) -> DataFrame:
    encoded_texts = materialize(texts.withColumn("data", encode_words(F.col("data"))))
    return _find_spans_by_key(
        encoded_texts, Window(min_words, CODE_BYTES), _anchor_sizes(min_words)
    )


@keeps_only_result
def _find_spans_by_key(
    texts: DataFrame, window: Window, anchor_sizes: Sequence[int]
) -> DataFrame:
    """Return ``key, spans`` for the ``key, data`` rows that contain repeated windows."""
    anchor_size, *remaining_sizes = anchor_sizes
    segments = _find_candidate_segments(texts, window, anchor_size)
    distinct_segments = _deduplicate_segments(segments, texts)
    if not remaining_sizes:
        distinct_segments = distinct_segments.withColumn("crowded", F.lit(False))
    runs = materialize(_search_shards(distinct_segments, window))

    def shift_bounds(base_offset: Column) -> list[Column]:
        return [(base_offset + F.col(bound)).alias(bound) for bound in ("start", "end")]

    matches = runs.filter(F.isnull("data")).drop("data")
    pending_runs = runs.filter(F.isnotnull("data"))
    if not pending_runs.isEmpty():
        run_key = F.concat(
            "digest", F.col("start").cast("string").cast("binary")
        ).alias("key")
        run_spans = _find_spans_by_key(
            pending_runs.select(run_key, "data"), window, remaining_sizes
        )
        digest = F.col("key").substr(1, DIGEST_BYTES)
        base_offset = (
            F.substr("key", F.lit(DIGEST_BYTES + 1)).cast("string").cast("bigint")
        )
        matches = matches.union(
            run_spans.select("key", F.inline("spans")).select(
                digest, *shift_bounds(base_offset)
            )
        )

    return (
        segments.select("digest", "key", F.col("start").alias("base"))
        .join(matches, "digest")
        .groupBy("key")
        .agg(F.collect_set(F.struct(*shift_bounds(F.col("base")))).alias("ranges"))
        .select("key", _merge_ranges(F.col("ranges")).alias("spans"))
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges by finding gaps between their sorted ends and starts."""

    def has_gap(end: Column, next_start: Column) -> Column:
        return F.coalesce(end < next_start, F.lit(True))

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: has_gap(F.get(ends, i - 1), start)
        )
        merged_ends = F.filter(ends, lambda end, i: has_gap(end, F.get(starts, i + 1)))
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    sorted_bounds = [
        F.sort_array(ranges[bound]).alias(bound) for bound in ("start", "end")
    ]
    return bind_value(F.struct(*sorted_bounds), merge_bounds)


@keeps_only_result
def _find_candidate_segments(
    texts: DataFrame, window: Window, anchor_size: int
) -> DataFrame:
    segments = materialize(anchored_segments(texts, window, anchor_size))
    occurrences = F.sum(1 + F.col("recurs").cast("int")).alias("occurrences")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    # The repeated anchors are much smaller than the segments, which a sort-merge join would sort.
    return join_by_key(
        segments.drop("recurs"),
        repeated_anchors.hint("shuffle_hash"),
        ["anchor"],
        "semi",
    )


@keeps_only_result
def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``data``, read from one text that contains it."""
    distinct_segments = segments.groupBy("digest", "anchor", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("place")
    )
    distinct_segments = materialize(distinct_segments)
    anchor_skew = distinct_segments.groupBy("anchor").agg(
        (F.sum("size") > CROWDED_ANCHOR_BYTES).alias("crowded")
    )
    segment_ref = F.struct(
        "digest", "anchor", "size", "copies", "crowded", "place.start"
    )
    refs_by_key = (
        join_by_key(distinct_segments, anchor_skew, ["anchor"], "inner")
        .groupBy("place.key")
        .agg(F.collect_list(segment_ref).alias("orders"))
    )

    def extract_segments(data: Column) -> Column:
        def attach_data(ref: Column) -> Column:
            return ref.withField(
                "data", F.substring(data, ref["start"] + 1, ref["size"])
            )

        return F.transform("orders", attach_data)

    source_texts = texts.select("key", "data").join(refs_by_key, "key")
    return source_texts.select(
        F.inline(bind_value(F.col("data"), extract_segments))
    ).drop("start")


def _search_shards(segments: DataFrame, window: Window) -> DataFrame:
    """Return ``digest, start, end`` for each run of repeated windows within a segment.

    Additional rows with non-null ``data`` are runs from skewed shards that need another pass.
    """
    is_skewed = F.col("crowded")
    bytes_by_skew = dict(segments.groupBy(is_skewed).agg(F.sum("size")).collect())

    def shard_by(column: str, total_bytes: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 + total_bytes // SHARD_BYTES))

    shard_id = F.when(is_skewed, shard_by("digest", bytes_by_skew.get(True, 0)))
    shard_id = shard_id.otherwise(shard_by("anchor", bytes_by_skew.get(False, 0)))
    members = F.collect_set(F.struct("digest", "copies", "data")).alias("members")
    shards = (
        segments.groupBy(is_skewed, shard_id).agg(members).select(is_skewed, "members")
    )
    search = partial(_search_batches, window=window)
    return map_batches(
        shards, search, "digest binary, start bigint, end bigint, data binary"
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], window: Window
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_skewed, members in zip(batch["crowded"].to_pylist(), batch["members"]):
            yield from _search_shard(*members.values.flatten(), window, is_skewed)


def _search_shard(
    digests: pa.Array,
    copies: pa.Array,
    segments: pa.Array,
    window: Window,
    is_skewed: bool,
) -> Iterator[pa.RecordBatch]:
    window_size = window.size
    symbol_bytes = window.symbol_bytes
    shard = window.symbols(
        pc.binary_join_element_wise(segments, b"", SEPARATOR * symbol_bytes)
    )
    # Number of corpus windows that start at each symbol of the shard, capped at 2.
    window_counts = np.diff(shard.bounds) - window_size
    weights = np.column_stack(
        [np.minimum(copies.to_numpy(), 2), np.zeros_like(window_counts)]
    )
    run_lengths = np.column_stack(
        [window_counts, np.full_like(window_counts, window_size)]
    )
    occurrences = np.repeat(weights.ravel().astype(np.uint8), run_lengths.ravel())

    def build_runs(window_starts: np.ndarray, with_data: bool) -> pa.RecordBatch:
        mask = np.zeros(len(shard.data), bool)
        mask[window_starts] = True
        starts, stops = find_true_runs(mask)
        segment_indices = np.searchsorted(shard.bounds, starts, "right") - 1
        ends = stops + window_size - 1
        data = [
            shard.data[start:end].tobytes() if with_data else None
            for start, end in zip(starts, ends)
        ]
        byte_offsets = [
            (positions - shard.bounds[segment_indices]) * symbol_bytes
            for positions in (starts, ends)
        ]
        columns = [
            digests.take(segment_indices),
            *byte_offsets,
            pa.array(data, pa.binary()),
        ]
        return pa.record_batch(columns, ["digest", "start", "end", "data"])

    # Adjacent suffixes whose common prefix covers a full window form a group of identical windows.
    suffix_array = build_suffix_array(shard.data)
    group_ids = np.cumsum(
        (build_plcp_array(shard.data, suffix_array) < window_size).take(suffix_array)
    )
    ranks = np.flatnonzero(occurrences.take(suffix_array) > 0)
    suffix_array = suffix_array[ranks]
    group_ids = group_ids[ranks]
    yield build_runs(
        suffix_array[
            (np.bincount(group_ids, occurrences[suffix_array]) > 1)[group_ids]
        ],
        with_data=False,
    )
    if is_skewed:
        group_starts = np.flatnonzero(np.diff(group_ids, prepend=0))
        yield build_runs(
            np.minimum.reduceat(suffix_array, group_starts), with_data=True
        )
