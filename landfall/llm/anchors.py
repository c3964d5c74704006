"""Split texts into segments so that identical byte windows can be grouped together.

A window's *anchor* is its minimizer (Roberts et al., 2004): the minimum hash of its fixed-length
substrings. It depends only on the window's content, so identical windows share an anchor. Adjacent
windows usually do too, and a run of such windows is a *segment*. Every window of a text belongs to
exactly one segment, and a segment's bytes contain only its own windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from landfall.llm.arrays import GOLDEN_RATIO_64, ragged_indices, reduce_sliding_windows
from landfall.llm.texts import TextBatch, map_batches, text_slices

WINDOWS_PER_BATCH = 2**16
# Maximum windows per segment. Periodic text keeps the same anchor for as long as it repeats.
SEGMENT_WINDOWS = 2048

SEGMENT_SCHEMA = (
    "key binary, start bigint, size int, anchor bigint, recurs boolean, digest binary"
)


@dataclass(frozen=True)
class Window:
    """A window of ``size`` symbols of ``symbol_bytes`` bytes each, aligned to symbol boundaries."""

    size: int
    symbol_bytes: int = 1

    def symbols(self, column: pa.Array) -> TextBatch:
        """View a binary column as a batch with one element per symbol."""
        texts = TextBatch.of(column)
        return TextBatch(
            texts.data.view(f"<u{self.symbol_bytes}"), texts.bounds // self.symbol_bytes
        )


def anchored_segments(texts: DataFrame, window: Window, anchor_size: int) -> DataFrame:
    """Return segment metadata for ``key, data`` rows. ``anchor_size`` is measured in symbols.

    ``start`` and ``size`` give a segment's byte range in its text and ``digest`` is a 128-bit hash.
    ``recurs`` is true if the anchor repeats in the segment, so it may contain duplicate windows.
    """
    segment_fn = partial(_segment_batches, window=window, anchor_size=anchor_size)
    return map_batches(texts.select("key", "data"), segment_fn, SEGMENT_SCHEMA)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: Window, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        output_batches = []
        for row_slice in text_slices(
            batch["data"], WINDOWS_PER_BATCH * window.symbol_bytes
        ):
            texts = window.symbols(batch["data"][row_slice])
            keys = batch["key"][row_slice]
            for chunk_start in range(
                0, len(texts.data) - window.size + 1, WINDOWS_PER_BATCH
            ):
                output_batches.append(
                    _segment_texts(texts, keys, chunk_start, window, anchor_size)
                )
        if output_batches:
            yield pa.concat_batches(output_batches)


def _segment_texts(
    texts: TextBatch, keys: pa.Array, chunk_start: int, window: Window, anchor_size: int
) -> pa.RecordBatch:
    """Return the segments for up to ``WINDOWS_PER_BATCH`` windows starting at ``chunk_start``."""
    data = texts.data[chunk_start:][: WINDOWS_PER_BATCH + window.size - 1]
    offsets = texts.bounds - chunk_start
    num_candidates = window.size - anchor_size + 1
    hashes = _rolling_hashes(data, anchor_size)
    anchors = reduce_sliding_windows(hashes, num_candidates, np.minimum)
    text_indices, starts, stops = _find_segment_bounds(anchors, offsets, window.size)

    candidates = sliding_window_view(hashes, num_candidates)
    leftmost = starts + candidates[starts].argmin(axis=1)
    rightmost = stops + num_candidates - 2 - candidates[stops - 1, ::-1].argmin(axis=1)
    ends = stops + window.size - 1
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "start": (starts - offsets[text_indices]) * window.symbol_bytes,
            "size": (ends - starts).astype(np.int32) * window.symbol_bytes,
            "anchor": anchors[starts].view(np.int64),
            "recurs": leftmost != rightmost,
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of each ``size``-symbol substring from prefix sums modulo 2**64."""
    powers, inverses = _powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[size:] - prefix_sums[:-size]
    hashes *= inverses[: len(hashes)]
    return hashes


@lru_cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``count`` powers of the hash base and the factors that scale each back to the base."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    return (
        np.full(count, GOLDEN_RATIO_64).cumprod(),
        np.full(count, inverse).cumprod() * GOLDEN_RATIO_64,
    )


def _find_segment_bounds(
    anchors: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's text index, start window and exclusive stop window."""
    is_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    is_start[offsets[(offsets >= 0) & (offsets < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(anchors)), offsets[text_indices + 1] - window + 1
    )
    run_indices, positions = ragged_indices(
        -(-np.maximum(stops - starts, 0) // SEGMENT_WINDOWS)
    )
    starts = starts[run_indices] + positions * SEGMENT_WINDOWS
    return (
        text_indices[run_indices],
        starts,
        np.minimum(starts + SEGMENT_WINDOWS, stops[run_indices]),
    )
