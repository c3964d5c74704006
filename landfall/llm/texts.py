"""Utilities for processing batches of texts as flat arrays of bytes and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.names import quoted
from landfall.llm.arrays import (
    bounded_slices,
    read_uint64_windows,
    hash_pairs,
    ragged_indices,
)

# Tasks process texts in slices of this many bytes to bound the size of intermediate arrays.
MAX_SLICE_BYTES = 2**19
MAX_BATCH_BYTES = 2**22
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str) -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(quoted(column)).cast("string")), F.lit("")
    )


def text_bytes(column: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(quoted(column)).cast("string"), F.lit("")).cast("binary")


def text_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    text: Column, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``function`` to size-bounded slices of a non-null column using an Arrow UDF."""

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[batch_slice]) for batch_slice in text_slices(texts)]
        )

    _set_default_arrow_batch_limit(SparkSession.active())
    # Mark as nondeterministic so that a filter on the result does not duplicate the UDF call.
    return apply_to_slices.asNondeterministic()(text)


def map_batches(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, then release the worker's unused Arrow memory."""

    def apply_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    _set_default_arrow_batch_limit(rows.sparkSession)
    return rows.mapInArrow(apply_and_release_memory, schema)


def _set_default_arrow_batch_limit(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suited to full documents, unless one is already configured.

    With Spark's 64 MB default, each task holds several copies of a batch that size off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in a flat buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs of True in ``mask`` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte ``positions`` in each text. The positions must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. The ranges must be non-empty."""
        uint64_windows = read_uint64_windows(self.data)

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            chunk = uint64_windows[offsets] << excess_bits >> excess_bits
            return hash_pairs(hash_pairs(chunk, remaining_bytes.view(np.uint64)), chunk)

        sizes = ends - starts
        hashes = hash_chunks(starts, sizes)
        multi_chunk_indices = np.flatnonzero(sizes > 8)
        range_indices, chunk_indices = ragged_indices(
            (sizes[multi_chunk_indices] - 1) // 8
        )
        range_indices = multi_chunk_indices[range_indices]
        offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            range_indices,
            hash_chunks(
                starts[range_indices] + offsets, sizes[range_indices] - offsets
            ),
        )
        return hashes


class HashedWords:
    """Ordered word hashes for a batch of texts, with the index of each word's source text."""

    def __init__(self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray):
        self._texts = texts
        self._starts = starts
        self._sizes = ends - starts
        self.hashes = texts.hashes(starts, ends)
        self.counts = texts.count_per_text(starts)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

    @classmethod
    def normalized(cls, texts: pa.Array) -> HashedWords:
        """Split texts into lowercase alphanumeric words, ignoring case and punctuation."""
        lowercased = TextBatch.of(pc.utf8_lower(texts))
        return cls(lowercased, *lowercased.runs(_word_byte_mask(lowercased.data)))

    def grams(self, offsets: tuple[int, ...] | range) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each n-gram defined by the word ``offsets``.

        ``(0, 1, 2)`` gives trigrams and ``(0, 2)`` skip-grams. N-grams never cross text boundaries.
        """
        count = max(len(self.hashes) - offsets[-1], 0)
        hashes = self.hashes[:count]
        for offset in offsets[1:]:
            hashes = hash_pairs(
                hashes, self.hashes[offset:][:count] + np.uint64(offset)
            )
        word_indices = np.flatnonzero(self.owners[:count] == self.owners[offsets[-1] :])
        return hashes[word_indices], word_indices

    def stems(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix hash and index of each word with at least ``prefix_bytes`` bytes.

        The hashes are inverted to distinguish them from whole-word hashes.
        """
        word_indices = np.flatnonzero(self._sizes >= prefix_bytes)
        starts = self._starts[word_indices]
        return ~self._texts.hashes(starts, starts + prefix_bytes), word_indices


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Flag a-z, 0-9 and all non-ASCII characters except Latin-1 symbols and general punctuation."""
    mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    latin1_symbol_starts = np.flatnonzero(data == 0xC2)
    punctuation_starts = np.flatnonzero(data == 0xE2)
    punctuation_starts = punctuation_starts[data[punctuation_starts + 1] <= 0x81]
    mask[latin1_symbol_starts[:, None] + np.arange(2)] = False
    mask[punctuation_starts[:, None] + np.arange(3)] = False
    return mask
