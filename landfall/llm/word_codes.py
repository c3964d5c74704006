"""Encode words as fixed-width hash codes, so that byte length is proportional to word count.

Searching for repeated code sequences finds duplicate passages of a given word count, regardless of
word length or the ASCII whitespace between words. Each code holds 27 bits of its word's hash, so
collisions extend about one passage in 2**26 by an extra word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    to_list_array,
    to_binary_array,
    sizes_to_offsets,
    ragged_indices,
)
from landfall.llm.texts import TextBatch, HashedWords, map_texts, text_slices

CODE_BYTES = 4
# Only the first byte of a code has its high bit set, so matching sequences are always aligned with
# each other on code boundaries. No byte is 0xFF.
HASH_MASK = 0x7F7F7F7E
FIRST_BYTE_FLAG = 0x80

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def encode_words(data: Column) -> Column:
    """Return the concatenated codes of the words in the binary column ``data``."""
    return map_texts(data, _encode, "binary")


def to_byte_spans(data: Column, code_spans: Column, min_words: int) -> Column:
    """Convert spans of ``encode_words(data)`` to word-aligned byte spans of ``data``.

    Spans with fewer than ``min_words`` complete codes are dropped. Texts without spans are skipped.
    """

    @F.arrow_udf(SPANS_TYPE)
    def locate(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = text_slices(texts)
        return pa.concat_arrays(
            [_locate_spans(texts[chunk], spans[chunk], min_words) for chunk in chunks]
        )

    data_to_scan = F.when(F.size(code_spans) > 0, data).otherwise(F.lit(b""))
    return locate.asNondeterministic()(data_to_scan, code_spans)


def _find_word_boundaries(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    return texts.runs(
        (texts.data != ord(" ")) & (texts.data - ord("\t") > ord("\r") - ord("\t"))
    )


def _encode(column: pa.Array) -> pa.Array:
    texts = TextBatch.of(column)
    words = HashedWords(texts, *_find_word_boundaries(texts))
    codes = ((words.hashes >> 32) & HASH_MASK | FIRST_BYTE_FLAG).astype("<u4")
    return to_binary_array(codes, sizes_to_offsets(words.counts) * CODE_BYTES).cast(
        pa.binary()
    )


def _locate_spans(column: pa.Array, code_spans: pa.Array, min_words: int) -> pa.Array:
    texts = TextBatch.of(column)
    word_starts, word_ends = _find_word_boundaries(texts)
    text_indices, _ = ragged_indices(code_spans.value_lengths().to_numpy())
    code_starts, code_ends = (
        field.to_numpy() for field in code_spans.flatten().flatten()
    )
    word_offsets = np.searchsorted(word_starts, texts.bounds)[text_indices]
    start_indices = word_offsets + -(-code_starts // CODE_BYTES)
    stop_indices = word_offsets + code_ends // CODE_BYTES

    has_min_words = stop_indices - start_indices >= min_words
    text_indices = text_indices[has_min_words]
    start_indices = start_indices[has_min_words]
    stop_indices = stop_indices[has_min_words]
    byte_offsets = [
        word_starts[start_indices] - texts.bounds[text_indices],
        word_ends[stop_indices - 1] - texts.bounds[text_indices],
    ]
    spans = pa.StructArray.from_arrays(byte_offsets, ["start", "end"])
    return to_list_array(np.bincount(text_indices, minlength=len(column)), spans)
