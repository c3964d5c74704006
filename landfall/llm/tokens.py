"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from landfall.functions.names import quoted
from landfall.llm.arrays import to_binary_array, sizes_to_offsets, ragged_indices
from landfall.llm.texts import TextBatch, map_batches, text_slices, sanitize_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

ID_TYPE = np.dtype("<u4")
PIECE_COLUMNS = "piece int, start bigint, length bigint, token_ids binary"
MAX_SLICE_BYTES = 3 * 2**19
REMEMBERED_BYTES = 2**24
CHUNKS_PER_RUN = 256
ENCODE_BATCH_BYTES = 2**15


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece, with the document id, ``piece, start, length`` and ``token_ids``.

    ``end_id`` is appended to each document's tokens, so a null or empty text yields only that id.
    Only documents longer than ``capacity`` are split, and every piece after the first is full.
    ``start`` is the piece's token offset in the document, and ``token_ids`` holds little-endian
    uint32 values. All rows are tokenized, even with null or duplicate ids. Other columns are ignored.

    ``tokenizer_file`` uses the ``tokenizers`` library format and defaults to a byte-level BPE in
    ``$TOKENIZER_DIR``. It is read on the driver and serialized with the tasks.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    texts = docs.select(
        F.col(quoted(id_column)).alias("id"), sanitize_text(text_column).alias("text")
    )
    id_field = StructField(id_column, texts.schema["id"].dataType)
    schema = StructType([id_field, *StructType.fromDDL(PIECE_COLUMNS)])
    tokenize = partial(
        _tokenize_batches, path.read_text("utf-8"), capacity, end_id, schema.names
    )
    return map_batches(texts, tokenize, schema)


def _tokenize_batches(
    definition: str,
    capacity: int,
    end_id: int,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition)
        for batch_slice in text_slices(batch["text"], MAX_SLICE_BYTES):
            token_ids, bounds = encoder.encode(batch["text"][batch_slice])
            token_ids = np.insert(token_ids, bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            doc_indices, piece_indices = ragged_indices(-(-token_counts // capacity))
            ends = (
                (token_counts[doc_indices] - 1) % capacity
                + 1
                + piece_indices * capacity
            )
            lengths = np.minimum(ends, capacity)
            packed_ids = to_binary_array(
                token_ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize
            ).cast(pa.binary())
            position_columns = piece_indices.astype(np.int32), ends - lengths, lengths
            yield pa.record_batch(
                [
                    batch["id"][batch_slice].take(doc_indices),
                    *position_columns,
                    packed_ids,
                ],
                names,
            )


class Encoder:
    """Tokenizer wrapper that encodes full texts, caching token ids per word where possible.

    A byte-level BPE never merges a space, newline, comma or period with the preceding word. Texts
    are split into chunks at those boundaries, and each chunk's ids are kept in a size-bounded cache.
    Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(definition))
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._ask_tokenizer(texts)
        text_batch = TextBatch.of(texts)
        boundary_mask = _word_boundary_mask(text_batch.data)
        boundary_mask[text_batch.bounds] = True
        offsets = np.flatnonzero(boundary_mask)
        chunks = to_binary_array(text_batch.data, offsets).dictionary_encode()
        packed_ids = TextBatch.of(self._recall(chunks.dictionary).take(chunks.indices))
        bounds = (
            packed_ids.bounds[np.searchsorted(offsets, text_batch.bounds)]
            // ID_TYPE.itemsize
        )
        return packed_ids.data.view(ID_TYPE), bounds

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Look up the packed token ids of distinct ``chunks``, tokenizing and caching any misses."""
        while self._known.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half, since the earliest chunks tend to be the most frequent.
            midpoint = len(self._known) // 2
            self._known, self._known_ids = (
                self._known[:midpoint],
                self._known_ids[:midpoint],
            )
        # Probe with the cache entries so the hash table is sized to the slice, not the cache.
        matches = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._learn(chunks.take(cache_misses))]
        )
        self._known = pa.concat_arrays([self._known, chunks.take(cache_misses)])
        return self._known_ids.take(cache_indices)

    def _learn(self, chunks: pa.Array) -> pa.Array:
        """Concatenate chunks into runs where safe, tokenize the runs and split the ids by chunk."""
        chunk_batch = TextBatch.of(chunks)
        is_run_boundary = ~_word_boundary_mask(chunk_batch.data)[chunk_batch.bounds]
        is_run_boundary[::CHUNKS_PER_RUN] = is_run_boundary[-1] = True
        runs = to_binary_array(
            chunk_batch.data, chunk_batch.bounds[is_run_boundary]
        ).cast(pa.large_string())
        token_ids, _ = self._ask_tokenizer(runs)
        bounds = np.searchsorted(
            sizes_to_offsets(self._token_bytes[token_ids]), chunk_batch.bounds
        )
        return to_binary_array(token_ids, bounds * ID_TYPE.itemsize)

    def _ask_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        token_ids = [
            np.array(encoding.ids, ID_TYPE)
            for batch_slice in text_slices(texts, ENCODE_BATCH_BYTES)
            for encoding in encode(texts[batch_slice].to_pylist())
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *token_ids]), sizes_to_offsets(
            list(map(len, token_ids))
        )


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return byte lengths indexed by token id, or None if the tokenizer isn't a plain byte-level BPE."""
    pre_tokenizer, model, added_tokens = map(
        definition.get, ("pre_tokenizer", "model", "added_tokens")
    )
    if (
        (pre_tokenizer or {}).get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or model.get("type") != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag the offsets where the byte-level pre-tokenizer regex always starts a new match."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    # Non-ASCII whitespace has the lead byte C2, or E1 to E3 for three-byte characters.
    after_visible = (prev1 > ord(" ")) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
    after_letter = (prev1 | 0x20) - ord("a") < 26
    after_single_newline = (prev1 == ord("\n")) & (prev2 - ord("!") < 94)
    return (
        after_visible & ((current == ord(" ")) | (current == ord("\n")))
        | after_letter & ((current == ord(".")) | (current == ord(",")))
        | after_single_newline & (current - ord("!") < 94)
    )
