"""Decode Avro binary values into a struct column.

Spark's ``from_avro`` takes a single writer schema and ignores trailing bytes after a record, so it
can neither read a topic with mixed schema versions nor reliably detect corrupt values. This decoder
does both. It decodes an Arrow batch one field at a time, tracking a read offset for each value and
advancing all offsets in one vectorized NumPy operation.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from landfall.functions.avro_types import (
    MICROS_PER_UNIT,
    AvroType,
    parse_default_value,
    to_spark_type,
)

# Reader types that each writer type can be promoted to during Avro schema resolution.
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}
FIXED_WIDTH_DTYPES = {"boolean": "u1", "float": "<f4", "double": "<f8"}
DECIMAL_BYTES = 16
MAP_KEY_TYPE = AvroType("string")


def decode_avro_record(
    value: Column, schema_id: Column, writers: Mapping[int, AvroType], reader: AvroType
) -> Column:
    """Decode each value with the writer schema for its id and resolve it to the ``reader`` schema.

    Returns null unless the value is exactly one record of a known writer schema. Fields missing
    from ``reader`` are validated but not materialized, so a narrower reader schema is cheaper.
    """

    @F.arrow_udf(to_spark_type(reader))
    def decode(values: pa.Array, schema_ids: pa.Array) -> pa.Array:
        return decode_batch(values, schema_ids, writers, reader)

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in filters on its result.
    return decode.asNondeterministic()(value, schema_id)


def decode_batch(
    values: pa.Array,
    schema_ids: pa.Array,
    writers: Mapping[int, AvroType],
    reader: AvroType,
) -> pa.Array:
    """Decode one Arrow batch for :func:`decode_avro_record`."""
    ids = pc.if_else(values.is_valid(), schema_ids, None).fill_null(-1).to_numpy()
    chunks = []
    for schema_id in writers.keys() & set(np.unique(ids).tolist()):
        indices = np.flatnonzero(ids == schema_id)
        cursor = _Cursor.over(values.take(indices))
        records = _read(cursor, np.arange(len(indices)), writers[schema_id], reader)
        chunks.append(
            (np.where(cursor.intact & (cursor.at == cursor.end), indices, -1), records)
        )
    return _scatter(chunks, len(values), reader)


class _Cursor:
    """Tracks a read offset per value in a batch. Methods take ``rows`` as ascending row indices."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data = data
        self.at = start.copy()
        self.end = end
        self.intact = np.ones(len(start), bool)

    @classmethod
    def over(cls, values: pa.Array) -> _Cursor:
        _, offsets_buffer, data_buffer = values.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
        # Pad the buffer because a read can overrun the last value before truncation is detected.
        data = np.append(
            np.frombuffer(data_buffer or b"", np.uint8), np.zeros(16, np.uint8)
        )
        return cls(data, offsets[:-1], offsets[1:])

    def reject(self, rows: np.ndarray) -> None:
        """Mark rows as corrupt. Subsequent reads from them return zeros and empty spans."""
        if rows.size:
            self.intact[rows] = False
            self.at[rows] = self.end[rows]

    def within(self, rows: np.ndarray, values: np.ndarray, low, high) -> np.ndarray:
        """Reject rows whose value is outside ``[low, high]`` and set those values to zero."""
        out_of_range = (values < low) | (values > high)
        self.reject(rows[out_of_range])
        values[out_of_range] = 0
        return values

    def varints(self, rows: np.ndarray) -> np.ndarray:
        offsets = self.at[rows]
        first_byte = self.data[offsets]
        offsets += 1
        bits = (first_byte & 0x7F).astype(np.uint64)
        pending = np.flatnonzero(first_byte > 0x7F)
        for shift in range(7, 64, 7):
            if not pending.size:
                break
            byte = self.data[offsets[pending]]
            offsets[pending] += 1
            bits[pending] |= (byte & 0x7F).astype(np.uint64) << shift
            pending = pending[byte > (0x7F if shift < 63 else 1)]
        is_corrupt = offsets > self.end[rows]
        is_corrupt[pending] = True
        bits[is_corrupt] = 0
        self.at[rows] = offsets
        self.reject(rows[is_corrupt])
        return (bits >> 1).view(np.int64) ^ -(bits & 1).view(np.int64)

    def spans(
        self, rows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance by ``lengths`` bytes and return the start and stop offsets of each span."""
        start = self.at[rows]
        stop = start + self.within(rows, lengths, 0, self.end[rows] - start)
        self.at[rows] = np.maximum(stop, self.at[rows])
        return start, stop

    def binary(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        offsets = np.append(np.column_stack([start, stop]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return spans_and_gaps.take(np.arange(0, len(offsets) - 1, 2))


def _avro_to_arrow_type(avro_type: AvroType) -> pa.DataType:
    return to_arrow_type(to_spark_type(avro_type))


def _scatter(
    chunks: list[tuple[np.ndarray, pa.Array]], size: int, avro_type: AvroType
) -> pa.Array:
    """Scatter each chunk's values to its indices. Index -1 is dropped; unfilled slots are null."""
    if not chunks:
        return pa.nulls(size, _avro_to_arrow_type(avro_type))
    target_indices = np.concatenate([indices for indices, _ in chunks])
    source_indices = np.full(size + 1, -1)
    source_indices[target_indices] = np.arange(len(target_indices))
    values = pa.concat_arrays([values for _, values in chunks])
    return values.take(pa.array(source_indices[:size], mask=source_indices[:size] < 0))


def _resolve_reader_type(writer: AvroType, reader: AvroType) -> AvroType | None:
    """Return the branch of ``reader`` that is compatible with ``writer``, if any."""
    same_kind = [branch for branch in reader.choices if branch.kind == writer.kind]
    if len(same_kind) > 1:
        same_kind = [branch for branch in same_kind if writer.names[0] in branch.names]
    promoted = [b for b in reader.choices if b.kind in PROMOTIONS.get(writer.kind, ())]
    compatible = (
        b
        for b in same_kind + promoted
        if (b.size, b.scale) == (writer.size, writer.scale)
    )
    return next(compatible, None)


def _read(cursor: _Cursor, rows: np.ndarray, writer: AvroType, reader: AvroType | None):
    """Read one ``writer`` value from each of ``rows``, or skip it if ``reader`` is None."""
    if writer.kind == "union":
        branch_indices = cursor.within(
            rows, cursor.varints(rows), 0, len(writer.branches) - 1
        )
        chunks = []
        for branch_index, branch in enumerate(writer.branches):
            indices = np.flatnonzero(branch_indices == branch_index)
            if indices.size:
                chunks.append((indices, _read(cursor, rows[indices], branch, reader)))
        return reader and _scatter(chunks, len(rows), reader)

    resolved_type = reader and _resolve_reader_type(writer, reader)
    if writer.kind == "null" or (reader and not resolved_type):
        if reader and not (writer.kind == "null" and reader.accepts_null):
            cursor.reject(rows)
        return reader and pa.nulls(len(rows), _avro_to_arrow_type(reader))

    values = _READERS[writer.kind](cursor, rows, writer, resolved_type)
    if reader is None:
        return None
    if reader.widest:
        return values.cast(_avro_to_arrow_type(reader), safe=False)
    members = _avro_to_arrow_type(reader)
    columns = [pa.nulls(len(rows), member.type) for member in members]
    member_index = reader.choices.index(resolved_type)
    columns[member_index] = values.cast(members[member_index].type, safe=False)
    return pa.StructArray.from_arrays(columns, fields=list(members))


def _read_integers(cursor, rows, writer, reader):
    values = cursor.varints(rows)
    if writer.kind == "int":
        values = cursor.within(rows, values, -(2**31), 2**31 - 1)
    if reader and reader.logical in MICROS_PER_UNIT:
        micros_per_unit = (
            MICROS_PER_UNIT.get(writer.logical) or MICROS_PER_UNIT[reader.logical]
        )
        limit = (2**63 - 1) // micros_per_unit
        values = cursor.within(rows, values, -limit, limit) * micros_per_unit
    return reader and pa.array(
        values.astype(np.int32) if reader.kind == "int" else values
    )


def _read_fixed_width(cursor, rows, writer, reader):
    dtype = np.dtype(FIXED_WIDTH_DTYPES[writer.kind])
    start, _ = cursor.spans(rows, np.full(len(rows), dtype.itemsize))
    values = cursor.data[start[:, None] + np.arange(dtype.itemsize)].view(dtype).ravel()
    if writer.kind == "boolean":
        values = cursor.within(rows, values, 0, 1)
    return reader and pa.array(values)


def _read_enum(cursor, rows, writer, reader):
    ordinals = cursor.within(rows, cursor.varints(rows), 0, len(writer.symbols) - 1)
    if reader is None:
        return None
    symbols = [
        s if s in reader.symbols else reader.default_symbol for s in writer.symbols
    ]
    cursor.reject(rows[np.array([symbol is None for symbol in symbols])[ordinals]])
    return pa.array(symbols, pa.string()).take(ordinals)


def _read_bytes(cursor, rows, writer, reader):
    lengths = (
        np.full(len(rows), writer.size)
        if writer.kind == "fixed"
        else cursor.varints(rows)
    )
    start, stop = cursor.spans(rows, lengths)
    if (reader or writer).logical == "decimal":
        return _decode_decimals(cursor, rows, start, stop, reader or writer)
    if reader is None:
        return None
    raw = cursor.binary(start, stop)
    if reader.kind != "string":
        return raw
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
        )


def _decode_decimals(cursor, rows, start, stop, avro_type):
    """Convert variable-length big-endian two's complement to Arrow's little-endian decimal128."""
    sign = np.where((stop > start) & (cursor.data[start] > 0x7F), 0xFF, 0).astype(
        np.uint8
    )
    offsets = stop[:, None] - 1 - np.arange(DECIMAL_BYTES)
    le_bytes = np.where(offsets >= start[:, None], cursor.data[offsets], sign[:, None])
    unscaled = pa.Array.from_buffers(
        pa.decimal128(38, 0), len(rows), [None, pa.py_buffer(le_bytes)]
    )
    limit = pa.scalar(10**avro_type.precision - 1, unscaled.type)
    out_of_range = pc.or_(
        pc.greater(unscaled, limit), pc.less(unscaled, pc.negate(limit))
    )
    overflow = out_of_range.to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(stop - start > DECIMAL_BYTES):
        leading_bytes = cursor.data[start[i] : stop[i] - DECIMAL_BYTES]
        overflow[i] |= (leading_bytes != sign[i]).any() or (
            le_bytes[i, -1] ^ sign[i]
        ) > 0x7F
    cursor.reject(rows[overflow])
    le_bytes[overflow] = 0
    return unscaled.view(_avro_to_arrow_type(avro_type))


def _read_record(cursor, rows, writer, reader):
    reader_fields = reader.fields if reader else ()
    writer_names = {field.name for field in writer.fields}
    by_name = {
        alias: f
        for f in reader_fields
        if f.name not in writer_names
        for alias in f.aliases
    }
    by_name |= {field.name: field for field in reader_fields}
    columns = {}
    for field in writer.fields:
        target = by_name.get(field.name)
        columns[target and target.name] = _read(
            cursor, rows, field.type, target and target.type
        )
    for field in reader_fields:
        if field.name not in columns:
            if not field.has_default:
                cursor.reject(rows)
            default = pa.array(
                [parse_default_value(field.type, field.default)],
                _avro_to_arrow_type(field.type),
            )
            columns[field.name] = default.take(np.zeros(len(rows), np.int32))
    names = [field.name for field in reader_fields]
    return reader and pa.StructArray.from_arrays(
        [columns[name] for name in names], names
    )


def _read_collection(cursor, rows, writer, reader):
    """Locate the items of all arrays or maps, then decode them as one flattened column."""
    parent_indices, start, end = _find_item_offsets(cursor, rows, writer)
    if reader is None:
        return None
    item_cursor = _Cursor(cursor.data, start, end)
    item_indices = np.arange(len(parent_indices))
    if writer.kind == "map":
        keys = _read(item_cursor, item_indices, MAP_KEY_TYPE, MAP_KEY_TYPE)
        # Deduplicate keys within each map, keeping the last value.
        entry_ids = (
            parent_indices * len(keys) + keys.dictionary_encode().indices.to_numpy()
        )
        item_indices = np.sort(
            len(entry_ids) - 1 - np.unique(entry_ids[::-1], return_index=True)[1]
        )
    values = _read(item_cursor, item_indices, writer.items, reader.items)
    cursor.reject(rows[parent_indices[~item_cursor.intact]])
    offsets = np.searchsorted(
        parent_indices[item_indices], np.arange(len(rows) + 1)
    ).astype(np.int32)
    if writer.kind == "map":
        return pa.MapArray.from_arrays(offsets, keys.take(item_indices), values)
    return pa.ListArray.from_arrays(offsets, values)


def _find_item_offsets(cursor, rows, writer):
    """Find item offsets by skipping the first item of every row, then the second, and so on.

    Returns each item's index into ``rows``, start offset and end offset, in buffer order.
    """
    remaining_in_block = np.zeros(len(rows), np.int64)
    active = np.arange(len(rows))
    chunks = [np.empty((3, 0), np.int64)]
    while active.size:
        at_block_start = active[remaining_in_block[active] == 0]
        if at_block_start.size:
            remaining_in_block[at_block_start] = _read_block_counts(
                cursor, rows[at_block_start]
            )
        active = active[(remaining_in_block[active] > 0) & cursor.intact[rows[active]]]
        remaining_in_block[active] -= 1
        start = cursor.at[rows[active]]
        if writer.kind == "map":
            _read(cursor, rows[active], MAP_KEY_TYPE, None)
        _read(cursor, rows[active], writer.items, None)
        chunks.append(np.stack([active, start, cursor.at[rows[active]]]))
    items = np.concatenate(chunks, axis=1)
    return items[:, np.argsort(items[0], kind="stable")]


def _read_block_counts(cursor, rows):
    """Read the item count of each row's next block. A negative count is followed by a byte size."""
    remaining_bytes = cursor.end[rows] - cursor.at[rows]
    counts = cursor.within(
        rows, cursor.varints(rows), -remaining_bytes, remaining_bytes
    )
    rows_with_size = rows[counts < 0]
    block_sizes = cursor.varints(rows_with_size)
    cursor.within(
        rows_with_size,
        block_sizes,
        0,
        cursor.end[rows_with_size] - cursor.at[rows_with_size],
    )
    return np.abs(counts)


_READERS = {
    "boolean": _read_fixed_width,
    "int": _read_integers,
    "long": _read_integers,
    "float": _read_fixed_width,
    "double": _read_fixed_width,
    "string": _read_bytes,
    "bytes": _read_bytes,
    "fixed": _read_bytes,
    "enum": _read_enum,
    "record": _read_record,
    "array": _read_collection,
    "map": _read_collection,
}
