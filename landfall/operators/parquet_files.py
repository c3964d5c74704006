"""Decode small Parquet files stored as rows of ``file_path`` and ``file_bytes``.

A file is readable if it has a valid Parquet header and footer and every page of every column
decodes. Any other file is only flagged with the ``reason`` ``unreadable_file``. Files in a
directory are validated the same way but read by Spark; see :mod:`landfall.sources.named_files`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

MISSING = "missing_file"
UNREADABLE = "unreadable_file"
MAGIC = b"PAR1"

# Exceptions Arrow raises for data it can't decode.
CORRUPT_FILE_ERRORS = (OSError, ValueError, NotImplementedError)
BATCH_ROWS = 16_384

FILE_COLUMN_SCHEMA = (
    StructType().add("column_name", StringType()).add("column_type", StringType())
)
FILE_METADATA_SCHEMA = (
    StructType()
    .add("reason", StringType())
    .add("file_rows", LongType())
    .add("columns", ArrayType(FILE_COLUMN_SCHEMA))
)


def inspect_files(files_df: DataFrame, describe_damaged: bool = False) -> DataFrame:
    """Validate each file and add its ``reason``, ``file_rows`` and top-level ``columns``.

    For an unreadable file, the last two are null unless ``describe_damaged`` is set and its footer
    is intact.
    """
    passthrough_schema = files_df.drop("file_bytes").schema

    def get_metadata(file: pq.ParquetFile | None) -> tuple:
        reason = None if file and decodes_fully(file) else UNREADABLE
        if file and (describe_damaged or not reason):
            return reason, file.metadata.num_rows, get_column_types(file)
        return reason, None, None

    def inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata_type = pa.struct(to_arrow_schema(FILE_METADATA_SCHEMA))
        for batch in batches:
            metadata = [get_metadata(file) for file in _open_files(batch)]
            columns = (
                batch.select(passthrough_schema.names).columns
                + pa.array(metadata, metadata_type).flatten()
            )
            yield pa.record_batch(
                columns, passthrough_schema.names + FILE_METADATA_SCHEMA.names
            )

    return files_df.mapInArrow(
        inspect_batches, StructType([*passthrough_schema, *FILE_METADATA_SCHEMA])
    )


def read_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Read the files into rows of ``file_path, row_no, record, reason``; ``row_no`` is zero-based.

    Columns are matched by exact name. 32-bit integers are widened, missing or incompatible columns
    are null, and extra columns are dropped. Each file also yields one status row with its
    ``reason`` and a null ``row_no`` and ``record``. A rejected file yields only its status row.
    """
    output_schema = (
        StructType()
        .add("file_path", StringType())
        .add("row_no", LongType())
        .add("record", schema.toNullable())
        .add("reason", StringType())
    )

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(output_schema)
        return _coalesce_batches(
            output
            for batch in batches
            for output in _iter_file_batches(batch, schema, arrow_schema)
        )

    return files_df.mapInArrow(read_batches, output_schema)


def open_parquet(source) -> pq.ParquetFile | None:
    """Open a Parquet file and read its footer. Return None if the header or footer is invalid."""
    try:
        if source.read(len(MAGIC)) == MAGIC:
            return pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
    except CORRUPT_FILE_ERRORS:
        pass
    return None


def decodes_fully(
    file: pq.ParquetFile, on_batch: Callable = lambda batch: None
) -> bool:
    """Return whether all pages decode, calling ``on_batch`` with each decoded batch."""
    row_count = 0
    try:
        for batch in file.iter_batches(BATCH_ROWS, use_threads=False):
            row_count += batch.num_rows
            on_batch(batch)
    except CORRUPT_FILE_ERRORS:
        return False
    return row_count == file.metadata.num_rows


def get_column_types(file: pq.ParquetFile) -> list[tuple[str, str]]:
    """Return the name and Spark type of each top-level column."""
    # INT96 timestamps are instants, although Arrow reads them without a time zone.
    int96_paths = [
        f"{leaf.path}." for leaf in file.schema if leaf.physical_type == "INT96"
    ]
    columns = []
    for field in file.schema_arrow:
        prefer_ntz = not any(path.startswith(f"{field.name}.") for path in int96_paths)
        try:
            columns.append(
                (field.name, from_arrow_type(field.type, prefer_ntz).simpleString())
            )
        except PySparkTypeError:
            columns.append((field.name, str(field.type).replace(" ", "")))
    return columns


def get_compatible_columns(
    columns: Sequence[tuple[str, str]], schema: StructType
) -> list[str]:
    """Return the names of ``columns`` that occur only once and are compatible with ``schema``."""
    allowed = {(field.name, field.dataType.simpleString()) for field in schema}
    allowed |= {(name, "int") for name, dtype in allowed if dtype == "bigint"}
    names = [name for name, _ in columns]
    return [
        name
        for name, dtype in columns
        if (name, dtype) in allowed and names.count(name) == 1
    ]


def _open_files(batch: pa.RecordBatch) -> Iterator[pq.ParquetFile | None]:
    return (
        open_parquet(pa.BufferReader(content.as_buffer()))
        for content in batch["file_bytes"]
    )


def _read_compatible_columns(
    file: pq.ParquetFile, schema: StructType
) -> list[pa.RecordBatch] | None:
    """Read the columns compatible with ``schema``. Return None if any file data is corrupt."""
    names = get_compatible_columns(get_column_types(file), schema)
    batches = []
    return (
        batches
        if decodes_fully(file, lambda batch: batches.append(batch.select(names)))
        else None
    )


def _iter_file_batches(
    input_batch: pa.RecordBatch, schema: StructType, output_schema: pa.Schema
):
    record_type = output_schema.field("record").type
    statuses = []
    for path, file in zip(
        input_batch["file_path"].to_pylist(), _open_files(input_batch)
    ):
        batches = file and _read_compatible_columns(file, schema)
        statuses.append(
            {"file_path": path, "reason": UNREADABLE if batches is None else None}
        )
        row_offset = 0
        for batch in batches or ():
            row_count = batch.num_rows
            columns = [
                (
                    batch[field.name].cast(field.type, safe=False)
                    if field.name in batch.schema.names
                    else pa.nulls(row_count, field.type)
                )
                for field in record_type
            ]
            records = pa.StructArray.from_arrays(columns, fields=list(record_type))
            row_numbers = pa.array(np.arange(row_offset, row_offset + row_count))
            reasons = pa.nulls(row_count, pa.string())
            yield pa.record_batch(
                [pa.repeat(path, row_count), row_numbers, records, reasons],
                output_schema,
            )
            row_offset += row_count
    yield pa.RecordBatch.from_pylist(statuses, output_schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches into larger ones to reduce per-batch transfer overhead."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
