"""Read CSV files of any size in chunks split on record boundaries."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.csv_text import BYTE_ORDER_MARK, QUOTED_FIELD, RECORD
from landfall.sources.named_files import scan_files
from landfall.storage import SharedPath, session_setting

PART_CHARACTERS = 8 * 2**20
TASK_BYTES = 128 * 2**20
# A quoted field may continue past the end of a block.
BLOCK_RECORD_PATTERN = re.compile(
    RECORD.replace(QUOTED_FIELD, rf'{QUOTED_FIELD[:-1]}(?:"|\Z)')
)


@contextmanager
def read_csv_parts(base: SharedPath, sizes: Mapping[str, int]) -> Iterator[DataFrame]:
    """Read the files in ``sizes`` as chunks of ``file_name, records_before, file_text``.

    Spark handles decompression and line reading. Whether a line ends a record depends on all
    preceding lines, so the session is configured not to split files until the context exits.
    """
    spark = base.spark
    max_partition_bytes = max([TASK_BYTES, *sizes.values()])
    with (
        session_setting(
            spark, "spark.sql.files.maxPartitionBytes", max_partition_bytes
        ),
        session_setting(spark, "spark.sql.files.minPartitionNum", 1),
    ):
        lines_df = scan_files(
            spark.read.format("text").options(lineSep="\n"), base, list(sizes)
        )
        line_bytes = F.col("record.value").cast("binary").alias("line")
        yield lines_df.select("file_path", "metadata.file_size", line_bytes).mapInArrow(
            partial(_split_files, part_size=PART_CHARACTERS),
            "file_name string, records_before bigint, file_text string",
        )


def split_csv_parts(blocks: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Yield each chunk's count of preceding data records and its text, including the header."""
    buffer = next(blocks, "")
    header = ""
    record_offset = 0
    for next_block in blocks:
        start = 0 if header else int(buffer.startswith(BYTE_ORDER_MARK))
        records = list(BLOCK_RECORD_PATTERN.finditer(buffer[start:]))
        # The last record may be incomplete, so carry it over to the next block.
        if len(records) > 2:
            split_index = start + records[-1].start()
            yield record_offset, header + buffer[:split_index]
            record_offset += len(records) - (1 if header else 2)
            header = header or f"{buffer[:start]}{records[0][0]}\r\n"
            buffer = buffer[split_index:]
        buffer += next_block
    yield record_offset, header + buffer


def _split_files(
    batches: Iterable[pa.RecordBatch], part_size: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (name, file_size), file_rows in groupby(rows, lambda row: row[:2]):
        for record_offset, text in split_csv_parts(
            _iter_text_blocks((row[2] for row in file_rows), file_size, part_size)
        ):
            chunk = {
                "file_name": [name],
                "records_before": [record_offset],
                "file_text": [text],
            }
            yield pa.record_batch(chunk)


def _iter_text_blocks(
    lines: Iterable[bytes], file_size: int, block_size: int
) -> Iterator[str]:
    """Reassemble a file's text, yielding blocks of complete lines."""
    block, total_bytes = bytearray(), 0
    for line in lines:
        if len(block) >= block_size:
            yield block.decode(errors="replace")
            block.clear()
        block += line + b"\n"
        total_bytes += len(line) + 1
    # Detect a missing trailing newline from the file size, allowing for a BOM the reader stripped.
    is_unterminated = file_size + 1 - total_bytes in (0, len(BYTE_ORDER_MARK.encode()))
    yield (block[:-1] if is_unterminated else block).decode(errors="replace")
