"""Row-by-row output through a user-supplied writer."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landfall.functions.names import quoted
from landfall.operators.rows import as_json
from landfall.storage import SharedPath, get_task_filesystem


class RowWriter(Protocol):
    """Writes one partition (``slice_no``) of one batch (``epoch_no``). Each task gets a fresh copy.

    A replayed batch has the same rows in each partition, regardless of cluster configuration.
    """

    def open(self, slice_no: int, epoch_no: int) -> bool:
        """Return True to process the partition's rows, or False to skip them."""

    def process(self, row: Row) -> None:
        """Write one row."""

    def close(self, error: BaseException | None) -> None:
        """Called after every ``open``, with the error that interrupted the partition, if any."""


def run_row_writer(
    df: DataFrame, writer: RowWriter, epoch_no: int, num_partitions: int
) -> None:
    """Hash-partition a batch by row content and run ``writer`` on each partition.

    When a task is killed, its Python worker only sees the input end. ``writeStream.foreach`` then
    closes the writer without an error, publishing a partial partition as complete. To prevent this,
    rows are counted per partition first, and a truncated partition is closed with an error.
    """
    partition_id = F.pmod(
        F.hash(as_json(F.struct(*map(quoted, df.columns)))), F.lit(num_partitions)
    )
    row_counts = dict(df.groupBy(partition_id).count().collect())

    def write_partition(rows: Iterable[Row]) -> None:
        slice_no = TaskContext.get().partitionId()
        write_slice(writer, rows, row_counts.get(slice_no, 0), slice_no, epoch_no)

    df.repartitionById(num_partitions, partition_id).foreachPartition(write_partition)


def write_slice(
    writer: RowWriter,
    rows: Iterable[Row],
    expected_count: int,
    slice_no: int,
    epoch_no: int,
) -> None:
    """Run ``writer`` on one partition, checking for ``expected_count`` rows unless it's skipped."""
    should_process = writer.open(slice_no, epoch_no)
    try:
        row_count = 0
        for row in rows if should_process else ():
            writer.process(row)
            row_count += 1
        if should_process and row_count != expected_count:
            raise EOFError(
                f"slice {slice_no} ended after {row_count} of {expected_count} rows"
            )
    except BaseException as error:
        writer.close(error)
        raise
    writer.close(None)


class SliceFileWriter:
    """Publishes each partition's ``document`` column as one line-delimited file, exactly once.

    A file is committed only if the writer closes without an error, and already published partitions
    are skipped. Epoch numbers are scoped to a checkpoint, so each checkpoint needs its own folder.
    A path without a scheme resolves against the session's default file system.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(SharedPath(spark, folder).qualified().make_folder())

    def open(self, slice_no: int, epoch_no: int) -> bool:
        self._files, root = get_task_filesystem(self.folder)
        folder = f"{root}/epoch_no={epoch_no}/slice_no={slice_no}"
        self._final, self._draft = (
            f"{folder}/documents.json",
            f"{folder}/_{uuid.uuid4().hex}",
        )
        self._out = None
        if not self._files.get_file_info(self._final).is_file:
            self._files.create_dir(folder)
            self._out = self._files.open_output_stream(self._draft, buffer_size=2**20)
        return self._out is not None

    def process(self, row: Row) -> None:
        self._out.write(f"{row.document}\n".encode())

    def close(self, error: BaseException | None) -> None:
        if self._out is not None:
            self._out.close()
            if error is None and not self._files.get_file_info(self._final).is_file:
                self._files.move(self._draft, self._final)

    def published(self, spark: SparkSession) -> DataFrame:
        """Read every published ``document`` along with its ``epoch_no`` and ``slice_no``."""
        schema = "document string, epoch_no bigint, slice_no bigint"
        return spark.read.schema(schema).text(self.folder)
