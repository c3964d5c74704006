"""Jobs that stream a table's appended rows to another table, a search index or a row writer.

A ``source`` is a catalog table or a Parquet path. It is read from the start of its history, or from
``since`` based on ``time_column``. After a restart, only newly appended rows are exported.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.rows import project_columns, rows_to_json
from landfall.sinks.batches import Batch
from landfall.sinks.documents import (
    INDEX_COLUMNS,
    REQUEST_SIZE,
    BulkFileSink,
    SearchServerSink,
    build_bulk_requests,
    with_document_id,
)
from landfall.sinks.keyed import bucket_by_id, open_keyed_table
from landfall.sinks.row_writers import RowWriter, run_row_writer
from landfall.sources.tables import tail_table
from landfall.storage import SharedPath, load_or_create_json
from landfall.streaming.control import append_stream, run_batches, write_lines


def copy_appends(
    spark: SparkSession,
    source: str,
    columns: Sequence[str],
    table: str,
    checkpoint: str,
    *,
    since: datetime | None = None,
    time_column: str = "ingested_at",
    fmt: str = "parquet",
    interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Copy the selected ``columns`` of each new ``source`` row to ``table`` exactly once."""
    stream = project_columns(
        tail_table(spark, source, since, time_column=time_column), columns
    )
    return append_stream(stream, table, checkpoint, interval, fmt)


def write_rows(
    stream: DataFrame,
    writer: RowWriter,
    checkpoint: str,
    interval: str | None = "10 seconds",
    slices: int | None = None,
) -> StreamingQuery:
    """Write a stream row by row, opening and closing ``writer`` for each partition of each batch.

    ``slices`` is the partition count (default: one per core), fixed on the checkpoint's first run.
    """
    spark = stream.sparkSession
    num_partitions = slices or spark.sparkContext.defaultParallelism
    slices = load_or_create_json(
        SharedPath(spark, checkpoint) / "slices.json", lambda: num_partitions
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_row_writer(batch_df, writer, batch.number, slices)

    return run_batches(stream, write_batch, checkpoint, interval)


def export_documents(
    spark: SparkSession,
    source: str,
    target: str | RowWriter,
    checkpoint: str,
    *,
    columns: Sequence[str] = INDEX_COLUMNS,
    since: datetime | None = None,
    time_column: str = "ingested_at",
    interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Export each appended row as a JSON ``document`` to a JSON Lines folder or a row writer."""
    appended_df = tail_table(spark, source, since, time_column=time_column)
    documents = rows_to_json(project_columns(appended_df, columns))
    write = write_lines if isinstance(target, str) else write_rows
    return write(documents, target, checkpoint, interval)


def upsert_documents(
    spark: SparkSession,
    source: str,
    id_columns: Sequence[str],
    target: BulkFileSink | SearchServerSink,
    indexed_table: str,
    checkpoint: str,
    *,
    columns: Sequence[str] = INDEX_COLUMNS,
    time_column: str = "ingested_at",
    since: datetime | None = None,
    request_size: int = REQUEST_SIZE,
    fmt: str = "parquet",
    interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Bulk upsert documents with stable IDs, so that corrections replace the originals.

    The index is last-write-wins, so ``indexed_table`` tracks the latest row per ID, ordered by
    ``time_column`` and then ``columns``. That row is sent whenever the ID appears again.
    """
    order_by = [time_column, *columns]
    appended_df = tail_table(spark, source, since, time_column=time_column)
    stream = project_columns(appended_df, list(dict.fromkeys([*id_columns, *order_by])))
    layout = {"bucket": bucket_by_id(id_columns[0], stream.schema), "fmt": fmt}
    state_table = open_keyed_table(
        spark, indexed_table, stream.schema, id_columns, order_by, **layout
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        affected_keys = state_table.merge(batch_df, batch).touched(id_columns)
        documents = rows_to_json(
            with_document_id(state_table.read(only=affected_keys), id_columns)
        )
        target.deliver(build_bulk_requests(documents, request_size), batch)

    return run_batches(stream, upsert_batch, checkpoint, interval)
