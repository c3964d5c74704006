"""Helpers to start streaming queries, process micro-batches and restart on failure."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterable
from contextlib import ExitStack, nullcontext
from functools import cache

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.catalog import FILE_FORMATS, SINK_LOG, describe_table
from landfall.sinks.batches import Batch
from landfall.sinks.lines import publish_lines
from landfall.sinks.tables import create_table
from landfall.storage import SharedPath, cached, short_lived_scratch

log = logging.getLogger(__name__)

# Pass as the interval to process all available data and then stop (the availableNow trigger).
CATCH_UP = None


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    table: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers a micro-batch every ``interval``, such as ``"2 seconds"``.

    The query resumes from ``checkpoint``, which must not be shared with another query.
    """
    if not checkpoint:
        raise ValueError("a stream needs a checkpoint folder to survive a restart")
    trigger = (
        {"availableNow": True} if interval is CATCH_UP else {"processingTime": interval}
    )
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    return writer.toTable(table) if table else writer.start()


def run_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], object],
    checkpoint: str,
    interval: str | None,
    *,
    reuse: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch's DataFrame and identifier.

    A batch is committed only after the handler returns, so it is replayed after a failure.
    Set ``reuse`` to cache the DataFrame when the handler reads it more than once.
    """

    @cache
    def get_query_id() -> str:
        metadata_path = SharedPath(stream.sparkSession, checkpoint) / "metadata"
        return json.loads(metadata_path.read_text())["id"]

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(), cached(batch_df) if reuse else nullcontext():
            batch_handler(batch_df, Batch(get_query_id(), batch_id))

    return run_stream(
        stream.writeStream.foreachBatch(handle_batch), checkpoint, interval
    )


def append_stream(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a stream exactly once using the format's native sink, creating the table if needed.

    A file-based table written this way is tied to one checkpoint; no other writer can append to it.
    """
    spark = stream.sparkSession
    create_table(spark, table, stream.schema, fmt=fmt, for_sink=True)
    details = describe_table(spark, table)
    if details.fmt in FILE_FORMATS:
        _check_sink_folder(details.location, checkpoint)
    return run_stream(stream.writeStream.format(fmt), checkpoint, interval, table)


def _check_sink_folder(folder: SharedPath, checkpoint: str) -> None:
    """Require an empty target folder when the checkpoint is new.

    Otherwise Spark's file sink would hide existing files and skip batch IDs already in its log.
    """
    is_new_checkpoint = not any(
        (SharedPath(folder.spark, checkpoint) / "offsets").data_files()
    )
    if is_new_checkpoint and (
        any(folder.data_files()) or any((folder / SINK_LOG).data_files())
    ):
        raise ValueError(
            f"a new checkpoint needs an empty target, but {folder} is in use"
        )


def write_lines(
    lines: DataFrame, folder: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Write a single-column text stream to ``folder`` exactly once, with one subfolder per batch."""
    SharedPath(lines.sparkSession, folder).make_folder()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        publish_lines(batch_df, folder, batch)

    return run_batches(lines, write_batch, checkpoint, interval)


def preview_stream(
    stream: DataFrame,
    checkpoint: str,
    interval: str | None,
    num_rows: int = 20,
    table: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Print a stream's schema and each batch's first rows. Append all rows to ``table`` if given."""
    stream.printSchema()
    if table is None:
        console_writer = stream.writeStream.format("console").option(
            "numRows", num_rows
        )
        return run_stream(console_writer, checkpoint, interval)
    target = create_table(stream.sparkSession, table, stream.schema, fmt=fmt)

    def write_and_show_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.append_once(batch_df, batch)
        print(f"Batch: {batch.number}")
        batch_df.show(num_rows)

    return run_batches(stream, write_and_show_batch, checkpoint, interval, reuse=True)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for concurrent queries to terminate, stopping all of them before propagating a failure."""
    with ExitStack() as stack:
        started_queries = []
        for query in queries:
            stack.callback(query.stop)
            started_queries.append(query)
        for query in started_queries:
            query.awaitTermination()


def run_with_restarts(
    start_query: Callable[[], StreamingQuery],
    max_restarts: int = 5,
    first_pause_seconds: float = 5,
) -> int:
    """Run a query until it finishes or is stopped, restarting on failure with exponential backoff.

    Re-raise after ``max_restarts`` consecutive restarts that complete no batch; the delay doubles
    with each one. Return the total number of failures.
    """
    total_failures = consecutive_failures = 0
    while True:
        query = start_query()
        try:
            query.awaitTermination()
            return total_failures
        except StreamingQueryException as error:
            total_failures += 1
            made_progress = any(
                progress.numInputRows for progress in query.recentProgress
            )
            consecutive_failures = 1 if made_progress else consecutive_failures + 1
            if consecutive_failures > max_restarts:
                raise
            log.warning("restarting stream %s after %s", query.id, error.getCondition())
            time.sleep(first_pause_seconds * 2 ** (consecutive_failures - 1))
