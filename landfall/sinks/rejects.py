"""Dead-letter and quarantine tables for rejected input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.dead_letters import (
    DEAD_LETTER_SCHEMA,
    QUARANTINE_SCHEMA,
    rejected,
)
from landfall.sinks.batches import Batch
from landfall.sinks.tables import Table, create_table


@dataclass(frozen=True)
class RejectSink:
    table: Table

    def take(
        self, df: DataFrame, batch: Batch, rejected_count: int | None = None
    ) -> None:
        """Idempotently append the rows that have a rejection reason.

        The write is skipped if there are none, to avoid empty files. Pass ``rejected_count``, if
        known, to save a scan of the batch.
        """
        rejected_df = rejected(df)
        if rejected_count is None:
            # Unlike isEmpty, count scans all partitions in parallel when a batch has no rejects.
            rejected_count = rejected_df.count()
        if rejected_count:
            self.table.append_once(rejected_df, batch)


def open_dead_letter_table(
    spark: SparkSession, name: str, fmt: str = "parquet"
) -> RejectSink:
    """Open or create the dead-letter table for invalid messages. Multiple jobs can share it."""
    return RejectSink(create_table(spark, name, DEAD_LETTER_SCHEMA, fmt=fmt))


def open_quarantine_table(
    spark: SparkSession, name: str, fmt: str = "parquet"
) -> RejectSink:
    """Open or create the quarantine table for invalid files and records."""
    return RejectSink(create_table(spark, name, QUARANTINE_SCHEMA, fmt=fmt))
