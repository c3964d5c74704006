"""Idempotent one-off loads of CSV exports into an already populated table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.times import to_utc_date
from landfall.operators.csv_files import decode_csv
from landfall.operators.dead_letters import filter_accepted, reject_where, rejected
from landfall.operators.decode import select_valid_records
from landfall.operators.per_key import first_per_key
from landfall.operators.rows import as_json
from landfall.sinks.batches import Batch
from landfall.sinks.rejects import open_quarantine_table
from landfall.sinks.tables import Table
from landfall.storage import cached

ARRIVAL_ORDER = ("arrived_at", "file_name", "record_no")


def backfill_days(
    table: Table,
    df: DataFrame,
    first_day: date,
    last_day: date,
    *,
    time_column: str = "event_time",
    day_column: str = "event_day",
) -> None:
    """Overwrite the partitions from ``first_day`` to ``last_day`` inclusive with rows from ``df``.

    Partitions with no input rows are emptied. Rows out of range or with a null time are skipped.
    """
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    backfill_df = df.withColumn(day_column, to_utc_date(time_column)).filter(
        F.col(day_column).isin(days)
    )
    table.replace_partitions(backfill_df.hint("rebalance", day_column), days)


def quarantine_new_rejects(
    decoded: DataFrame, quarantine_table: str, fmt: str = "parquet"
) -> Table:
    """Append records rejected by ``decode_csv`` to a quarantine table, skipping existing ones."""
    sink = open_quarantine_table(decoded.sparkSession, quarantine_table, fmt)
    new_rejects = rejected(decoded).join(
        sink.table.read(), ["file_name", "record_no"], "left_anti"
    )
    sink.table.append_once(new_rejects, Batch.unique())
    return sink.table


def insert_new_records(
    table: Table,
    files: DataFrame,
    schema: StructType,
    key: str,
    *,
    ingest_column: str = "ingested_at",
    fmt: str = "parquet",
) -> None:
    """Insert one CSV record for each ``key`` not yet in the table, leaving existing rows unchanged.

    Deduplication keeps the earliest record, and its file's arrival time is stored in
    ``ingest_column``. Records that are invalid or have a null key go to ``<table>_quarantine``.
    """
    has_null_key = F.col("record").isNotNull() & F.col("record")[key].isNull()
    content = F.when(has_null_key, as_json(F.col("record"))).otherwise(F.col("content"))
    decoded = reject_where(decode_csv(files, schema), has_null_key, "missing_key")
    with cached(decoded.withColumn("content", content).drop("file")) as records:
        valid_records = select_valid_records(
            filter_accepted(records), keep=ARRIVAL_ORDER
        )
        deduplicated = first_per_key(valid_records, [key], ARRIVAL_ORDER)
        new_records = deduplicated.join(
            table.read().select(key).distinct(), key, "left_anti"
        )
        quarantine_new_rejects(records, f"{table.name}_quarantine", fmt)
        table.append_once(
            new_records.withColumn(ingest_column, F.col("arrived_at")), Batch.unique()
        )
