"""Separate accepted rows from those bound for a dead-letter queue or quarantine.

Operators that validate rows don't drop invalid ones or raise. They add a ``reason`` column, which
is null for accepted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from landfall.sources.topics import MESSAGE_SCHEMA

# A dead letter retains the full message so it can be replayed through any job.
DEAD_LETTER_SCHEMA = (
    StructType(list(MESSAGE_SCHEMA))
    .add("reason", StringType())
    .add("error", StringType())
)
# A rejected file or file record. For CSV files, record 0 represents the whole file.
QUARANTINE_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("record_no", LongType())
    .add("reason", StringType())
    .add("column_name", StringType())
    .add("content", StringType())
)


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a rejection ``reason``."""
    return df.filter(F.col("reason").isNull())


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return df.filter(F.col("reason").isNotNull())


def reject_where(df: DataFrame, condition, reason: str) -> DataFrame:
    """Set ``reason`` on rows matching ``condition``, preserving any existing reason."""
    return df.withColumn("reason", F.coalesce("reason", F.when(condition, reason)))


def clear_accepted_payloads(df: DataFrame) -> DataFrame:
    """Null out accepted rows' raw payloads, halving the size of a batch cached for two writes."""
    return df.withColumn(
        "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    )
