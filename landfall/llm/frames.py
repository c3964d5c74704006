"""Helpers for joining results back to their source rows, regardless of the source schema."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import quoted
from landfall.operators.joins import broadcast_if_small

BROADCAST_BYTES = 16 * 2**20


def row_key(id_column: str, text_column: str) -> Column:
    """Return a 16-byte hash key that identifies documents even when ids are null or duplicated.

    Rows share a key only if both id and text match, so duplicate texts do not cause data skew.
    """
    doc_id = F.col(quoted(id_column)).cast("string")
    text_hash = F.xxhash64(F.col(quoted(text_column)).cast("string")).cast("string")
    return F.unhex(F.md5(F.concat_ws(":", text_hash, doc_id)))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``df`` to ``results``, matching ``key`` against the results' unique ``key`` column.

    Result columns overwrite existing columns with the same names. ``results`` is evaluated to check
    its size and broadcast if small, so it should be cheap to read twice. If it is not broadcast,
    adaptive query execution handles skewed keys.
    """
    key_column = temp_column_name()
    result_column = temp_column_name()
    value_columns = [name for name in results.columns if name != "key"]
    lookup = results.select(
        F.col("key").alias(key_column), F.struct(*value_columns).alias(result_column)
    )
    joined = df.join(
        broadcast_if_small(lookup, BROADCAST_BYTES), key == F.col(key_column), "left"
    )
    return joined.withColumns(
        {name: F.col(result_column)[name] for name in value_columns}
    ).drop(key_column, result_column)
