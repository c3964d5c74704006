"""Row-level transformations for batch and streaming DataFrames. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.functions.names import quoted
from landfall.functions.times import EXACT_TIME_OPTIONS

JSON_OPTIONS = {"ignoreNullFields": "false", **EXACT_TIME_OPTIONS}


def create_local_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame that gives the planner size statistics and needs no Python task."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def flatten_record(
    df: DataFrame, column: str = "record", keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten a struct into top-level columns, dropping all other columns except ``keep``."""
    return df.select(*keep, f"{column}.*")


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, treating dots in their names literally."""
    return df.selectExpr(*map(quoted, columns))


def conform_rows(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Conform ``df`` to ``schema``, matching columns and nested fields by name and casting them.

    Missing columns are filled with their default or null, and extra columns are dropped. A value
    that can't be cast to its target type fails the query.
    """
    default_columns = {
        name: F.lit(v) for name, v in (defaults or {}).items() if name not in df.columns
    }
    if default_columns:
        df = df.withColumns(default_columns)
    if {(field.name, field.dataType.simpleString()) for field in schema} <= set(
        df.dtypes
    ):
        # Skip the conversion, which copies every array and map even when its type already matches.
        return project_columns(df, schema.names)
    return df.to(schema.toNullable())


def as_json(record: Column) -> Column:
    """Serialize a struct to compact JSON, preserving nulls, decimals and microseconds."""
    return F.to_json(record, JSON_OPTIONS)


def rows_to_json(df: DataFrame, name: str = "document") -> DataFrame:
    """Serialize each row to a JSON object in a single column."""
    return df.select(as_json(F.struct("*")).alias(name))


def rows_from_json(
    df: DataFrame, schema: StructType | str, name: str = "document"
) -> DataFrame:
    """Parse :func:`rows_to_json` output, keeping the input columns after the parsed ones."""
    return df.select(F.inline(F.array(F.from_json(name, schema, JSON_OPTIONS))), "*")


def unnest(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Explode an array into one row per element, numbered from 1, flattening struct elements."""
    exploded_df = df.select(*keep, F.posexplode(column).alias("element_no", "element"))
    is_struct = isinstance(exploded_df.schema["element"].dataType, StructType)
    element_no = (F.col("element_no") + 1).alias("element_no")
    return exploded_df.select(
        *keep, element_no, "element.*" if is_struct else "element"
    )
