"""Helpers for comparing results as multisets of rows and inspecting Spark execution."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrameReader, DataFrameWriter

from landfall.catalog import describe_table


def plain(value):
    """Return a hashable value, with timestamps in naive UTC and floats to nine significant digits."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return f"{value:.9g}"
    return value


def collect_rows(df, *columns) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return [plain(row) for row in selected_df.toArrow().to_pylist()]


def assert_same_rows(df, expected) -> None:
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(plain, expected))
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows: {extra[:3]}\n"
            f"{len(missing)} missing rows: {missing[:3]}"
        )


def assert_same_as_sql(df, sql: str, data_dir) -> None:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


def physical_plan(df) -> str:
    """Return the executed plan, or the initial plan if the DataFrame hasn't been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def files_loaded():
    """Capture the set of input files of all ``DataFrameReader.load`` calls in the block."""
    files, original_load = set(), DataFrameReader.load

    def load_spy(reader, *args, **kwargs):
        df = original_load(reader, *args, **kwargs)
        files.update(df.inputFiles())
        return df

    with mock.patch.object(DataFrameReader, "load", load_spy):
        yield files


@contextmanager
def plans_saved():
    """Capture the physical plan of every DataFrame written with ``save`` in the block."""
    plans, original_save = [], DataFrameWriter.save

    def save_spy(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "save", save_spy):
        yield plans


def count_jobs_in_group(spark, group_id: str) -> int:
    """Count the Spark jobs run in a job group. A streaming query's group id is its run id."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))


def count_jobs_run_by(spark, action) -> int:
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return count_jobs_in_group(spark, group_id)


def table_formats(spark, database: str) -> set[str]:
    tables = [table.name for table in spark.catalog.listTables(database)]
    return {describe_table(spark, f"{database}.{name}").fmt for name in tables} - {""}
