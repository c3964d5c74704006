"""Create tables from the schema registry before any data is ingested."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.avro_types import to_spark_type
from landfall.functions.names import to_table_name
from landfall.sinks.tables import KEEP, create_table
from landfall.sources.registry import Subject

REPORT_SCHEMA = (
    "subject string, version_no int, column_no int, column_name string, column_type string, "
    "accepts_null boolean"
)


def create_subject_tables(
    spark: SparkSession,
    subjects: Sequence[Subject],
    database: str,
    *,
    fmt: str = "parquet",
    if_exists: str = KEEP,
) -> DataFrame:
    """Create a table from each subject's latest schema and report the resulting columns."""
    table_names = [to_table_name(subject.name) for subject in subjects]
    if len(set(table_names)) < len(table_names):
        raise ValueError(f"some subjects would share a table: {sorted(table_names)}")
    report = []
    for subject, name in zip(subjects, table_names):
        latest = subject.version()
        schema = to_spark_type(latest.avro)
        table = create_table(
            spark, f"{database}.{name}", schema, fmt=fmt, if_exists=if_exists
        )
        nullable_fields = {
            field.name for field in latest.avro.fields if field.type.accepts_null
        }
        report += [
            (
                subject.name,
                latest.version_no,
                ordinal,
                column,
                type_name,
                column in nullable_fields,
            )
            for ordinal, (column, type_name) in enumerate(table.read().dtypes, start=1)
        ]
    return spark.createDataFrame(report, REPORT_SCHEMA)
