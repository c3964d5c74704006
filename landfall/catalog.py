"""Look up table metadata in the session catalog."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import SparkSession

from landfall.storage import SharedPath

# Formats whose tables are plain directories of self-describing files.
FILE_FORMATS = ("parquet", "orc")
# File formats that must be written with the table's own options or SerDe.
CONFIGURED_FORMATS = ("avro", "csv", "hive", "json", "text", "xml")
# Formats with native support for committing a batch in a transaction.
TRANSACTIONAL_FORMATS = ("delta", "iceberg")
# Metadata log of Spark's file sink. If a directory has one, readers only see the files it lists.
SINK_LOG = "_spark_metadata"


@dataclass(frozen=True)
class TableDetails:
    fmt: str
    location: SharedPath
    partition_by: tuple[str, ...]
    external: bool
    is_view: bool


def _describe(spark: SparkSession, target: str) -> dict[str, dict[str, str]]:
    sections = defaultdict(dict)
    heading = ""
    for label, value, _ in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect():
        if label.startswith("# ") and not value:
            heading = label[2:]
        elif label not in ("", "# col_name"):
            sections[heading][label] = value
    return sections


def describe_table(spark: SparkSession, name: str) -> TableDetails:
    sections = _describe(spark, name)
    details = sections["Detailed Table Information"]
    fmt = details.get("Provider", "").lower()
    if fmt == "hive":
        serde = details.get("Serde Library", "").lower()
        fmt = next(
            (
                file_format
                for file_format in FILE_FORMATS
                if f".{file_format}." in serde
            ),
            fmt,
        )
    return TableDetails(
        fmt=fmt,
        location=SharedPath(spark, details.get("Location", "")),
        partition_by=tuple(sections["Partition Information"]),
        external=details.get("Type") == "EXTERNAL",
        is_view=details.get("Type", "VIEW") == "VIEW" and not fmt,
    )


def get_partition_location(
    spark: SparkSession, name: str, partition_spec: str
) -> SharedPath:
    """Return the location of the partition identified by a ``PARTITION (...)`` clause."""
    sections = _describe(spark, f"{name} {partition_spec}")
    return SharedPath(spark, sections["Detailed Partition Information"]["Location"])


def get_default_location(spark: SparkSession, name: str) -> SharedPath:
    """Return the table's default location under its database directory."""
    database_name, _, table_name = name.rpartition(".")
    database = spark.catalog.getDatabase(
        database_name or spark.catalog.currentDatabase()
    )
    return SharedPath(spark, database.locationUri) / table_name.strip("`").lower()
