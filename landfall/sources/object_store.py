"""Object stores that resolve and read the files named in notifications.

A store converts a notification's name to a relative path (``relative``), resolves names to files
(``reached``), and then returns their metadata (``inspect``) or reads them (``open``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType, TimestampType

from landfall.operators.joins import semi_join_keys
from landfall.operators.parquet_files import inspect_files, read_files
from landfall.operators.rows import create_local_dataframe
from landfall.sources.named_files import OpenedFiles, expand_paths, open_parquet_files
from landfall.storage import SharedPath, cached, session_setting

PACKED_BINARY_FILE_SCHEMA = (
    StructType()
    .add("file_path", StringType())
    .add("modified_at", TimestampType())
    .add("file_bytes", BinaryType())
)
URI_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*:/"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
# Spark's default open cost is 4 MB per file, which creates too many tasks for small files.
OPEN_COST_BYTES = 2**17

OpenedFilesContext = AbstractContextManager[OpenedFiles]


@dataclass(frozen=True)
class FolderStore:
    """Files under a base folder, accessed with the session's storage configuration.

    With ``accept_uris``, a notification may give a full, literal URI within the base folder.
    With ``accept_folders``, it may name a folder, whose files are listed recursively.
    """

    base_folder: str
    accept_uris: bool = False
    accept_folders: bool = False

    def relative(self, spark: SparkSession, name: Column) -> Column:
        """Return the path relative to the base folder, or null for a URI outside it."""
        if not self.accept_uris:
            return name
        escaped_base = re.escape(f"{self._base(spark)}/")
        # Without a host, file:/a and file:///a are equivalent.
        prefix_pattern = r"\A" + re.sub(":/(?!/)", ":(?://)?/", escaped_base, count=1)
        relative_path = F.when(
            name.rlike(prefix_pattern), F.regexp_replace(name, prefix_pattern, "")
        )
        return relative_path.when(~name.rlike(URI_PATTERN), name)

    def reached(self, names_df: DataFrame) -> DataFrame:
        """Resolve names to ``name, file_path`` rows, treating unmatched names as missing files."""
        if not self.accept_folders:
            return names_df.withColumn("file_path", F.col("name"))
        spark = names_df.sparkSession
        name_path_pairs = expand_paths(
            self._base(spark), _collect_distinct_names(names_df)
        )
        return create_local_dataframe(
            spark, "name string, file_path string", name_path_pairs
        )

    def inspect(self, paths_df: DataFrame) -> DataFrame:
        with self.open(paths_df, StructType()) as opened:
            return opened.files

    @contextmanager
    def open(self, paths_df: DataFrame, schema: StructType) -> Iterator[OpenedFiles]:
        """Open the files, temporarily lowering the open cost to read many small files per task."""
        spark = paths_df.sparkSession
        base_path = self._base(spark)
        file_paths = _collect_distinct_names(paths_df)
        with session_setting(spark, OPEN_COST_SETTING, OPEN_COST_BYTES):
            yield open_parquet_files(base_path, file_paths, schema)

    def _base(self, spark: SparkSession) -> SharedPath:
        return SharedPath(spark, self.base_folder).qualified()


@dataclass(frozen=True)
class PackedStore:
    """Files packed into a Parquet table of ``file_path, modified_at, file_bytes``."""

    path: str

    def relative(self, spark: SparkSession, name: Column) -> Column:
        return name

    def reached(self, names_df: DataFrame) -> DataFrame:
        return names_df.withColumn("file_path", F.col("name"))

    def inspect(self, paths_df: DataFrame) -> DataFrame:
        return inspect_files(self._files(paths_df))

    def open(self, paths_df: DataFrame, schema: StructType) -> OpenedFilesContext:
        return open_packed_files(self._files(paths_df), schema)

    def _files(self, paths_df: DataFrame) -> DataFrame:
        packed_df = paths_df.sparkSession.read.schema(
            PACKED_BINARY_FILE_SCHEMA
        ).parquet(self.path)
        return semi_join_keys(packed_df.drop("modified_at"), paths_df)


ObjectStore = FolderStore | PackedStore


@contextmanager
def open_packed_files(files: DataFrame, schema: StructType) -> Iterator[OpenedFiles]:
    """Decode ``file_path, file_bytes`` rows once and cache the result until the context exits."""
    with cached(
        read_files(files.select("file_path", "file_bytes"), schema)
    ) as decoded_df:
        yield OpenedFiles(
            decoded_df.filter(F.isnull("row_no")),
            decoded_df.filter(F.isnotnull("row_no")),
        )


def _collect_distinct_names(names_df: DataFrame) -> list[str]:
    """Collect a batch's distinct names to the driver, where they are needed to plan file scans."""
    return sorted(name for (name,) in names_df.distinct().collect())
