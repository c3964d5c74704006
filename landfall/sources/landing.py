"""Landing folder sources. Files must be added atomically and never modified.

Each source provides a stream of new files and methods to read each micro-batch. Following Spark's
convention, empty files and files whose names start with ``_`` or ``.`` are skipped; use
``passed_over`` to list them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from landfall.functions.csv_text import BYTE_ORDER_MARK, empty_to_null
from landfall.functions.names import quoted
from landfall.functions.strict import FORMAT_KEY, parse_field
from landfall.functions.times import EXACT_TIME_OPTIONS
from landfall.sources.object_store import (
    PACKED_BINARY_FILE_SCHEMA,
    FolderStore,
    OpenedFilesContext,
    open_packed_files,
)
from landfall.sources.tables import file_source_options, stream_parquet
from landfall.sources.text_parts import read_csv_parts
from landfall.storage import SharedPath

# Options that let values round-trip unchanged through Spark's CSV writer and reader. They also
# make the reader fail on a header mismatch instead of populating the wrong columns.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **EXACT_TIME_OPTIONS,
}
# The reader parses "" as null unless nullValue is overridden. The sentinel uses Unicode
# noncharacters, which don't occur in real text.
KEEP_EMPTY_STRINGS = {"nullValue": "\ufdd0null\ufdd1"}

PACKED_TEXT_FILE_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("arrived_at", TimestampType())
    .add("file_text", StringType())
)
# Paths that Spark's file sources skip when listing a directory tree.
HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)(\.|_[^/=]*(/|\Z))|\._COPYING_(/|\Z)")
# Candidate column types for CSV schema inference, narrowest first.
INFERENCE_CANDIDATE_TYPES = (
    LongType(),
    DoubleType(),
    BooleanType(),
    DateType(),
    TimestampType(),
)


def infer_schema_from_sample(
    spark: SparkSession,
    path: str,
    *,
    header: bool = True,
    infer: bool = True,
    timestamp_format: str | None = None,
) -> StructType:
    """Infer the schema of a CSV or Parquet sample, identified by its case-insensitive extension.

    Each CSV column gets the narrowest type that the loader can parse all its values as, so every
    sample record is valid. Timestamps must use the default format or ``timestamp_format``, which
    is stored in the field metadata. With ``header`` and ``infer`` disabled, the columns are strings
    named ``_c0, _c1, ...``.
    """
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix == "parquet":
        return spark.read.parquet(path).schema
    if suffix != "csv":
        raise ValueError(f"a sample must end in .csv or .parquet: {path}")
    sample_df = spark.read.csv(path, header=header, escape='"', multiLine=True)
    if not infer or not sample_df.columns:
        return sample_df.schema

    def get_candidates(name: str) -> list[StructField]:
        default_fields = [
            StructField(name, data_type) for data_type in INFERENCE_CANDIDATE_TYPES
        ]
        timestamp_field = StructField(
            name, TimestampType(), metadata={FORMAT_KEY: timestamp_format}
        )
        return (
            [*default_fields, timestamp_field] if timestamp_format else default_fields
        )

    def all_values_parse(field: StructField) -> Column:
        text = empty_to_null(F.col(quoted(field.name)))
        return F.bool_and(
            F.when(text.isNotNull(), parse_field(text, field).isNotNull())
        )

    type_masks = sample_df.select(
        *(F.array(*map(all_values_parse, get_candidates(n))) for n in sample_df.columns)
    ).first()
    return StructType(
        [
            next(compress(get_candidates(field.name), mask), field)
            for field, mask in zip(sample_df.schema, type_masks)
        ]
    )


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "csv",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a folder's records with Spark's native ``fmt`` reader. Supports files of any size."""
    defaults = {**LOSSLESS_CSV_OPTIONS, **KEEP_EMPTY_STRINGS} if fmt == "csv" else {}
    reader_options = {
        **defaults,
        **file_source_options(spark, files_per_batch),
        **options,
    }
    return (
        spark.readStream.schema(schema).format(fmt).options(**reader_options).load(path)
    )


@dataclass(frozen=True)
class LandingFolder:
    """A directory monitored recursively for new files, which are identified by relative path."""

    path: str
    files_per_batch: int | None = None

    def text_arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream ``file_name, arrived_at, size`` for new files without reading their contents."""
        root = str(self._root(spark))
        listing_df = (
            spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                recursiveFileLookup=True,
                **file_source_options(spark, self.files_per_batch),
            )
            .load(root)
        )
        files_df = listing_df.select(
            F.substr("path", F.lit(len(root) + 2)), "modificationTime", "length"
        )
        return files_df.toDF("file_name", "arrived_at", "size")

    binary_arrivals = text_arrivals

    @contextmanager
    def open_texts(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Read a batch of new files as ``file_name, arrived_at, records_before, file_text``.

        Large files are split into chunks, one per row, each including the header. The chunks are
        repartitioned across all cores because parsing records costs far more than finding their
        boundaries. Files are decompressed based on their extension, such as ``.gz``.
        """
        spark = batch_df.sparkSession
        sizes = dict(batch_df.select("file_name", "size").collect())
        with read_csv_parts(self._root(spark), sizes) as chunks_df:
            timestamped_df = chunks_df.join(
                F.broadcast(batch_df.drop("size")), "file_name"
            )
            num_cores = spark.sparkContext.defaultParallelism
            yield timestamped_df.repartition(num_cores, "file_name", "records_before")

    def open_parquet(
        self, batch_df: DataFrame, schema: StructType
    ) -> OpenedFilesContext:
        return FolderStore(self.path).open(batch_df.select("file_name"), schema)

    def passed_over(self, spark: SparkSession) -> Iterator[tuple[str, str]]:
        """Yield each skipped file's path and reason: ``hidden_name`` or ``empty_file``."""
        root = self._root(spark)
        bom = BYTE_ORDER_MARK.encode()
        for path, size in root.all_files():
            if HIDDEN_PATH_PATTERN.search(path):
                yield path, "hidden_name"
            elif size in (0, len(bom)):
                with (root / path).open() as file:
                    if file.read() in (b"", bom):
                        yield path, "empty_file"

    def _root(self, spark: SparkSession) -> SharedPath:
        return SharedPath(spark, self.path).qualified()


@dataclass(frozen=True)
class PackedFolder:
    """A landing folder stored as a Parquet table with one row per file, suited to small files.

    Only files whose names start with ``prefix`` are included.
    """

    path: str
    prefix: str = ""
    files_per_batch: int | None = None

    def text_arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream new files as ``file_name, arrived_at, file_text``."""
        files_df = stream_parquet(
            spark, self.path, PACKED_TEXT_FILE_SCHEMA, self.files_per_batch
        )
        return files_df.filter(F.col("file_name").startswith(self.prefix))

    def binary_arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream new files as ``file_path, modified_at, file_bytes``."""
        files_df = stream_parquet(
            spark, self.path, PACKED_BINARY_FILE_SCHEMA, self.files_per_batch
        )
        return files_df.filter(F.col("file_path").startswith(self.prefix))

    def open_texts(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        return nullcontext(batch_df)

    def open_parquet(
        self, batch_df: DataFrame, schema: StructType
    ) -> OpenedFilesContext:
        return open_packed_files(batch_df, schema)

    def passed_over(self, spark: SparkSession) -> Iterator[tuple[str, str]]:
        return iter(())


Folder = LandingFolder | PackedFolder
