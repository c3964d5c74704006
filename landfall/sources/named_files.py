"""Read explicit lists of files with Spark's native readers, so the session's settings apply.

A single ``spark.read.parquet`` call would fail on any corrupt file or schema conflict. Files are
therefore validated first, then read with one scan per distinct schema.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import Column, DataFrame, DataFrameReader, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.operators.parquet_files import (
    FILE_METADATA_SCHEMA,
    MISSING,
    UNREADABLE,
    get_column_types,
    decodes_fully,
    get_compatible_columns,
    inspect_files,
    open_parquet,
    read_files,
)
from landfall.operators.rows import create_local_dataframe
from landfall.storage import (
    SharedPath,
    materialize,
    copy_to_temp,
    session_setting,
    parallel_map,
)

# Paths that Spark's readers would skip or expand as a glob.
SPECIAL_PATH_PATTERN = re.compile(r"(\A|/)[_.][^/]*\Z|\._COPYING_\Z|[*?\[\]{}\\]")
PATH_TOO_LONG_PATTERN = re.compile("(name|key|path) ?too ?long", re.IGNORECASE)
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# A validation task holds several copies of a file in memory, so larger files are streamed instead.
MAX_WHOLE_FILE_BYTES = 128 * 2**20
# Up to this many files, per-file requests are faster than a directory listing or a Spark job.
BULK_FILE_THRESHOLD = 64
# Up to this size, opening a file costs more than reading it, so one task validates the whole file.
SMALL_FILE_BYTES = 4 * 2**20

FILE_TYPE = StructType([StructField("file_path", StringType()), *FILE_METADATA_SCHEMA])


@dataclass(frozen=True)
class OpenedFiles:
    """Per-file status (``file_path, reason``) and data rows (``file_path, row_no, record``)."""

    files: DataFrame
    rows: DataFrame


def scan_files(
    reader: DataFrameReader, base: SharedPath, paths: Sequence[str]
) -> DataFrame:
    """Read ``paths`` as rows of ``file_path``, Spark's file ``metadata`` and ``record``."""
    spark = base.spark
    locations = [
        str(copy_to_temp(base / p) if SPECIAL_PATH_PATTERN.search(p) else base / p)
        for p in paths
    ]
    with session_setting(
        spark, LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
    ):
        scan_df = reader.load(locations, recursiveFileLookup=True)
    records_df = scan_df.select(
        scan_df.metadataColumn("_metadata"), F.struct("*")
    ).toDF("metadata", "record")
    location = decode_file_path(F.col("metadata"))
    lookup_df = create_local_dataframe(
        spark, "place string, file_path string", zip(locations, paths)
    )
    # Safe to broadcast: the lookup has one row per file, like the scan's own file listing.
    joined_df = records_df.join(
        F.broadcast(lookup_df), location == F.col("place"), "left"
    )
    unmatched_error = F.raise_error(
        F.concat(F.lit("no such file was asked for: "), location)
    )
    return joined_df.select(
        F.coalesce("file_path", unmatched_error).alias("file_path"),
        "metadata",
        "record",
    )


def decode_file_path(metadata: Column) -> Column:
    """Percent-decode the file URI in a file source's metadata column."""
    return F.url_decode(F.replace(metadata["file_path"], F.lit("+"), F.lit("%2B")))


def expand_paths(base: SharedPath, names: Sequence[str]) -> list[tuple[str, str]]:
    """Return ``(name, path)`` pairs, recursively expanding directories into their files.

    Files with hidden basenames are skipped. A name with no files under it maps to itself.
    """

    def is_folder(name: str) -> bool:
        return _path_exists(base, name.removesuffix("/"), SharedPath.is_folder)

    def list_visible_files(name: str) -> list[str]:
        folder = name.removesuffix("/")
        listing = (path for path, _ in (base / folder).all_files())
        return [
            f"{folder}/{path}"
            for path in listing
            if posixpath.basename(path)[0] not in "_."
        ]

    known_files = _find_files_by_listing(base, names)
    unresolved = [name for name in names if name not in known_files]
    folders = list(compress(unresolved, parallel_map(is_folder, unresolved)))
    files_by_folder = dict(zip(folders, parallel_map(list_visible_files, folders)))
    return [
        (name, path) for name in names for path in files_by_folder.get(name) or [name]
    ]


def open_parquet_files(
    base: SharedPath, paths: Sequence[str], schema: StructType
) -> OpenedFiles:
    """Validate and read Parquet files under ``base``, like ``parquet_files.read_files``.

    The result's ``files`` includes the ``FILE_METADATA_SCHEMA`` columns. Reads are parallelized by
    row group. Storage failures raise an error and never cause a file to be marked unreadable.
    """
    metadata_dfs = []
    inspected_paths = set()
    paths_by_schema = defaultdict(list)
    if len(paths) > BULK_FILE_THRESHOLD and (
        existing_paths := _filter_existing_paths(base, paths)
    ):
        metadata_dfs.append(_inspect_small_files(base, existing_paths))
        for reason, columns, group_paths in _group_by_file_metadata(metadata_dfs[0]):
            inspected_paths.update(group_paths)
            if not reason:
                paths_by_schema[tuple(map(tuple, columns))] += group_paths

    metadata_by_path = _inspect_files_by_footer(
        base, [path for path in paths if path not in inspected_paths]
    )
    metadata_dfs.append(
        create_local_dataframe(
            base.spark,
            FILE_TYPE,
            [(p, *metadata) for p, metadata in metadata_by_path.items()],
        )
    )
    for columns, row_counts in _group_by_schema(metadata_by_path).items():
        paths_by_schema[columns] += row_counts

    scan_dfs = [
        _read_with_fallback(columns, base, schema_paths, schema)
        for columns, schema_paths in paths_by_schema.items()
        if schema
    ]
    row_schema = StructType.fromDDL("file_path string, row_no bigint").add(
        "record", schema
    )
    return OpenedFiles(
        reduce(DataFrame.union, metadata_dfs),
        reduce(
            DataFrame.union, scan_dfs or [base.spark.createDataFrame([], row_schema)]
        ),
    )


def _find_files_by_listing(base: SharedPath, paths: Sequence[str]) -> set[str]:
    """Return the ``paths`` confirmed as files by listing directories that contain many of them."""
    names_by_folder = defaultdict(set)
    for path in paths:
        folder, slash, name = path.rpartition("/")
        names_by_folder[folder + slash].add(name)

    def list_matching_files(folder: str) -> list[str]:
        if folder and not _path_exists(base, folder[:-1] or ".", SharedPath.is_folder):
            return []
        try:
            return [
                folder + name
                for name in (base / folder).files_among(names_by_folder[folder])
            ]
        except Py4JJavaError:
            # A store may allow reads but deny listing. Callers then check each file individually.
            return []

    folders_to_list = [
        folder
        for folder, names in names_by_folder.items()
        if len(names) > BULK_FILE_THRESHOLD
    ]
    return set().union(*parallel_map(list_matching_files, folders_to_list))


def _filter_existing_paths(base: SharedPath, paths: Sequence[str]) -> list[str]:
    known_files = _find_files_by_listing(base, paths)
    unresolved = [path for path in paths if path not in known_files]
    return sorted(
        known_files.union(
            compress(unresolved, parallel_map(partial(_path_exists, base), unresolved))
        )
    )


def _inspect_small_files(base: SharedPath, paths: Sequence[str]) -> DataFrame:
    """Return metadata for the files that a single strict read on the executors can classify.

    Excludes large files, empty files and files with pages that only Spark might decode.
    """
    metadata_df = inspect_files(
        _read_binary_files(base, paths, SMALL_FILE_BYTES), describe_damaged=True
    )
    return materialize(metadata_df.filter(F.isnull("reason") | F.isnull("columns")))


def _group_by_file_metadata(metadata_df: DataFrame) -> list[Row]:
    """Collect ``reason, columns, paths`` groups to avoid fetching the columns once per file."""
    groups = metadata_df.withColumn("part", F.spark_partition_id()).groupBy(
        "reason", "columns", "part"
    )
    return groups.agg(F.collect_list("file_path")).drop("part").collect()


def _inspect_files_by_footer(
    base: SharedPath, paths: Sequence[str]
) -> dict[str, tuple]:
    """Return metadata for files of any size, using their footers and one scan per schema."""
    metadata_by_path = dict(
        zip(paths, parallel_map(partial(_read_footer, base), paths))
    )
    for row_counts in _group_by_schema(metadata_by_path).values():
        decoded_counts = _count_decodable_rows(base, list(row_counts)) or {}
        mismatched_paths = [
            path
            for path, expected in row_counts.items()
            if decoded_counts.get(path, 0) != expected
        ]
        metadata_by_path |= dict.fromkeys(
            _find_corrupt_files(base, mismatched_paths), (UNREADABLE, None, None)
        )
    return metadata_by_path


def _group_by_schema(
    metadata_by_path: Mapping[str, tuple],
) -> dict[tuple, dict[str, int]]:
    """Group readable files by schema, returning ``{columns: {path: row_count}}``."""
    files_by_schema = defaultdict(dict)
    for path, (reason, row_count, columns) in metadata_by_path.items():
        if not reason:
            files_by_schema[tuple(columns)][path] = row_count
    return files_by_schema


def _path_exists(base: SharedPath, path: str, test=SharedPath.is_file) -> bool:
    # Reject non-normalized paths such as a//b, which could ingest one file under two names.
    if posixpath.normpath(f"/{path}") != f"/{path}":
        return False
    try:
        return test(base / path)
    except IllegalArgumentException:
        return False
    except Py4JJavaError as error:
        if PATH_TOO_LONG_PATTERN.search(
            error.java_exception.toString().replace(path, "")
        ):
            return False
        raise


def _read_footer(base: SharedPath, path: str) -> tuple:
    if not _path_exists(base, path):
        return MISSING, None, None
    with (base / path).open() as source:
        if parquet_file := open_parquet(source):
            return None, parquet_file.metadata.num_rows, get_column_types(parquet_file)
    return UNREADABLE, None, None


def _scan_parquet(
    base: SharedPath, paths: Sequence[str], quiet: bool = False
) -> DataFrame:
    reader = base.spark.read.options(ignoreCorruptFiles=quiet, ignoreMissingFiles=False)
    return scan_files(reader.format("parquet"), base, paths)


def _count_decodable_rows(
    base: SharedPath, paths: Sequence[str]
) -> dict[str, int] | None:
    """Count the rows read from each file by a scan of all columns with ``ignoreCorruptFiles``.

    Return None if the files have a type Spark doesn't support, or column names that differ only
    in case.
    """
    try:
        scan_df = _scan_parquet(base, paths, quiet=True)
    except AnalysisException:
        return None
    column_counts = [
        F.count(F.col("record")[name])
        for name in scan_df.schema["record"].dataType.names
    ]
    counts = (
        scan_df.groupBy("file_path").agg(F.count("*"), F.hash(*column_counts)).collect()
    )
    return {path: row_count for path, row_count, _ in counts}


def _find_corrupt_files(base: SharedPath, paths: Sequence[str]) -> set[str]:
    """Return the ``paths`` confirmed as corrupt by a strict re-read.

    This is needed because ``ignoreCorruptFiles`` also suppresses storage failures.
    """
    sizes = parallel_map(lambda path: (base / path).size(), paths)
    large_paths = {
        path for path, size in zip(paths, sizes) if size > MAX_WHOLE_FILE_BYTES
    }
    corrupt_paths = {path for path in large_paths if not _is_intact(base / path)}
    if small_paths := [path for path in paths if path not in large_paths]:
        failed_df = inspect_files(_read_binary_files(base, small_paths)).filter(
            F.isnotnull("reason")
        )
        corrupt_paths |= {path for (path,) in failed_df.select("file_path").collect()}
    return corrupt_paths


def _read_binary_files(
    base: SharedPath, paths: Sequence[str], max_bytes: int | None = None
) -> DataFrame:
    reader = base.spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    files_df = scan_files(reader.format("binaryFile"), base, paths)
    if max_bytes is not None:
        files_df = files_df.filter(F.col("record.length") <= max_bytes)
    return files_df.select("file_path", F.col("record.content").alias("file_bytes"))


def _is_intact(path: SharedPath) -> bool:
    with path.open() as source:
        parquet_file = open_parquet(source)
        return bool(parquet_file) and decodes_fully(parquet_file)


def _read_with_fallback(
    columns: Sequence[tuple], base: SharedPath, paths: Sequence[str], schema: StructType
) -> DataFrame:
    try:
        return _read_with_spark(columns, base, paths, schema)
    except AnalysisException:
        return _read_with_arrow(base, paths, schema)


def _read_with_spark(
    columns: Sequence[tuple], base: SharedPath, paths: Sequence[str], schema: StructType
) -> DataFrame:
    compatible_columns = get_compatible_columns(columns, schema)
    values = [
        F.col("record")[f.name] if f.name in compatible_columns else F.lit(None)
        for f in schema
    ]
    return _scan_parquet(base, paths).select(
        "file_path",
        F.col("metadata.row_index").alias("row_no"),
        F.struct(*values).cast(schema.toNullable()).alias("record"),
    )


def _read_with_arrow(
    base: SharedPath, paths: Sequence[str], schema: StructType
) -> DataFrame:
    return (
        read_files(_read_binary_files(base, paths), schema)
        .filter(F.isnotnull("row_no"))
        .drop("reason")
    )
