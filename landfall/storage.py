"""Utilities for the cluster's shared file system.

Output is written to a new staging folder and published by renaming, so partial output is never
visible and completed output is never overwritten. A run only deletes its own intermediate results.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Callable, Container, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
IO_CALLS_PER_THREAD = 16
MAX_THREADS = 32
# Hadoop collapses repeated slashes, so this delimiter never appears in a path.
PATH_LIST_DELIMITER = "////"

_materialized_paths: ContextVar[list[SharedPath]] = ContextVar("materialized")


class SharedPath:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self.path.rpartition("/")[0])

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> SharedPath:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        fs, path = self._hadoop()
        return SharedPath(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def is_folder(self) -> bool:
        fs, path = self._hadoop()
        return fs.isDirectory(path)

    def make_folder(self) -> SharedPath:
        fs, path = self._hadoop()
        fs.mkdirs(path)
        return self

    def _visible(self) -> list[tuple[str, bool]]:
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        entries = [
            (status.getPath().getName(), status.isDirectory())
            for status in fs.listStatus(path)
        ]
        return sorted(
            entry for entry in entries if entry[0][0] not in "_." or "=" in entry[0]
        )

    def folders(self) -> list[SharedPath]:
        """List non-hidden subfolders, sorted by name."""
        return [self / name for name, is_folder in self._visible() if is_folder]

    def data_files(self) -> Iterator[str]:
        """Recursively yield the paths of non-hidden files, relative to this folder."""
        for name, is_folder in self._visible():
            if is_folder:
                yield from (
                    f"{name}/{subpath}" for subpath in (self / name).data_files()
                )
            else:
                yield name

    def all_files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of every file, including hidden files."""
        for name, status in self._entries():
            if status.isDirectory():
                yield from (
                    (f"{name}/{subpath}", size)
                    for subpath, size in (self / name).all_files()
                )
            else:
                yield name, status.getLen()

    def files_among(self, names: Container[str]) -> list[str]:
        """Return the ``names`` that are files directly in this folder, using a single listing."""
        return [name for name, status in self._entries(names) if status.isFile()]

    def _entries(
        self, names: Container[str] | None = None
    ) -> Iterator[tuple[str, Any]]:
        """Yield each entry's name and status. JVM calls are slow, so names are fetched in one call."""
        fs, path = self._hadoop()
        jvm = self.spark._jvm
        statuses = fs.listStatus(path)

        def to_java_list(array):
            # Py4J doesn't accept an array of another class where an Object[] is expected.
            object_array = self.spark.sparkContext._gateway.new_array(
                jvm.Object, len(array)
            )
            jvm.System.arraycopy(array, 0, object_array, 0, len(array))
            return getattr(jvm, "java.util.Arrays").asList(object_array)

        paths = to_java_list(
            getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        )
        joined = getattr(jvm, "org.apache.commons.lang3.StringUtils").join(
            paths, PATH_LIST_DELIMITER
        )
        get_status = to_java_list(statuses).get
        for index, entry in enumerate(
            joined.split(PATH_LIST_DELIMITER) if joined else ()
        ):
            name = entry.rpartition("/")[2]
            if names is None or name in names:
                yield name, get_status(index)

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def move_to(self, target: SharedPath) -> None:
        fs, path = self._hadoop()
        if not fs.rename(path, target._hadoop()[1]):
            raise OSError(f"could not move {self} to {target}")

    def copy_to(self, target: SharedPath) -> None:
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            *self._hadoop(),
            *target._hadoop(),
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def remove_own(self) -> None:
        """Recursively delete this folder. Only use on folders the current run created and named."""
        fs, path = self._hadoop()
        fs.delete(path, True)

    def open(self) -> io.RawIOBase:
        """Open the file for random-access reads. Storage failures propagate as JVM errors."""
        fs, path = self._hadoop()
        return _OpenFile(fs.getFileStatus(path).getLen(), fs.open(path))

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, path = self._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class _OpenFile(io.RawIOBase):
    def __init__(self, size: int, stream):
        self._size = size
        self._stream = stream
        self._at = 0

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = offset + (0, self._at, self._size)[whence]
        return self._at

    def readinto(self, buffer) -> int:
        self._stream.seek(self._at)
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


def write_once(target: SharedPath, write: Callable[[SharedPath], None]) -> bool:
    """Write to a hidden staging path, then rename it to ``target``. Return False if that exists."""
    if target.exists():
        return False
    staging_path = target.parent / f"_draft-{uuid.uuid4().hex}"
    write(staging_path)
    staging_path.move_to(target)
    return True


def parallel_map(func: Callable[[Any], Any], items: Sequence) -> list:
    """Apply an I/O-bound function to each item, using a thread pool for large inputs."""
    num_threads = min(MAX_THREADS, 1 + len(items) // IO_CALLS_PER_THREAD)
    if num_threads == 1:
        return list(map(func, items))
    with ThreadPoolExecutor(num_threads) as pool:
        return list(pool.map(func, items))


def load_or_create_json(path: SharedPath, default_factory: Callable[[], Any]) -> Any:
    """Load the JSON value at ``path``, creating it with ``default_factory`` if it is missing.

    Jobs use this to persist startup settings alongside their checkpoint and reuse them on restart.
    """
    write_once(
        path,
        lambda staging_path: staging_path.write_text(json.dumps(default_factory())),
    )
    return json.loads(path.read_text())


def new_temp_folder(spark: SparkSession) -> SharedPath:
    """A new folder name under the shared folder that ``spark.checkpoint.dir`` names.

    A session on one machine that names none uses a hidden folder in its warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
    return SharedPath(spark, root).qualified() / f"landfall_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage, survives executor loss and lets downstream readers prune columns.
    """
    return _materialize_to_parquet(rows, _materialized_paths.get([]))


def copy_to_temp(source: SharedPath) -> SharedPath:
    """Copy ``source`` to a temp file with a safe name, cleaned up with this scope's materialized data."""
    folder = new_temp_folder(source.spark).make_folder()
    _materialized_paths.get([]).append(folder)
    source.copy_to(folder / "copy")
    return folder / "copy"


def _materialize_to_parquet(
    rows: DataFrame, cleanup_paths: list[SharedPath]
) -> DataFrame:
    folder = new_temp_folder(rows.sparkSession)
    rows.write.parquet(str(folder))
    cleanup_paths.append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def keeps_only_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step transformation to materialize its result and delete intermediate data.

    The transformation's first argument must be a DataFrame. Shuffle files are released as each
    step finishes instead of waiting for garbage collection.
    """

    @wraps(steps)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_cleanup_paths = _materialized_paths.get([])
        spark = rows.sparkSession
        with short_lived_scratch(), session_setting(
            spark, SHUFFLE_CLEANUP_SETTING, True
        ):
            return _materialize_to_parquet(
                steps(rows, *args, **kwargs), outer_cleanup_paths
            )

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    """Override a Spark session config within the block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the temporary folders that :func:`materialize` created within the block."""
    cleanup_paths = []
    token = _materialized_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for folder in cleanup_paths:
            folder.remove_own()


def get_task_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified ``uri``, for use on executors."""
    scheme, separator, path = uri.partition(":/")
    if not separator:
        raise ValueError(
            f"{uri} has no scheme, so each executor would use its own disk"
        )
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + path.lstrip("/")
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{path}"
    )
