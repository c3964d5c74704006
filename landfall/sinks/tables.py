"""Append-only tables in the session's catalog."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from landfall.catalog import (
    CONFIGURED_FORMATS,
    FILE_FORMATS,
    SINK_LOG,
    TRANSACTIONAL_FORMATS,
    TableDetails,
    get_default_location,
    describe_table,
    get_partition_location,
)
from landfall.functions.names import quoted, sql_string_literal
from landfall.operators.rows import conform_rows
from landfall.sinks.batches import Batch
from landfall.storage import SharedPath, parallel_map, write_once

log = logging.getLogger(__name__)

KEEP = "keep"
REPLACE = "replace"
ERROR = "error"

# Hidden directories under the table location for per-stream commit markers and rewritten data.
BATCHES_DIR = "_batches"
REWRITES_DIR = "_rewrites"


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    *,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    if_exists: str = KEEP,
    options: Mapping[str, str] | None = None,
    for_sink: bool = False,
) -> Table:
    """Create an empty table. If it exists, keep it, replace it or raise, per ``if_exists``.

    File-based tables are external, so replacing one leaves the old files for the owner to clean up.
    A kept table is validated against ``schema`` so that a job with an incompatible target fails
    before writing. Set ``for_sink`` to skip this when using the format's native streaming sink.
    """
    if if_exists not in (KEEP, REPLACE, ERROR):
        raise ValueError(
            f"if_exists must be {KEEP}, {REPLACE} or {ERROR}, not {if_exists!r}"
        )
    exists = spark.catalog.tableExists(name)
    if exists and if_exists == KEEP:
        if not for_sink:
            Table(spark, name).check_takes_batches(schema)
        return Table(spark, name)
    if exists and if_exists == ERROR:
        raise ValueError(f"table {name} exists already")

    definition = f"TABLE {name} ({schema.toNullable().toDDL()}) USING {fmt}"
    if options:
        pairs = (
            f"{sql_string_literal(key)} {sql_string_literal(value)}"
            for key, value in options.items()
        )
        definition += f" OPTIONS ({', '.join(pairs)})"
    if partition_by:
        definition += f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
    if fmt not in FILE_FORMATS:
        spark.sql(f"CREATE {'OR REPLACE' if exists else ''} {definition}")
        return Table(spark, name)

    location = get_default_location(spark, name)
    if exists:
        if not describe_table(spark, name).external:
            raise ValueError(
                f"replacing the managed table {name} would delete its files"
            )
        spark.sql(f"DROP TABLE {name}")
        location = _new_rewrite_location(location)
    spark.sql(
        f"CREATE {definition} LOCATION {sql_string_literal(str(location.make_folder()))}"
    )
    if partition_by and location.folders():
        spark.catalog.recoverPartitions(name)
    return Table(spark, name)


@dataclass(frozen=True)
class Table:
    """An existing catalog table. Writes resolve columns by name."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def check_takes_batches(self, schema: StructType) -> None:
        details = describe_table(self.spark, self.name)
        if details.fmt not in (
            *FILE_FORMATS,
            *CONFIGURED_FORMATS,
            *TRANSACTIONAL_FORMATS,
        ):
            raise ValueError(
                f"{self.name} ({details.fmt or 'view'}) can't take a batch once"
            )
        self._check_not_a_sink(details)
        try:
            conform_rows(self.spark.createDataFrame([], schema), self.read().schema)
        except AnalysisException as error:
            raise ValueError(
                f"the columns of {self.name} can't take the rows"
            ) from error

    def append(self, df: DataFrame, by_position: bool = False) -> None:
        """Append ``df``, optionally resolving columns by position. Not idempotent."""
        self._check_not_a_sink(describe_table(self.spark, self.name))
        if not by_position:
            df = conform_rows(df, self.read().schema)
        df.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def append_once(self, df: DataFrame, batch: Batch) -> bool:
        """Append ``df`` idempotently. Return True only if ``batch`` is known to be new.

        For a file-based table, the whole batch is written to a hidden staging directory and its
        files are then moved into the table. A replay moves only the files that are still staged.
        Readers therefore never see rows that are later rolled back or duplicated, and multiple
        streams can share the table. Only one commit marker per stream is retained, named after
        the stream's latest batch.
        """
        details = describe_table(self.spark, self.name)
        if details.fmt not in (*FILE_FORMATS, *CONFIGURED_FORMATS):
            self._commit_once(conform_rows(df, self.read().schema), batch, details.fmt)
            return False
        self._check_not_a_sink(details)
        marker_dir = (
            _get_base_location(details.location) / BATCHES_DIR / batch.stream_id
        )
        last_marker = next(iter(marker_dir.folders()), None)
        if last_marker and int(last_marker.name) >= batch.number:
            return False

        staging_dir = marker_dir.parent / batch.key
        is_new = write_once(
            staging_dir, lambda temp_dir: self._write(df, details, temp_dir)
        )
        self._move_in(staging_dir, details)
        if last_marker:
            last_marker.move_to(marker_dir / str(batch.number))
        else:
            (marker_dir / str(batch.number)).make_folder()
        if is_new:
            staging_dir.remove_own()
        return is_new

    def widen(
        self, schema: StructType, defaults: Mapping[str, Any] | None = None
    ) -> None:
        """Add any missing columns from ``schema`` without rewriting the table.

        Existing rows use the value in ``defaults`` if it is a non-binary scalar or an empty list,
        and null otherwise.
        """
        existing_types = {
            name.lower(): type_name for name, type_name in self.read().dtypes
        }
        new_columns = []
        for field in schema.toNullable():
            existing_type = existing_types.get(field.name.lower())
            if existing_type is None:
                new_columns.append(
                    _column_definition(field, (defaults or {}).get(field.name))
                )
            elif existing_type != field.dataType.simpleString():
                log.warning(
                    "%s still stores %s as %s",
                    self.name,
                    field.simpleString(),
                    existing_type,
                )
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(new_columns)})"
            )

    def replace_rows(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] = lambda written_df: None,
    ) -> None:
        """Atomically overwrite an unpartitioned table with ``df``, which may be derived from it.

        ``validate`` is called on the new data first and can raise to abort. No stream may write to
        the table concurrently. The old files are left for the owner to clean up.
        """
        details = describe_table(self.spark, self.name)
        schema = self.read().schema
        if details.fmt in TRANSACTIONAL_FORMATS:
            validate(df)
            conform_rows(df, schema).writeTo(self.name).overwrite(F.lit(True))
            return
        if details.partition_by:
            raise ValueError(
                f"table {self.name} is partitioned; replace its partitions instead"
            )
        self._check_not_a_sink(details)
        rewrite_dir = _new_rewrite_location(details.location)
        self._write(df, details, rewrite_dir)
        with self._twin_at(rewrite_dir) as staging_table:
            validate(staging_table.read())
        self.point_to(rewrite_dir)

    def replace_partitions(self, df: DataFrame, values: Sequence[date | int]) -> None:
        """Overwrite the partitions given by ``values`` with the matching rows of ``df``.

        A partition with no matching rows becomes empty. All new files are written before any
        partition is swapped. Other partitions are left unchanged.
        """
        details = describe_table(self.spark, self.name)
        [column] = details.partition_by
        predicate = F.col(quoted(column)).isin(list(values))
        if details.fmt in TRANSACTIONAL_FORMATS:
            conform_rows(df.filter(predicate), self.read().schema).writeTo(
                self.name
            ).overwrite(predicate)
            return
        rewrite_dir = _new_rewrite_location(details.location)
        self._write(df.filter(predicate), details, rewrite_dir)
        partitions = [f"{column}={value}" for value in values]
        self._add_partitions([p for p in partitions if not self._has_partition(p)])
        for partition in partitions:
            self.point_to(
                (rewrite_dir / partition).make_folder(), _partition_spec_sql(partition)
            )

    def point_to(self, location: SharedPath, partition: str = "") -> None:
        """Set the location of the table, or of one partition if a ``PARTITION`` clause is given."""
        self.spark.sql(
            f"ALTER TABLE {self.name} {partition} SET LOCATION {sql_string_literal(str(location))}"
        )

    def _check_not_a_sink(self, details: TableDetails) -> None:
        is_file_based = details.fmt in (*FILE_FORMATS, *CONFIGURED_FORMATS)
        if is_file_based and (details.location / SINK_LOG).exists():
            raise ValueError(
                f"table {self.name} belongs to one stream and would hide other rows"
            )

    def _write(
        self, df: DataFrame, details: TableDetails, output_dir: SharedPath
    ) -> None:
        df = conform_rows(df, self.read().schema)
        if details.fmt in FILE_FORMATS:
            df.write.save(
                str(output_dir), details.fmt, partitionBy=list(details.partition_by)
            )
        else:
            with self._twin_at(output_dir) as staging_table:
                df.write.insertInto(staging_table.name)

    @contextmanager
    def _twin_at(self, location: SharedPath) -> Iterator[Table]:
        """Yield an external table at ``location`` with this table's definition, dropped on exit."""
        name = f"{self.name.replace('`', '')}__{uuid.uuid4().hex}"
        location_sql = sql_string_literal(str(location.make_folder()))
        self.spark.sql(f"CREATE TABLE {name} LIKE {self.name} LOCATION {location_sql}")
        try:
            yield Table(self.spark, name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _move_in(self, staging_dir: SharedPath, details: TableDetails) -> None:
        partition_by_file = {
            file: file.rpartition("/")[0] for file in staging_dir.data_files()
        }
        locations = self._partition_folders(details, set(partition_by_file.values()))

        def move_file(file: str) -> None:
            (staging_dir / file).move_to(
                locations[partition_by_file[file]] / (staging_dir / file).name
            )

        parallel_map(move_file, list(partition_by_file))
        self.spark.catalog.refreshTable(self.name)

    def _has_partition(self, partition: str) -> bool:
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_partition_spec_sql(partition)}"
        )
        return not partitions_df.isEmpty()

    def _add_partitions(self, partitions: Collection[str]) -> None:
        if clauses := " ".join(map(_partition_spec_sql, partitions)):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def _partition_folders(
        self, details: TableDetails, partitions: Collection[str]
    ) -> dict[str, SharedPath]:
        """Register any new partitions and return the location of each requested partition."""
        if not details.partition_by:
            return {"": details.location}
        if not (_get_base_location(details.location) / REWRITES_DIR).exists():
            self._add_partitions(partitions)
            return {partition: details.location / partition for partition in partitions}
        # Some catalogs reset the location of a partition that is added a second time.
        self._add_partitions([p for p in partitions if not self._has_partition(p)])
        return {
            partition: get_partition_location(
                self.spark, self.name, _partition_spec_sql(partition)
            )
            for partition in partitions
        }

    def _commit_once(self, df: DataFrame, batch: Batch, fmt: str) -> None:
        """Append idempotently by recording the batch ID in the Delta or Iceberg commit."""
        if fmt == "delta":
            txn_options = {"txnAppId": batch.stream_id, "txnVersion": batch.number}
            df.write.saveAsTable(self.name, format=fmt, mode="append", **txn_options)
        elif fmt == "iceberg":
            self.spark.catalog.refreshTable(self.name)
            snapshots_df = self.spark.table(f"{self.name}.snapshots")
            if snapshots_df.filter(F.col("summary")["batch"] == batch.key).isEmpty():
                df.writeTo(self.name).option(
                    "snapshot-property.batch", batch.key
                ).append()
        else:
            raise ValueError(
                f"a {fmt} table can't recognize a replayed batch; use append_stream"
            )


def _get_base_location(location: SharedPath) -> SharedPath:
    """Return the table's original location, before any rewrites."""
    return SharedPath(location.spark, str(location).partition(f"/{REWRITES_DIR}/")[0])


def _new_rewrite_location(location: SharedPath) -> SharedPath:
    return _get_base_location(location) / REWRITES_DIR / uuid.uuid4().hex


def _partition_spec_sql(partition: str) -> str:
    """Build the ``PARTITION`` clause for a partition path such as ``day=2024-03-01/site=7``."""
    pairs = (map(unquote, segment.split("=", 1)) for segment in partition.split("/"))
    spec = ", ".join(
        f"{quoted(name)} = {sql_string_literal(value)}" for name, value in pairs
    )
    return f"PARTITION ({spec})"


def _column_definition(field: StructField, default: Any) -> str:
    column_ddl = StructType([field]).toDDL()
    if default is None:
        return column_ddl
    # Spark's Parquet reader fails on binary defaults and corrupts nested ones.
    if isinstance(default, (bytes, list, dict)) and default != []:
        log.warning(
            "old rows will show null instead of the default of column %s", field.name
        )
        return column_ddl

    def serialize(value: Any) -> str:
        return value.isoformat() if isinstance(value, date) else str(value)

    json_literal = sql_string_literal(
        json.dumps({field.name: default}, default=serialize)
    )
    return f"{column_ddl} DEFAULT from_json({json_literal}, {sql_string_literal(column_ddl)}).{quoted(field.name)}"
