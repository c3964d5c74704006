"""Keyed tables: one row per key, maintained by merging batches of upserts and deletes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, LongType, StructType

from landfall.catalog import FILE_FORMATS, get_default_location
from landfall.functions.names import quoted, sql_string_literal
from landfall.operators.changes import DELETED
from landfall.operators.joins import semi_join_keys
from landfall.operators.per_key import first_per_key, last_per_key
from landfall.operators.rows import conform_rows
from landfall.sinks.batches import Batch
from landfall.sinks.tables import Table, create_table
from landfall.storage import SharedPath, materialize, load_or_create_json, write_once

REVISION = "_revision"
BUCKET = "_bucket"

HASH_BUCKETS = 16
RANGE_BUCKETS = 1024
IDS_PER_BUCKET = 2**24
# Compaction runs when FOLD_BATCHES batches are pending, or when their size exceeds both FOLD_BYTES
# and FOLD_SHARE of the base. It rewrites only buckets whose ratio of pending rows to base rows is
# at least FOLD_SHARE.
FOLD_BATCHES = 24
FOLD_BYTES = 4 * 2**20
FOLD_SHARE = 0.1
# Each task writes one file per bucket in its rows. To avoid small files, the first batch is
# repartitioned by bucket, even with ``nearby_keys``, unless its leading rows span few buckets.
FEW_BUCKETS_THRESHOLD = 8
LEADING_ROWS = 5000


def bucket_by_hash(column: str, num_buckets: int = HASH_BUCKETS) -> str:
    """Return a SQL expression that hashes a key column evenly into buckets."""
    return f"pmod(xxhash64({quoted(column)}), {num_buckets:d})"


def bucket_by_range(numeric_expr: str, width: int | None = None) -> str:
    """Return a SQL expression that buckets by range, colocating nearby ids or epoch seconds."""
    return f"coalesce(pmod(({numeric_expr}) DIV {width or IDS_PER_BUCKET:d}, {RANGE_BUCKETS}), 0)"


def bucket_by_id(column: str, schema: StructType) -> str:
    """Bucket integer ids by range, since they are usually increasing, and other ids by hash."""
    is_integral = isinstance(schema[column].dataType, IntegralType)
    return bucket_by_range(quoted(column)) if is_integral else bucket_by_hash(column)


def open_keyed_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    keep_first: bool = False,
    bucket: str | None = None,
    nearby_keys: bool = False,
    fmt: str = "parquet",
    defaults: Mapping[str, Any] | None = None,
) -> KeyedTable:
    """Open a keyed table, creating it or adding new columns as needed. Supports one writer only.

    Readers query the view ``name``, which is backed by the table ``name__versions``.

    For each key, the last change by ``order_by`` is kept, or the first with ``keep_first``, so the
    result doesn't depend on how changes are split into batches. Without ``order_by``, the latest
    batch wins and keys must be unique within a batch. Deletes are retained as tombstones, so a
    late-arriving older change can't restore a deleted key.

    Plain file formats are partitioned by ``bucket``, by default a hash of the first key. It is a
    SQL expression over key columns that every lookup must include, and is fixed at table creation.
    Set ``nearby_keys`` if batches usually span few buckets. If the first batch does, it is written
    without a second shuffle after deduplication, at the cost of somewhat more files.
    """
    full_schema = (
        StructType(list(schema)).add(DELETED, BooleanType()).add(REVISION, LongType())
    )

    def open_backing_table(
        suffix: str, columns: StructType = full_schema, **kwargs
    ) -> Table:
        table = create_table(spark, f"{name}__{suffix}", columns, fmt=fmt, **kwargs)
        table.widen(full_schema, defaults)
        return table

    if fmt not in FILE_FORMATS:
        return _NativeMergeTable(
            name, open_backing_table("versions"), keys, order_by, keep_first
        )
    bucketed_schema = StructType(list(full_schema)).add(BUCKET, LongType())
    base = open_backing_table("versions", bucketed_schema, partition_by=[BUCKET])
    pending = open_backing_table("pending", options={"recursiveFileLookup": "true"})
    root = get_default_location(spark, base.name)
    bucket = load_or_create_json(
        root / "_buckets.json", lambda: bucket or bucket_by_hash(keys[0])
    )
    return _MergeOnReadTable(
        name, base, keys, order_by, keep_first, pending, root, bucket, nearby_keys, fmt
    )


@dataclass(frozen=True)
class MergeResult:
    """The ``rows`` written by a batch, including deletes, and whether they are the entire table."""

    rows: DataFrame
    is_everything: bool = False

    def touched(self, columns: Sequence[str]) -> DataFrame | None:
        """Return the affected ``columns`` values for ``KeyedTable.read``, or None for all rows."""
        return (
            None
            if self.is_everything
            else self.rows.select(*map(quoted, columns)).distinct()
        )


@dataclass
class KeyedTable(ABC):
    name: str
    versions: Table
    keys: Sequence[str]
    order_by: Sequence[str]
    keep_first: bool

    @abstractmethod
    def merge(self, changes: DataFrame, batch: Batch) -> MergeResult:
        """Merge ``changes`` idempotently. An optional ``_deleted`` column marks deletes."""

    def read(
        self, only: DataFrame | None = None, after: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by ``only``, whose columns must be keys.

        With ``only``, pass ordered changes as ``after`` to preview the result of merging them.
        """
        if only is None:
            return self.versions.spark.table(self.name)
        if not set(only.columns) <= set(self.keys):
            raise ValueError(f"{only.columns} are not among the keys of {self.name}")
        df = self._stored(only)
        if after is not None:
            df = self._winners(df.unionByName(self._prepared(after, 0)))
        return df.filter(~F.col(DELETED)).drop(DELETED, REVISION)

    def is_new(self) -> bool:
        """Return True if no changes have been merged yet."""
        return self.versions.read().isEmpty()

    @abstractmethod
    def _stored(self, only: DataFrame) -> DataFrame:
        """Return the current record for each key matching ``only``, including tombstones."""

    @cached_property
    def _schema(self) -> StructType:
        return self.versions.read().drop(BUCKET).schema

    def _prepared(self, changes: DataFrame, revision: int) -> DataFrame:
        defaults = {DELETED: False, REVISION: revision}
        return conform_rows(changes, self._schema, defaults)

    def _winners(self, df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        deduplicate = first_per_key if self.keep_first else last_per_key
        return deduplicate(df, [*within, *self.keys], self.order_by or [REVISION])

    def _define_view(self, source_sql: str) -> None:
        projection = ", ".join(
            quoted(c) for c in self._schema.names if c not in (DELETED, REVISION)
        )
        query = f"SELECT {projection} FROM {source_sql} WHERE NOT {DELETED}"
        self.versions.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")


@dataclass
class _NativeMergeTable(KeyedTable):
    """A keyed table in a format that natively supports ``MERGE``."""

    def __post_init__(self) -> None:
        self._define_view(self.versions.name)

    def merge(self, changes: DataFrame, batch: Batch) -> MergeResult:
        def qualify(alias: str, names: Sequence[str]) -> list[str]:
            return [f"{alias}.{quoted(name)}" for name in names]

        target = self.versions.name
        key_pairs = zip(qualify("change", self.keys), qualify(target, self.keys))
        merge_condition = F.expr(
            " AND ".join(f"{new} <=> {old}" for new, old in key_pairs)
        )
        update_condition = None
        if self.order_by:
            new = F.struct(*qualify("change", self.order_by))
            old = F.struct(*qualify(target, self.order_by))
            update_condition = new < old if self.keep_first else new > old
        # Materialize the changes: they may derive from this table and are reread after the merge.
        source_df = materialize(self._winners(self._prepared(changes, batch.number)))
        writer = source_df.alias("change").mergeInto(target, merge_condition)
        writer.whenMatched(
            update_condition
        ).updateAll().whenNotMatched().insertAll().merge()
        self.versions.spark.catalog.refreshTable(target)
        return MergeResult(source_df)

    def _stored(self, only: DataFrame) -> DataFrame:
        return semi_join_keys(self.versions.read(), only)


@dataclass
class _MergeOnReadTable(KeyedTable):
    """A keyed table on plain files that merges on read to avoid a full rewrite per batch.

    Each batch is committed as a folder under ``pending`` with a single rename. The view
    deduplicates only keys with pending changes and passes other base rows through. Periodic
    compaction writes new folders for heavily changed buckets and consolidates the remaining pending
    rows into one folder. Compaction doesn't change any row, so reads are always consistent.

    The layout under ``home`` is ``from-<revision>/base/<bucket>`` and
    ``from-<revision>/pending/<revision>-<batch>``.
    """

    pending: Table
    home: SharedPath
    bucket: str
    nearby_keys: bool
    fmt: str

    def __post_init__(self) -> None:
        self._base: dict[int, SharedPath] = {}
        self._batches: list[SharedPath] = []
        self._adopt(self.home.folders())

    def is_new(self) -> bool:
        return not self._batches

    def merge(self, changes: DataFrame, batch: Batch) -> MergeResult:
        last_batch_name = self._batches[-1].name if self._batches else "0-"
        revision = int(last_batch_name.partition("-")[0])
        if not last_batch_name.endswith(f"-{batch.key}"):
            revision += 1
            df = self._prepared(changes, revision)
            name = f"{revision:010d}-{batch.key}"
            if self.is_new():
                self._start_generation(name, self._first_base(df), None)
            else:
                self._fold_if_due()
                self._add_batch(name, df)
        written_df = self._load(
            self._base.values() if revision == 1 else self._batches[-1:]
        )
        return MergeResult(written_df, is_everything=revision == 1)

    def _stored(self, only: DataFrame) -> DataFrame:
        if self.is_new():
            return self._load([])
        bucket_ids = {
            bucket for (bucket,) in only.selectExpr(self.bucket).distinct().collect()
        }
        df = semi_join_keys(
            self._load([*self._folders_of(bucket_ids), *self._batches]), only
        )
        return self._winners(df) if self._has_pending_rows else df

    def _load(self, folders: Iterable[SharedPath]) -> DataFrame:
        return self.versions.spark.read.load(
            list(map(str, folders)), self.fmt, self._schema
        )

    def _folders_of(self, bucket_ids: Iterable[int]) -> list[SharedPath]:
        return [self._base[bucket] for bucket in bucket_ids if bucket in self._base]

    def _add_batch(self, name: str, df: DataFrame) -> None:
        if not self._has_pending_rows:
            self._show(has_pending_rows=True)
        folder = self._batches[0].parent / name
        # The deduplication shuffle already balances file sizes.
        output_df = self._winners(df) if self.order_by else df.hint("rebalance")
        write_once(
            folder,
            lambda staging_path: output_df.write.save(str(staging_path), self.fmt),
        )
        self._batches.append(folder)
        self.versions.spark.catalog.refreshTable(self.pending.name)

    def _fold_if_due(self) -> None:
        new_bytes = self._batches[0].parent.size() - self._batches[0].size()
        if len(self._batches) <= FOLD_BATCHES and (
            new_bytes <= FOLD_BYTES
            or new_bytes
            <= FOLD_SHARE * sum(folder.size() for folder in self._base.values())
        ):
            return
        pending_df = self._load(self._batches)
        bucket = F.expr(self.bucket)
        pending_counts = dict(pending_df.groupBy(bucket).count().collect())
        base_counts = dict(
            self._load(self._folders_of(pending_counts))
            .groupBy(bucket)
            .count()
            .collect()
        )
        to_compact = [
            b
            for b in pending_counts
            if pending_counts[b] >= FOLD_SHARE * base_counts.get(b, 0)
        ]
        combined_df = pending_df.filter(bucket.isin(to_compact)).unionByName(
            self._load(self._folders_of(to_compact))
        )
        base_df = self._gathered(self._winners(combined_df))
        remaining_df = self._winners(pending_df.filter(~bucket.isin(to_compact)))
        self._start_generation(self._batches[-1].name, base_df, remaining_df)

    def _first_base(self, df: DataFrame) -> DataFrame:
        if not self.order_by:
            return self._gathered(df)
        bucket = F.expr(self.bucket)
        if (
            not self.nearby_keys
            or len(set(df.select(bucket).take(LEADING_ROWS))) > FEW_BUCKETS_THRESHOLD
        ):
            return self._gathered(self._winners(df))
        # Deduplicating by bucket and key leaves the rows in write order. The constant revision
        # is added afterwards, so the bucket column doesn't increase row width during the sort.
        deduped_df = self._winners(
            df.drop(REVISION).withColumn(BUCKET, bucket), within=[BUCKET]
        )
        return deduped_df.withColumn(REVISION, F.lit(1).cast("bigint"))

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.expr(self.bucket)).hint("rebalance", BUCKET)

    def _start_generation(
        self, name: str, base_df: DataFrame, pending_df: DataFrame | None
    ) -> None:
        def write_generation(staging_path: SharedPath) -> None:
            sorted_df = base_df.sortWithinPartitions(BUCKET, *map(quoted, self.keys))
            sorted_df.write.save(
                str(staging_path / "base"), self.fmt, partitionBy=BUCKET
            )
            if pending_df is not None:
                pending_df.write.save(str(staging_path / "pending" / name), self.fmt)
            (staging_path / "pending" / name).make_folder()

        generation = self.home / f"from-{name.partition('-')[0]}"
        write_once(generation, write_generation)
        self._adopt([generation])

    def _adopt(self, generations: list[SharedPath]) -> None:
        """Register each bucket's latest folder in the catalog before updating the pending table."""
        spark = self.versions.spark
        base_table = self.versions.name
        folders = {
            f.name: f
            for generation in generations
            for f in (generation / "base").folders()
        }
        registered = {
            name for (name,) in spark.sql(f"SHOW PARTITIONS {base_table}").collect()
        }
        if missing := folders.keys() - registered:
            specs = (
                f"PARTITION ({name}) LOCATION {sql_string_literal(str(folders[name]))}"
                for name in missing
            )
            spark.sql(f"ALTER TABLE {base_table} ADD {' '.join(specs)}")
        for name in folders.keys() & registered:
            self.versions.point_to(folders[name], f"PARTITION ({name})")
        self._base |= {
            int(name.partition("=")[2]): folder for name, folder in folders.items()
        }
        if generations:
            self._batches = (generations[-1] / "pending").folders()
            self.pending.point_to(generations[-1] / "pending")
        self._show(
            has_pending_rows=any(any(batch.data_files()) for batch in self._batches)
        )

    def _show(self, has_pending_rows: bool) -> None:
        self._has_pending_rows = has_pending_rows
        base = f"(SELECT * EXCEPT ({BUCKET}) FROM {self.versions.name})"
        pending = self.pending.name
        keys = list(map(quoted, self.keys))
        join_clause = f"JOIN {pending} p ON " + " AND ".join(
            f"b.{key} <=> p.{key}" for key in keys
        )
        order_by = ", ".join(map(quoted, self.order_by or [REVISION]))
        columns = [
            ("" if c in self.keys else "_winner.") + quoted(c)
            for c in self._schema.names
        ]
        merged_sql = f"""(
            SELECT * FROM {base} b ANTI {join_clause}
            UNION ALL SELECT {", ".join(columns)} FROM (
                SELECT {", ".join(keys)},
                    {"min_by" if self.keep_first else "max_by"}(struct(*), struct({order_by})) _winner
                FROM (SELECT * FROM {base} b SEMI {join_clause} UNION ALL SELECT * FROM {pending})
                GROUP BY {", ".join(keys)}
            )
        )"""
        self._define_view(merged_sql if has_pending_rows else base)
