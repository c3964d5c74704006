from datetime import date
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from landfall.functions.times import to_utc_date
from landfall.maintenance.compaction import (
    compact_archive,
    compact_by_day,
    compact_table,
)
from landfall.maintenance.loads import backfill_days, insert_new_records
from landfall.maintenance.purges import purge_deleted_keys
from landfall.maintenance.registry_tables import create_subject_tables
from landfall.sinks.batches import Batch
from landfall.sinks.tables import Table, create_table
from landfall.sources.landing import PACKED_TEXT_FILE_SCHEMA
from landfall.sources.topics import MESSAGE_SCHEMA, ArchivedTopic
from landfall.storage import materialize
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, make_df, make_message, record_schema, make_subject

MINUTES_PER_DAY = 24 * 60
EVENT_SCHEMA = "id bigint, event_time timestamp, ingested_at timestamp"


def test_compaction_deduplicates_replays_and_swaps_view_only_after_validation(
    spark, work
):
    view = work.table("events")
    rows = [
        (1, at(-1), at(3)),
        (1, at(-1), at(2)),
        (1, at(0), at(4)),
        *[(None, None, at(5))] * 2,
    ]
    compacted_table = compact_by_day(
        materialize(make_df(spark, EVENT_SCHEMA, rows)), view
    )
    expected = [
        (1, at(-1), at(2), 2, date(2024, 2, 29)),
        (1, at(0), at(4), 1, date(2024, 3, 1)),
        (None, None, at(5), 2, None),
    ]
    assert_same_rows(spark.table(view), expected)

    original_append = Table.append
    with mock.patch.object(
        Table, "append", lambda table, df: original_append(table, df.limit(1))
    ):
        with pytest.raises(RuntimeError, match="of 5 rows"):
            compact_by_day(compacted_table.read(), view)
    assert_same_rows(spark.table(view), expected)
    assert_same_rows(compact_by_day(compacted_table.read(), view).read(), expected)


def test_large_day_partition_is_split_into_files_near_target_size(spark, work):
    select_exprs = [
        "sha2(string(id), 256) AS id",
        "timestamp_seconds(0) AS event_time",
        "now() AS ingested_at",
    ]
    source_df = materialize(spark.range(30_000).selectExpr(*select_exprs))
    compacted_table = compact_by_day(
        source_df, work.table("events"), target_file_bytes=30_000
    )
    file_sizes = {
        size for (size,) in collect_rows(compacted_table.read(), "_metadata.file_size")
    }
    assert 10_000 < min(file_sizes) <= max(file_sizes) < 60_000


@pytest.fixture
def landed(spark, work):
    """Return a table loaded in three batches, each with IDs 1, 2 and null."""
    table = create_table(spark, work.table("events"), StructType.fromDDL(EVENT_SCHEMA))
    for batch_id in range(3):
        rows = [(event_id, at(0), at(batch_id)) for event_id in (1, 2, None)]
        table.append_once(make_df(spark, EVENT_SCHEMA, rows), Batch("s", batch_id))
    return table


def test_in_place_compaction_keeps_appends_idempotent(spark, landed):
    rows = collect_rows(landed.read())
    with pytest.raises(ValueError, match="compact_table"):
        compact_by_day(landed.read(), landed.name)
    compact_table(landed)
    assert_same_rows(landed.read(), rows)
    assert len(landed.read().inputFiles()) == 1

    compact_table(landed, ingest_column="ingested_at")
    for batch_id in (2, 3):
        landed.append_once(
            make_df(spark, EVENT_SCHEMA, [(batch_id, at(0), at(0))]),
            Batch("s", batch_id),
        )
    assert_same_rows(
        landed.read(), [(event_id, at(0), at(0)) for event_id in (1, 2, 3, None)]
    )


def test_purge_removes_only_deleted_keys_and_is_idempotent(spark, landed):
    schema = "id bigint, changed_at timestamp, partition_no int, msg_offset int, _deleted boolean"
    changelog = [
        (1, at(0), 0, 0, True),
        (2, at(0), 0, 1, True),
        (2, at(0), 0, 2, False),
    ]
    changes_df = make_df(spark, schema, changelog)
    original_write = Table._write
    with mock.patch.object(
        Table,
        "_write",
        lambda table, df, *args: original_write(table, df.limit(1), *args),
    ):
        with pytest.raises(RuntimeError, match="left 1"):
            purge_deleted_keys(landed, changes_df, "id")
    assert landed.read().count() == 9

    assert purge_deleted_keys(landed, changes_df, "id") == 3
    files = landed.read().inputFiles()
    assert_same_rows(spark.read.parquet(*files).select("id"), [(2,), (None,)] * 3)
    assert (
        purge_deleted_keys(landed, changes_df, "id") == 0
        and landed.read().inputFiles() == files
    )


def test_recompacting_archive_keeps_same_messages(spark, work):
    messages = [
        make_message(0, "new", key="a", minute=9),
        make_message(1, "old", key="a"),
        make_message(2, "keyless"),
    ]
    messages += [make_message(3, "x", key=""), make_message(4, None, key="")]
    compacted_df = compact_archive(
        make_df(spark, MESSAGE_SCHEMA, messages), work.path("once")
    )
    assert_same_rows(compacted_df.select("msg_offset", "superseded"), [(0, 1), (4, 1)])
    recompacted_df = compact_archive(
        ArchivedTopic("things", work.path("once")).read(spark), work.path("twice")
    )
    assert_same_rows(
        recompacted_df.drop("superseded"), collect_rows(compacted_df.drop("superseded"))
    )


def test_backfill_overwrites_only_target_partitions_and_is_idempotent(spark, work):
    def make_events_df(*rows):
        return make_df(spark, EVENT_SCHEMA, rows).withColumn(
            "event_day", to_utc_date("event_time")
        )

    existing_df = make_events_df(
        *[(day, at(day * MINUTES_PER_DAY)) for day in range(4)], (9, None)
    )
    table = create_table(
        spark, work.table("events"), existing_df.schema, partition_by=["event_day"]
    )
    table.append(existing_df)
    untouched_files = collect_rows(
        table.read().filter("id IN (0, 3, 9)"), "_metadata.file_path"
    )

    backfill_df = make_events_df(
        (10, at(0)), (11, at(MINUTES_PER_DAY)), (11, at(MINUTES_PER_DAY)), (12, None)
    )
    for _ in range(2):
        backfill_days(table, backfill_df, date(2024, 3, 2), date(2024, 3, 3))
        assert_same_rows(table.read().select("id"), zip([0, 3, 9, 11, 11]))
    assert_same_rows(
        table.read().filter("id < 10").select("_metadata.file_path"), untouched_files
    )

    table.append_once(make_events_df((13, at(2 * MINUTES_PER_DAY))), Batch("s", 0))
    assert table.read().count() == 6


def test_inserts_only_first_record_per_new_key(spark, work):
    schema = "id bigint, note string, ingested_at timestamp"
    table = create_table(spark, work.table("events"), StructType.fromDDL(schema))
    table.append(make_df(spark, schema, [(1, "old", at(0))] * 2))
    # The last two records of the first file are intentionally invalid.
    uploads = [
        ("a", at(2), "id,note\n2,later\n,no key\nx,y\n"),
        ("b", at(1), "id,note\n1,x\n2,y\n2,z\n"),
    ]
    files_df = make_df(spark, PACKED_TEXT_FILE_SCHEMA, uploads)
    for _ in range(2):
        insert_new_records(
            table, files_df, StructType.fromDDL("id bigint, note string"), "id"
        )
        assert_same_rows(table.read(), [(1, "old", at(0))] * 2 + [(2, "y", at(1))])
        quarantine_df = spark.table(f"{table.name}_quarantine").select(
            "record_no", "reason"
        )
        assert_same_rows(quarantine_df, [(2, "missing_key"), (3, "bad_value")])


def test_subject_tables_use_latest_schema_and_are_not_recreated(spark, work):
    latest_schema = record_schema(id=["int", "long"], detail=["null", "string", "long"])
    subjects = [make_subject(record_schema(id="int"), latest_schema)]
    expected = [
        ("things-value", 2, 1, "id", "bigint", False),
        ("things-value", 2, 2, "detail", "struct<member0:string,member1:bigint>", True),
    ]
    assert_same_rows(create_subject_tables(spark, subjects, work.database), expected)
    table = Table(spark, work.table("things_value"))
    table.append(spark.range(1))
    assert_same_rows(create_subject_tables(spark, subjects, work.database), expected)
    assert table.read().count() == 1
