import random
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from landfall.sinks import keyed
from landfall.sinks.batches import Batch
from landfall.sinks.keyed import open_keyed_table
from tests.support.compare import assert_same_rows, physical_plan
from tests.support.failures import crash_at_move
from tests.support.rows import make_df

TABLE_SCHEMA = "key string, rank int, note string"


def open_table(spark, work, order_by=("rank",), columns=TABLE_SCHEMA, **options):
    schema = StructType.fromDDL(columns)
    return open_keyed_table(
        spark, work.table("things"), schema, ["key"], order_by, **options
    )


def make_changes_df(spark, *rows):
    """Build a DataFrame of ``(key, rank, note)`` changes; a note of "delete" marks a tombstone."""
    flagged_rows = [(*row, row[2] == "delete") for row in rows]
    return make_df(spark, f"{TABLE_SCHEMA}, _deleted boolean", flagged_rows)


@pytest.mark.parametrize(
    "fold_share", [-1, 0.25, 1000], ids=["always", "at times", "never"]
)
def test_merge_is_independent_of_batching_and_change_order(
    spark, work, monkeypatch, fold_share
):
    monkeypatch.setattr(keyed, "FOLD_BYTES", 0)
    monkeypatch.setattr(keyed, "FOLD_SHARE", fold_share)
    rng = random.Random(fold_share)
    notes = ["a", "", None, "delete"]
    keys = [None, "", *"abcdefgh"]
    changelog = [(rng.choice(keys), rank, rng.choice(notes)) for rank in range(60)]
    rng.shuffle(changelog)

    for batch_id in range(4):
        table = open_table(spark, work)
        table.merge(
            make_changes_df(spark, *changelog[batch_id * 15 : batch_id * 15 + 15]),
            Batch("s", batch_id),
        )
        latest_by_key = {
            row[0]: row
            for row in sorted(changelog[: batch_id * 15 + 15], key=lambda row: row[1])
        }
        expected = [row for row in latest_by_key.values() if row[2] != "delete"]
        assert_same_rows(spark.table(table.name), expected)
    assert_same_rows(table.read(), expected)
    keys_df = make_df(spark, "key string", [(None,), ("a",), ("b",)])
    assert_same_rows(
        table.read(only=keys_df),
        [row for row in expected if row[0] in (None, "a", "b")],
    )


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_latest_batch_wins_across_checkpoints_without_order_by(spark, work, fmt):
    table = open_table(spark, work, order_by=(), fmt=fmt)
    table.merge(
        make_changes_df(spark, ("a", 9, "old"), ("b", 9, "old"), ("c", 9, "old")),
        Batch("old", 7),
    )
    table.merge(
        make_changes_df(spark, ("a", 1, "new"), ("b", 1, "delete")), Batch("new", 0)
    )
    replay_result = table.merge(
        make_changes_df(spark, ("c", 1, "replayed")), Batch("new", 0)
    )
    assert_same_rows(spark.table(table.name), [("a", 1, "new"), ("c", 9, "old")])
    assert_same_rows(replay_result.touched(["key"]), [("a",), ("b",)])


def test_failed_batch_is_not_visible_to_readers(spark, work):
    table = open_table(spark, work)
    table.merge(make_changes_df(spark, ("a", 1, "old")), Batch("s", 0))
    snapshot_df = spark.table(table.name)
    changes_df = make_changes_df(spark, ("a", 2, "new"), ("b", 2, "new"))
    with crash_at_move(lambda *_: True):
        table.merge(changes_df, Batch("s", 1))
    spark.catalog.refreshTable(f"{table.name}__versions")
    assert_same_rows(spark.table(table.name), [("a", 1, "old")])

    open_table(spark, work).merge(changes_df, Batch("s", 1))
    assert_same_rows(spark.table(table.name), [("a", 2, "new"), ("b", 2, "new")])
    assert_same_rows(snapshot_df, [("a", 1, "old")])


@pytest.fixture
def large_table(spark, work):
    table = open_table(spark, work, bucket=keyed.bucket_by_range("int(key)", 5000))
    initial_df = spark.range(20_000).selectExpr(
        "string(id) AS key", "0 AS rank", "md5(string(id)) AS note"
    )
    table.merge(initial_df, Batch("s", 0))
    return table


def test_small_batch_does_not_rewrite_large_table(spark, large_table):
    base_files = set(large_table.read().inputFiles())
    assert "Exchange" not in physical_plan(large_table.read())
    for batch_id in (1, 2):
        large_table.merge(
            make_changes_df(spark, ("7", batch_id, "new")), Batch("s", batch_id)
        )
    assert base_files < set(large_table.read().inputFiles())
    assert_same_rows(large_table.read().filter("key = '7'"), [("7", 2, "new")])


def test_scan_pushes_filter_to_base_and_shuffles_only_changed_keys(spark, large_table):
    large_table.merge(
        make_changes_df(spark, ("7", 1, "new"), ("8", -1, "new")), Batch("s", 1)
    )
    filtered_df = large_table.read().filter("note = 'new'")
    assert filtered_df.collect() == [("7", 1, "new")]
    plan = physical_plan(filtered_df)
    base_scan_plan = plan[: plan.index("Aggregate")]
    assert "LeftAnti" in base_scan_plan and "EqualTo(note,new)" in base_scan_plan
    assert (
        "hashpartitioning" not in base_scan_plan and plan.count("hashpartitioning") == 1
    )


def test_compaction_skips_low_churn_buckets_and_recovers_from_crash(
    spark, work, large_table, monkeypatch
):
    def list_base_files() -> set[str]:
        return set(spark.table(large_table.versions.name).inputFiles())

    monkeypatch.setattr(keyed, "FOLD_BATCHES", 1)
    files_before = list_base_files()
    updates = [(str(n), 1, "new") for n in (*range(1000), 7000)]
    large_table.merge(make_changes_df(spark, *updates), Batch("s", 1))
    delete_df = make_changes_df(spark, ("0", 2, "delete"))
    with mock.patch.object(large_table, "pending") as mock_pending, pytest.raises(
        OSError
    ):
        mock_pending.point_to.side_effect = OSError("crash made up for the test")
        large_table.merge(delete_df, Batch("s", 2))
    assert_same_rows(large_table.read().filter("rank > 0"), updates)

    reopened_table = open_table(spark, work)
    reopened_table.merge(delete_df, Batch("s", 2))
    assert {file.split("/")[-2] for file in files_before ^ list_base_files()} == {
        "_bucket=0"
    }
    assert reopened_table.pending.read().count() == 2
    assert_same_rows(reopened_table.read().filter("rank > 0"), updates[1:])
    assert reopened_table.read().count() == 19_999


def test_added_column_uses_default_for_existing_rows(spark, work):
    open_table(spark, work).merge(
        make_changes_df(spark, ("a", 1, "old")), Batch("s", 0)
    )
    evolved_schema = f"{TABLE_SCHEMA}, channel string"
    table = open_table(spark, work, columns=evolved_schema, defaults={"channel": "web"})
    for batch_id in (1, 2):
        table.merge(
            make_df(spark, evolved_schema, [("b", batch_id, "new", None)]),
            Batch("s", batch_id),
        )
        expected = [("a", 1, "old", "web"), ("b", batch_id, "new", None)]
        assert_same_rows(spark.table(table.name), expected)


def test_merge_statement_resolves_but_fails_on_unsupported_format(
    spark, work, monkeypatch
):
    monkeypatch.setattr(keyed, "FILE_FORMATS", ())
    with pytest.raises(Exception, match="MERGE INTO TABLE"):
        open_table(spark, work).merge(
            make_changes_df(spark, ("a", 1, "x")), Batch("s", 0)
        )


def test_read_rejects_filter_on_non_key_columns(spark, work):
    with pytest.raises(ValueError, match="not among the keys"):
        open_table(spark, work).read(only=make_df(spark, "note string", []))
