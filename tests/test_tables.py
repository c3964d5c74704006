from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from landfall.catalog import describe_table
from landfall.sinks.batches import Batch
from landfall.sinks.tables import ERROR, REPLACE, create_table
from landfall.storage import (
    SharedPath,
    keeps_only_result,
    materialize,
    load_or_create_json,
    new_temp_folder,
    short_lived_scratch,
)
from tests.support.compare import assert_same_rows
from tests.support.failures import crash_at_move
from tests.support.rows import make_df, utc

TABLE_SCHEMA = "id bigint, note string"


@pytest.fixture
def table(spark, work):
    return create_table(spark, work.table("things"), StructType.fromDDL(TABLE_SCHEMA))


def test_if_exists_keeps_replaces_or_rejects_existing_table(spark, table):
    table.append(make_df(spark, TABLE_SCHEMA, [(1, "a")]))
    old_files = table.read().inputFiles()
    new_schema = StructType.fromDDL("x int")

    assert_same_rows(create_table(spark, table.name, new_schema).read(), [(1, "a")])
    with pytest.raises(ValueError, match="exists"):
        create_table(spark, table.name, new_schema, if_exists=ERROR)
    replaced_df = create_table(spark, table.name, new_schema, if_exists=REPLACE).read()
    assert (replaced_df.columns, replaced_df.count()) == (["x"], 0)
    assert all(SharedPath(spark, file).exists() for file in old_files)


def test_managed_table_allows_append_but_rejects_replace(spark, work):
    df = make_df(spark, TABLE_SCHEMA, [(1, "a")])
    df.write.format("orc").saveAsTable(work.table("managed"))
    table = create_table(spark, work.table("managed"), df.schema)
    table.append_once(df, Batch("s", 0))
    assert_same_rows(table.read(), [(1, "a")] * 2)
    with pytest.raises(ValueError, match="would delete"):
        create_table(spark, table.name, df.schema, if_exists=REPLACE)


def test_append_resolves_columns_by_name_or_position(spark, table):
    table.append(make_df(spark, "extra int, note string, id int", [(0, "by name", 1)]))
    table.append(make_df(spark, "id int", [(2,)]))
    table.append(
        make_df(spark, "a int, b string", [(3, "by position")]), by_position=True
    )
    assert_same_rows(table.read(), [(1, "by name"), (2, None), (3, "by position")])


def test_append_resolves_nested_fields_by_name_and_fails_on_overflow(spark, work):
    target_schema = StructType.fromDDL("device struct<os:string,browser:string>, n int")
    table = create_table(spark, work.table("things"), target_schema)
    source_schema = "n bigint, device struct<browser:string,mobile:boolean,os:string>"
    table.append(make_df(spark, source_schema, [(1, ("b", True, "o"))]))
    with pytest.raises(Exception, match="OVERFLOW"):
        table.append(make_df(spark, source_schema, [(2**40, None)]))
    assert_same_rows(table.read(), [(("o", "b"), 1)])


def test_append_once_commits_all_files_in_batch(spark, table):
    table.append_once(spark.range(0, 40, 1, 40), Batch("s", 0))
    assert len(table.read().inputFiles()) == table.read().count() == 40


def test_append_once_is_idempotent_per_stream_and_batch(spark, table):
    for n, batch in enumerate(
        [Batch("a", 0), Batch("a", 1), Batch("a", 0), Batch("b", 0)]
    ):
        table.append_once(make_df(spark, TABLE_SCHEMA, [(n, batch.stream_id)]), batch)
    assert_same_rows(table.read(), [(0, "a"), (1, "a"), (3, "b")])


@pytest.mark.parametrize("moves_done, rows_visible", [(0, 0), (1, 0), (3, 20)])
def test_retry_completes_interrupted_batch(spark, table, moves_done, rows_visible):
    df = spark.range(0, 40, 1, 4).selectExpr("id", "'x' AS note")
    move_counter = iter(range(99))
    with crash_at_move(lambda *_: next(move_counter) == moves_done):
        table.append_once(df, Batch("s", 0))
    spark.catalog.refreshTable(table.name)
    assert table.read().count() == rows_visible

    table.append_once(df.repartition(3), Batch("s", 0))
    assert_same_rows(table.read(), [(n, "x") for n in range(40)])


def test_partition_values_support_special_characters_and_nulls(spark, work):
    rows = [(n, note) for n, note in enumerate(["a/b=c", "50% 'off'", "å :\\", None])]
    df = make_df(spark, TABLE_SCHEMA, rows)
    table = create_table(spark, work.table("things"), df.schema, partition_by=["note"])
    table.append_once(df, Batch("s", 0))
    assert_same_rows(table.read(), rows)

    spark.sql(f"DROP TABLE {table.name}")
    recreated_table = create_table(spark, table.name, df.schema, partition_by=["note"])
    assert_same_rows(recreated_table.read(), rows)


def test_existing_rows_use_defaults_for_added_columns(spark, table):
    table.append(make_df(spark, TABLE_SCHEMA, [(1, "old")]))
    added_columns = (
        "tags array<string>, label string, fee decimal(9,4), total decimal(30,2), day date, "
        "sent timestamp, clock timestamp_ntz, nothing int"
    )
    schema = StructType.fromDDL(f"{TABLE_SCHEMA}, {added_columns}")
    naive_ts = datetime(2024, 3, 1, 1, 2, 3, 456789)
    values = [
        [],
        "it's \\",
        Decimal("1.5"),
        Decimal("-2.25"),
        date(2024, 3, 1),
        utc(1),
        naive_ts,
    ]
    defaults = dict(zip(schema.names[2:], values))
    table.widen(schema, defaults)
    table.widen(schema, defaults)
    table.append_once(
        make_df(spark, "id bigint, tags array<string>", [(2, ["t"])]), Batch("s", 0)
    )

    assert_same_rows(
        table.read(), [(1, "old", *values, None), (2, None, ["t"], *[None] * 7)]
    )


def test_unsupported_defaults_fall_back_to_null_with_warning(spark, table, caplog):
    table.append(make_df(spark, TABLE_SCHEMA, [(1, "old")]))
    added_columns = StructType.fromDDL("raw binary, marks map<string,int>")
    table.widen(added_columns, {"raw": b"\xff", "marks": {}})
    assert_same_rows(table.read(), [(1, "old", None, None)])
    assert "column raw" in caplog.text and "column marks" in caplog.text


def test_overwrite_preserves_batch_commit_markers(spark, table):
    df = make_df(spark, TABLE_SCHEMA, [(1, "drop"), (2, "keep")])
    table.append_once(df, Batch("s", 0))
    table.replace_rows(table.read().filter("note = 'keep'"))
    table.append_once(df, Batch("s", 0))
    table.append_once(make_df(spark, TABLE_SCHEMA, [(3, "new")]), Batch("s", 1))
    assert_same_rows(table.read(), [(2, "keep"), (3, "new")])


def test_table_retains_one_commit_marker_per_stream(spark, table):
    def append_and_count_metadata(batch_ids) -> int:
        for batch_id in batch_ids:
            table.append_once(spark.range(0, 1, 1, 1), Batch("s", batch_id))
        table_dir = Path(
            str(describe_table(spark, table.name).location).removeprefix("file:")
        )
        return len(list((table_dir / "_batches").rglob("*")))

    assert append_and_count_metadata(range(3)) == append_and_count_metadata(
        [*range(3, 30), 29, 7]
    )
    assert table.read().count() == 30


@pytest.mark.parametrize(
    "storage", ["json", "csv OPTIONS (sep '|', header true, nullValue '~')"]
)
def test_append_once_is_idempotent_for_existing_json_and_csv_tables(
    spark, work, storage
):
    spark.sql(f"CREATE TABLE {work.table('foreign')} ({TABLE_SCHEMA}) USING {storage}")
    spark.sql(f"INSERT INTO {work.table('foreign')} VALUES (0, 'earlier')")
    rows = [(1, "a,b"), (2, None), (3, "")]
    table = create_table(spark, work.table("foreign"), StructType.fromDDL(TABLE_SCHEMA))
    move_counter = iter(range(99))
    with crash_at_move(lambda *_: next(move_counter) == 2):
        table.append_once(make_df(spark, TABLE_SCHEMA, rows), Batch("s", 0))
    for _ in range(2):
        table.append_once(make_df(spark, TABLE_SCHEMA, rows), Batch("s", 0))
    assert_same_rows(table.read(), [(0, "earlier"), *rows])
    assert [entry.name for entry in spark.catalog.listTables(work.database)] == [
        "foreign"
    ]


def test_create_table_rejects_views_and_incompatible_schemas(spark, work, table):
    spark.sql(f"CREATE VIEW {work.table('shown')} AS SELECT * FROM {table.name}")
    with pytest.raises(ValueError, match="view"):
        create_table(spark, work.table("shown"), StructType.fromDDL(TABLE_SCHEMA))
    with pytest.raises(ValueError, match="can't take the rows"):
        create_table(spark, table.name, StructType.fromDDL("id array<int>"))


def test_keeps_only_result_deletes_intermediate_files(spark):
    temp_files = []

    @keeps_only_result
    def double_ids(df):
        temp_files.extend(materialize(df).inputFiles())
        return spark.read.parquet(*temp_files).selectExpr("2 * id AS id")

    assert_same_rows(double_ids(spark.range(2)), [(0,), (2,)])
    assert temp_files and not any(
        SharedPath(spark, file).exists() for file in temp_files
    )


def test_scratch_cleanup_deletes_only_files_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch():
        temp_files = materialize(outer_df).inputFiles()
    assert temp_files and not any(
        SharedPath(spark, file).exists() for file in temp_files
    )
    assert outer_df.count() == 3


def test_load_or_create_json_reuses_stored_value(spark):
    path = new_temp_folder(spark) / "start.json"
    assert [load_or_create_json(path, lambda: {"at": n}) for n in range(2)] == [
        {"at": 0}
    ] * 2


def test_temp_folder_requires_shared_storage_on_cluster():
    session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_temp_folder(session)


def test_materialize_writes_to_shared_storage(spark):
    shared_dir = str(new_temp_folder(spark).parent).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())
