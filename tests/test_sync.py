import pytest

from landfall.maintenance.dumps import sync_snapshots
from landfall.operators.changes import (
    to_change_records,
    decode_change_topic,
    join_as_of,
    compute_net_commands,
)
from landfall.sources.topics import MESSAGE_SCHEMA
from landfall.streaming import sync
from landfall.streaming.control import CATCH_UP
from landfall.streaming.sync import keep_history, keep_summary, sync_topic
from tests.support.compare import assert_same_rows, files_loaded, table_formats
from tests.support.failures import crash_before_writing
from tests.support.rows import (
    Producer,
    at,
    make_df,
    framed,
    make_message,
    record_schema,
    make_subject,
    utc,
)

ROWS_SUBJECT = make_subject(record_schema(key="string", note=["null", "string"]))
DELETE = object()
SNAPSHOT_SCHEMA = "key string, snapshot_at timestamp, note string"


def make_change(offset, key, note, minute):
    value = (
        None
        if note is DELETE
        else framed(ROWS_SUBJECT, key="not the message key", note=note)
    )
    return make_message(offset, value, key=key, minute=minute)


@pytest.fixture
def producer(tmp_path):
    return Producer(tmp_path)


@pytest.fixture
def follow(spark, work, producer):
    def run_job(job, subject=ROWS_SUBJECT, **options):
        table = work.table("things")
        job(
            spark,
            producer.topic,
            subject,
            "key",
            table,
            work.checkpoint(),
            interval=CATCH_UP,
            **options,
        ).awaitTermination()
        return spark.table(table)

    return run_job


def test_deleted_row_is_reinserted_only_by_newer_change(spark, work, producer, follow):
    dead_letter_table = work.table("things_dead_letters")
    producer.send(
        make_change(0, "a", DELETE, 5),
        make_change(1, "b", DELETE, 5),
        make_change(2, None, "x", 9),
    )
    with crash_before_writing(dead_letter_table):
        follow(sync_topic)
    # The last payload is intentionally corrupt.
    producer.send(
        make_change(3, "a", "late", 4),
        make_change(4, "b", None, 5),
        make_message(9, b"?", key="b"),
    )

    assert_same_rows(
        follow(sync_topic).select("key", "note", "changed_at"), [("b", None, at(5))]
    )
    reasons_df = spark.table(dead_letter_table).select("msg_offset", "reason")
    assert_same_rows(reasons_df, [(2, "missing_key"), (9, "short_frame")])


@pytest.mark.parametrize("job", [sync_topic, keep_history])
def test_all_output_tables_use_configured_format(spark, work, producer, follow, job):
    producer.send(make_change(0, "a", "x", 0))
    assert_same_rows(follow(job, fmt="orc").select("key", "note"), [("a", "x")])
    assert table_formats(spark, work.database) == {"orc"}


def test_restart_keeps_initial_snapshot(spark, producer, follow):
    snapshot_rows = [
        ("gone", at(0), "x"),
        ("a", at(5), "dump"),
        ("a", at(5), "dump"),
        ("b", at(5), "dump"),
    ]
    producer.send(
        make_change(0, "a", "at the dump", 5), make_change(1, "gone", "before it", 4)
    )
    follow(sync_topic, snapshots=make_df(spark, SNAPSHOT_SCHEMA, snapshot_rows))
    producer.send(make_change(2, "b", "after it", 6))
    synced_df = follow(
        sync_topic,
        snapshots=make_df(spark, SNAPSHOT_SCHEMA, [*snapshot_rows, ("c", at(9), "x")]),
    )
    assert_same_rows(
        synced_df.select("key", "note"), [("a", "dump"), ("b", "after it")]
    )


def test_history_orders_late_arriving_changes_by_event_time(work, producer, follow):
    first_batch = [("x", 1), ("y", 3), ("y", 6), (DELETE, 7), (None, 8)]
    producer.send(
        *[
            make_change(n, "a", note, minute)
            for n, (note, minute) in enumerate(first_batch)
        ]
    )
    follow(keep_history)
    producer.send(
        make_change(5, "a", "z", 5),
        make_change(6, "a", "w", 8),
        make_change(7, "b", DELETE, 1),
    )
    with crash_before_writing(work.table("things__versions")):
        follow(keep_history)

    history_df = follow(keep_history).select(
        "version_no", "note", "valid_from", "valid_to"
    )
    periods = [
        ("x", 1, 3),
        ("y", 3, 5),
        ("z", 5, 6),
        ("y", 6, 7),
        (None, 8, 8),
        ("w", 8, None),
    ]
    expected = [
        (n, note, at(start), end and at(end))
        for n, (note, start, end) in enumerate(periods, start=1)
    ]
    assert_same_rows(history_df, expected)


def test_history_update_reads_change_log_from_change_date_onward(
    producer, follow, monkeypatch
):
    minutes_per_day = 24 * 60
    original_join = sync.join_by_key
    log_row_counts = []

    def join_spy(df, *args):
        log_row_counts.append(df.count())
        return original_join(df, *args)

    producer.send(
        make_change(99, "old", "x", 0),
        *(make_change(n, "a", str(n), n * minutes_per_day) for n in range(20)),
    )
    follow(keep_history)
    monkeypatch.setattr(sync, "join_by_key", join_spy)
    producer.send(make_change(100, "old", "y", 20 * minutes_per_day))
    with files_loaded() as files:
        follow(keep_history)
    assert not [
        file for file in files if "things__versions" in file and "/base/" in file
    ]
    producer.send(make_change(101, "a", "late", 18 * minutes_per_day + 1))
    history_df = follow(keep_history)

    assert log_row_counts == [1, 4]
    current_df = history_df.filter("valid_to IS NULL").select(
        "key", "version_no", "note"
    )
    assert_same_rows(current_df, [("old", 2, "y"), ("a", 21, "19")])


def test_summary_retracts_previous_values_of_changed_rows(work, producer, follow):
    price_subject = make_subject(record_schema(note=["null", "string"], cents="long"))

    def make_price_change(offset, key, note, cents, minute=None):
        return make_message(
            offset,
            framed(price_subject, note=note, cents=cents),
            key=key,
            minute=minute,
        )

    def run_summary():
        totals_df = follow(
            keep_summary, price_subject, groups=["note"], sums={"total": "cents"}
        )
        return totals_df.select("note", "row_count", "total")

    producer.send(
        *(make_price_change(n, key, key.upper(), n + 1) for n, key in enumerate("abc"))
    )
    assert_same_rows(run_summary(), [("A", 1, 1), ("B", 1, 2), ("C", 1, 3)])
    producer.send(make_price_change(3, "a", "B", -9), make_message(4, None, key="c"))
    with crash_before_writing(work.table("things_rows__versions")):
        run_summary()
    producer.send(
        make_price_change(5, "c", "C", 7, minute=3), make_price_change(6, "d", None, 5)
    )
    assert_same_rows(run_summary(), [("B", 2, -7), (None, 1, 5)])


def test_history_supports_schema_evolution(producer, follow):
    tier_field = {"name": "tier", "type": "string", "default": "free"}
    fields = {"key": "string", "note": ["null", "string"]}
    evolved_subject = make_subject(
        record_schema(**fields), record_schema(tier_field, **fields)
    )
    producer.send(make_change(0, "a", "x", 0))
    follow(keep_history)
    producer.send(
        make_message(
            1, framed(evolved_subject, key="a", note="x", tier="free"), key="a"
        ),
        make_message(
            2, framed(evolved_subject, key="a", note="x", tier="team"), key="a"
        ),
    )
    history_df = follow(keep_history, evolved_subject).select(
        "version_no", "tier", "valid_from"
    )
    assert_same_rows(history_df, [(1, "free", at(0)), (2, "team", at(2))])


def test_sync_snapshots_applies_each_snapshot_and_reports_change_counts(spark, work):
    snapshots = {
        0: {"same": None, "edited": "x", "returns": "x"},
        1: {"same": None, "edited": None},
        2: {"same": None, "edited": None, "returns": "x"},
    }
    rows = [
        (key, at(n), note)
        for n, snapshot in snapshots.items()
        for key, note in snapshot.items()
    ]
    snapshots_df = make_df(spark, SNAPSHOT_SCHEMA, rows * 2)
    table = work.table("things")
    with crash_before_writing(f"{table}__versions"):
        sync_snapshots(snapshots_df, "key", table)

    for _ in range(2):
        assert_same_rows(
            sync_snapshots(snapshots_df, "key", table).read(),
            [
                ("same", None, at(0), at(0)),
                ("edited", None, at(0), at(1)),
                ("returns", "x", at(2), at(2)),
            ],
        )
        expected_report = [
            (at(0), 3, 0, 0, 0),
            (at(1), 0, 1, 1, 1),
            (at(2), 1, 0, 0, 2),
        ]
        assert_same_rows(spark.table(f"{table}_dumps"), expected_report)


def make_changes_df(spark, *changes):
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [make_change(n, *c) for n, c in enumerate(changes)]
    )
    return to_change_records(decode_change_topic(messages_df, ROWS_SUBJECT), "key")


def test_as_of_join_matches_latest_change_at_or_before_row_time(spark):
    changes_df = make_changes_df(
        spark, ("a", "x", 2), ("a", "y", 2), ("a", DELETE, 4), ("a", "z", 6)
    )
    notes_as_of = {
        ("a", 1): None,
        ("a", 2): "y",
        ("a", 5): None,
        ("a", 9): "z",
        ("b", 9): None,
    }
    expected = [(key, at(minute), note) for (key, minute), note in notes_as_of.items()]
    expected += [(None, at(9), None), ("a", None, None), expected[1]]
    df = make_df(spark, "key string, time timestamp", expected)
    assert_same_rows(join_as_of(df, changes_df, "key", "time", ["note"]), expected)


def test_net_commands_omit_changes_with_no_net_effect(spark):
    baseline = [("back", "x", 0), ("edited", "x", 0), ("deleted", None, 1)]
    changes = [
        ("back", "y", 2),
        ("back", "x", 3),
        ("brief", "x", 2),
        ("brief", DELETE, 3),
    ]
    changes += [("edited", None, 2), ("deleted", DELETE, 2), ("new", None, 2)]
    commands_df = compute_net_commands(
        make_changes_df(spark, *baseline, *changes), "key", ["note"], utc(1)
    )
    assert_same_rows(
        commands_df,
        [("edited", "add", None), ("deleted", "delete", None), ("new", "add", None)],
    )
