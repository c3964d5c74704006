from decimal import Decimal

import pytest

from landfall.functions.times import HOUR
from landfall.operators.sessions import merge_spans
from landfall.reports.activity import find_idle_periods
from landfall.sinks import keyed
from landfall.storage import SharedPath
from landfall.streaming.control import CATCH_UP
from landfall.streaming.first_copies import land_first_copies
from landfall.streaming.monitors import track_activity
from landfall.streaming.traffic import (
    attach_beacons,
    keep_hourly_traffic,
    keep_session_spans,
)
from tests.support.compare import (
    assert_same_rows,
    files_loaded,
    plans_saved,
    table_formats,
)
from tests.support.failures import crash_before_writing
from tests.support.rows import (
    Producer,
    at,
    framed,
    make_message,
    record_schema,
    make_subject,
    utc,
)

MINUTES_PER_DAY = 24 * 60
TIMESTAMP_TYPE = {"type": "long", "logicalType": "timestamp-millis"}
MONEY_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 12, "scale": 2}
STRING_FIELDS = dict.fromkeys(["visitor_id", "kind", "url"], "string")
HITS_SUBJECT = make_subject(
    record_schema(
        hit_id="long",
        hit_time=TIMESTAMP_TYPE,
        site_id="int",
        revenue=MONEY_TYPE,
        **STRING_FIELDS,
    )
)
BEACONS_SUBJECT = make_subject(
    record_schema(hit_id="long", sent_at=TIMESTAMP_TYPE, http_status="int")
)


def epoch_millis(minute) -> int:
    return int(utc(minute).timestamp() * 1000)


def make_hit(offset, hit_id, minute, sent=None):
    """Build a hit message with event time ``minute``, one cent of revenue and its offset as the URL."""
    fields = {"site_id": 1, "visitor_id": "v", "kind": "purchase", "revenue": b"\1"}
    value = framed(
        HITS_SUBJECT,
        hit_id=hit_id,
        hit_time=epoch_millis(minute),
        url=f"/{offset}",
        **fields,
    )
    return make_message(offset, value, minute=sent)


def make_beacon(offset, hit_id, minute):
    return make_message(
        offset,
        framed(
            BEACONS_SUBJECT,
            hit_id=hit_id,
            sent_at=epoch_millis(minute),
            http_status=200,
        )[5:],
    )


@pytest.fixture
def hits(tmp_path):
    return Producer(tmp_path, "hits")


@pytest.fixture
def follow(spark, work, hits):
    def run_job(job, *args, **kwargs):
        table = work.table("things")
        job(
            spark,
            hits.topic,
            *args,
            table,
            work.checkpoint(),
            interval=CATCH_UP,
            **kwargs,
        ).awaitTermination()
        return spark.table(table)

    return run_job


def test_deduplication_keeps_earliest_record_regardless_of_arrival_order(hits, follow):
    hits.send(make_hit(0, 1, 0), make_hit(1, 2, 0))
    follow(land_first_copies, HITS_SUBJECT, "hit_id")
    hits.send(make_hit(2, 1, 0, sent=9000), make_hit(3, 2, 0, sent=-9000))
    assert_same_rows(
        follow(land_first_copies, HITS_SUBJECT, "hit_id").select("hit_id", "url"),
        [(1, "/0"), (2, "/3")],
    )


def test_deduplication_partially_aggregates_before_single_shuffle(
    hits, follow, monkeypatch
):
    monkeypatch.setattr(keyed, "IDS_PER_BUCKET", 10)
    monkeypatch.setattr(keyed, "FOLD_BATCHES", 1)
    with plans_saved() as plans:
        for start in (0, 20, 40):
            hits.send(*(make_hit(n, n // 2, 0) for n in range(start, start + 20)))
            deduplicated_df = follow(land_first_copies, HITS_SUBJECT, "hit_id")
    assert_same_rows(
        deduplicated_df.select("hit_id", "url"), [(n, f"/{2 * n}") for n in range(30)]
    )
    first_plan, second_plan, compaction_plan, carryover_plan, third_plan = plans
    for plan in (first_plan, second_plan, carryover_plan, third_plan):
        assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 2)
    assert keyed.REVISION not in first_plan.partition("Exchange")[2]
    assert "REBALANCE" in compaction_plan
    assert all("partial_min_by" in plan.partition("Exchange")[2] for plan in plans)


def test_scattered_ids_produce_one_file_per_bucket(
    spark, work, hits, follow, settings, monkeypatch
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(keyed, "IDS_PER_BUCKET", 30)
    monkeypatch.setattr(keyed, "FOLD_BATCHES", 1)
    for start in range(3):
        hits.send(*(make_hit(n, n, 0) for n in range(start, 600, 3)))
        assert follow(land_first_copies, HITS_SUBJECT, "hit_id").count() == 200 * (
            start + 1
        )
        assert len(spark.table(work.table("things__versions")).inputFiles()) == 20


@pytest.mark.parametrize(
    "kind, ids", [("long", [-(2**63), 0, 2**40]), ("string", ["", " ", "a"])]
)
@pytest.mark.parametrize("starts_empty", [False, True])
def test_deduplicates_null_and_edge_case_ids(hits, follow, kind, ids, starts_empty):
    subject, ids = make_subject(record_schema(id=["null", kind])), [None, *ids]
    # A tombstone, and a value that is corrupted on purpose.
    hits.send(make_message(100, None), make_message(101, b"\0\0"))
    if starts_empty:
        assert follow(land_first_copies, subject, "id").isEmpty()
    messages = [
        make_message(n, framed(subject, id=record_id), minute=0)
        for n, record_id in enumerate(ids * 2)
    ]
    hits.send(*reversed(messages), *messages)
    deduplicated_df = follow(land_first_copies, subject, "id")
    assert_same_rows(deduplicated_df.select("msg_offset", "id"), enumerate(ids))


def test_earlier_duplicate_moves_hit_to_another_hourly_window(work, hits, follow):
    hits.send(make_hit(0, 1, 0), make_hit(1, 2, 60), make_hit(2, 3, 61))
    follow(keep_hourly_traffic, HITS_SUBJECT)
    hits.send(
        make_hit(3, 1, 125, sent=-1),
        make_hit(4, 2, 130, sent=-1),
        make_hit(5, 3, 300),
        make_hit(6, 4, 119),
    )
    with crash_before_writing(work.table("things__versions")):
        follow(keep_hourly_traffic, HITS_SUBJECT)
    expected = [(1, at(start), 2, 1, 2, Decimal("0.02")) for start in (60, 120)]
    assert_same_rows(follow(keep_hourly_traffic, HITS_SUBJECT), expected)


def test_late_hit_merges_two_sessions(spark, work, hits, follow):
    def compute_sessions():
        sessions_df = merge_spans(follow(keep_session_spans, HITS_SUBJECT, fmt="orc"))
        return sessions_df.select(
            "session_start", "session_end", "hits", "entry_url", "exit_url"
        )

    hits.send(make_hit(0, 1, 10), make_hit(1, 2, 70), make_hit(2, 3, 100.5))
    assert compute_sessions().count() == 3
    hits.send(make_hit(3, 4, 40), make_hit(4, 0, 10))
    assert_same_rows(
        compute_sessions(),
        [(at(10), at(70), 4, "/4", "/1"), (at(100.5), at(100.5), 1, "/2", "/2")],
    )
    assert table_formats(spark, work.database) == {"orc"}


def test_joins_beacons_and_hits_in_either_order_across_restarts(
    tmp_path, work, hits, follow
):
    beacons = Producer(tmp_path, "timings")

    def run_beacon_join():
        return follow(
            attach_beacons, HITS_SUBJECT, beacons.topic, BEACONS_SUBJECT
        ).select("msg_offset", "url")

    hits.send(make_hit(0, 1, 0))
    beacons.send(make_beacon(0, 2, 10), make_beacon(1, 2, 10.5), make_beacon(2, 3, 0))
    assert_same_rows(run_beacon_join(), [(0, None), (1, None), (2, None)])
    hits.send(make_hit(1, 2, 0))
    beacons.send(make_beacon(3, 1, 0), make_beacon(4, 1, -1))
    with crash_before_writing(work.table("things__versions")):
        run_beacon_join()
    assert_same_rows(
        run_beacon_join(), [(0, "/1"), (1, None), (2, None), (3, "/0"), (4, None)]
    )


def test_late_message_splits_idle_period(spark, tmp_path, work, hits):
    table = work.table("activity")
    checkpoint = tmp_path / "checkpoint"

    def compute_idle_periods():
        options = {"width": "2 hours", "interval": CATCH_UP}
        track_activity(
            spark, hits.topic, table, str(checkpoint), **options
        ).awaitTermination()
        return find_idle_periods(spark.table(table), 2 * HOUR).drop("topic")

    hits.send(
        make_message(0, None),
        make_message(400, None),
        make_message(100, None, partition=1),
    )
    ongoing_period = (1, at(100), at(400), True)
    assert_same_rows(
        compute_idle_periods(), [(0, at(0), at(400), False), ongoing_period]
    )
    # Delete the commit to force a batch replay, simulating a crash just after the write.
    for commit in (checkpoint / "commits").iterdir():
        commit.unlink()
    hits.send(make_message(401, None, minute=120))
    assert_same_rows(
        compute_idle_periods(), [(0, at(120), at(400), False), ongoing_period]
    )
    assert spark.table(table).groupBy().sum("messages").first()[0] == 4


def test_monitor_counts_arbitrarily_late_messages_without_state_store(
    work, hits, follow
):
    hits.send(make_message(0, None), make_message(1, None), make_message(600_000, None))
    follow(track_activity, width="1 hour")
    hits.send(make_message(600_001, None, minute=2), make_message(600_002, None))
    activity_df = follow(track_activity, width="1 hour")
    assert_same_rows(
        activity_df.select("window_start", "messages"), [(at(0), 3), (at(600_000), 2)]
    )
    assert not (
        SharedPath(activity_df.sparkSession, work.checkpoint()) / "state"
    ).exists()


def test_files_read_for_very_late_hit_do_not_grow_with_history(
    spark, tmp_path, work, monkeypatch
):
    monkeypatch.setattr(keyed, "IDS_PER_BUCKET", 10)

    def count_files_read(days: int) -> int:
        producer = Producer(tmp_path, f"hits{days}")
        table = work.table(f"spans{days}")

        def run_job() -> None:
            query = keep_session_spans(
                spark,
                producer.topic,
                HITS_SUBJECT,
                table,
                work.checkpoint(table),
                interval=CATCH_UP,
            )
            query.awaitTermination()

        producer.send(
            *(make_hit(day, 10 * day, MINUTES_PER_DAY * day) for day in range(days))
        )
        run_job()
        producer.send(
            make_hit(days, 1, 5),
            make_hit(days + 1, 10 * days - 9, MINUTES_PER_DAY * (days - 1)),
        )
        with files_loaded() as files:
            run_job()
        assert_same_rows(
            spark.table(table).groupBy("hits").count(), [(1, days - 2), (2, 2)]
        )
        return len(files)

    assert count_files_read(4) == count_files_read(40)
