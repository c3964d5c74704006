import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from landfall.maintenance.replay import replay_dead_letters
from landfall.operators import joins
from landfall.operators.decode import FAILFAST
from landfall.reports.topics import reconcile
from landfall.sinks.lines import read_lines
from landfall.sinks.tables import create_table
from landfall.sources.topics import LATEST, DataLossError
from landfall.storage import materialize
from landfall.streaming import topics
from landfall.streaming.archive import ConsumerGroup, archive_messages, resume_group
from landfall.streaming.control import CATCH_UP, run_with_restarts
from landfall.streaming.ledger import Ledger
from tests.support.compare import (
    assert_same_rows,
    count_jobs_in_group,
    count_jobs_run_by,
    physical_plan,
    plans_saved,
    collect_rows,
)
from tests.support.failures import CRASH_MESSAGE, crash_before_writing
from tests.support.rows import (
    Producer,
    make_df,
    framed,
    make_message,
    record_schema,
    make_subject,
    utc,
)

TAGS_FIELD = {
    "name": "tags",
    "type": {"type": "array", "items": "string"},
    "default": [],
}
THINGS_SUBJECT = make_subject(
    record_schema(id="long"), record_schema(TAGS_FIELD, id="long")
)
# Intentionally corrupt: too short to be a valid frame.
CORRUPT_PAYLOAD = b"\0\0"


def thing(offset, tags=None, **place):
    """Build a message whose record ID is its offset, using schema v1 unless tags are given."""
    value = (
        framed(THINGS_SUBJECT, 1, id=offset)
        if tags is None
        else framed(THINGS_SUBJECT, id=offset, tags=tags)
    )
    return make_message(offset, value, **place)


@pytest.fixture
def producer(tmp_path):
    return Producer(tmp_path)


@pytest.fixture
def land(spark, work, producer):
    def run_job(subject=THINGS_SUBJECT, job="job", **options):
        options = {"table": work.table("things"), "interval": CATCH_UP, **options}
        query = topics.land_topic(
            spark, producer.topic, subject, work.checkpoint(job), **options
        )
        query.awaitTermination()
        return spark.table(work.table("things"))

    return run_job


def test_ingests_exactly_once_across_crash_and_restarts(spark, work, producer, land):
    ledger = work.table("ledger")
    producer.send(
        thing(1),
        make_message(2, CORRUPT_PAYLOAD),
        make_message(3, None),
        thing(7, ["a"], partition=1),
    )
    with crash_before_writing(ledger):
        land(ledger=ledger)
    producer.send(thing(5), make_message(6, CORRUPT_PAYLOAD))
    land(ledger=ledger)

    assert_same_rows(
        land(ledger=ledger), [(0, 1, 1, []), (1, 7, 7, ["a"]), (0, 5, 5, [])]
    )
    dead_letters_df = spark.table(work.table("things_dead_letters")).select(
        "msg_offset", "msg_value", "reason"
    )
    assert_same_rows(
        dead_letters_df,
        [(2, CORRUPT_PAYLOAD, "short_frame"), (6, CORRUPT_PAYLOAD, "short_frame")],
    )
    offset_ranges = [
        (0, "things", 0, 1, 4, 3),
        (0, "things", 1, 7, 8, 1),
        (1, "things", 0, 5, 7, 2),
    ]
    assert_same_rows(spark.table(ledger).drop("stream_id"), offset_ranges)
    assert_same_rows(
        Ledger(spark, ledger).batch_stats().drop("stream_id"), [(0, 4, 2), (1, 2, 1)]
    )


@pytest.mark.parametrize("damaged", [0, 1])
def test_batch_is_scanned_once_per_table_written(spark, work, producer, damaged):
    producer.send(
        thing(1), make_message(2, None), *[make_message(3, CORRUPT_PAYLOAD)] * damaged
    )
    options = {"table": work.table("things"), "interval": CATCH_UP}
    query = topics.land_topic(
        spark, producer.topic, THINGS_SUBJECT, work.checkpoint(), **options
    )
    query.awaitTermination()
    assert count_jobs_in_group(spark, query.runId) == 1 + damaged
    assert len(spark.table(work.table("things_dead_letters")).inputFiles()) == damaged


def test_dead_letters_survive_crash_after_records_are_written(
    spark, work, producer, land
):
    dead_letter_table = work.table("things_dead_letters")
    producer.send(thing(1), make_message(2, CORRUPT_PAYLOAD))
    with crash_before_writing(dead_letter_table):
        land()
    assert land().count() == 1
    assert collect_rows(spark.table(dead_letter_table), "msg_offset") == [(2,)]


@pytest.mark.parametrize(
    "layout", [{}, {"partition_by": ["partition_no"]}, {"fmt": "json"}]
)
def test_batches_without_valid_records_still_write_dead_letters(
    spark, work, producer, land, layout
):
    schema = StructType.fromDDL("id bigint, msg_offset bigint, partition_no int")
    create_table(spark, work.table("things"), schema, **layout)
    for batch in (
        [],
        [make_message(1, None)],
        [make_message(2, b""), make_message(2, b""), make_message(3, CORRUPT_PAYLOAD)],
    ):
        producer.send(*batch)
        assert land(THINGS_SUBJECT.up_to(1)).isEmpty()
    dead_letters_df = spark.table(work.table("things_dead_letters"))
    assert_same_rows(dead_letters_df.select("msg_offset"), [(2,), (2,), (3,)])


def test_new_checkpoint_reprocesses_messages_and_appends(producer, land):
    producer.send(thing(1))
    land(job="first")
    assert land(job="second").count() == 2


def test_fail_fast_writes_nothing_and_records_no_progress(spark, work, producer, land):
    producer.send(thing(1), make_message(2, CORRUPT_PAYLOAD, partition=3))
    with pytest.raises(StreamingQueryException, match="partition 3, offset 2"):
        land(mode=FAILFAST)
    assert spark.table(work.table("things")).isEmpty()
    assert land().count() == 1


def test_latest_offsets_are_resolved_only_on_first_start(producer, land):
    producer.send(thing(1))
    assert land(starting=LATEST).isEmpty()
    producer.send(thing(2), thing(0, partition=9))
    assert_same_rows(land(starting=LATEST).select("id"), [(2,), (0,)])


@pytest.mark.parametrize(
    "starting, ids", [(utc(5), [2, 3]), ({0: 3}, [3]), ({0: 99, 1: 4}, [4])]
)
def test_starts_from_timestamp_or_offsets(producer, land, starting, ids):
    producer.send(
        thing(1), thing(2, minute=5), thing(3, minute=0), thing(4, partition=1)
    )
    assert_same_rows(land(starting=starting).select("id"), zip(ids))


def test_replay_recovers_dead_letters_once_schema_version_is_known(
    spark, work, producer, land
):
    table = work.table("things")
    dead_letter_table = work.table("things_dead_letters")
    producer.send(thing(1), thing(2, ["new"]), make_message(3, CORRUPT_PAYLOAD))
    assert land(THINGS_SUBJECT.up_to(1)).count() == 1
    for _ in range(2):
        replay_dead_letters(spark, THINGS_SUBJECT, table, dead_letter_table)
        assert_same_rows(spark.table(table), [(0, 1, 1, []), (0, 2, 2, ["new"])])
        assert collect_rows(spark.table(dead_letter_table), "msg_offset") == [(3,)]

    producer.send(thing(4, []), make_message(5, CORRUPT_PAYLOAD))
    assert (land().count(), spark.table(dead_letter_table).count()) == (3, 2)


@pytest.fixture
def replay(spark, work):
    def run_replay(subject=THINGS_SUBJECT, **options):
        dead_letter_table = work.table("things_dead_letters")
        replay_dead_letters(
            spark, subject, work.table("things"), dead_letter_table, **options
        )
        return spark.table(dead_letter_table).select(
            "msg_offset", "msg_value", "reason"
        )

    return run_replay


def test_replay_collects_recovery_stats_in_first_pass(spark, producer, land, replay):
    producer.send(thing(1), thing(2, ["new"]), make_message(3, CORRUPT_PAYLOAD))
    land(THINGS_SUBJECT.up_to(1))
    assert count_jobs_run_by(spark, lambda: replay(THINGS_SUBJECT.up_to(1))) == 1
    # One Spark job each to decode, append and remove the recovered dead letters, plus two to
    # look up their offsets in the target table.
    assert count_jobs_run_by(spark, replay) <= 5


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
@pytest.mark.parametrize("earlier", [[], [1], [1, 3]])
def test_replay_appends_recovered_records_without_shuffle(
    spark, work, producer, land, replay, settings, monkeypatch, earlier, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    producer.send(*map(thing, earlier), thing(2, ["new"]))
    land(THINGS_SUBJECT.up_to(1))
    with plans_saved() as plans:
        assert replay().isEmpty()
    assert_same_rows(spark.table(work.table("things")).select("id"), zip([*earlier, 2]))
    assert plans and not any("Exchange" in plan for plan in plans)


def test_replay_materializes_raw_payloads_only_for_unrecovered_messages(
    producer, land, replay, monkeypatch
):
    materialized_rows = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_rows.append(materialized_df.collect())
        return materialized_df

    monkeypatch.setattr("landfall.maintenance.replay.materialize", materialize_spy)
    producer.send(thing(1, ["new"]), make_message(2, CORRUPT_PAYLOAD))
    land(THINGS_SUBJECT.up_to(1))
    assert_same_rows(replay(), [(2, CORRUPT_PAYLOAD, "short_frame")])
    assert {row.msg_offset: row.msg_value for row in materialized_rows[0]} == {
        1: None,
        2: CORRUPT_PAYLOAD,
    }


def test_replay_without_matching_dead_letters_only_evolves_schema(
    spark, work, producer, land, replay
):
    producer.send(thing(1))
    land(THINGS_SUBJECT.up_to(1))
    assert replay().isEmpty()
    producer.send(thing(2, ["new"]))
    land(THINGS_SUBJECT.up_to(1))
    assert replay(topic="others").count() == 1
    assert_same_rows(spark.table(work.table("things")), [(0, 1, 1, [])])


def test_replay_handles_existing_offsets_duplicates_and_null_partitions(
    spark, work, producer, land, replay
):
    # Intentionally truncated.
    truncated = framed(THINGS_SUBJECT, id=5, tags=["new"])[:-2]
    same_offset = [thing(1), thing(1, ["held"])]
    duplicates = [thing(2, [""])] * 2
    null_partition = [thing(3, partition=None), thing(3, ["a"], partition=None)]
    producer.send(
        *same_offset,
        *duplicates,
        *null_partition,
        make_message(4, b""),
        make_message(5, truncated),
        make_message(6, None),
    )
    land(THINGS_SUBJECT.up_to(1))
    expected = [
        (0, 1, 1, []),
        *[(0, 2, 2, [""])] * 2,
        (None, 3, 3, []),
        (None, 3, 3, ["a"]),
    ]
    for _ in range(2):
        assert_same_rows(
            replay(), [(4, b"", "short_frame"), (5, truncated, "bad_record")]
        )
        assert_same_rows(spark.table(work.table("things")), expected)


def run_reconciliation(spark, messages, records, dead_letters):
    partition_schema = "topic string, partition_no int"
    messages_df = make_df(spark, f"{partition_schema}, msg_value binary", messages)
    return reconcile(
        messages_df,
        make_df(spark, partition_schema, records),
        make_df(spark, partition_schema, dead_letters),
    )


def test_reconciliation_uses_single_shuffle_and_no_join(spark):
    plan = physical_plan(
        run_reconciliation(spark, [("a", 0, b"x")] * 2, [("a", 0)], [("a", 0)])
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_reconciliation_reports_counts_for_each_partition_with_messages(spark):
    null_keys = [(None, 0), ("a", None)]
    messages = [
        ("a", 0, b""),
        ("a", 0, b""),
        ("a", 0, None),
        ("a", 1, b"lost"),
        ("", 0, None),
    ]
    messages += [(*topic_partition, b"x") for topic_partition in null_keys]
    records = [*[("a", 0)] * 3, ("a", 9), *null_keys]
    dead_letters = [("a", 0), ("b", 0), *null_keys]
    expected = [("a", 0, 3, 3, 1, 1), ("a", 1, 1, 0, 0, 0), ("", 0, 1, 0, 0, 1)]
    expected += [(*topic_partition, 1, 0, 0, 0) for topic_partition in null_keys]
    assert_same_rows(
        run_reconciliation(spark, messages, records, dead_letters), expected
    )
    assert_same_rows(
        run_reconciliation(spark, messages[:1], [], []), [("a", 0, 1, 0, 0, 0)]
    )
    assert run_reconciliation(spark, [], records, dead_letters).isEmpty()


def test_parent_rows_are_written_before_child_rows(spark, work, producer):
    parent_table = work.table("things")
    child_table = work.table("things_tags")

    def run_job():
        topics.land_nested_topic(
            spark,
            producer.topic,
            THINGS_SUBJECT,
            "tags",
            parent_table,
            work.checkpoint(),
            interval=CATCH_UP,
        ).awaitTermination()

    producer.send(thing(1, ["a", "a"]), thing(2, []))
    with crash_before_writing(child_table):
        run_job()
    assert (spark.table(parent_table).count(), spark.table(child_table).count()) == (
        2,
        0,
    )
    run_job()
    assert_same_rows(spark.table(parent_table), [(0, 1, 1), (0, 2, 2)])
    assert_same_rows(spark.table(child_table), [(0, 1, 1, "a"), (0, 1, 2, "a")])


def test_preview_prints_each_batch_once(spark, work, producer, capfd):
    def run_preview(**options) -> str:
        topics.preview_topic(
            spark,
            producer.topic,
            THINGS_SUBJECT,
            work.checkpoint(),
            framed=True,
            interval=CATCH_UP,
            **options,
        ).awaitTermination()
        return capfd.readouterr().out

    producer.send(thing(1, ["first"]))
    output = run_preview(table=work.table("kept"))
    assert "tags: array" in output and "first" in output
    producer.send(thing(2, ["second"]))
    output = run_preview(table=work.table("kept"))
    assert "second" in output and "first" not in output
    assert "tags: array" in run_preview()


def test_json_export_writes_one_record_per_line(spark, work, producer):
    producer.send(thing(1, ['a\n"å\x1f']), make_message(2, CORRUPT_PAYLOAD))
    topics.export_topic_as_json(
        spark,
        producer.topic,
        THINGS_SUBJECT,
        work.path("out"),
        work.checkpoint(),
        interval=CATCH_UP,
    ).awaitTermination()
    [(line,)] = collect_rows(read_lines(spark, work.path("out")))
    assert line == r'{"id":1,"tags":["a\n\"å\u001F"]}'
    assert json.loads(line) == {"id": 1, "tags": ['a\n"å\x1f']}


def make_earlier_commits(spark, *offsets):
    """Build commits for group "readers" from ``(partition, next_offset)`` pairs, oldest first."""
    schema = "commit_id long, group_name string, topic string, partition_no int, next_offset long"
    rows = [(n, "readers", "things", *offset) for n, offset in enumerate(offsets)]
    return make_df(spark, f"{schema}, committed_at timestamp", rows)


def test_consumer_group_resumes_from_last_commit_and_commits_after_write(
    spark, work, producer
):
    commits_df = make_earlier_commits(spark, (0, 9), (0, 3), (2, 50))
    group = ConsumerGroup(spark, "readers", work.table("commits"), commits_df)
    table = work.table("read")

    def resume(job):
        query = resume_group(
            spark, producer.topic, group, table, work.checkpoint(job), interval=CATCH_UP
        )
        query.awaitTermination()
        return spark.table(table).select("partition_no", "msg_offset")

    producer.send(
        thing(2), thing(5), thing(9), thing(1, partition=1), thing(1, partition=2)
    )
    with crash_before_writing(table):
        resume("first")
    assert group.next_offsets("things") == {0: 3, 2: 50}
    resume("first")
    assert_same_rows(resume("second"), [(0, 5), (0, 9)])

    producer.send(thing(2, partition=1))
    assert_same_rows(resume("third"), [(0, 5), (0, 9), (1, 2)])


def test_offset_before_earliest_raises_or_logs_data_loss(spark, tmp_path, caplog):
    strict = Producer(tmp_path)
    lenient = Producer(tmp_path, "other", fail_on_data_loss=False)
    for producer in (strict, lenient):
        producer.send(thing(5))
    with pytest.raises(
        DataLossError, match="partition 0 was to start at 2 but begins at 5"
    ):
        strict.topic.start_offsets(spark, {0: 2})
    assert lenient.topic.start_offsets(spark, {0: 2}) == {0: 2}
    assert "partition 0 was to start at 2" in caplog.text


@pytest.mark.parametrize("restarts", [1, 2])
def test_failed_query_is_restarted_up_to_limit(spark, work, producer, restarts):
    producer.send(make_message(1, b""), make_message(2, None, key=b"\xff"))
    failures = [RuntimeError(CRASH_MESSAGE)] * 2

    def inject_failure(df, batch):
        if failures:
            raise failures.pop()

    def start_query():
        messages_df = producer.topic.stream(spark, work.checkpoint())
        options = {"after_write": inject_failure, "interval": CATCH_UP}
        return archive_messages(
            messages_df, work.table("archive"), work.checkpoint(), **options
        )

    if restarts < len(failures):
        with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
            run_with_restarts(start_query, restarts, first_pause_seconds=0)
    else:
        assert run_with_restarts(start_query, restarts, first_pause_seconds=0) == 2
    archive_df = spark.table(work.table("archive")).select("msg_key", "msg_value")
    assert_same_rows(archive_df, [(None, b""), (b"\xff", None)])
