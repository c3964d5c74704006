"""Compare every plan that has an exact result with its SQL or Python reference implementation."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.plans import (
    accounts,
    avro_topics,
    csv_exports,
    json_events,
    raw_topics,
    stored_files,
    topic_health,
    traffic,
    web_events,
)
from landfall.sources import tables as table_sources
from tests import expected
from tests.expected.tables import Tables
from tests.support.compare import assert_same_as_sql, assert_same_rows
from tests.support.json_objects import deep_recursion
from tests.support.odd_rows import make_edge_case_rows

SQL_REFERENCES = {
    accounts.dump_sync_report: accounts.DUMP_SYNC_REPORT_SQL,
    accounts.snapshot_full_sync: accounts.SNAPSHOT_FULL_SYNC_SQL,
    raw_topics.offset_ranges: raw_topics.OFFSET_RANGES_SQL,
    raw_topics.read_topic_from_time: raw_topics.READ_TOPIC_FROM_TIME_SQL,
    raw_topics.resume_from_group_offsets: raw_topics.RESUME_FROM_GROUP_OFFSETS_SQL,
    raw_topics.topic_latest_per_key: raw_topics.TOPIC_LATEST_PER_KEY_SQL,
    topic_health.backfill_work_split: topic_health.BACKFILL_WORK_SPLIT_SQL,
    topic_health.batch_stats: topic_health.BATCH_STATS_SQL,
    topic_health.commit_rewinds: topic_health.COMMIT_REWINDS_SQL,
    topic_health.consumer_lag: topic_health.CONSUMER_LAG_SQL,
    topic_health.late_messages: topic_health.LATE_MESSAGES_SQL,
    topic_health.offset_gaps: topic_health.OFFSET_GAPS_SQL,
    topic_health.partition_skew: topic_health.PARTITION_SKEW_SQL,
    topic_health.schema_version_usage: topic_health.SCHEMA_VERSION_USAGE_SQL,
    topic_health.stream_partition_silences: topic_health.PARTITION_SILENCES_SQL,
    web_events.compact_table_by_day: web_events.COMPACT_TABLE_BY_DAY_SQL,
    web_events.entry_page_report: web_events.ENTRY_PAGE_REPORT_SQL,
    web_events.index_upsert_by_id: web_events.INDEX_UPSERT_BY_ID_SQL,
    web_events.table_column_profile: web_events.TABLE_COLUMN_PROFILE_SQL,
    web_events.table_to_index: web_events.TABLE_TO_INDEX_SQL,
    web_events.tail_table_since: web_events.TAIL_TABLE_SINCE_SQL,
}

MODULE_PAIRS = [
    (accounts, expected.accounts),
    (avro_topics, expected.avro_topics),
    (csv_exports, expected.csv_exports),
    (json_events, expected.json_events),
    (raw_topics, expected.raw_topics),
    (stored_files, expected.stored_files),
    (topic_health, expected.topic_health),
    (traffic, expected.traffic),
]
PYTHON_REFERENCES = {
    plan: getattr(reference_module, name)
    for plan_module, reference_module in MODULE_PAIRS
    for name, plan in inspect.getmembers(plan_module, inspect.isfunction)
    if hasattr(reference_module, name) and not name.startswith("_")
}


@pytest.fixture(scope="module")
def shuffled(data_root, tmp_path_factory) -> Tables:
    """Add edge cases and randomly split each table into two files, so half the rows arrive late."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    rng = np.random.default_rng(1)
    for name, edge_case_rows in make_edge_case_rows(
        Tables(data_root / "sf0.01")
    ).items():
        base_table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        table = pa.concat_tables(
            [base_table, pa.Table.from_pylist(edge_case_rows, base_table.schema)]
        )
        (data_dir / f"{name}.parquet").mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 2)
        ):
            pq.write_table(
                table.take(row_indices),
                data_dir / f"{name}.parquet" / f"{file_index}.parquet",
            )
    return Tables(str(data_dir))


@pytest.fixture(scope="module")
def single_file_run(spark, data_root):
    return avro_topics.topic_to_table(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def runs(request, spark, shuffled, single_file_run):
    """Run the selected plans with one file per batch, concurrently since they are mostly idle.

    ``single_file_run`` must finish first because PySpark's first-stream setup is not thread-safe.
    """
    test_items = [item for item in request.session.items if "plan" in item.fixturenames]
    selected_plans = [item.callspec.params["plan"] for item in test_items]
    with mock.patch.object(
        table_sources, "BATCH_BYTES_PER_CORE", 1
    ), ThreadPoolExecutor(4) as pool:
        return {
            plan: pool.submit(plan, spark, shuffled.folder) for plan in selected_plans
        }


@pytest.mark.parametrize("plan", SQL_REFERENCES, ids=lambda plan: plan.__name__)
def test_plan_matches_sql_reference(runs, shuffled, plan):
    assert_same_as_sql(runs[plan].result(), SQL_REFERENCES[plan], shuffled.folder)


@pytest.mark.parametrize("plan", PYTHON_REFERENCES, ids=lambda plan: plan.__name__)
def test_plan_matches_python_reference(runs, shuffled, plan):
    with deep_recursion():
        expected_rows = list(PYTHON_REFERENCES[plan](shuffled))
    assert expected_rows
    assert_same_rows(runs[plan].result(), expected_rows)


def test_streams_single_file_tables(single_file_run, data_root):
    expected_rows = expected.avro_topics.topic_to_table(Tables(data_root / "sf0.001"))
    assert_same_rows(single_file_run, expected_rows)


def test_exported_events_are_ingested_unchanged(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    summary_df = csv_exports.landing_event_summary(spark, data_dir)
    assert_same_as_sql(summary_df, csv_exports.LANDING_EVENT_SUMMARY_SQL, data_dir)


def test_creates_table_for_every_registry_subject(spark, shuffled):
    report_df = avro_topics.create_tables_from_registry(spark, shuffled.folder)
    subjects = {row["subject"] for row in shuffled.rows("schema_versions")}
    latest_versions = {
        subject: max(shuffled.versions(subject).values()) for subject in subjects
    }
    assert_same_rows(
        report_df.drop("column_type"),
        [
            (subject, version, ordinal, field["name"], "null" in field["type"])
            for subject, (version, schema) in latest_versions.items()
            for ordinal, field in enumerate(schema["fields"], start=1)
        ],
    )
