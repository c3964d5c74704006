"""Plans that sync, restore and validate the accounts table from its CDC topic and snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.times import EPOCH
from landfall.maintenance.dumps import sync_snapshots, restore_as_of
from landfall.maintenance.purges import purge_deleted_keys
from landfall.maintenance.search_feeds import write_index_commands
from landfall.operators.chains import BROKEN, ROOTED, follow_links
from landfall.operators.changes import (
    to_change_records,
    compare_states,
    get_current_state,
    decode_change_topic,
    effective_changes,
    join_as_of,
)
from landfall.operators.decode import decode_framed_avro, select_valid_records
from landfall.operators.snapshots import (
    get_snapshot_rows,
    list_snapshot_times,
    roll_forward,
)
from landfall.plans.dataset import DataSet, Workspace
from landfall.sinks.tables import Table
from landfall.sources.topics import POSITION_COLUMNS
from landfall.streaming.control import CATCH_UP
from landfall.streaming.sync import keep_history, keep_summary, sync_topic
from landfall.streaming.topics import land_topic

KEY = "account_key"
FIELDS = ("email", "display_name", "tier", "country", "balance", "merged_into")
RESTORE_TO = datetime(2024, 3, 16, 12, tzinfo=timezone.utc)
INDEXED_UNTIL = datetime(2024, 3, 25, tzinfo=timezone.utc)


def _changes(dataset: DataSet, fields: Sequence[str] = FIELDS) -> DataFrame:
    decoded_df = decode_change_topic(
        dataset.messages("accounts"), dataset.subject("accounts"), fields
    )
    return to_change_records(decoded_df, KEY)


def _run_sync_job(dataset: DataSet, job, **options) -> DataFrame:
    """Run a sync job on the CDC topic and return its target table."""
    workspace = Workspace(dataset.spark)
    topic = dataset.topic("accounts")
    subject = dataset.subject("accounts")
    table = workspace.table("accounts")
    job(
        dataset.spark,
        topic,
        subject,
        KEY,
        table,
        workspace.checkpoint(),
        interval=CATCH_UP,
        **options,
    ).awaitTermination()
    return dataset.spark.table(table)


def topic_full_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the full CDC topic and return the latest state of each non-deleted account."""
    return _run_sync_job(DataSet(spark, folder), sync_topic).select(
        KEY, *FIELDS, "changed_at"
    )


def bootstrap_then_follow(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap from the latest snapshot, apply later changes and label each row's origin."""
    dataset = DataSet(spark, folder)
    accounts_df = _run_sync_job(
        dataset, sync_topic, snapshots=dataset.table("account_snapshots")
    )
    origin = F.when(F.col("msg_offset").isNull(), "snapshot").otherwise("topic")
    return accounts_df.select(KEY, *FIELDS, origin.alias("origin"), "changed_at")


def sync_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each account with its validity period (SCD Type 2)."""
    history_df = _run_sync_job(DataSet(spark, folder), keep_history)
    return history_df.select(KEY, "version_no", *FIELDS, "valid_from", "valid_to")


def sync_summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate the count and balance of non-deleted accounts by tier and country."""
    return _run_sync_job(
        DataSet(spark, folder),
        keep_summary,
        groups=["tier", "country"],
        count="accounts",
        sums={"total_balance": "balance"},
    ).drop("last_batch")


def snapshot_full_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync all snapshots and return each account with its latest insert and change timestamps."""
    snapshots_df = DataSet(spark, folder).table("account_snapshots")
    return sync_snapshots(snapshots_df, KEY, Workspace(spark).table("accounts")).read()


SNAPSHOT_FULL_SYNC_SQL = f"""
    WITH dumps AS (
        SELECT *, row({", ".join(FIELDS)}) AS state,
               dense_rank() OVER (ORDER BY snapshot_at) AS dump_no
        FROM (SELECT DISTINCT * FROM account_snapshots)
    ), steps AS (
        SELECT *, lag(dump_no) OVER account IS DISTINCT FROM dump_no - 1 AS inserted,
               lag(state) OVER account IS DISTINCT FROM state AS differs
        FROM dumps WINDOW account AS (PARTITION BY account_key ORDER BY dump_no)
    )
    SELECT account_key, {", ".join(FIELDS)},
           timezone('UTC', max(snapshot_at) FILTER (inserted) OVER account) AS inserted_at,
           timezone('UTC', max(snapshot_at) FILTER (inserted OR differs) OVER account) AS changed_at
    FROM steps WINDOW account AS (PARTITION BY account_key)
    QUALIFY dump_no = max(dump_no) OVER ()
"""


def dump_sync_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the inserted, updated, deleted and unchanged accounts for each snapshot."""
    table = Workspace(spark).table("accounts")
    sync_snapshots(DataSet(spark, folder).table("account_snapshots"), KEY, table)
    return spark.table(f"{table}_dumps")


DUMP_SYNC_REPORT_SQL = f"""
    WITH dumps AS (
        SELECT account_key, snapshot_at, row({", ".join(FIELDS)}) AS state,
               dense_rank() OVER (ORDER BY snapshot_at) AS dump_no
        FROM (SELECT DISTINCT * FROM account_snapshots)
    ), steps AS (
        SELECT *, lag(dump_no) OVER account IS NOT DISTINCT FROM dump_no - 1 AS stayed,
               lag(state) OVER account IS DISTINCT FROM state AS differs
        FROM dumps WINDOW account AS (PARTITION BY account_key ORDER BY dump_no)
    )
    SELECT timezone('UTC', steps.snapshot_at) AS snapshot_at,
           count(*) FILTER (NOT stayed) AS inserted,
           count(*) FILTER (stayed AND differs) AS updated,
           lag(count(*), 1, 0) OVER (ORDER BY dump_no) - count(*) FILTER (stayed) AS deleted,
           count(*) FILTER (stayed AND NOT differs) AS unchanged
    FROM steps GROUP BY dump_no, steps.snapshot_at
"""


def purge_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the hits, purge those of deleted accounts and return the rest."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    topic = dataset.topic("hits")
    subject = dataset.subject("hits")
    table = workspace.table("hits")
    query = land_topic(
        spark, topic, subject, workspace.checkpoint(), table=table, interval=CATCH_UP
    )
    query.awaitTermination()
    purge_deleted_keys(Table(spark, table), _changes(dataset, [KEY]), KEY)
    return spark.table(table).select(
        *POSITION_COLUMNS, "hit_id", "hit_time", "visitor_id", KEY, "url"
    )


def sync_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the accounts to their state as of ``RESTORE_TO``."""
    dataset = DataSet(spark, folder)
    snapshots_df = dataset.table("account_snapshots")
    table = Workspace(spark).table("restored")
    return restore_as_of(snapshots_df, _changes(dataset), KEY, RESTORE_TO, table).read()


def sync_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account inserts, updates and deletes, excluding no-op changes."""
    feed_df = effective_changes(_changes(DataSet(spark, folder)), KEY, FIELDS)
    return feed_df.select(
        *POSITION_COLUMNS, KEY, "changed_at", "change_type", "changed_fields"
    )


def sync_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts that differ between the latest snapshot and the earliest one rolled forward."""
    dataset = DataSet(spark, folder)
    snapshots_df = dataset.table("account_snapshots")
    times = list_snapshot_times(snapshots_df) or [EPOCH]
    synced_df = roll_forward(snapshots_df, _changes(dataset), KEY, times[0], times[-1])
    return compare_states(
        get_snapshot_rows(snapshots_df, KEY, times[-1]), synced_df, KEY, FIELDS
    )


def sync_to_index_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the add and delete commands that update a stale account search index."""
    changes_df = _changes(DataSet(spark, folder))
    commands_path = Workspace(spark).path("commands")
    return write_index_commands(changes_df, KEY, FIELDS, INDEXED_UNTIL, commands_path)


def hits_with_account_state(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each hit with its account's tier and balance as of the hit time."""
    dataset = DataSet(spark, folder)
    fields = ["hit_id", "hit_time", KEY]
    hits_df = decode_framed_avro(
        dataset.messages("hits"), dataset.subject("hits"), fields=fields
    )
    changes_df = _changes(dataset, ["tier", "balance"])
    state_cols = ["tier", "balance", "changed_at"]
    return join_as_of(
        select_valid_records(hits_df), changes_df, KEY, "hit_time", state_cols
    )


def resolve_merged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each non-deleted account's merge chain to its surviving account."""
    accounts_df = get_current_state(
        _changes(DataSet(spark, folder), ["merged_into"]), KEY
    )
    return (
        follow_links(accounts_df, KEY, "merged_into")
        .replace({ROOTED: "resolved", BROKEN: "dangling"}, subset="status")
        .withColumnsRenamed({"root": "survivor_key", "depth": "hops"})
    )
