"""Plans that ingest, preview and export the Avro topics."""

from __future__ import annotations

import logging
import re
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.maintenance.registry_tables import create_subject_tables
from landfall.maintenance.replay import replay_dead_letters
from landfall.operators.decode import FAILFAST, decode_avro
from landfall.plans.dataset import DataSet, Workspace
from landfall.reports.offsets import stop_points
from landfall.reports.topics import reconcile
from landfall.sources.registry import read_subjects
from landfall.sources.topics import POSITION_COLUMNS
from landfall.storage import materialize
from landfall.streaming import topics
from landfall.streaming.control import CATCH_UP, await_all

log = logging.getLogger(__name__)

UNFRAMED_TOPICS = ("timings",)
OLDER_HIT_VERSION = 3


def _ingest_topics(
    dataset: DataSet, workspace: Workspace, names: list[str], **options
) -> None:
    """Ingest topics concurrently into tables of the same name, sharing one dead-letter table."""
    await_all(
        topics.land_topic(
            dataset.spark,
            dataset.topic(name),
            dataset.subject(name),
            workspace.checkpoint(name),
            table=workspace.table(name),
            dead_letters=workspace.table("dead_letters"),
            framed=name not in UNFRAMED_TOPICS,
            interval=CATCH_UP,
            **options,
        )
        for name in names
    )


def topic_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and return all valid hits, regardless of writer schema version."""
    workspace = Workspace(spark)
    _ingest_topics(
        DataSet(spark, folder), workspace, ["hits"], ledger=workspace.table("ledger")
    )
    return spark.table(workspace.table("hits"))


def topic_to_table_pinned_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and return all valid hits with the reader schema pinned to an older version."""
    workspace = Workspace(spark)
    _ingest_topics(
        DataSet(spark, folder), workspace, ["hits"], version=OLDER_HIT_VERSION
    )
    return spark.table(workspace.table("hits"))


def topic_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the undecodable messages of the two framed topics, with their failure reasons."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    dlq_table = workspace.table("dead_letters")
    await_all(
        topics.validate_topic(
            spark,
            dataset.topic(n),
            dataset.subject(n),
            dlq_table,
            workspace.checkpoint(n),
            interval=CATCH_UP,
        )
        for n in ("hits", "accounts")
    )
    return spark.table(dlq_table).select(
        "topic", *POSITION_COLUMNS, "reason", "msg_value"
    )


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the three Avro topics and reconcile message counts for each partition."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    names = ["hits", "accounts", "timings"]
    _ingest_topics(dataset, workspace, names)

    def read_ingested(name: str) -> DataFrame:
        topic = F.lit(dataset.name_in_messages(name)).alias("topic")
        return spark.table(workspace.table(name)).select(topic, "partition_no")

    ingested_df = reduce(DataFrame.unionByName, map(read_ingested, names))
    return reconcile(
        dataset.messages(*names),
        ingested_df,
        spark.table(workspace.table("dead_letters")),
    )


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest hits with older schemas, replay dead letters with all, and return each outcome."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    subject = dataset.subject("hits")
    table = workspace.table("hits")
    dlq_table = workspace.table("dead_letters")
    topics.land_topic(
        spark,
        dataset.topic("hits"),
        subject.up_to(OLDER_HIT_VERSION),
        workspace.checkpoint(),
        table=table,
        dead_letters=dlq_table,
        interval=CATCH_UP,
    ).awaitTermination()
    initial_failures_df = materialize(
        spark.table(dlq_table).select(*POSITION_COLUMNS, "reason")
    )
    replay_dead_letters(spark, subject, table, dlq_table)

    outcome = F.when(F.col("reason").isNull(), "landed_first").otherwise(
        "landed_on_retry"
    )
    ingested_df = spark.table(table).join(
        initial_failures_df, list(POSITION_COLUMNS), "left"
    )
    failed_df = spark.table(dlq_table).select(
        *POSITION_COLUMNS, F.lit("still_dead").alias("outcome")
    )
    return ingested_df.select(
        *POSITION_COLUMNS, outcome.alias("outcome"), "hit_id", "kind", "tags"
    ).unionByName(failed_df, allowMissingColumns=True)


def strict_decode_stop_points(spark: SparkSession, folder: str) -> DataFrame:
    """Try to ingest the timing beacons in fail-fast mode and report where each partition must stop."""
    dataset = DataSet(spark, folder)
    try:
        _ingest_topics(dataset, Workspace(spark), ["timings"], mode=FAILFAST)
    except StreamingQueryException as error:
        bad_record_match = re.search(
            r"bad_record in topic .*? offset -?\d+", str(error)
        )
        if not bad_record_match:
            raise
        log.warning("the strict run stopped: %s", bad_record_match[0])
    decoded_df = decode_avro(
        dataset.messages("timings"), dataset.subject("timings"), fields=()
    )
    return stop_points(decoded_df).drop("topic")


def preview_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return all timing beacon preview rows, with the ``marks`` map as entries sorted by key."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    table = workspace.table("preview")
    topic = dataset.topic("timings")
    subject = dataset.subject("timings")
    topics.preview_topic(
        spark,
        topic,
        subject,
        workspace.checkpoint(),
        rows_shown=3,
        table=table,
        interval=CATCH_UP,
    ).awaitTermination()
    return spark.table(table).withColumn("marks", F.sort_array(F.map_entries("marks")))


def unnest_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the timing beacons into a child table with one row per resource a page loaded."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    topics.land_nested_topic(
        spark,
        dataset.topic("timings"),
        dataset.subject("timings"),
        "resources",
        workspace.table("timings"),
        workspace.checkpoint(),
        parent_fields=["hit_id"],
        framed=False,
        interval=CATCH_UP,
    ).awaitTermination()
    resources_df = spark.table(workspace.table("timings_resources"))
    return resources_df.select(
        *POSITION_COLUMNS, "element_no", "hit_id", "asset", "size_bytes", "duration_ms"
    )


def records_to_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export the valid hits as JSON Lines and read the export back."""
    dataset = DataSet(spark, folder)
    workspace = Workspace(spark)
    topic = dataset.topic("hits")
    subject = dataset.subject("hits")
    export_path = workspace.path("export")
    topics.export_topic_as_json(
        spark,
        topic,
        subject,
        export_path,
        workspace.checkpoint(),
        with_positions=True,
        interval=CATCH_UP,
    ).awaitTermination()
    return topics.read_export_with_positions(spark, export_path)


def create_tables_from_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Create empty tables for the schema registry's subjects and return their columns."""
    subjects = read_subjects(DataSet(spark, folder).table("schema_versions"))
    return create_subject_tables(spark, subjects, Workspace(spark).database)
