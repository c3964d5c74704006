"""The web-analytics dataset that the plans read, and the workspace that each run writes to.

The dataset is a folder of Parquet tables, each a file or folder named ``<table>.parquet``:

* the archives of five topics, listed in ``TOPIC_TABLES``;
* ``schema_versions``, the schema registry, and ``offset_commits``, the consumer groups' commit log;
* ``account_snapshots``, full snapshots of the source behind the ``accounts`` topic;
* ``stored_files``, a packed object store, and ``landing_files``, a packed folder of CSV exports;
* ``web_events``, the append-only web-analytics table, and ``events``, a plain log of user events.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.functions.names import sql_string_literal
from landfall.operators.offsets import COMMIT_SCHEMA
from landfall.sources.landing import PACKED_TEXT_FILE_SCHEMA
from landfall.sources.object_store import PACKED_BINARY_FILE_SCHEMA
from landfall.sources.registry import REGISTRY_SCHEMA, Subject, read_subject
from landfall.sources.topics import ArchivedTopic, read_topics
from landfall.storage import new_temp_folder

TOPIC_TABLES = {
    "hits": "hit_messages",
    "timings": "timing_messages",
    "accounts": "account_messages",
    "app-events": "json_messages",
    "file-notices": "file_notices",
}
FIXED_SCHEMAS = {
    "schema_versions": REGISTRY_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
    "stored_files": PACKED_BINARY_FILE_SCHEMA,
    "landing_files": PACKED_TEXT_FILE_SCHEMA,
}
ALL_MESSAGES_SQL = " UNION ALL BY NAME ".join(
    f"FROM {table}" for table in TOPIC_TABLES.values()
)


@dataclass(frozen=True)
class DataSet:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", FIXED_SCHEMAS.get(name))

    def topic(self, name: str, **options) -> ArchivedTopic:
        return ArchivedTopic(name, self.path(TOPIC_TABLES[name]), **options)

    def topics(self, names: Sequence[str] = tuple(TOPIC_TABLES)) -> list[ArchivedTopic]:
        return [self.topic(name) for name in names]

    def messages(self, *names: str) -> DataFrame:
        """Read the messages of the given topics, or of all topics by default."""
        return read_topics(self.spark, self.topics(names) if names else self.topics())

    def name_in_messages(self, topic: str) -> str:
        """Return the topic name stored in the archived messages, which may differ from ``topic``."""
        first_row = self.messages(topic).select("topic").first()
        return first_row.topic if first_row else topic

    def subject(self, topic: str) -> Subject:
        """Read the schema registry subject for a topic's values."""
        return read_subject(self.table("schema_versions"), f"{topic}-value")

    def export_schema(self) -> StructType:
        """Return the CSV export schema: ``web_events`` without ``ingested_at``."""
        return self.table("web_events").drop("ingested_at").schema


class Workspace:
    """A new database and folder under ``spark.checkpoint.dir``, for what one run writes.

    A plan's result is read from there, so the workspace outlives the call.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_temp_folder(spark)
        self.database = self._folder.name
        spark.sql(
            f"CREATE DATABASE {self.database} LOCATION {sql_string_literal(self.path('tables'))}"
        )

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return str(self._folder / name)

    def checkpoint(self, job_name: str = "job") -> str:
        return self.path(f"checkpoints/{job_name}")
