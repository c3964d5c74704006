"""Building small inputs. Everything in them is made up for the tests."""

import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.sources.registry import SchemaVersion, Subject
from landfall.sources.topics import MESSAGE_SCHEMA, ArchivedTopic
from tests.support.avro import encode, frame_message

START_TIME = datetime(2024, 3, 1)


def at(minutes: float) -> datetime:
    """Return ``START_TIME`` plus ``minutes`` in naive UTC, matching ``compare.plain``."""
    return START_TIME + timedelta(minutes=minutes)


def utc(minutes: float) -> datetime:
    return at(minutes).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: StructType | str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: StructType | str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_parquet_file(
    folder: Path, schema: StructType | str, rows, name: str | None = None
) -> None:
    """Write a Parquet file to ``folder`` atomically."""
    target = folder / (name or f"{uuid.uuid4().hex}.parquet")
    target.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), target.with_name("_arriving"))
    target.with_name("_arriving").rename(target)


def make_message(
    offset: int, value, *, key=None, partition=0, minute=None, topic="things"
) -> dict:
    """Build a message row with timestamp ``at(minute)``, where ``minute`` defaults to the offset."""
    return {
        "topic": topic,
        "partition_no": partition,
        "msg_offset": offset,
        "msg_time": at(offset if minute is None else minute),
        "time_type": 0,
        "msg_key": key.encode() if isinstance(key, str) else key,
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def make_messages_df(spark, values):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(n, value) for n, value in enumerate(values)],
    )


class Producer:
    """Writes messages to a topic archive for a streaming job to consume."""

    def __init__(self, folder: Path, name: str = "things", **topic_options):
        self.folder = folder / name
        self.folder.mkdir()
        self.topic = ArchivedTopic(name, str(self.folder), **topic_options)

    def send(self, *messages: dict) -> None:
        add_parquet_file(
            self.folder,
            MESSAGE_SCHEMA,
            [{**m, "topic": self.topic.name} for m in messages],
        )


def record_schema(*fields: dict, name="Thing", **field_types) -> dict:
    """Build an Avro record schema with ``field=type`` keywords first, then full field declarations."""
    simple_fields = [
        {"name": field, "type": avro_type} for field, avro_type in field_types.items()
    ]
    return {"type": "record", "name": name, "fields": [*simple_fields, *fields]}


def make_subject(*schemas: dict) -> Subject:
    """Build a schema registry subject in which version n has schema id 10 * n."""
    versions = [
        SchemaVersion(n, 10 * n, json.dumps(s)) for n, s in enumerate(schemas, start=1)
    ]
    return Subject("things-value", tuple(versions))


def framed(subject: Subject, version: int | None = None, **values) -> bytes:
    writer_version = subject.version(version)
    return frame_message(
        writer_version.schema_id, encode(json.loads(writer_version.schema_text), values)
    )
