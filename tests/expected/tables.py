"""Load the dataset as lists of dictionaries and provide decoding shared by several plans."""

import json
from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq

from tests.support import avro
from tests.support.compare import plain


def position(message) -> tuple:
    return message["partition_no"], message["msg_offset"]


def message_order(message) -> tuple:
    return message["msg_time"], *position(message)


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def select_fields(row, names) -> tuple:
    return tuple(row[name] for name in names)


def find_root(parents: dict, start) -> tuple:
    """Follow parent links from ``start`` and return a status, plus root and depth if "rooted"."""
    node, visited = start, set()
    while node in parents and node not in visited:
        if parents[node] is None:
            return "rooted", node, len(visited)
        visited.add(node)
        node = parents[node]
    return "loop" if node in visited else "broken", None, None


class Tables:
    def __init__(self, folder):
        self.folder = folder

    @cache
    def rows(self, table: str) -> list[dict]:
        """Return a table's rows, sorted in message order if the table holds a topic."""
        raw_rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        rows = [{name: plain(value) for name, value in row.items()} for row in raw_rows]
        return (
            sorted(rows, key=message_order)
            if rows and "msg_offset" in rows[0]
            else rows
        )

    @cache
    def versions(self, subject: str) -> dict[int, tuple[int, dict]]:
        """Map each schema ID of a subject to its version number and schema."""
        return {
            row["schema_id"]: (row["version_no"], json.loads(row["schema_text"]))
            for row in self.rows("schema_versions")
            if row["subject"] == subject
        }

    @cache
    def framed(self, table: str, subject: str, version=None) -> list[dict]:
        """Decode a topic's framed messages, adding ``record``, ``reason`` and ``written_by``."""
        versions = self.versions(subject)
        schemas = dict(versions.values())
        reader_schema = schemas[version or max(schemas)]
        decoded = []
        for message in self.rows(table):
            value = message["msg_value"]
            record = None
            reason = None
            writer_version, writer_schema = versions.get(
                int.from_bytes((value or b"")[1:5]), (None, None)
            )
            if value is None:
                pass
            elif len(value) < 5:
                reason = "short_frame"
            elif value[0]:
                reason = "bad_magic"
            elif not writer_schema:
                reason = "unknown_schema"
            elif (writer_record := avro.decode(writer_schema, value[5:])) is None:
                reason = "bad_record"
            else:
                record = {
                    field["name"]: _resolve_field(field, writer_record)
                    for field in reader_schema["fields"]
                }
            decoded.append(
                {
                    **message,
                    "record": record,
                    "reason": reason,
                    "written_by": writer_version,
                }
            )
        return decoded

    def hit_messages(self, version=None) -> list[dict]:
        return self.framed("hit_messages", "hits-value", version)

    def account_messages(self) -> list[dict]:
        return self.framed("account_messages", "accounts-value")

    @cache
    def timing_messages(self) -> list[dict]:
        _, schema = max(
            self.versions("timings-value").values(), key=lambda version: version[0]
        )
        decoded = []
        for message in self.rows("timing_messages"):
            value = message["msg_value"]
            record = None if value is None else avro.decode(schema, value)
            reason = "bad_record" if value is not None and record is None else None
            decoded.append({**message, "record": record, "reason": reason})
        return decoded


def _resolve_field(field: dict, writer_record: dict):
    matching_names = [
        name
        for name in (field["name"], *field.get("aliases", ()))
        if name in writer_record
    ]
    value = writer_record[matching_names[0]] if matching_names else field["default"]
    if isinstance(field["type"], dict) and value not in field["type"].get(
        "symbols", [value]
    ):
        return field["type"]["default"]
    return value
