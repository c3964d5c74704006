import json
import re
from datetime import datetime
from decimal import Decimal

from tests.expected.tables import group_by, select_fields, position


def topic_to_table(tables, version=None):
    return [
        (*position(m), *m["record"].values())
        for m in tables.hit_messages(version)
        if m["record"]
    ]


def topic_to_table_pinned_schema(tables):
    return topic_to_table(tables, version=3)


def topic_dead_letters(tables):
    messages = tables.hit_messages() + tables.account_messages()
    return [
        (m["topic"], *position(m), m["reason"], m["msg_value"])
        for m in messages
        if m["reason"]
    ]


def ingest_reconciliation(tables):
    messages = (
        tables.hit_messages() + tables.account_messages() + tables.timing_messages()
    )
    for topic_partition, rows in group_by(
        messages, lambda m: (m["topic"], m["partition_no"])
    ).items():
        ingested_count, dead_letter_count = (
            sum(bool(m[column]) for m in rows) for column in ("record", "reason")
        )
        yield *topic_partition, len(rows), ingested_count, dead_letter_count, sum(
            m["msg_value"] is None for m in rows
        )


def dead_letter_replay(tables):
    for message in tables.hit_messages():
        if message["record"]:
            outcome = (
                "landed_first" if message["written_by"] <= 3 else "landed_on_retry"
            )
            yield *position(message), outcome, *select_fields(
                message["record"], ["hit_id", "kind", "tags"]
            )
        elif message["reason"]:
            yield *position(message), "still_dead", None, None, None


def strict_decode_stop_points(tables):
    for partition, rows in group_by(
        tables.timing_messages(), lambda m: m["partition_no"]
    ).items():
        first_error_offset = min(
            (m["msg_offset"] for m in rows if m["reason"]), default=None
        )
        consumed = [
            m
            for m in rows
            if first_error_offset is None or m["msg_offset"] < first_error_offset
        ]
        yield partition, first_error_offset, sum(
            bool(m["record"]) for m in consumed
        ), len(rows) - len(consumed)


def preview_topic(tables):
    for message in tables.timing_messages():
        record = message["record"]
        yield (
            {**record, "marks": sorted(record["marks"].items())}
            if record
            else (None,) * 18
        )


def unnest_resources(tables):
    for message in tables.timing_messages():
        if record := message["record"]:
            for resource_no, resource in enumerate(record["resources"], start=1):
                yield *position(message), resource_no, record[
                    "hit_id"
                ], *resource.values()


def records_to_json_lines(tables):
    return [
        (*position(m), _to_json(m["record"]))
        for m in tables.hit_messages()
        if m["record"]
    ]


def _to_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f'"{name}":{_to_json(item)}' for name, item in value.items())
            + "}"
        )
    if isinstance(value, Decimal):
        return f"{value:.2f}"
    if isinstance(value, datetime):
        return f'"{value.isoformat(timespec="microseconds")}Z"'
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\u(....)|\\.", lambda m: rf"\u{m[1].upper()}" if m[1] else m[0], text
    )
