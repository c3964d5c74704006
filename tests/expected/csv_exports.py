import csv
import io
import re
from collections import Counter
from datetime import date, datetime
from operator import itemgetter

from tests.expected.tables import group_by, select_fields

COLUMNS = {
    "event_id": "bigint",
    "session_id": "bigint",
    "visitor_id": "string",
    "site_id": "bigint",
    "event_time": "timestamp",
    "event_type__label": "string",
    "event_url": "string",
    "event_title": "string",
    "session_entry_title": "string",
    "session_second_title": "string",
    "is_bounce": "boolean",
    "is_exit": "boolean",
    "is_entry": "boolean",
    "device": "string",
    "traffic_source": "string",
    "load_ms": "bigint",
}
INDEXED_COLUMNS = [*list(COLUMNS)[8:13], "event_type__label", "event_url"]
INVALID_VALUE = object()


def _value(text, type_name):
    if text is None or type_name == "string":
        return text
    if (
        type_name == "bigint"
        and re.fullmatch("-?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if type_name == "double" and re.fullmatch(
        r"-?\d+(\.\d+)?([eE][-+]?\d+)?", text, re.ASCII
    ):
        return float(text)
    if type_name == "boolean" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    if type_name == "timestamp" and len(text) == 27 and text.isascii():
        try:
            return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")
        except ValueError:
            return INVALID_VALUE
    return INVALID_VALUE


def _files(tables):
    """Yield ``(file, header or None, numbered data records)`` for each file in arrival order."""
    for file in sorted(
        tables.rows("landing_files"), key=itemgetter("arrived_at", "file_name")
    ):
        reader = csv.reader(
            io.StringIO(file["file_text"].removeprefix("\ufeff"), newline="")
        )
        records = [[field or None for field in record] for record in reader if record]
        yield file, records[0] if records else None, list(
            enumerate(records[1:], start=1)
        )


def _cast_fields(header, fields) -> dict:
    raw_values = {
        name: fields[header.index(name)] if name in header else None for name in COLUMNS
    }
    return {
        name: _value(raw_values[name], type_name) for name, type_name in COLUMNS.items()
    }


def _valid_records(tables, accepts=lambda header: header == list(COLUMNS)):
    for file, header, records in _files(tables):
        for record_no, fields in records if header and accepts(header) else ():
            if (
                len(fields) == len(header)
                and INVALID_VALUE not in _cast_fields(header, fields).values()
            ):
                yield file, record_no, _cast_fields(header, fields)


def _header_status(header) -> str:
    return (
        "empty_file"
        if header is None
        else "ok" if header == list(COLUMNS) else "bad_header"
    )


def landing_to_table(tables):
    return [record for _, _, record in _valid_records(tables)]


def landing_untyped_to_table(tables):
    return [
        (fields + [None] * 16)[:16]
        for _, _, records in _files(tables)
        for _, fields in records
    ]


def landing_by_header_name(tables):
    valid_records = _valid_records(
        tables, accepts=lambda header: set(header) & set(COLUMNS)
    )
    return [
        (file["file_name"], record_no, *record.values())
        for file, record_no, record in valid_records
    ]


def landing_to_index(tables):
    document_counts = Counter(
        select_fields(record, INDEXED_COLUMNS) for record in landing_to_table(tables)
    )
    return [(*document, count) for document, count in document_counts.items()]


def landing_rejects(tables):
    for file, header, records in _files(tables):
        if _header_status(header) != "ok":
            yield file["file_name"], 0, _header_status(header), None
            continue
        for record_no, fields in records:
            if len(fields) != len(COLUMNS):
                yield file["file_name"], record_no, "field_count", None
            elif invalid_columns := [
                name
                for name, v in _cast_fields(header, fields).items()
                if v is INVALID_VALUE
            ]:
                yield file["file_name"], record_no, "bad_value", invalid_columns[0]


def landing_file_audit(tables):
    valid_counts = Counter(file["file_name"] for file, _, _ in _valid_records(tables))
    first_file_by_content = {}
    for file, header, records in _files(tables):
        name = file["file_name"]
        yield name, _header_status(header), len(records), valid_counts[
            name
        ], first_file_by_content.get(file["file_text"])
        first_file_by_content.setdefault(file["file_text"], name)


def infer_landing_schemas(tables):
    for file, header, records in _files(tables):
        for index, name in enumerate(header or ()):
            raw_values = [
                f[index]
                for _, f in records
                if len(f) == len(header) and f[index] is not None
            ]
            compatible_types = [
                type_name
                for type_name in ("bigint", "double", "boolean", "timestamp")
                if raw_values
                and all(
                    _value(text, type_name) is not INVALID_VALUE for text in raw_values
                )
            ]
            yield file["file_name"], index + 1, name, (*compatible_types, "string")[
                0
            ], len(raw_values)


def landing_insert_new_events(tables):
    excluded_ids = {None, *(event["event_id"] for event in tables.rows("web_events"))}
    for event_id, rows in group_by(
        _valid_records(tables), lambda row: row[2]["event_id"]
    ).items():
        if event_id not in excluded_ids:
            file, _, record = rows[0]
            yield *record.values(), file["arrived_at"]


def backfill_days(tables):
    events_by_origin = {
        "kept": tables.rows("web_events"),
        "backfill": landing_to_table(tables),
    }
    for origin, events in events_by_origin.items():
        for event in events:
            event_date = event["event_time"] and event["event_time"].date()
            in_backfill_range = bool(event_date) and date(
                2024, 3, 10
            ) <= event_date <= date(2024, 3, 14)
            if in_backfill_range == (origin == "backfill"):
                yield *select_fields(
                    event, ["event_id", "event_time", "event_url"]
                ), event_date, origin
