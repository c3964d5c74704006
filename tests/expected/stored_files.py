import io
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.expected.tables import group_by, position
from tests.support.json_objects import JsonNumber, read_object

CHARGE_TYPES = {
    "charge_id": ("bigint", "int"),
    "account_key": ("string",),
    "status": ("string",),
    "amount_cents": ("bigint", "int"),
    "charged_at": ("timestamp",),
    "currency": ("string",),
    "details": ("array<struct<sku:string,qty:int>>",),
}


def _type_name(kind) -> str:
    if pa.types.is_list(kind):
        return f"array<{_type_name(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return f"struct<{','.join(f'{field.name}:{_type_name(field.type)}' for field in kind)}>"
    if pa.types.is_timestamp(kind):
        return "timestamp" if kind.tz else "timestamp_ntz"
    if pa.types.is_decimal(kind):
        return f"decimal({kind.precision},{kind.scale})"
    renamed = {
        "int32": "int",
        "int64": "bigint",
        "bool": "boolean",
        "date32[day]": "date",
    }
    return renamed.get(str(kind), str(kind))


def _readable_files(tables) -> dict:
    files = {}
    for file in tables.rows("stored_files"):
        try:
            files[file["file_path"]] = pq.ParquetFile(
                io.BytesIO(file["file_bytes"])
            ).read()
        except (pa.ArrowException, OSError):
            continue
    return files


def _charges_by_file(tables) -> dict:
    charges = {}
    for path, content in _readable_files(tables).items():
        fitting = {
            f.name
            for f in content.schema
            if _type_name(f.type) in CHARGE_TYPES.get(f.name, ())
        }
        if path.startswith("lake/charges/"):
            charges[path] = [
                tuple(row[name] if name in fitting else None for name in CHARGE_TYPES)
                for row in content.to_pylist()
            ]
    return charges


def _notices(tables):
    """Each notice with its name and the reason, if any, not to look that name up."""
    for message in tables.rows("file_notices"):
        if message["msg_value"] is None:
            continue
        notice = read_object(message["msg_value"])
        body = (notice or {}).get("body")
        name = body.get("name") if isinstance(body, dict) else None
        if isinstance(name, (JsonNumber, bool)):
            name = name.text if isinstance(name, JsonNumber) else str(name).lower()
        if not isinstance(name, str):
            yield message, None, "not_json_object" if notice is None else "missing_name"
        elif not name.startswith("lake/") or ".." in name or set(name) & set("*?[]{}"):
            yield message, name, "refused_path"
        else:
            yield message, name, None


def _valid_notices(tables):
    return [(message, name) for message, name, reason in _notices(tables) if not reason]


def describe_notified_files(tables):
    announced = {name for _, name in _valid_notices(tables)}
    for path, content in _readable_files(tables).items():
        for number, field in enumerate(
            content.schema if path in announced else (), start=1
        ):
            yield path, number, field.name, _type_name(field.type)


def notice_dead_letters(tables):
    stored = {file["file_path"] for file in tables.rows("stored_files")}
    readable = _readable_files(tables)
    for message, name, reason in _notices(tables):
        if reason or name not in readable:
            of_file = "unreadable_file" if name in stored else "missing_file"
            yield *position(message), name, reason or of_file


def ingest_notified_files(tables):
    announced = {name for _, name in _valid_notices(tables)}
    for path, rows in _charges_by_file(tables).items():
        if path in announced:
            yield from ((path, number, *row) for number, row in enumerate(rows))


def sync_notified_files(tables):
    charges, synced = _charges_by_file(tables), {}
    for message, name in _valid_notices(tables):
        for row in charges.get(name, ()):
            synced[row[0]] = (*row, name, message["msg_time"])
    return [row for charge_id, row in synced.items() if charge_id is not None]


def order_notifications(tables):
    seen = Counter()
    for message, name, _ in _notices(tables):
        if name is not None:
            seen[name] += 1
            yield *position(message), message["msg_time"], name, seen.total(), seen[
                name
            ]


def landing_parquet_to_table(tables):
    return [
        (path, *row[:-1])
        for path, rows in _charges_by_file(tables).items()
        for row in rows
    ]


def file_schema_drift(tables):
    readable = _readable_files(tables)
    modified = {
        file["file_path"]: file["modified_at"] for file in tables.rows("stored_files")
    }
    for data_set, paths in group_by(
        readable, lambda path: "/".join(path.split("/")[:2])
    ).items():
        columns = {
            (f.name, _type_name(f.type), path)
            for path in paths
            for f in readable[path].schema
        }
        for column, rows in group_by(columns, lambda row: row[:2]).items():
            times = [modified[path] for *_, path in rows]
            total = sum(readable[path].num_rows for *_, path in rows)
            in_all = len(rows) == len(paths)
            yield data_set, *column, len(rows), total, min(times), max(times), in_all


def notification_coverage(tables):
    announcements = group_by(_valid_notices(tables), lambda row: row[1])
    for file in tables.rows("stored_files"):
        if file["file_path"].startswith("lake/"):
            times = [
                message["msg_time"] for message, _ in announcements[file["file_path"]]
            ]
            first = min(times, default=None)
            wait = first and (first - file["modified_at"]) // timedelta(milliseconds=1)
            status = ("unannounced", "once", "repeated")[min(len(times), 2)]
            yield file["file_path"], len(times), status, first, wait
