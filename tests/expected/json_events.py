import json
import re
from datetime import datetime

from tests.expected.tables import group_by, position, find_root
from tests.support.json_objects import JsonNumber, as_long, read_object

TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def _parse_events(tables):
    parsed = [
        (message, read_object(message["msg_value"]))
        for message in tables.rows("json_messages")
    ]
    return [(message, event) for message, event in parsed if event is not None]


def _get_body(event) -> dict:
    return event["body"] if isinstance(event.get("body"), dict) else {}


def _get_string_field(event, name):
    return event[name] if isinstance(event.get(name), str) else None


def _to_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_to_json(k)}:{_to_json(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    if isinstance(value, JsonNumber):
        return value.text
    return json.dumps(value, ensure_ascii=False).translate(
        {0x2028: r"\u2028", 0x2029: r"\u2029"}
    )


def dispatch_events(tables):
    return [
        (*position(message), _to_json(event), True)
        for message, event in _parse_events(tables)
    ]


def action_failures_to_dead_letters(tables):
    for message, event in _parse_events(tables):
        amount = as_long(_get_body(event).get("amount_cents"))
        if amount is None:
            outcome = "failed" if "amount_cents" in _get_body(event) else "accepted"
        else:
            outcome = "refused" if amount < 0 else "accepted"
        yield *position(message), outcome, amount


def json_dead_letters(tables):
    return [
        (*position(message), "not_json_object", message["msg_value"])
        for message in tables.rows("json_messages")
        if message["msg_value"] is not None
        and read_object(message["msg_value"]) is None
    ]


def json_events_to_tables(tables):
    for message, event in _parse_events(tables):
        timestamp_match = re.fullmatch(
            r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3})Z",
            _get_string_field(event, "at") or "",
        )
        try:
            event_time = timestamp_match and datetime.fromisoformat(timestamp_match[1])
        except ValueError:
            event_time = None
        string_values = [
            _get_string_field(event, name) for name in ("id", "type", "account")
        ]
        yield *position(message), *string_values, event_time, as_long(
            _get_body(event).get("amount_cents")
        )


def _flatten_values(path, value):
    if isinstance(value, JsonNumber):
        yield path, "integer" if value.is_integer else "number"
    elif path != "$":
        yield path, TYPE_NAMES[type(value)]
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _flatten_values(f"{path}.{name}", child)
    if isinstance(value, list):
        for item in value:
            yield from _flatten_values(f"{path}[]", item)


def json_shape_profile(tables):
    occurrences = [
        (key, message)
        for message, event in _parse_events(tables)
        for key in _flatten_values("$", event)
    ]
    for key, rows in group_by(occurrences, lambda row: row[0]).items():
        message_times = {position(message): message["msg_time"] for _, message in rows}
        yield *key, len(rows), len(message_times), min(message_times.values()), max(
            message_times.values()
        )


def event_cause_chains(tables):
    cause_by_id = {}
    for _, event in _parse_events(tables):
        if _get_string_field(event, "id") is not None:
            cause_by_id.setdefault(event["id"], _get_string_field(event, "caused_by"))
    return [(event_id, *find_root(cause_by_id, event_id)) for event_id in cause_by_id]
