"""Edge-case rows for each table in the dataset: ties, extremes, nulls, duplicates and corrupt data.

All rows are synthetic, and the malformed ones are intentional.
"""

import io
import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.expected.csv_exports import COLUMNS
from tests.expected.tables import Tables
from tests.support.avro import EPOCH, encode, frame_message
from tests.support.json_objects import EXTREME_MEMBERS
from tests.support.rows import START_TIME, at, make_message

MINUTES_PER_DAY = 24 * 60
SPECIAL_CHARS_TEXT = ' "a",\\\r\n\x1f\u2028é\u0301🧭 '


def make_edge_case_rows(tables: Tables) -> dict[str, list[dict]]:
    """Build extra rows for each table, using offsets and ids that the dataset doesn't use."""
    return {
        "hit_messages": _make_topic_messages("hits", _make_hits(tables)),
        "timing_messages": _make_topic_messages("timings", _make_beacons(tables)),
        "account_messages": _make_topic_messages("accounts", _make_changes(tables)),
        "json_messages": _make_topic_messages("app-events", _make_events()),
        "file_notices": _make_topic_messages("file-notices", _make_notices()),
        "schema_versions": [],
        "offset_commits": _make_commits(),
        "account_snapshots": _make_account_snapshots(),
        "stored_files": _make_stored_files(),
        "landing_files": _make_landing_files(),
        "web_events": _make_web_events(),
    }


def _make_topic_messages(name: str, records: list[tuple]) -> list[dict]:
    """Build messages with offset gaps from ``(minute, key, value)`` tuples.

    Also add a partition that contains only a tombstone with a null key.
    """
    messages = [
        make_message(
            2**40 - 9 + n + n // 4,
            value,
            key=key,
            partition=900,
            minute=minute,
            topic=name,
        )
        for n, (minute, key, value) in enumerate(records)
    ]
    return [
        *messages,
        make_message(0, None, partition=2**31 - 1, minute=-30_000_000, topic=name),
    ]


def _get_latest_schema(tables: Tables, subject: str) -> tuple[int, dict]:
    schema_id, (_, schema) = max(
        tables.versions(subject).items(), key=lambda item: item[1][0]
    )
    return schema_id, schema


def _epoch_micros(minute: float) -> int:
    return (at(minute) - EPOCH) // timedelta(microseconds=1)


def _make_hits(tables: Tables) -> list[tuple]:
    schema_id, schema = _get_latest_schema(tables, "hits-value")

    def encode_hit(hit_id, minute, **overrides):
        values = dict.fromkeys(field["name"] for field in schema["fields"]) | {
            "hit_id": hit_id,
            "hit_time": _epoch_micros(minute),
            "site_id": -1,
            "visitor_id": "",
            "kind": "video",
            "url": f"/{minute}",
            "device": {"browser": "", "os": "", "mobile": True},
            "channel": "",
            "tags": ["", ""],
        }
        return frame_message(schema_id, encode(schema, values | overrides))

    return [
        (9, b"", encode_hit(-1, 500)),
        (
            8,
            b"\xff",
            encode_hit(
                -1, 0, page_title=SPECIAL_CHARS_TEXT, revenue=b"\xff", kind="purchase"
            ),
        ),
        (8, None, encode_hit(-1, 900)),
        (
            0,
            b"",
            encode_hit(-(2**63), 0, account_key="", load_ms=2**63 - 1, revenue=b""),
        ),
        (0, b"", encode_hit(-2, 30, account_key="odd")),
        (0, b"", encode_hit(-3, 60 + 1 / 60e6, account_key="odd")),
        (21 * MINUTES_PER_DAY, b"", encode_hit(-4, -30_000_000, account_key="odd")),
        *[(120, b"", encode_hit(-5, 2, account_key="odd") + b"\0")] * 2,
        (240.001, None, b""),
    ]


def _make_beacons(tables: Tables) -> list[tuple]:
    _, schema = _get_latest_schema(tables, "timings-value")

    def encode_beacon(hit_id, minute):
        values = dict.fromkeys((field["name"] for field in schema["fields"]), 0) | {
            "hit_id": hit_id,
            "sent_at": _epoch_micros(minute) // 1000,
            "protocol": "h1",
            "trace_id": bytes(8),
            "digest": b"",
            "fee": b"\x80",
            "transfer_size": (1, 2**62),
            "zoom": (0, 0.1),
            "detail": (1, ""),
            "network": {"carrier": None, "rtt_ms": -1},
            "marks": {"é": 1, "": 2, "Z": 3},
            "resources": [{"asset": "", "size_bytes": 0, "duration_ms": None}] * 2,
        }
        return encode(schema, values)

    minutes = [-0.001, 0, 10, 10, 10.001, 500]
    return [
        *[(0, None, encode_beacon(-1, minute)) for minute in minutes],
        (0, None, encode_beacon(-99, 0)),
    ]


def _make_changes(tables: Tables) -> list[tuple]:
    schema_id, schema = _get_latest_schema(tables, "accounts-value")

    def encode_account(**overrides):
        values = dict.fromkeys(field["name"] for field in schema["fields"])
        required = {"account_key": "unlike the key", "tier": "free", "balance": b"\0"}
        return frame_message(schema_id, encode(schema, values | required | overrides))

    return [
        *[
            (30, "odd", value)
            for value in (
                encode_account(),
                encode_account(email=""),
                None,
                encode_account(),
            )
        ],
        (60, "odd", None),
        (0, "", encode_account(merged_into="")),
        (0, b"\xff", encode_account(merged_into="odd")),
        (1, b"\xfe", encode_account(merged_into="")),
        (10 * MINUTES_PER_DAY, "dumped", None),
        (
            15.5 * MINUTES_PER_DAY,
            "dumped",
            encode_account(display_name=SPECIAL_CHARS_TEXT),
        ),
        (20 * MINUTES_PER_DAY, "dumped", encode_account(country="se")),
        (24 * MINUTES_PER_DAY, "dumped", encode_account(country="SE")),
        (25 * MINUTES_PER_DAY, None, encode_account()),
    ]


def _make_events() -> list[tuple]:
    payloads = [
        json.dumps(
            {"id": "", "type": SPECIAL_CHARS_TEXT, "account": "", "caused_by": ""}
        ),
        '{"id":"odd","caused_by":7,"type":"","body":{"amount_cents":-0}}',
        '{"id":"odd","caused_by":"lost","at":"2024-02-30T00:00:00.000Z"}',
        """{'id':'it\\'s "odd"','caused_by':'odd','body':{'amount_cents':true}}""",
        '{"id":1,"id":"twice","caused_by":"ODD","body":{"amount_cents":9223372036854775808}}',
        '{"a.b":[[1e2,{}],[]],"a":{"b":null},"body":{"amount_cents":1},"body":[1]}',
        '{"id":"trailing"} {}',
        b'{"id":"\xe2\x82"}',
        '{"id":"huge","body":{"amount_cents":' + "9" * 5000 + "}}",
        *(
            f'{{"id":"x{n}","caused_by":"huge",{member},"body":{{{member},"amount_cents":{n}}}}}'
            for n, member in enumerate(EXTREME_MEMBERS)
        ),
        *(f"{{{member},}}" for member in EXTREME_MEMBERS),
    ]
    return [(0, b"\xff\xfe", payload) for payload in payloads]


def _make_notices() -> list[tuple]:
    names = [
        "lake/charges/retyped",
        "lake/charges/foreign",
        "lake/charges/headless",
        "lake/",
    ]
    names += ["lake", "lake/charges/retyped ", "lake/charges/retyped", "", False, 7.5]
    payloads = [
        json.dumps({"body": {"name": name}})
        for name in [*names, "lake/charges/damaged"]
    ]
    payloads += [
        f'{{"body":{{{member},"name":"lake/charges/rare"}}}}'
        for member in EXTREME_MEMBERS
    ]
    return [(5, None, payload) for payload in payloads]


def _make_commits() -> list[dict]:
    offsets = [2**40 + 99, 2**40 + 99, 2**40 - 5, 2**40, 0, 2**40 - 5]
    return [
        {
            "commit_id": 2**50 + n,
            "group_name": "groupid",
            "topic": "hits",
            "partition_no": 900,
        }
        | {"next_offset": offset, "committed_at": at(-n)}
        for n, offset in enumerate(offsets)
    ]


def _make_account_snapshots() -> list[dict]:
    days_by_account = {"dumped": (1, 11, 11, 21), "odd": (1, 21), "ODD": (11,)}
    return [
        {"account_key": key, "snapshot_at": datetime(2024, 3, day)}
        for key in days_by_account
        for day in days_by_account[key]
    ]


def _make_stored_files() -> list[dict]:
    def encode_parquet(**columns) -> bytes:
        out = io.BytesIO()
        pq.write_table(pa.table(columns), out)
        return out.getvalue()

    ids = pa.array([-1, -1, None], pa.int32())
    drifted_columns = {
        "Status": ["paid"] * 3,
        "amount_cents": [1.0] * 3,
        "charged_at": [START_TIME] * 3,
    }
    files = {
        "lake/charges/retyped": encode_parquet(
            charge_id=ids, currency=["a", "b", "c"], **drifted_columns
        ),
        "lake/charges/foreign": encode_parquet(other=[START_TIME.date()]),
        "lake/charges/headless": encode_parquet(charge_id=ids)[4:],
        "lake/charges/rare": encode_parquet(charge_id=[-2]),
        # The footer is valid, but the first column is intentionally corrupted.
        "lake/charges/damaged": b"PAR1"
        + b"\xff" * 20
        + encode_parquet(x=ids, charge_id=ids)[24:],
        "lake/": encode_parquet(x=ids[:0]),
        "lake": encode_parquet(x=ids[:0]),
    }
    modified_at = at(5) + timedelta(microseconds=1)
    return [
        {"file_path": p, "modified_at": modified_at, "file_bytes": b}
        for p, b in files.items()
    ]


def _make_landing_files() -> list[dict]:
    header = ",".join(COLUMNS)
    quoted = '"' + SPECIAL_CHARS_TEXT.replace('"', '""') + '"'
    records = [
        "," * 15,
        f'-7,-0,{quoted},"1",2024-03-14T23:59:59.999999Z,"",,,,,TRUE,,,,,',
        "-7,,,,2024-03-15T00:00:00.000000Z" + "," * 11,
        "-8, 1" + "," * 14,
        '""',
        " ",
    ]
    csv_text = "\ufeff\n" + "\r\n\r\n".join([header, *records])
    texts = [
        csv_text,
        csv_text,
        header,
        "\r\n",
        "load_ms,,load_ms\n1e3,1,\n2,x,y",
        "A,b\n1,2",
        "\ufeff",
    ]
    return [
        {"file_name": f"odd {n}", "arrived_at": START_TIME, "file_text": text}
        for n, text in enumerate(texts)
    ]


def _make_web_events() -> list[dict]:
    base_event = {"event_id": -1, "ingested_at": at(14 * MINUTES_PER_DAY)}
    entry_event = base_event | {"is_entry": True, "event_time": at(-30_000_000)}
    titles = ["", "\uffff", "🧭", SPECIAL_CHARS_TEXT]
    return [
        base_event,
        base_event,
        entry_event,
        *[entry_event | {"session_entry_title": title} for title in titles],
    ]
