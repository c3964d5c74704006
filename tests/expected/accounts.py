from datetime import datetime

from tests.expected.tables import group_by, select_fields, position, find_root

FIELDS = ["email", "display_name", "tier", "country", "balance", "merged_into"]


def _changes(tables):
    """Yield ``(key, fields, message)`` for each change in order; ``fields`` is None for deletes."""
    for message in tables.account_messages():
        if message["msg_key"] is not None and not message["reason"]:
            fields = message["record"] and select_fields(message["record"], FIELDS)
            yield message["msg_key"].decode(errors="replace"), fields, message


def _dumps(tables) -> dict:
    snapshots = group_by(
        tables.rows("account_snapshots"), lambda row: row["snapshot_at"]
    )
    return {
        ts: {row["account_key"]: select_fields(row, FIELDS) for row in snapshots[ts]}
        for ts in sorted(snapshots)
    }


def _state(tables, snapshot_at=datetime.min, until=datetime.max) -> dict:
    """Replay changes onto a snapshot and return ``(fields, origin, timestamp)`` per account."""
    snapshot = _dumps(tables).get(snapshot_at, {})
    state = {key: (fields, "snapshot", snapshot_at) for key, fields in snapshot.items()}
    for key, fields, message in _changes(tables):
        if snapshot_at < message["msg_time"] <= until:
            state[key] = fields, "topic", message["msg_time"]
    return {key: account for key, account in state.items() if account[0]}


def _fields_by_key(state: dict) -> dict:
    return {key: account[0] for key, account in state.items()}


def _changed_fields(old, new) -> list:
    return [name for name, a, b in zip(FIELDS, old or (), new or ()) if a != b]


def topic_full_sync(tables):
    return [
        (key, *fields, updated_at)
        for key, (fields, _, updated_at) in _state(tables).items()
    ]


def bootstrap_then_follow(tables):
    state = _state(tables, max(_dumps(tables), default=datetime.min))
    return [
        (key, *fields, origin, updated_at)
        for key, (fields, origin, updated_at) in state.items()
    ]


def sync_summary_table(tables):
    groups = group_by(
        _fields_by_key(_state(tables)).values(), lambda fields: fields[2:4]
    )
    return [
        (*group_key, len(rows), sum(row[4] for row in rows))
        for group_key, rows in groups.items()
    ]


def purge_deleted_accounts(tables):
    deleted_keys = {key for key, *_ in _changes(tables)} - set(_state(tables))
    columns = ["hit_id", "hit_time", "visitor_id", "account_key", "url"]
    return [
        (*position(message), *select_fields(message["record"], columns))
        for message in tables.hit_messages()
        if message["record"] and message["record"]["account_key"] not in deleted_keys
    ]


def sync_as_of(tables):
    as_of = datetime(2024, 3, 16, 12)
    snapshot_at = max(
        (ts for ts in _dumps(tables) if ts <= as_of), default=datetime.min
    )
    return [
        (key, *fields)
        for key, fields in _fields_by_key(_state(tables, snapshot_at, as_of)).items()
    ]


def _effective_changes(tables):
    state = {}
    for key, fields, message in _changes(tables):
        if state.get(key) != fields:
            yield key, state.get(key), fields, message
        state[key] = fields


def sync_change_feed(tables):
    for key, old, new, message in _effective_changes(tables):
        change_type = "update" if old and new else "insert" if new else "delete"
        yield *position(message), key, message[
            "msg_time"
        ], change_type, _changed_fields(old, new)


def sync_history(tables):
    for key, changes in group_by(
        _effective_changes(tables), lambda change: change[0]
    ).items():
        timestamps = [message["msg_time"] for *_, message in changes] + [None]
        versions = [
            (*change[2], *timestamps[i : i + 2])
            for i, change in enumerate(changes)
            if change[2]
        ]
        yield from (
            (key, version_no, *version)
            for version_no, version in enumerate(versions, start=1)
        )


def sync_drift_check(tables):
    snapshots = _dumps(tables) or {datetime.min: {}}
    source = snapshots[max(snapshots)]
    target = _fields_by_key(_state(tables, min(snapshots), max(snapshots)))
    for key in source | target:
        if source.get(key) != target.get(key):
            unmatched_status = "missing" if key in source else "extra"
            drift_status = (
                "different" if key in source and key in target else unmatched_status
            )
            yield key, drift_status, _changed_fields(source.get(key), target.get(key))


def sync_to_index_commands(tables):
    index = _fields_by_key(_state(tables, until=datetime(2024, 3, 25)))
    table = _fields_by_key(_state(tables))
    for key in index | table:
        if index.get(key) != table.get(key):
            yield key, "add" if key in table else "delete", *table.get(
                key, [None] * len(FIELDS)
            )


def hits_with_account_state(tables):
    changes_by_key = group_by(_changes(tables), lambda change: change[0])
    for message in tables.hit_messages():
        if hit := message["record"]:
            state = (None,) * 3
            for _, fields, change in changes_by_key[hit["account_key"]]:
                if change["msg_time"] <= hit["hit_time"]:
                    state = (
                        (fields[2], fields[4], change["msg_time"])
                        if fields
                        else (None,) * 3
                    )
            yield *position(message), *select_fields(
                hit, ["hit_id", "hit_time", "account_key"]
            ), *state


def resolve_merged_accounts(tables):
    merged_into = {
        key: fields[-1] for key, fields in _fields_by_key(_state(tables)).items()
    }
    status_labels = {"rooted": "resolved", "broken": "dangling", "loop": "loop"}
    for key in merged_into:
        status, root_key, hops = find_root(merged_into, key)
        yield key, status_labels[status], root_key, hops
