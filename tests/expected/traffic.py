from datetime import timedelta

from tests.expected.tables import group_by, select_fields, position


def _hits(tables) -> dict:
    first_hit_by_id = {}
    for message in tables.hit_messages():
        if message["record"]:
            first_hit_by_id.setdefault(message["record"]["hit_id"], message["record"])
    return first_hit_by_id


def _sessionize_hits(tables):
    sorted_hits = sorted(
        _hits(tables).values(), key=lambda hit: (hit["hit_time"], hit["hit_id"])
    )
    for hits in group_by(
        sorted_hits, lambda hit: (hit["site_id"], hit["visitor_id"])
    ).values():
        session = []
        for hit in hits:
            if session and hit["hit_time"] - session[-1]["hit_time"] > timedelta(
                minutes=30
            ):
                yield session
                session = []
            session.append(hit)
        yield session


def stream_dedupe_hits(tables):
    columns = ["hit_id", "hit_time", "site_id", "visitor_id", "kind", "url", "revenue"]
    return [select_fields(hit, columns) for hit in _hits(tables).values()]


def stream_hourly_traffic(tables):
    def get_site_hour_key(hit):
        return hit["site_id"], hit["hit_time"].replace(
            minute=0, second=0, microsecond=0
        )

    for key, hits in group_by(_hits(tables).values(), get_site_hour_key).items():
        visitor_count = len({hit["visitor_id"] for hit in hits})
        purchase_count = sum(hit["kind"] == "purchase" for hit in hits)
        yield *key, len(hits), visitor_count, purchase_count, sum(
            hit["revenue"] or 0 for hit in hits
        )


def stream_sessions(tables):
    for hits in _sessionize_hits(tables):
        first_hit, last_hit = hits[0], hits[-1]
        session_key = select_fields(first_hit, ["site_id", "visitor_id", "hit_time"])
        yield *session_key, last_hit["hit_time"], len(hits), first_hit["url"], last_hit[
            "url"
        ]


def hits_to_analytics_table(tables):
    for hits in _sessionize_hits(tables):
        titles = [*(hit["page_title"] for hit in hits[:2]), None][:2]
        for hit in hits:
            flags = len(hits) == 1, hit is hits[-1], hit is hits[0]
            yield hit["hit_id"], *titles, *flags, hit["kind"], hit["url"]


def stream_join_timings(tables):
    hits_by_id = _hits(tables)
    for message in tables.timing_messages():
        if beacon := message["record"]:
            hit = hits_by_id.get(beacon["hit_id"])
            hit_fields = (None,) * 3
            if hit and timedelta(0) <= beacon["sent_at"] - hit["hit_time"] <= timedelta(
                minutes=10
            ):
                hit_fields = select_fields(hit, ["hit_time", "site_id", "url"])
            yield *position(message), *select_fields(
                beacon, ["hit_id", "sent_at", "http_status"]
            ), *hit_fields
