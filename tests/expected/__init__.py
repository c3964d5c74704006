"""Expected results for each plan, computed row by row in plain Python without the library.

Each public function is named after a plan, takes ``Tables`` and produces the rows as tuples.
"""

from tests.expected import (
    accounts,
    avro_topics,
    csv_exports,
    json_events,
    raw_topics,
    stored_files,
    topic_health,
    traffic,
)

__all__ = [
    "accounts",
    "avro_topics",
    "csv_exports",
    "json_events",
    "raw_topics",
    "stored_files",
    "topic_health",
    "traffic",
]
