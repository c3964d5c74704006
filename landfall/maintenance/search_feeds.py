"""Build the tables and command files used to load a search index."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.changes import compute_net_commands
from landfall.operators.decode import decode_with_order_columns
from landfall.operators.per_key import first_per_key
from landfall.operators.rows import rows_from_json, rows_to_json
from landfall.operators.sessions import HIT_ORDER, VISITOR_KEY, with_session_columns
from landfall.sinks.documents import INDEX_COLUMNS
from landfall.sinks.lines import read_lines
from landfall.sinks.tables import ERROR, Table, create_table
from landfall.sources.registry import Subject
from landfall.sources.topics import MESSAGE_ORDER
from landfall.storage import short_lived_scratch


@short_lived_scratch()
def build_analytics_table(
    messages: DataFrame, subject: Subject, table: str, fmt: str = "parquet"
) -> Table:
    """Deduplicate hits and write their search index columns to a new table for export."""
    fields = [*HIT_ORDER, *VISITOR_KEY, "page_title", "kind", "url"]
    hits = first_per_key(
        decode_with_order_columns(messages, subject, fields), ["hit_id"], MESSAGE_ORDER
    )
    index_df = (
        with_session_columns(hits.select(*fields))
        .withColumnsRenamed({"kind": "event_type__label", "url": "event_url"})
        .select("hit_id", *INDEX_COLUMNS, F.current_timestamp().alias("ingested_at"))
    )
    target = create_table(
        index_df.sparkSession, table, index_df.schema, fmt=fmt, if_exists=ERROR
    )
    target.append(index_df)
    return target


def write_index_commands(
    changes: DataFrame,
    key: str,
    fields: Sequence[str],
    indexed_until: datetime,
    output_path: str,
) -> DataFrame:
    """Write the minimal set of commands to update an index as JSON Lines, and return them."""
    commands = compute_net_commands(changes, key, fields, indexed_until)
    rows_to_json(commands).write.text(output_path)
    lines = read_lines(changes.sparkSession, output_path)
    return rows_from_json(lines, commands.schema).drop("document")
