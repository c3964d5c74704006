"""Reprocess messages from a dead-letter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.functions.avro_types import get_field_defaults
from landfall.operators.dead_letters import (
    DEAD_LETTER_SCHEMA,
    rejected,
    clear_accepted_payloads,
)
from landfall.operators.decode import (
    decode_avro,
    decode_framed_avro,
    select_valid_records,
)
from landfall.operators.joins import semi_join_keys, key_stats
from landfall.operators.rows import conform_rows
from landfall.sinks.batches import Batch
from landfall.sinks.tables import Table
from landfall.sources.registry import Subject
from landfall.sources.topics import MESSAGE_SCHEMA, POSITION_COLUMNS
from landfall.storage import materialize, short_lived_scratch


@short_lived_scratch()
def replay_dead_letters(
    spark: SparkSession,
    subject: Subject,
    table: str,
    dead_letters: str,
    *,
    topic: str | None = None,
    framed: bool = True,
) -> None:
    """Decode dead letters with the subject's current schemas and append the recovered records.

    New columns from the latest schema version are added to the table, with defaults for existing
    rows. Recovered messages are then removed from the dead-letter table. Positions already in the
    target are skipped, so the job is safe to rerun at any point. Pass ``topic`` if multiple topics
    share ``dead_letters``, and stop the streams that write to it first.
    """
    target = Table(spark, table)
    dead_letter_table = Table(spark, dead_letters)
    topic_filter = F.col("topic") == topic if topic else F.lit(True)
    decode = decode_framed_avro if framed else decode_avro
    decoded = decode(
        dead_letter_table.read().filter(topic_filter).select(*MESSAGE_SCHEMA.names),
        subject,
    )
    observation = Observation()
    is_recovered = F.col("record").isNotNull()
    metric = key_stats(decoded.select(*POSITION_COLUMNS), where=is_recovered).alias(
        "recovered"
    )
    retried = materialize(clear_accepted_payloads(decoded).observe(observation, metric))

    recovered = select_valid_records(retried)
    recovered_stats = observation.get["recovered"]
    target.widen(recovered.schema, get_field_defaults(subject.version().avro))
    if not recovered_stats.size:
        return
    existing_positions = semi_join_keys(
        target.read().select(*POSITION_COLUMNS),
        recovered.select(*POSITION_COLUMNS),
        recovered_stats,
    )
    target.append_once(
        _exclude_positions(recovered, existing_positions), Batch.unique()
    )
    still_rejected = conform_rows(rejected(retried), DEAD_LETTER_SCHEMA)
    dead_letter_table.replace_rows(
        dead_letter_table.read().filter(~topic_filter).unionByName(still_rejected)
    )


def _exclude_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Anti-join ``records`` against ``positions``, skipping the join if ``positions`` is empty.

    It usually is empty, which a join would only detect after shuffling the records.
    """
    observation = Observation()
    positions = materialize(positions.observe(observation, F.count("*").alias("rows")))
    return (
        records.join(positions, list(POSITION_COLUMNS), "left_anti")
        if observation.get["rows"]
        else records
    )
