"""Plans that dispatch, route and profile the JSON application events."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.events import ACCEPTED, Action, ActionResponse, render_event
from landfall.plans.dataset import DataSet, Workspace
from landfall.reports.json_shapes import trace_cause_chains, profile_json_shapes
from landfall.sources.topics import POSITION_COLUMNS
from landfall.streaming import events
from landfall.streaming.control import CATCH_UP


def check_amount(event: dict[str, Any]) -> ActionResponse:
    """Reject events with a negative amount; raise ValueError if it isn't a 64-bit integer."""
    body = event.get("body")
    if not isinstance(body, dict) or "amount_cents" not in body:
        return ActionResponse(True)
    amount = body["amount_cents"]
    if (
        isinstance(amount, bool)
        or not isinstance(amount, int)
        or not -(2**63) <= amount < 2**63
    ):
        raise ValueError(f"amount_cents is not a 64-bit integer: {amount!r}")
    return ActionResponse(amount >= 0, f"{amount:d}")


def _run_action_job(
    spark: SparkSession, folder: str, action: Action, retries: int
) -> DataFrame:
    workspace = Workspace(spark)
    events.dispatch_events(
        spark,
        DataSet(spark, folder).topic("app-events"),
        action,
        workspace.table("dead_letters"),
        workspace.checkpoint(),
        outcomes=workspace.table("outcomes"),
        retries=retries,
        interval=CATCH_UP,
    ).awaitTermination()
    return spark.table(workspace.table("outcomes"))


def dispatch_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each JSON object as rendered by the built-in :func:`render_event` action."""
    return _run_action_job(spark, folder, render_event, retries=0).select(
        *POSITION_COLUMNS,
        F.col("output").alias("event_json"),
        (F.col("outcome") == ACCEPTED).alias("ok"),
    )


def action_failures_to_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether :func:`check_amount` accepted, rejected or exhausted retries on each event."""
    return _run_action_job(spark, folder, check_amount, retries=2).select(
        *POSITION_COLUMNS,
        "outcome",
        F.col("output").cast("bigint").alias("amount_cents"),
    )


def json_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that aren't JSON objects, with their raw bytes."""
    workspace = Workspace(spark)
    topic = DataSet(spark, folder).topic("app-events")
    dlq_table = workspace.table("dead_letters")
    query = events.dispatch_events(
        spark, topic, None, dlq_table, workspace.checkpoint(), interval=CATCH_UP
    )
    query.awaitTermination()
    return spark.table(dlq_table).select(*POSITION_COLUMNS, "reason", "msg_value")


def json_events_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Route the events to a table partitioned by event type and return the typed rows."""
    workspace = Workspace(spark)
    topic = DataSet(spark, folder).topic("app-events")
    table = workspace.table("events")
    query = events.route_events(
        spark, topic, table, workspace.checkpoint(), interval=CATCH_UP
    )
    query.awaitTermination()
    return spark.table(table).drop("type_folder")


def json_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return every JSON path in the events, with its observed types and their frequencies."""
    return profile_json_shapes(DataSet(spark, folder).messages("app-events"))


def event_cause_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the root of each event's causal chain and the event's depth in that chain."""
    return trace_cause_chains(DataSet(spark, folder).messages("app-events"))
