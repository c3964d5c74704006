"""Parse JSON events from a topic, extract typed fields and apply actions to them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampType
from pyspark.sql.pandas.types import to_arrow_type

from landfall.functions.evaluation import evaluate_once
from landfall.functions.json_text import as_integer, as_string, member, parse_object
from landfall.functions.json_values import (
    replace_unpaired_surrogates,
    object_loader,
    serialize_json,
)
from landfall.functions.strict import parse_strict
from landfall.functions.text import decode_utf8

NOT_AN_OBJECT = "not_json_object"
ACCEPTED = "accepted"
REFUSED = "refused"
FAILED = "failed"

ACTION_RESULT = (
    StructType()
    .add("outcome", StringType())
    .add("output", StringType())
    .add("error", StringType())
    .add("attempts", IntegerType())
)


@dataclass(frozen=True)
class ActionResponse:
    """An action's result: whether it accepted the event, plus optional ``output``."""

    ok: bool
    output: str | None = None

    def __bool__(self) -> bool:
        return self.ok


# A callback that takes an event and returns whether it was accepted.
Action = Callable[[dict[str, Any]], bool | ActionResponse]


def render_event(event: dict[str, Any]) -> ActionResponse:
    """Accept the event and return it as compact JSON. This is the default action."""
    return ActionResponse(True, serialize_json(event))


def parse_json_objects(
    messages: DataFrame, members: Sequence[str] = (), numbers_as_written: bool = False
) -> DataFrame:
    """Parse values as JSON, adding ``object`` with the given top-level members, and ``reason``.

    Both are null for a tombstone. Any other non-object value is rejected as ``not_json_object``.
    """
    json_object = parse_object(decode_utf8("msg_value"), members, numbers_as_written)
    is_invalid = F.col("object").isNull() & F.col("msg_value").isNotNull()
    parsed_df = messages.withColumn("object", evaluate_once(json_object))
    return parsed_df.withColumn("reason", F.when(is_invalid, NOT_AN_OBJECT))


def filter_json_objects(messages: DataFrame, members: Sequence[str] = ()) -> DataFrame:
    """Return the messages whose value is a JSON object, with the given members in ``object``."""
    return (
        parse_json_objects(messages, members)
        .where(F.col("object").isNotNull())
        .drop("reason")
    )


def decode_app_events(messages: DataFrame) -> DataFrame:
    """Decode the standard application event fields into a typed ``record`` and add ``reason``.

    A member that is missing or has the wrong JSON type becomes null without affecting the others.
    """
    event = F.col("object")
    event_time = parse_strict(
        as_string(member(event, "at")), TimestampType(), fraction_digits=3
    )
    record = F.struct(
        as_string(member(event, "id")).alias("event_ref"),
        as_string(member(event, "type")).alias("event_type"),
        as_string(member(event, "account")).alias("account_key"),
        event_time.alias("event_time"),
        as_integer(member(event, "body", "amount_cents")).alias("amount_cents"),
    )
    parsed_df = parse_json_objects(messages, ["id", "type", "account", "at", "body"])
    return parsed_df.withColumn("record", F.when(event.isNotNull(), record)).drop(
        "object"
    )


def apply_action(
    messages: DataFrame, action: Action, max_retries: int = 0
) -> DataFrame:
    """Call ``action`` on the executors for each JSON object, retrying if it raises.

    Adds ``outcome`` (accepted, refused or failed), ``output``, ``error`` and ``attempts``, all null
    for other messages. ``reason`` is null only for accepted events and tombstones. A rerun task
    repeats its calls, so the action must be idempotent.
    """

    @F.arrow_udf(ACTION_RESULT)
    def run_action(payloads: pa.Array) -> pa.Array:
        parse = object_loader()
        results = [
            _call_with_retries(action, parse, text, max_retries)
            for text in payloads.to_pylist()
        ]
        return pa.array(results, to_arrow_type(ACTION_RESULT))

    result_df = messages.withColumn(
        "_result", run_action.asNondeterministic()(decode_utf8("msg_value"))
    )
    outcome = F.col("_result.outcome")
    is_invalid = outcome.isNull() & F.col("msg_value").isNotNull()
    reason = F.when(is_invalid, NOT_AN_OBJECT).when(outcome != ACCEPTED, outcome)
    return result_df.select(*messages.columns, "_result.*", reason.alias("reason"))


def _call_with_retries(
    action: Action, parse: Callable, text: str | None, max_retries: int
) -> tuple | None:
    for attempt in range(1, max(max_retries, 0) + 2):
        # Reparse on each attempt, since a failed call may have mutated the event.
        if (event := parse(text)) is None:
            return None
        try:
            response = action(event)
            output = getattr(response, "output", None)
            output = (
                None if output is None else replace_unpaired_surrogates(str(output))
            )
            return ACCEPTED if response else REFUSED, output, None, attempt
        except Exception as error:
            last_error = replace_unpaired_surrogates(f"{type(error).__name__}: {error}")
    return FAILED, None, last_error, attempt
