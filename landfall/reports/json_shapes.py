"""Profile the structure of a topic's JSON events and trace their causation chains."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.json_text import as_string, member, skeleton
from landfall.functions.json_values import replace_unpaired_surrogates, object_loader
from landfall.functions.text import decode_utf8
from landfall.operators.chains import follow_links
from landfall.operators.events import filter_json_objects
from landfall.operators.per_key import first_per_key
from landfall.sources.topics import MESSAGE_ORDER

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "number",
    type(None): "null",
}
SHAPE_TYPE = "array<struct<json_path:string,json_type:string,n:bigint>>"


def profile_json_shapes(messages: DataFrame) -> DataFrame:
    """Report every JSON path, such as ``$.body.lines[].sku``, and the types observed at it.

    Spark reduces each event to its structural skeleton and counts events per skeleton. The Python
    UDF traverses only the distinct skeletons, which are few regardless of event volume.
    """
    skeletons = messages.groupBy(
        skeleton(decode_utf8("msg_value")).alias("skeleton")
    ).agg(
        F.count("*").alias("events"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    extract_shapes_udf = F.arrow_udf(_extract_shapes, SHAPE_TYPE).asNondeterministic()
    shapes = skeletons.withColumn("shape", extract_shapes_udf("skeleton"))
    return (
        shapes.select(F.inline("shape"), "events", "first_seen", "last_seen")
        .groupBy("json_path", "json_type")
        .agg(
            F.sum(F.col("n") * F.col("events")).alias("occurrences"),
            F.sum("events").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _extract_shapes(texts: pa.Array) -> pa.Array:
    element_type = pa.struct(
        {"json_path": pa.string(), "json_type": pa.string(), "n": pa.int64()}
    )
    events = map(object_loader(), texts.to_pylist())
    return pa.array(
        [_count_path_types(event or {}) for event in events], pa.list_(element_type)
    )


def _count_path_types(event: dict) -> list[tuple[str, str, int]]:
    """Count the occurrences of each (path, type) pair in one event."""
    path_types = []
    stack = [(f"$.{name}", value) for name, value in event.items()]
    while stack:
        path, value = stack.pop()
        json_type = next(
            name for py_type, name in JSON_TYPES.items() if isinstance(value, py_type)
        )
        path_types.append((replace_unpaired_surrogates(path), json_type))
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
    return [(*key, count) for key, count in Counter(path_types).items()]


def trace_cause_chains(messages: DataFrame) -> DataFrame:
    """Trace each event to its root event by following ``caused_by`` references.

    Events are deduplicated by ``id``, keeping the first. See ``follow_links`` for ``status`` values.
    """
    event = F.col("object")
    events = filter_json_objects(messages, ["id", "caused_by"]).select(
        as_string(member(event, "id")).alias("event_ref"),
        as_string(member(event, "caused_by")).alias("cause"),
        *MESSAGE_ORDER,
    )
    links = first_per_key(
        events.dropna(subset="event_ref"), ["event_ref"], MESSAGE_ORDER
    )
    return follow_links(links, "event_ref", "cause").withColumnRenamed(
        "root", "root_ref"
    )
