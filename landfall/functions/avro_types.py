"""Parse Avro schemas and map them to Spark types."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from landfall.functions.times import EPOCH

# Spark type for each scalar Avro type, matching Spark's built-in Avro data source.
PRIMITIVE_TYPES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "enum": StringType(),
    "bytes": BinaryType(),
    "fixed": BinaryType(),
    "date": DateType(),
    "timestamp-millis": TimestampType(),
    "timestamp-micros": TimestampType(),
    "local-timestamp-millis": TimestampNTZType(),
    "local-timestamp-micros": TimestampNTZType(),
}
MICROS_PER_UNIT = {
    "timestamp-millis": 1000,
    "timestamp-micros": 1,
    "local-timestamp-millis": 1000,
    "local-timestamp-micros": 1,
}
# Supported logical types for each Avro type. Any others are ignored, per the Avro spec.
LOGICAL_TYPES = {
    "int": ("date",),
    "long": tuple(MICROS_PER_UNIT),
    "bytes": ("decimal",),
    "fixed": ("decimal",),
}


@dataclass(frozen=True)
class AvroField:
    name: str
    type: AvroType
    aliases: tuple[str, ...]
    has_default: bool
    default: Any


@dataclass(frozen=True)
class AvroType:
    kind: str
    logical: str | None = None
    names: tuple[str, ...] = ()
    fields: tuple[AvroField, ...] = ()
    branches: tuple[AvroType, ...] = ()
    items: AvroType | None = None
    symbols: tuple[str, ...] = ()
    default_symbol: str | None = None
    size: int = 0
    precision: int = 0
    scale: int = 0

    @property
    def choices(self) -> list[AvroType]:
        """The types that a non-null value can have."""
        return [branch for branch in self.branches or [self] if branch.kind != "null"]

    @property
    def accepts_null(self) -> bool:
        return any(branch.kind == "null" for branch in self.branches or [self])

    @property
    def widest(self) -> AvroType | None:
        """The branch that all non-null branches can be widened to, if any."""
        by_kind = {branch.logical or branch.kind: branch for branch in self.choices}
        if set(by_kind) in ({"int", "long"}, {"float", "double"}):
            return by_kind.get("long") or by_kind["double"]
        return self.choices[0] if len(self.choices) == 1 else None


def parse_schema(schema_json: str) -> AvroType:
    """Parse an Avro schema from JSON, resolving references to named types."""
    return _load(json.loads(schema_json), "", {})


def _load(node: Any, namespace: str, named_types: dict[str, AvroType]) -> AvroType:
    if isinstance(node, list):
        return AvroType(
            "union",
            branches=tuple(_load(branch, namespace, named_types) for branch in node),
        )
    if isinstance(node, str):
        node = {"type": node}
    kind = node["type"]
    if not isinstance(kind, str):
        return _load(kind, namespace, named_types)
    if (
        resolved_type := named_types.get(f"{namespace}.{kind}")
        or named_types.get(kind)
        or named_types.get(f".{kind}")
    ):
        return resolved_type
    if kind not in (*PRIMITIVE_TYPES, "record", "array", "map"):
        raise ValueError(
            f"Avro type {kind!r} is undefined or recursive, which no table can hold"
        )

    prefix, _, name = node.get("name", "").rpartition(".")
    namespace = prefix or node.get("namespace", namespace)
    items = node.get("items", node.get("values"))
    logical_type = node.get("logicalType")
    avro_type = AvroType(
        kind,
        logical=logical_type if logical_type in LOGICAL_TYPES.get(kind, ()) else None,
        names=(name, *(alias.rpartition(".")[2] for alias in node.get("aliases", ()))),
        fields=tuple(
            _parse_field(field, namespace, named_types)
            for field in node.get("fields", ())
        ),
        items=None if items is None else _load(items, namespace, named_types),
        symbols=tuple(node.get("symbols", ())),
        default_symbol=node.get("default") if kind == "enum" else None,
        size=node.get("size", 0),
        precision=node.get("precision", 0),
        scale=node.get("scale", 0),
    )
    if name:
        named_types[f"{namespace}.{name}"] = avro_type
    return avro_type


def _parse_field(
    node: dict, namespace: str, named_types: dict[str, AvroType]
) -> AvroField:
    field_type = _load(node["type"], namespace, named_types)
    aliases = tuple(node.get("aliases", ()))
    return AvroField(
        node["name"], field_type, aliases, "default" in node, node.get("default")
    )


def to_spark_type(avro_type: AvroType) -> DataType:
    """Convert an Avro type to a Spark type. Complex unions become structs with a field per branch."""
    if avro_type.logical == "decimal":
        return DecimalType(avro_type.precision, avro_type.scale)
    match avro_type.kind:
        case "record":
            return StructType(
                [StructField(f.name, to_spark_type(f.type)) for f in avro_type.fields]
            )
        case "array":
            return ArrayType(to_spark_type(avro_type.items))
        case "map":
            return MapType(StringType(), to_spark_type(avro_type.items))
        case "union" if avro_type.widest:
            return to_spark_type(avro_type.widest)
        case "union":
            members = enumerate(avro_type.choices)
            return StructType(
                [StructField(f"member{i}", to_spark_type(m)) for i, m in members]
            )
    return PRIMITIVE_TYPES[avro_type.logical or avro_type.kind]


def parse_default_value(avro_type: AvroType, json_value: Any) -> Any:
    """Convert a schema default from its JSON representation to a Python value."""
    if json_value is None:
        return None
    if avro_type.logical == "decimal":
        unscaled = int.from_bytes(json_value.encode("latin-1"), "big", signed=True)
        return Decimal(f"{unscaled}e-{avro_type.scale}")
    if avro_type.logical == "date":
        return EPOCH.date() + timedelta(days=json_value)
    if avro_type.logical:
        timestamp = EPOCH + timedelta(
            microseconds=json_value * MICROS_PER_UNIT[avro_type.logical]
        )
        return (
            timestamp.replace(tzinfo=None)
            if avro_type.logical.startswith("local")
            else timestamp
        )
    match avro_type.kind:
        case "bytes" | "fixed":
            return json_value.encode("latin-1")
        case "array":
            return [parse_default_value(avro_type.items, item) for item in json_value]
        case "map":
            return {
                key: parse_default_value(avro_type.items, item)
                for key, item in json_value.items()
            }
        case "record":
            fields = avro_type.fields
            return {
                f.name: parse_default_value(f.type, json_value.get(f.name, f.default))
                for f in fields
            }
        case "union":
            value = parse_default_value(avro_type.choices[0], json_value)
            return value if avro_type.widest else {"member0": value}
    return json_value


def get_field_defaults(record: AvroType) -> dict[str, Any]:
    """Return a record's declared defaults as Python values, keyed by field name."""
    return {
        f.name: parse_default_value(f.type, f.default)
        for f in record.fields
        if f.has_default
    }
