"""Validate JSON objects and extract typed fields with ``from_json``.

The entire input must be a single standard JSON object, except that single-quoted strings are also
allowed. For duplicate keys, the last value is used.

On its own, ``from_json`` ignores trailing content and doesn't distinguish the string ``"7"`` from
the number ``7``. To handle both, every string is tagged with a leading space before parsing, and a
sentinel element is appended. The sentinel's key is untagged, so no input can collide with it.

Spark's parser also limits nesting depth and the length of numbers and field names. The few inputs
that may have been rejected because of these limits fall back to a Python parser.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from landfall.functions.evaluation import bind_value
from landfall.functions.json_values import object_loader, serialize_json
from landfall.functions.strict import parse_strict

TAG = " "
CLOSING = "end"
ERROR = "error"
OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": ERROR,
}

# Just below the parser's limits. Input shorter than MAX_NESTING_DEPTH bytes can't hit any of them.
MAX_NESTING_DEPTH = 990
MAX_FIELD_NAME_LENGTH = 10_000

STRING = r"""(")((?:[^"\\]++|\\.)*+"?)|(')((?:[^'\\]++|\\.)*+'?)"""
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
NEXT_NUMBER = rf"""\G(?<before>(?:{STRING}|[^"'0-9-])*+)(?<number>{NUMBER})(?!\s*+:)"""
STRING_VALUE = (
    r"""(")(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"(?!\s*+:)"""
)
NEXT_DIGITS = rf"""\G((?:{STRING}|[^"'0-9]++|(?<!\.)0[0-9]++)*+)[0-9]++"""


def _build_members_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(TAG + name, StringType()) for name in names])


def _tag_strings(text: Column) -> Column:
    # Fast path: if every quote is a string delimiter, it is safe to tag all of them.
    needs_regex = text.contains('\\"') | text.contains("'")
    tagged_strings = F.regexp_replace(text, STRING, f"$1$3{TAG}$2$4")
    tagged_quotes = F.replace(text, F.lit('"'), F.lit(f'"{TAG}'))
    return F.when(needs_regex, tagged_strings).otherwise(tagged_quotes)


def parse_object(
    text: Column, names: Sequence[str] = (), numbers_as_written=False
) -> Column:
    """Parse the named fields for use with :func:`member`. Return null if ``text`` isn't an object.

    ``numbers_as_written`` keeps ``1.50`` from becoming ``1.5``, at the cost of an extra pass.
    """

    @F.arrow_udf("string")
    def prune_to_limits(texts: pa.Array) -> pa.Array:
        """Reserialize each object, dropping content that no field path can reach."""
        objects = map(object_loader(), texts.drop_null().to_pylist())
        limits = MAX_NESTING_DEPTH, MAX_FIELD_NAME_LENGTH
        pruned = [
            None if obj is None else serialize_json(obj, *limits) for obj in objects
        ]
        return pc.replace_with_mask(
            texts, texts.is_valid(), pa.array(pruned, texts.type)
        )

    parsed = _parse_in_spark(text, names, numbers_as_written)
    may_exceed_limits = (F.octet_length(text) > MAX_NESTING_DEPTH) & text.rlike(
        r"\A\s*\{"
    )
    fallback_json = prune_to_limits(F.when(may_exceed_limits & parsed.isNull(), text))
    return F.coalesce(
        parsed, _parse_in_spark(fallback_json, names, numbers_as_written=True)
    )


def _parse_in_spark(
    text: Column, names: Sequence[str], numbers_as_written: bool
) -> Column:
    tagged = bind_value(text, _tag_strings)
    if numbers_as_written:
        tagged = F.regexp_replace(tagged, NEXT_NUMBER, '${before}"${number}"')
    document = F.concat(F.lit('{"items":['), tagged, F.lit(f',{{"{CLOSING}":""}}]}}'))
    items_type = ArrayType(_build_members_schema(names).add(CLOSING, StringType()))
    schema = StructType().add("items", items_type).add(ERROR, StringType())

    def extract_object(parsed: Column) -> Column:
        has_sentinel = F.get(parsed["items"], 1)[CLOSING].isNotNull()
        return F.when(parsed[ERROR].isNull() & has_sentinel, F.get(parsed["items"], 0))

    return bind_value(F.from_json(document, schema, OPTIONS), extract_object)


def member(parsed: Column, name: str, *nested_names: str) -> Column:
    """Extract the value at a field path, to be converted by one of the ``as_`` functions.

    Returns null if the value is null or missing, or if the path traverses a non-object.
    """
    value = parsed[TAG + name]
    for nested_name in nested_names:
        nested_json = F.when(value.startswith("{"), value)
        value = F.from_json(nested_json, _build_members_schema([nested_name]), OPTIONS)[
            TAG + nested_name
        ]
    return value


def as_string(value: Column) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return F.when(value.startswith(TAG), F.substr(value, F.lit(2)))


def as_integer(value: Column) -> Column:
    """Return the field's value if it is a 64-bit integer with no fraction or exponent."""
    return bind_value(value, lambda text: parse_strict(text, LongType()))


def as_scalar_text(value: Column) -> Column:
    """Return the field's value as text if it is a string, number or boolean, otherwise null."""

    def extract_scalar(text: Column) -> Column:
        return F.when(
            ~text.substr(1, 1).isin("{", "["), F.coalesce(as_string(text), text)
        )

    return bind_value(value, extract_scalar)


def skeleton(text: Column) -> Column:
    """Normalize JSON text by emptying string values and replacing digit sequences with 1.

    Field names, nesting, types and syntax errors are preserved, so events with the same structure
    produce the same output.
    """
    without_strings = F.regexp_replace(text, f"{STRING_VALUE}|({STRING})", "$1$1$2")
    return F.regexp_replace(without_strings, NEXT_DIGITS, r"$1\1")
