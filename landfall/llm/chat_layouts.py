"""Normalize chat records of different layouts to canonical turns using only Spark built-ins.

Datasets use different field names for the same data, and records in a mixed collection aren't
labeled with their layout. A record's *fingerprint* is a hash of its non-null nested field paths.
The fingerprint selects a :class:`ChatLayout`, which declares the fields holding roles and texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import md5
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.evaluation import evaluate_once
from landfall.functions.names import quoted
from landfall.llm.frames import temp_column_name

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
PARAGRAPH_BREAK = "\n\n"


@dataclass(frozen=True)
class TurnSpec:
    """A single turn, emitted if the record has any of ``fields``. Non-empty values are joined."""

    role: str
    fields: tuple[str, ...]

    @property
    def paths(self) -> set[str]:
        return set(self.fields)

    def read(self, record: Column) -> Column:
        texts = F.array_compact(
            F.array(*(_at(record, path, "string") for path in self.fields))
        )
        turn = _turn_struct(
            F.lit(self.role), F.array_join(F.array_remove(texts, ""), PARAGRAPH_BREAK)
        )
        return F.when(F.size(texts) > 0, F.array(turn)).otherwise(F.array())


@dataclass(frozen=True)
class MessagesSpec:
    """One turn per message in the array at ``items``. If unset, the record is the only message.

    A message's text may also be an array of parts, with ``part_text`` naming their text field.
    """

    items: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    part_text: str | None = None

    @property
    def paths(self) -> set[str]:
        part_paths = {f"{self.text}[].{self.part_text}"} if self.part_text else set()
        message_paths = {self.role, self.text} | part_paths
        return (
            {f"{self.items}[].{path}" for path in message_paths}
            if self.items
            else message_paths
        )

    def read(self, record: Column) -> Column:
        messages = (
            _at(record, self.items, "array<variant>") if self.items else F.array(record)
        )
        return F.coalesce(F.transform(messages, self._read_message), F.array())

    def _read_message(self, message: Column) -> Column:
        role = _at(message, self.role, "string")
        text = _at(message, self.text, "string")
        if self.part_text:
            parts = _at(message, self.text, "array<variant>")
            texts = F.transform(parts, lambda part: _at(part, self.part_text, "string"))
            text = F.coalesce(F.array_join(texts, PARAGRAPH_BREAK), text)
        role_cases = [
            F.when(role == alias, canonical) for alias, canonical in self.roles.items()
        ]
        return _turn_struct(
            F.coalesce(*role_cases, role, F.lit("")), F.coalesce(text, F.lit(""))
        )


@dataclass(frozen=True)
class ChatLayout:
    """The ordered turn sources of a chat format. All fields are optional in a record."""

    name: str
    sources: tuple[TurnSpec | MessagesSpec, ...]

    @property
    def paths(self) -> list[str]:
        return sorted(set().union(*(source.paths for source in self.sources)))

    def fingerprints(self) -> Iterator[str]:
        for size in range(1, len(self.paths) + 1):
            for path_subset in combinations(self.paths, size):
                yield md5(
                    "\n".join(path_subset).encode(), usedforsecurity=False
                ).hexdigest()


SYSTEM_TURN = TurnSpec(SYSTEM, ("system",))
# Common layouts of public instruction and chat datasets.
CHAT_LAYOUTS = (
    ChatLayout(
        "messages",
        (SYSTEM_TURN, MessagesSpec("messages", "role", "content", part_text="text")),
    ),
    ChatLayout(
        "speakers",
        (
            SYSTEM_TURN,
            MessagesSpec(
                "conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}
            ),
        ),
    ),
    ChatLayout(
        "prompt",
        (
            SYSTEM_TURN,
            TurnSpec(USER, ("prompt",)),
            TurnSpec(ASSISTANT, ("completion", "response")),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            SYSTEM_TURN,
            TurnSpec(USER, ("instruction", "input", "context")),
            TurnSpec(ASSISTANT, ("output", "response")),
        ),
    ),
    ChatLayout(
        "question",
        (
            SYSTEM_TURN,
            TurnSpec(USER, ("context", "question")),
            TurnSpec(ASSISTANT, ("answer", "response")),
        ),
    ),
    ChatLayout(
        "single_turn", (MessagesSpec(None, "role", "content", part_text="text"),)
    ),
)


def normalize_turns(
    df: DataFrame,
    record_column: str = "record",
    layouts: Sequence[ChatLayout] = CHAT_LAYOUTS,
) -> DataFrame:
    """Add ``field_paths``, their ``fingerprint``, the matching ``layout`` and the parsed ``turns``.

    A record is a JSON string, a variant or a struct. Null fields count as absent, and fields that
    no layout reads are excluded from the fingerprint. The first matching layout is used. Each turn
    has a ``role`` and a ``text``, empty if missing. Records that are null, rejected by Spark's JSON
    parser or match no layout are kept with a null layout and null turns; their paths show which
    fields a new layout must read. Existing columns with the output names are overwritten.
    """
    input_col = F.col(quoted(record_column))
    variant_column = temp_column_name()
    to_variant = {"string": F.try_parse_json, "variant": lambda col: col}.get(
        df.select(input_col).dtypes[0][1], F.to_variant_object
    )
    known_paths = sorted({path for layout in layouts for path in layout.paths})
    max_depth = max(path.count(".") + path.count("[]") for path in known_paths) + 1
    fingerprint_paths = F.array_intersect("field_paths", F.lit(known_paths))

    layout_cases = [
        F.when(F.col("fingerprint").isin(*layout.fingerprints()), layout.name)
        for layout in layouts
    ]
    turn_cases = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(s.read(F.col(variant_column)) for s in layout.sources)),
        )
        for layout in layouts
    ]
    return (
        df.withColumn(variant_column, evaluate_once(to_variant(input_col)))
        .withColumn(
            "field_paths",
            F.sort_array(_collect_field_paths(F.col(variant_column), None, max_depth)),
        )
        .withColumn("fingerprint", F.md5(F.array_join(fingerprint_paths, "\n")))
        .withColumn("layout", evaluate_once(F.coalesce(*layout_cases)))
        .withColumn("turns", F.coalesce(*turn_cases))
        .drop(variant_column)
    )


def _collect_field_paths(value: Column, path: Column | None, max_depth: int) -> Column:
    """Return the distinct paths of the non-null fields in ``value``, e.g. ``messages[].role``."""
    is_missing = F.isnull(value) | F.is_variant_null(value)
    leaf_paths = (
        F.array()
        if path is None
        else F.when(is_missing, F.array()).otherwise(F.array(path))
    )
    if not max_depth:
        return leaf_paths

    def collect_member_paths(member: Column) -> Column:
        member_path = (
            member["key"] if path is None else F.concat(path, F.lit("."), member["key"])
        )
        return _collect_field_paths(member["value"], member_path, max_depth - 1)

    def collect_item_paths(item: Column) -> Column:
        return _collect_field_paths(item, F.concat(path, F.lit("[]")), max_depth - 1)

    nested_paths = [
        F.transform(
            F.map_entries(value.try_cast("map<string,variant>")), collect_member_paths
        )
    ]
    if path is not None:
        nested_paths.append(
            F.transform(value.try_cast("array<variant>"), collect_item_paths)
        )
    return F.coalesce(
        F.array_distinct(F.flatten(F.coalesce(*nested_paths))), leaf_paths
    )


def _at(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
