"""A character-by-character reference parser that defines what counts as a JSON object."""

import json
import sys
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal

# Object members that exceed the default limits of Spark's and Python's JSON parsers.
EXTREME_MEMBERS = [
    '"deep":' + "[" * 1200 + "]" * 1200,
    '"long":' + "7" * 5000,
    f'"{"n" * 60_000}":1',
]


@dataclass(frozen=True)
class JsonNumber:
    text: str

    @property
    def is_integer(self) -> bool:
        return self.text.lstrip("-").isdigit()


def as_long(value) -> int | None:
    if (
        isinstance(value, JsonNumber)
        and value.is_integer
        and -(2**63) <= Decimal(value.text) < 2**63
    ):
        return int(value.text)
    return None


@contextmanager
def deep_recursion():
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(20_000)
    try:
        yield
    finally:
        sys.setrecursionlimit(original_limit)


def _reject_constant(constant):
    raise ValueError(constant)


def read_object(raw: bytes | None) -> dict | None:
    """Parse ``raw`` with numbers as ``JsonNumber``, or return None if it isn't a JSON object."""
    normalized, quote = [], None
    characters = iter((raw or b"").decode(errors="replace"))
    for character in characters:
        if quote and character == "\\":
            escaped = next(characters, "")
            character = "'" if escaped == "'" else "\\" + escaped
        elif character == quote or (not quote and character in "\"'"):
            quote = None if quote else character
            character = '"'
        elif character == '"':
            character = '\\"'
        normalized.append(character)
    try:
        hooks = {
            "parse_int": JsonNumber,
            "parse_float": JsonNumber,
            "parse_constant": _reject_constant,
        }
        value = json.loads("".join(normalized), **hooks)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
