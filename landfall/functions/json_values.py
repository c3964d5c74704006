"""Parse and serialize JSON objects in Python, for actions and other code that runs inside tasks."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from decimal import Decimal
from math import inf
from typing import Any

_STRING = re.compile(r"""(")((?:[^"\\]++|\\.)*+)("?)|(')((?:[^'\\]++|\\.)*+)('?)""")
_QUOTE_OR_ESCAPE = re.compile(r'"|\\.')
_REQUOTE_REPLACEMENTS = {'"': '\\"', "\\'": "'"}
_SURROGATE = re.compile("[\ud800-\udfff]")
_WHITESPACE = re.compile(r"[ \t\n\r]*")


class _RawNumberMixin:
    """Preserve a number's original text as its repr, such as ``1.50`` or ``-0``."""

    def __init__(self, text: str):
        self.text = str(text)

    def __repr__(self) -> str:
        return self.text


class _RawInteger(_RawNumberMixin, int):
    def __new__(cls, text: str):
        # Unlike int, Decimal has no limit on the number of digits it parses.
        return super().__new__(cls, Decimal(text))


class _RawFractionalNumber(_RawNumberMixin, float):
    pass


def object_loader() -> Callable[[str | None], dict | None]:
    """Return a function that parses text to a dict, or to None if it isn't a JSON object.

    It accepts the same input as ``json_text.parse_object``, with no depth or length limit.
    """
    decoder = json.JSONDecoder(
        parse_constant=_reject_constant,
        parse_int=_RawInteger,
        parse_float=_RawFractionalNumber,
    )

    def decode(text: str) -> Any:
        try:
            return decoder.decode(text)
        except RecursionError:
            return _decode_iteratively(text, decoder)

    def load(text: str | None) -> dict | None:
        if text and "'" in text:
            text = _STRING.sub(_to_double_quoted, text)
        try:
            value = decode(text or "")
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    return load


def _decode_iteratively(text: str, decoder: json.JSONDecoder) -> Any:
    """Decode JSON with an explicit container stack, using ``decoder`` only for keys and scalars."""
    pos = 0

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE.match(text, pos).end()
        matched = text[pos : pos + 1] == token
        pos += matched
        return matched

    stack = [[]]
    while True:
        if isinstance(stack[-1], dict):
            key, pos = decoder.raw_decode(text, _WHITESPACE.match(text, pos).end())
            if not isinstance(key, str) or not consume(":"):
                raise ValueError(f"no member name before character {pos}")
        value = {} if consume("{") else [] if consume("[") else None
        if value is None:
            value, pos = decoder.raw_decode(text, pos)
        if isinstance(stack[-1], dict):
            stack[-1][key] = value
        else:
            stack[-1].append(value)
        if isinstance(value, (dict, list)) and not consume(_brackets(value)[1]):
            stack.append(value)
            continue
        while len(stack) > 1 and consume(_brackets(stack[-1])[1]):
            stack.pop()
        if not consume("," if len(stack) > 1 else ""):
            raise ValueError(f"unexpected character {pos}")
        if len(stack) == 1:
            return stack[0][0]


def _brackets(container: dict | list) -> str:
    return "{}" if isinstance(container, dict) else "[]"


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _to_double_quoted(string: re.Match) -> str:
    content, closing_quote = string.group(2, 3) if string[1] else string.group(5, 6)
    content = _QUOTE_OR_ESCAPE.sub(
        lambda match: _REQUOTE_REPLACEMENTS.get(match[0], match[0]), content
    )
    return f'"{content}"' if closing_quote else string[0]


def replace_unpaired_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce, with U+FFFD."""
    return text if text.isascii() else _SURROGATE.sub("\ufffd", text)


def serialize_json(
    value: Any, max_depth: float = inf, max_key_length: int | None = None
) -> str:
    """Serialize to compact JSON, keeping key order and number format and escaping line separators.

    Optionally empty containers deeper than ``max_depth`` and truncate keys to ``max_key_length``.
    """
    parts, stack = [], [(iter([("", value)]), "")]
    while stack:
        for prefix, item in stack[-1][0]:
            if isinstance(item, (dict, list)):
                opening, closing = _brackets(item)
                parts.append(prefix + opening)
                children = (
                    _entries(item, max_key_length) if len(stack) <= max_depth else ()
                )
                stack.append((children, closing))
                break
            parts.append(prefix + _serialize_scalar(item))
        else:
            parts.append(stack.pop()[1])
    return replace_unpaired_surrogates(
        "".join(parts).replace("\u2028", "\\u2028").replace("\u2029", "\\u2029")
    )


def _entries(
    container: dict | list, max_key_length: int | None
) -> Iterator[tuple[str, Any]]:
    """Yield ``(prefix, value)`` per entry, where the prefix holds any preceding comma and key."""
    for index, item in enumerate(container):
        comma = "," if index else ""
        if isinstance(container, dict):
            yield f"{comma}{_serialize_scalar(item[:max_key_length])}:", container[item]
        else:
            yield comma, item


def _serialize_scalar(value: Any) -> str:
    if isinstance(value, str):
        return json.encoder.encode_basestring(value)
    return value.text if isinstance(value, _RawNumberMixin) else json.dumps(value)
