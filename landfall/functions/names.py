"""Quoting and sanitizing of SQL identifiers and string literals."""

import re


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_table_name(name: str) -> str:
    """Convert a topic or subject to a table name. Catalogs allow only letters, digits and ``_``."""
    return re.sub(r"[^a-z0-9_]", "_", name.lower())
