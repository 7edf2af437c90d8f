"""Quoting helpers for generating SQL expression strings over many columns."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> str:
    """Build a Spark SQL array of string literals."""
    return f"array({', '.join(map(string_literal, values))})"
