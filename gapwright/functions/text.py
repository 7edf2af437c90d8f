"""Helpers for normalising and tokenising free text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_element_at,
    upper,
)

OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
WORD = r"[\p{L}\p{N}]+"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return regexp_replace(text, OUTER_WHITE_SPACE, "")


def upper_stripped(text: Column) -> Column:
    """Strip surrounding whitespace and convert to uppercase."""
    return upper(strip(text))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def canonical_name(text: Column, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Map values that exactly match an alias to their canonical name. Other values are unchanged."""
    pairs = [
        lit(part)
        for name, variants in aliases.items()
        for variant in variants
        for part in (variant, name)
    ]
    return coalesce(try_element_at(create_map(*pairs), text), text)


def remove_substrings(text: Column, substrings: Sequence[str]) -> Column:
    """Remove all occurrences of each substring in order. An earlier removal can consume part of a later match."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def words(text: Column) -> Column:
    """Tokenise text into lowercase runs of Unicode letters and digits, preserving order."""
    return regexp_extract_all(lower(text), lit(WORD), 0)
