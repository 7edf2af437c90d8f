"""Building blocks for long column expressions."""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    decode,
    encode,
    from_json,
    lit,
    substr,
    transform,
    zip_with,
)

UTF32_BYTES = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    A plain column can be inlined into a lambda, where it would be computed again for each element of an array.
    """
    return transform(array(value), body)[0]


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """The value of the first case whose condition holds. There may be no case at all."""
    chain = None
    for condition, value in cases:
        chain = (F if chain is None else chain).when(condition, value)
    return lit(default) if chain is None else chain.otherwise(default)


def constant(value: list | dict, data_type: str) -> Column:
    """A long list or map as a single literal, however many entries it has."""
    return from_json(lit(json.dumps(value)), data_type)


def interleave(gaps: Column, fillers: Column) -> Column:
    """The text made of the first gap, the first filler, the second gap and so on, until both arrays are used up."""
    return array_join(
        zip_with(gaps, fillers, lambda gap, filler: concat_ws("", gap, filler)), ""
    )


def substrings(text: Column, spans: Column) -> Column:
    """The text under each span of ``start`` and ``end``, in code points from 0.

    ``substr`` counts characters from the beginning each time, which is quadratic for a long text with many spans. In
    an encoding of fixed width, a span is found at once.
    """

    def cut(encoded: Column, span: Column) -> Column:
        part = substr(
            encoded,
            UTF32_BYTES * span["start"] + 1,
            UTF32_BYTES * (span["end"] - span["start"]),
        )
        # The decoder drops one leading byte-order mark, which must not be the span's own.
        return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda encoded: transform(spans, lambda span: cut(encoded, span)),
    )
