"""Counts over a whole text in built-in expressions. Each row is counted where it lies, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gapwright.llm.corpus import WORD
from gapwright.llm.expressions import let

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def text_counts(text: Column) -> Column:
    """A struct of bigints, which are all 0 for a null or empty text. The cost is close to linear in its length.

    ``n_words`` and ``n_distinct_words``; ``word_chars``, the code points in words; ``n_capitals``; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_lines`` that have a word and ``n_dup_lines`` among them that equal an earlier one;
    and ``n_repeat_words``, the words in any window of eight words that occurs more than once.
    """
    text = coalesce(text, lit(""))

    def counts(words: Column, lines: Column) -> Column:
        figures = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(concat_ws("", words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(figure.cast("long").alias(name) for name, figure in figures.items())
        )

    with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        regexp_extract_all(text, lit(WORD), 0),
        lambda words: let(with_words, lambda x: counts(words, x)),
    )


def base_failed(counts: Column) -> Column:
    """Whether a text is too short or too repetitive for any rule to be asked."""
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | too_repetitive


def rule_statistics(counts: Column) -> dict[str, Column]:
    """The figures that rules put thresholds on, by name. A share of nothing is 0."""

    def share(part: str, whole: str) -> Column:
        return counts[part] / greatest(counts[whole], lit(1))

    return {
        "n_words": counts["n_words"],
        "mean_word_length": share("word_chars", "n_words"),
        "words_per_line": share("n_words", "n_lines"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
        "distinct_word_share": share("n_distinct_words", "n_words"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Hashes clear most texts cheaply. The windows of the others are compared as text, so the count is exact."""
    n_windows = size(words) - WINDOW_WORDS + 1
    hashes = let(
        transform(words, lambda word: xxhash64(word)), lambda x: _windows(x, xxhash64)
    )
    texts = _windows(words, lambda *window: concat_ws(" ", *window))
    in_order = sort_array(
        transform(texts, lambda text, i: struct(text.alias("text"), i.alias("start")))
    )
    n_covered = let(let(in_order, _repeated_starts), _count_covered_words)
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(n_covered)
    )


def _windows(items: Column, combine: Callable[..., Column]) -> Column:
    starts = sequence(lit(0), size(items) - WINDOW_WORDS)
    return transform(
        starts,
        lambda start: combine(*(get(items, start + i) for i in range(WINDOW_WORDS))),
    )


def _repeated_starts(windows: Column) -> Column:
    """The rising starts of those sorted windows that equal a neighbour."""

    def repeats(window: Column, i: Column) -> Column:
        return (window["text"] == get(windows, i - 1)["text"]) | (
            window["text"] == get(windows, i + 1)["text"]
        )

    return sort_array(F.filter(windows, repeats)["start"])


def _count_covered_words(starts: Column) -> Column:
    until_next = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(until_next, lit(0), lambda total, n: total + n)
