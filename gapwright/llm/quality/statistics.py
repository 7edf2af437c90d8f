"""Document-level statistics used as input features for the quality classifier."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from gapwright.llm.text_arrays import (
    Characters,
    Words,
    run_starts,
    unique_counts,
    make_text_udf,
)
from gapwright.operators.arrays import from_matrix

OTHER, LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL = KINDS = range(6)
SENTENCE_PUNCTUATION = ".,;:?'\"()-"
SHORT_WORD_LENGTH = 3
TEXT_INDEX_BITS = 24


def document_statistics(text: Column | str) -> Column:
    """Compute a feature array of twelve doubles for a text of any length. All are 0 for null or empty text.

    The first three are ``log1p`` of the word count, mean word length and words per line. The rest are square roots of
    ratios: uppercase letters, digits, punctuation and other symbols per character; short words, duplicate words,
    occurrences of the most frequent word and consecutive duplicates per word; and duplicate lines per line.
    """
    return make_text_udf(
        lambda texts: from_matrix(_compute_statistics(texts)), "array<double>"
    )(text)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    characters, n = Characters(texts), len(texts)
    words = Words(
        characters,
        lambda character: 0 if character.isspace() else 1 + ord(character.lower()[0]),
    )
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = words.counts.clip(min=1)
    n_chars = np.bincount(words.owners, lengths, n)

    kinds = characters.mapped(_classify_char, np.uint8)
    kind_counts = [
        np.add.reduceat(kinds == kind, characters.starts[:-1], dtype=np.int32)
        for kind in KINDS[UPPER:]
    ]
    n_distinct, top_word_count = _repetition_counts(hashes, words.owners, n)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    n_short = np.bincount(words.owners, lengths <= SHORT_WORD_LENGTH, n)
    n_adjacent_dups = np.bincount(words.owners[1:], repeats_previous, n)

    first_words = run_starts(
        np.searchsorted(np.flatnonzero(characters.points == ord("\n")), words.starts)
    )
    line_hashes = words.span_hashes(
        words.starts[first_words], np.maximum.reduceat(words.ends, first_words)
    )
    n_lines = np.bincount(words.owners[first_words], minlength=n)
    n_dup_lines = (
        n_lines - _repetition_counts(line_hashes, words.owners[first_words], n)[0]
    )

    sizes = [words.counts, n_chars / n_words, words.counts / n_lines.clip(min=1)]
    ratios = [
        *(count / n_chars.clip(min=1) for count in kind_counts),
        *(
            count / n_words
            for count in (
                n_short,
                words.counts - n_distinct,
                top_word_count,
                n_adjacent_dups,
            )
        ),
        n_dup_lines / n_lines.clip(min=1),
    ]
    return np.vstack([np.log1p(sizes), np.sqrt(ratios)]).T


def _repetition_counts(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    keys, counts = unique_counts(
        text_indices.view(np.uint64) << (64 - TEXT_INDEX_BITS)
        | hashes >> TEXT_INDEX_BITS
    )
    text_indices = (keys >> (64 - TEXT_INDEX_BITS)).view(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    return np.bincount(text_indices, minlength=n_texts), max_counts


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return OTHER
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    return (
        DIGIT
        if category[0] == "N"
        else PUNCTUATION if character in SENTENCE_PUNCTUATION else SYMBOL
    )
