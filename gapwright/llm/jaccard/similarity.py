"""When two documents link, and the bounds that follow from the sizes of their sets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from gapwright.llm.corpus import SPACES
from gapwright.llm.text_arrays import (
    Characters,
    Words,
    mix_hashes,
    run_starts,
    make_text_udf,
)
from gapwright.operators.arrays import to_lists


@dataclass(frozen=True)
class Similarity:
    """Documents link if their sets of shingles of ``n_words`` words share at least ``percent`` of their union.

    Words are lower-cased from A to Z. A text with fewer words has them all as its one shingle, and a text without
    words has none. The bounds take numbers, NumPy arrays and columns alike.
    """

    n_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "n_words must be at least 1, and percent between 1 and 100."
            )

    def links[N](self, overlap: N, size: N, other_size: N):
        """Whether two sets of these sizes link if they share so many shingles."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def may_link[N](self, overlap: N, size: N):
        """Whether a set that shares so many shingles links with its best possible partner, which is a subset."""
        return 100 * overlap >= self.percent * size

    def shingle_set(self, text: Column | str, n_listed: Callable[[int], int]) -> Column:
        """A struct of the set's 64-bit digest ``row``, its ``size``, and its ``n_listed(size)`` lowest hashes."""
        factors = mix_hashes(np.arange(1, self.n_words + 1, dtype=np.uint64)) | 1

        def shingle(texts: pa.Array) -> pa.StructArray:
            words = Words(Characters(texts), _normalise_char)
            sets = [
                _distinct_shingles(hashes, factors)
                for hashes in np.split(words.hashes(), words.bounds[1:-1])
            ]
            sizes = np.array([len(grams) for grams in sets])
            sums = np.append(np.uint64(0), mix_hashes(np.concatenate(sets)).cumsum())
            digests = np.diff(sums[np.append(0, sizes.cumsum())])
            listed = [grams[: n_listed(len(grams))] for grams in sets]
            grams = to_lists(
                pa.array(np.concatenate(listed).view(np.int64)),
                np.array([len(part) for part in listed]),
            )
            return pa.StructArray.from_arrays(
                [digests.view(np.int64), sizes, grams], ["row", "size", "grams"]
            )

        return make_text_udf(
            shingle, "struct<row: long, size: long, grams: array<long>>"
        )(text)


def _distinct_shingles(words: np.ndarray, factors: np.ndarray) -> np.ndarray:
    if not len(words):
        return words
    grams = np.sort(np.correlate(words, factors[: len(words)]))
    return grams[run_starts(grams)]


def _normalise_char(character: str) -> int:
    return (
        0
        if character in SPACES
        else 1 + ord(character.lower() if character.isascii() else character)
    )
