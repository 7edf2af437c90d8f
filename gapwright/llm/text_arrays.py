"""Flat NumPy representations of text for vectorised tokenisation and hashing of document batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are processed in slices of about this size to bound task memory and keep arrays in the CPU cache.
SLICE_BYTES = 2**18
HASH_BASE = 0x9E3779B97F4A7C15


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of texts. ``func`` must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, text_slices(texts))

    # Mark the UDF nondeterministic so the optimiser doesn't copy it into a filter and evaluate every text twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` bytes without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    for row_slice in runs((sizes.cumsum() - sizes) // SLICE_BYTES):
        yield texts[row_slice]


def runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    return [slice(*bounds) for bounds in pairwise([*run_starts(keys), len(keys)])]


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def unique_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    sorted_keys = np.sort(keys)
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], np.diff(starts, append=len(sorted_keys))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that every input bit affects all 64 output bits."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def hash_buckets(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Map each hash to one of ``2**n_bits`` buckets."""
    return (hashes >> (64 - n_bits)).view(np.int64)


class Characters:
    """A flat array of the code points in a batch of texts, with a newline before and after each text.

    Text ``i`` begins at ``starts[i]``. Null texts are treated as empty, and invalid UTF-8 is decoded as U+FFFD.
    """

    def __init__(self, texts: pa.Array):
        strings = [
            (raw or b"").decode(errors="replace")
            for raw in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.starts = np.cumsum([1, *(len(string) + 1 for string in strings)])
        self._present = np.append(
            np.arange(128), unique_counts(self.points[self.points > 127])[0]
        )

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters using a lookup table, calling it once per distinct character."""
        lookup_table = np.zeros(self._present[-1] + 1, dtype)
        lookup_table[self._present] = [
            func(chr(code_point)) for code_point in self._present.tolist()
        ]
        return lookup_table.take(self.points)


class Words:
    """The words in a batch of texts. ``fold`` maps separators to 0 and any other character to the code to hash.

    Word ``j`` spans the character range ``[starts[j], ends[j])`` and belongs to text ``owners[j]``. Text ``i`` has
    ``counts[i]`` words, starting at word index ``bounds[i]``.
    """

    def __init__(self, characters: Characters, fold: Callable[[str], int]):
        codes = characters.mapped(fold, np.uint32)
        boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, characters.starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)
        powers = np.full(len(codes), HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(powers * codes, out=self._sums[1:])
        self._inverse_powers = powers[::-1] * pow(HASH_BASE, -len(codes), 2**64)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of each normalised span, in O(1) per span."""
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
