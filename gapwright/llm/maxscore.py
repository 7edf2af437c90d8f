"""Exact top-k inner product search over sparse vectors, with MaxScore pruning.

Reference: Turtle and Flood (1995), Query evaluation: strategies and optimizations.

Items are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard for
one query block, window by window in id order, and the per-shard results are then merged. Weights may be negative.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from gapwright.errors import UnsuitableDataError
from gapwright.llm.text_arrays import concat_ranges, run_starts
from gapwright.runtime import SizedTable, checkpoint_with_size
from gapwright.session import MAX_TASKS, get_parallelism

BLOCK_BYTES = 16 * 1024 * 1024
MIN_SHARD_ITEMS = 1000
QUERY_BATCH_SIZE = 256
# Windows start small to get an initial threshold cheaply, then double up to the maximum size.
FIRST_WINDOW, LARGEST_WINDOW = 32, 2048
# Terms that occur in at least this fraction of a window's items are stored as dense rows instead of posting lists.
DENSITY_THRESHOLD = 1 / 8
NO_THRESHOLD = np.iinfo(np.int64).min


def top_k(
    queries: DataFrame, items: DataFrame, k: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the top ``k`` items per query as ``query_id``, ``rank`` (1-based), ``item_id`` and ``score``.

    Both inputs need an ``id`` column and equal-length integer arrays ``terms`` and ``weights``. The score is the inner
    product over shared terms, or 0 if there are none. Ties go to the smaller id, and a query never matches the item
    with the same id. Rows containing any null are ignored. Rows are deduplicated by id, using a content hash to pick
    one. Empty input returns no rows. Weights whose scores could overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _filter_valid_vectors(queries)
    items = _filter_valid_vectors(items)
    n_blocks = max(math.ceil(queries.n_bytes / block_bytes), 1)
    cores_per_block = math.ceil(get_parallelism(items.frame.sparkSession) / n_blocks)
    n_shards = max(
        math.ceil(items.n_bytes / block_bytes),
        min(cores_per_block, items.n_rows // MIN_SHARD_ITEMS),
        1,
    )
    if n_blocks * n_shards >= 2**31:
        raise UnsuitableDataError(
            "There are too many pairs of a block and a shard. Raise block_bytes."
        )

    def group_by_cell(
        table: SizedTable, bucket_col: str, n_buckets: int, copy_col: str, n_copies: int
    ) -> GroupedData:
        bucketed = table.frame.withColumn(
            bucket_col, pmod(F.hash("id"), lit(n_buckets))
        )
        replicated = bucketed.withColumn(
            copy_col, explode(sequence(lit(0), lit(n_copies - 1)))
        )
        cells = replicated.withColumn(
            "cell", col("block") * n_shards + col("shard")
        ).drop("block", "shard")
        return cells.repartitionById(
            min(n_blocks * n_shards, MAX_TASKS), "cell"
        ).groupBy("cell")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(_Vectors.of(block), _Vectors.of(shard), k)

    blocks = group_by_cell(queries, "block", n_blocks, "shard", n_shards)
    shards = group_by_cell(items, "shard", n_shards, "block", n_blocks)
    candidates = blocks.cogroup(shards).applyInArrow(
        search, "query_id long, item_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "item_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "item_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> SizedTable:
    typed = vectors.select(
        col("id").cast("long"),
        *(col(name).cast("array<long>") for name in ("terms", "weights")),
    )
    no_nulls = [forall(name, lambda x: x.isNotNull()) for name in ("terms", "weights")]
    valid = typed.where(
        col("id").isNotNull()
        & no_nulls[0]
        & no_nulls[1]
        & (F.size("terms") == F.size("weights"))
    )
    return checkpoint_with_size(
        valid.withColumn("digest", xxhash64("terms", "weights"))
    )


@dataclass(frozen=True)
class _Vectors:
    """Sparse vectors in CSR layout, sorted by id. Vector ``i`` spans entries ``offsets[i]:offsets[i + 1]``."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Vectors:
        table = table.sort_by([("id", "ascending"), ("digest", "ascending")])
        table = table.take(run_starts(table["id"].to_numpy()))
        terms = table["terms"].combine_chunks()
        weights = table["weights"].combine_chunks()
        offsets = np.append(0, terms.value_lengths().to_numpy().cumsum())
        return cls(
            table["id"].to_numpy(),
            offsets,
            terms.flatten().to_numpy(),
            weights.flatten().to_numpy(),
        )

    def part(self, start: int, size: int) -> _Vectors:
        offsets = self.offsets[start : start + size + 1]
        entries = slice(offsets[0], offsets[-1])
        return _Vectors(
            self.ids[start : start + size],
            offsets - offsets[0],
            self.terms[entries],
            self.weights[entries],
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))


class _Postings:
    """Inverted index over one window of items, with upper and lower weight bounds for each term."""

    def __init__(self, items: _Vectors):
        self.ids, self.size = items.ids, len(items.ids)
        self.terms, term_idx = np.unique(items.terms, return_inverse=True)
        self._keys, key_idx = np.unique(
            term_idx * self.size + items.owners(), return_inverse=True
        )
        self._weights = np.zeros(len(self._keys), np.int64)
        np.add.at(self._weights, key_idx, items.weights)
        terms, self._items = np.divmod(self._keys, self.size)
        self._starts = run_starts(terms)
        self._lengths = np.diff(self._starts, append=len(terms))
        # The bounds include 0, the implicit weight of a term that is missing from an item.
        self.highest = np.maximum.reduceat(self._weights, self._starts).clip(min=0)
        self.lowest = np.minimum.reduceat(self._weights, self._starts).clip(max=0)
        self._is_dense = self._lengths >= DENSITY_THRESHOLD * self.size
        self._dense_rows = self._is_dense.cumsum() - 1
        self._dense = np.zeros((self._is_dense.sum(), self.size), np.int64)
        is_dense = self._is_dense[terms]
        self._dense[self._dense_rows[terms[is_dense]], self._items[is_dense]] = (
            self._weights[is_dense]
        )

    def traverse(
        self,
        n_queries: int,
        query_idx: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Score every query-item pair by traversing the full posting lists of the given query terms."""
        is_dense = self._is_dense[terms]
        query_matrix = np.zeros((n_queries, len(self._dense)), np.int64)
        np.add.at(
            query_matrix,
            (query_idx[is_dense], self._dense_rows[terms[is_dense]]),
            weights[is_dense],
        )
        fits_double = (
            np.abs(query_matrix).sum(axis=1, dtype=float).max()
            * np.abs(self._dense).max(initial=0)
            < 2**52
        )
        dtype = np.float64 if fits_double else np.int64
        scores = (query_matrix.astype(dtype) @ self._dense.astype(dtype)).astype(
            np.int64
        )
        lengths = self._lengths[terms[~is_dense]]
        postings = concat_ranges(self._starts[terms[~is_dense]], lengths)
        flat_idx = (
            np.repeat(query_idx[~is_dense], lengths) * self.size + self._items[postings]
        )
        np.add.at(
            scores.ravel(),
            flat_idx,
            np.repeat(weights[~is_dense], lengths) * self._weights[postings],
        )
        return scores

    def probe(self, terms: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Look up the weight of each ``(terms[i], items[i])`` pair."""
        weights = np.zeros(len(terms), np.int64)
        is_dense = self._is_dense[terms]
        weights[is_dense] = self._dense[
            self._dense_rows[terms[is_dense]], items[is_dense]
        ]
        keys = terms[~is_dense] * self.size + items[~is_dense]
        key_idx = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        weights[~is_dense] = np.where(
            self._keys[key_idx] == keys, self._weights[key_idx], 0
        )
        return weights


def _search_shard(block: _Vectors, shard: _Vectors, k: int) -> pa.Table:
    max_l1_norm = np.bincount(block.owners(), np.abs(block.weights.astype(float))).max(
        initial=0
    )
    if max_l1_norm * np.abs(shard.weights.astype(float)).max(initial=0) >= 2**63:
        raise UnsuitableDataError(
            "The weights are so large that a score may not fit in 64 bits."
        )
    windows, start = [], 0
    while start < len(shard.ids):
        windows.append(
            _Postings(shard.part(start, min(max(start, FIRST_WINDOW), LARGEST_WINDOW)))
        )
        start += windows[-1].size

    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(block.ids), QUERY_BATCH_SIZE):
        queries = block.part(start, QUERY_BATCH_SIZE)
        top_hits = results[0]
        thresholds = np.full(len(queries.ids), NO_THRESHOLD)
        for window in windows:
            top_hits = np.hstack(
                [top_hits, _pairs_above_threshold(queries, window, thresholds)]
            )
            top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
            ranks = (
                np.arange(top_hits.shape[1])
                - np.searchsorted(top_hits[0], top_hits[0])
                + 1
            )
            thresholds[top_hits[0, ranks == k]] = top_hits[2, ranks == k]
            top_hits = top_hits[:, ranks <= k]
        results.append(np.vstack([queries.ids[top_hits[0]], top_hits[1:]]))
    return pa.table(list(np.hstack(results)), ["query_id", "item_id", "score"])


def _pairs_above_threshold(
    queries: _Vectors, window: _Postings, thresholds: np.ndarray
) -> np.ndarray:
    """Return the pairs that score above their query's threshold, as three rows: query index, item id and score.

    Windows are processed in id order, so an item that only equals the threshold loses the tie-break.
    """
    terms, weights, cum_bounds = _terms_by_bound(queries, window)
    # The non-essential terms are the prefix whose cumulative upper bound doesn't exceed the threshold.
    is_essential = cum_bounds[:, 1:] > thresholds[:, None]
    n_remaining = (~is_essential).sum(axis=1)
    essential_idx = np.nonzero(is_essential & (weights != 0))
    partial_scores = window.traverse(
        len(terms), essential_idx[0], terms[essential_idx], weights[essential_idx]
    )

    partial_thresholds = thresholds - cum_bounds[np.arange(len(terms)), n_remaining]
    rows, items = np.nonzero(partial_scores > partial_thresholds[:, None])
    scores = partial_scores[rows, items]
    n_remaining = n_remaining[rows]
    fully_scored = [np.zeros((3, 0), np.int64)]
    while len(rows):
        is_done = n_remaining == 0
        if is_done.any():
            fully_scored.append(
                np.array([rows[is_done], window.ids[items[is_done]], scores[is_done]])
            )
            rows = rows[~is_done]
            items = items[~is_done]
            scores = scores[~is_done]
            n_remaining = n_remaining[~is_done]
        n_remaining -= 1
        scores += weights[rows, n_remaining] * window.probe(
            terms[rows, n_remaining], items
        )
        keep_idx = np.flatnonzero(
            scores + cum_bounds[rows, n_remaining] > thresholds[rows]
        )
        rows = rows[keep_idx]
        items = items[keep_idx]
        scores = scores[keep_idx]
        n_remaining = n_remaining[keep_idx]
    hits = np.hstack(fully_scored)
    return hits[:, queries.ids[hits[0]] != hits[1]]


def _terms_by_bound(
    queries: _Vectors, window: _Postings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's terms in the window by ascending upper bound, their weights, and the cumulative bounds.

    Each matrix has one row per query. Cumulative bounds start at 0, and shorter rows are padded with zero weights.
    """
    in_window = np.isin(queries.terms, window.terms)
    query_idx = queries.owners()[in_window]
    col_idx = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    terms, weights = np.zeros(
        (2, len(queries.ids), col_idx.max(initial=-1) + 1), np.int64
    )
    terms[query_idx, col_idx] = np.searchsorted(window.terms, queries.terms[in_window])
    weights[query_idx, col_idx] = queries.weights[in_window]
    bounds = np.maximum(weights * window.highest[terms], weights * window.lowest[terms])
    order = bounds.argsort(axis=1)
    terms, weights, bounds = (
        np.take_along_axis(matrix, order, axis=1) for matrix in (terms, weights, bounds)
    )
    return terms, weights, np.pad(bounds.cumsum(axis=1), ((0, 0), (1, 0)))
