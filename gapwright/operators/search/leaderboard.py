"""Vectorized running top-k for many queries, updated as a task processes each group of candidates."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from gapwright.operators.arrays import to_lists


class TopKAccumulator:
    """Tracks the k lowest-loss candidates for each query. Ties are broken by the lower candidate index.

    ``limits`` holds each query's maximum loss for new candidates, which is ``tie_margin`` above its k-th loss.
    """

    def __init__(self, limits: np.ndarray, k: int, tie_margin: float = 0.0):
        self.limits = limits + tie_margin
        self._k, self._tie_margin = k, tie_margin
        self._losses = np.full((len(limits), k), np.inf)
        self._candidates = np.full((len(limits), k), -1)

    def shortlist(
        self, queries: np.ndarray, losses: np.ndarray, error: np.ndarray | float
    ) -> tuple[np.ndarray, ...]:
        """Return query and column indices of possible top-k entries, given ``losses`` accurate to within ``error``."""
        cutoff = self.limits[queries]
        if losses.shape[1] > self._k:
            cutoff = np.minimum(
                cutoff,
                np.partition(losses, self._k - 1)[:, self._k - 1] + self._tie_margin,
            )
        rows, columns = np.nonzero(losses <= (cutoff + 2 * error)[:, None])
        return queries[rows], columns

    def enter(
        self, queries: np.ndarray, candidates: np.ndarray, losses: np.ndarray
    ) -> None:
        """Merge candidates into the running top k using their exact losses."""
        affected = np.unique(queries)
        queries = np.concatenate([np.repeat(affected, self._k), queries])
        candidates = np.concatenate([self._candidates[affected].ravel(), candidates])
        losses = np.concatenate([self._losses[affected].ravel(), losses])
        order = np.lexsort((candidates, losses, queries))
        top_k = order[
            np.searchsorted(queries[order], affected)[:, None] + np.arange(self._k)
        ]
        self._candidates[affected], self._losses[affected] = (
            candidates[top_k],
            losses[top_k],
        )
        self.limits[affected] = np.minimum(
            self.limits[affected], losses[top_k[:, -1]] + self._tie_margin
        )

    def winners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, candidate and loss of each top-k entry, ordered by query and then by ascending loss."""
        is_filled = self._candidates >= 0
        return (
            np.nonzero(is_filled)[0],
            self._candidates[is_filled],
            self._losses[is_filled],
        )

    def by_query(self, fields: Mapping[str, np.ndarray | pa.Array]) -> pa.ListArray:
        """Group ``fields``, which are aligned with ``winners``, into one list of structs per query."""
        return to_lists(
            pa.record_batch(fields).to_struct_array(),
            (self._candidates >= 0).sum(axis=1),
        )
