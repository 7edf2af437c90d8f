"""Task-local vector search: find the top-k items in one block for batches of queries."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapwright.operators.arrays import to_matrix
from gapwright.operators.search.centres import (
    to_angles,
    may_contain_match,
    find_nearest_centroids,
    estimate_local_centroids,
)
from gapwright.operators.search.leaderboard import TopKAccumulator

ITEMS_PER_CLUSTER = 256
# Limits how many query-to-centroid angles and scores a task holds in memory at once.
QUERIES_PER_PASS = 15_000
# Error tolerance for an inner product of unit vectors computed in single precision.
APPROX_SCORE_TOLERANCE = 1e-5


class ItemBlock:
    """An index of items with ``item_id`` and ``vector``, in small clusters of which a query can usually prune most."""

    def __init__(self, items: pa.RecordBatch | pa.Table):
        # The vectors keep their original order and dtype. Only the IDs are sorted, and their ranks break ties.
        ids = pa.table(items)["item_id"].combine_chunks()
        order = pc.sort_indices(ids).to_numpy()
        self._ids = ids.take(order)
        self._ranks = order.argsort()
        self._vectors = to_matrix(items["vector"], None)
        self._centres = estimate_local_centroids(
            self._vectors, math.ceil(len(items) / ITEMS_PER_CLUSTER)
        )
        clusters, similarities = find_nearest_centroids(self._vectors, self._centres)
        # Split large clusters into concentric rings, each with its own maximum angle to the centroid.
        self._rings = []
        for cluster in np.unique(clusters):
            members = np.flatnonzero(clusters == cluster)
            outermost_first = members[similarities[members].argsort()]
            for ring in np.array_split(
                outermost_first, max(len(members) // ITEMS_PER_CLUSTER, 1)
            ):
                self._rings.append((cluster, to_angles(similarities[ring[0]]), ring))

    def best(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray | None = None
    ) -> pa.ListArray:
        """Return each query's top-k items that score at least its ``min_scores`` entry.

        Results are (loss, item_id) pairs, where the loss is the negated score.
        """
        query_bytes = queries.view(f"V{queries[0].nbytes}").ravel()
        _, unique_indices, inverse_indices = np.unique(
            query_bytes, return_index=True, return_inverse=True
        )
        max_losses = (
            np.full(len(queries), np.inf) if min_scores is None else -min_scores
        )
        # Batch queries by nearest cluster, because queries in the same cluster scan mostly the same rings.
        query_clusters, _ = find_nearest_centroids(
            queries[unique_indices], self._centres
        )
        order = query_clusters.argsort()
        batches = np.array_split(order, math.ceil(len(order) / QUERIES_PER_PASS))
        results = [
            self._best(
                queries[unique_indices[batch]],
                query_clusters[batch],
                k,
                max_losses[unique_indices[batch]],
            )
            for batch in batches
        ]
        return pa.concat_arrays(results).take(order.argsort()[inverse_indices])

    def _best(
        self,
        queries: np.ndarray,
        query_clusters: np.ndarray,
        k: int,
        max_losses: np.ndarray,
    ) -> pa.ListArray:
        top_k = TopKAccumulator(max_losses, k)
        negated_queries = -queries.astype(np.float32)
        centroid_angles = -self._centres.astype(np.float32) @ negated_queries.T
        for similarities in centroid_angles:
            similarities[:] = to_angles(similarities)
        # Search each query's nearest cluster first, because it is the most likely to tighten the pruning threshold.
        for is_nearest_pass in (True, False):
            search_radii = to_angles(-top_k.limits)
            for cluster, radius, ring in self._rings:
                in_current_pass = (query_clusters == cluster) == is_nearest_pass
                rows = np.flatnonzero(
                    in_current_pass
                    & may_contain_match(centroid_angles[cluster], radius, search_radii)
                )
                if not len(rows):
                    continue
                approx_losses = (
                    negated_queries[rows] @ self._vectors[ring].astype(np.float32).T
                )
                has_candidates = (
                    approx_losses.min(axis=1)
                    <= top_k.limits[rows] + APPROX_SCORE_TOLERANCE
                )
                rows, positions = top_k.shortlist(
                    rows[has_candidates],
                    approx_losses[has_candidates],
                    APPROX_SCORE_TOLERANCE,
                )
                candidates = ring[positions]
                top_k.enter(
                    rows,
                    self._ranks[candidates],
                    -(queries[rows] * self._vectors[candidates]).sum(axis=1),
                )
        _, item_ranks, losses = top_k.winners()
        return top_k.by_query({"loss": losses, "item_id": self._ids.take(item_ranks)})
