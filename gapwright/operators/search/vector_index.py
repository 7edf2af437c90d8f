"""Top-k inner product search over unit-length (or zero) vectors.

Items have ``item_id`` and ``vector``. Queries have ``query_id``, ``vector`` and ``excluded``, a list of at most
``max_excluded`` item ids to omit from their results. Each task scores by matrix multiplication and emits only the top
matches per query. Duplicate item and query vectors are collapsed before scoring to avoid redundant work.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from gapwright.functions.draws import uniform
from gapwright.operators.arrays import to_matrix
from gapwright.operators.joins import lookup
from gapwright.operators.search.block_vectors import ItemBlock
from gapwright.operators.search.vector_cells import (
    MAX_CELLS,
    VectorCells,
    match_list_type,
)
from gapwright.runtime import SizedTable, broadcast, checkpoint, checkpoint_with_size
from gapwright.session import (
    get_broadcast_threshold,
    get_max_group_rows,
    task_count_for_rows,
)


@dataclass(frozen=True)
class ProbeSettings:
    """Settings for the trade-off between recall and cost in approximate search.

    Queries probe just enough cells to reach roughly the target ``recall``, calibrated by an exact search on a sample
    of about ``n_trial_queries``. A vector repeated in more than ``popular_share`` of all queries is searched exactly,
    because a single miss would affect all of them. Set ``popular_share`` to 1 to disable this.
    """

    recall: float = 0.95
    n_trial_queries: int = 400
    popular_share: float = 0.001


class VectorIndex(ABC):
    """An index of item vectors that is built once and reused across searches."""

    def __init__(self, k: int, max_excluded: int):
        self._k, self._n_matches = k, k + max_excluded

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's top k as ``query_id``, ``rank``, ``item_id`` and ``score``. Break ties by lowest id."""
        allowed = "filter(matches, found -> array_contains(excluded, found.item_id) IS NOT TRUE)"
        exploded = self._with_matches(queries).selectExpr(
            "query_id", f"posexplode(slice({allowed}, 1, {self._k}))"
        )
        return exploded.selectExpr(
            "query_id",
            "pos + 1 AS rank",
            "col.item_id AS item_id",
            "0 - col.loss AS score",
        )

    @abstractmethod
    def _with_matches(self, queries: DataFrame) -> DataFrame:
        """Add a sorted ``matches`` column with enough entries that k remain after exclusions."""


def exact_index(items: DataFrame, k: int, max_excluded: int) -> VectorIndex:
    """Build an exact top-k index: broadcast if the items fit within the broadcast threshold, clustered otherwise."""
    item_table = _drop_excess_duplicates(items, k + max_excluded)
    if item_table.n_rows == 0 or item_table.n_bytes <= get_broadcast_threshold(
        items.sparkSession
    ):
        return _BroadcastIndex(item_table, k, max_excluded)
    n_cells = math.ceil(16 * item_table.n_rows / get_max_group_rows(items.sparkSession))
    return _PrunedIndex(VectorCells.of(item_table, n_cells), k, max_excluded)


def approximate_index(
    items: DataFrame,
    k: int,
    max_excluded: int,
    probing: ProbeSettings = ProbeSettings(),
) -> VectorIndex:
    """Build an inverted-file (IVF) index that probes only the cells nearest to each query."""
    item_table = _drop_excess_duplicates(items, k + max_excluded)
    if item_table.n_rows == 0:
        return _BroadcastIndex(item_table, k, max_excluded)
    return _ProbingIndex(
        VectorCells.of(item_table, math.isqrt(item_table.n_rows)),
        k,
        max_excluded,
        probing,
    )


def _drop_excess_duplicates(items: DataFrame, n_matches: int) -> SizedTable:
    """Keep the ``n_matches`` lowest ids per distinct vector, since the rest can never appear in a result."""
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("item_id")
    )
    filtered = items.withColumn("copy_no", row_number).where(
        col("copy_no") <= n_matches
    )
    return checkpoint_with_size(filtered.select("item_id", "vector"))


class _BroadcastIndex(VectorIndex):
    """Clusters the items once and broadcasts them to avoid shuffling the queries."""

    def __init__(self, items: SizedTable, k: int, max_excluded: int):
        super().__init__(k, max_excluded)
        self._match_list = match_list_type(items.frame)
        self._shared = (
            broadcast(items.frame.sparkSession, ItemBlock(items.frame.toArrow()))
            if items.n_rows
            else None
        )

    def _with_matches(self, queries: DataFrame) -> DataFrame:
        broadcast_items = self._shared
        n_matches = self._n_matches
        unmatched = queries.drop("vector").withColumn(
            "matches", lit(None).cast(self._match_list)
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = broadcast_items.value.best(
                    to_matrix(batch["vector"]), n_matches
                )
                yield batch.drop_columns("vector").append_column("matches", matches)

        return (
            queries.mapInArrow(search_batches, unmatched.schema)
            if broadcast_items
            else unmatched
        )


class _ClusteredIndex(VectorIndex):
    """An index partitioned into cells. Each distinct query vector is shuffled to the cells it needs to search."""

    def __init__(self, cells: VectorCells, k: int, max_excluded: int):
        super().__init__(k, max_excluded)
        self._cells = cells

    def _with_matches(self, queries: DataFrame) -> DataFrame:
        # Prefix the key with a hash, which Spark sorts much faster than an array.
        hashed = checkpoint_with_size(queries.withColumn("hash", xxhash64("vector")))
        key = ["hash", "vector"]
        vectors = hashed.frame.groupBy(*key).agg(
            F.min("query_id").alias("query_id"),
            ((count("*") - 1) / hashed.n_rows).alias("repeat_share"),
        )
        distinct = checkpoint_with_size(
            vectors.repartition(
                task_count_for_rows(queries.sparkSession, hashed.n_rows)
            )
        )
        matched = distinct.frame.join(self._matches(distinct).hint("merge"), "query_id")
        return lookup(hashed.frame, matched.select(*key, "matches"), key)

    @abstractmethod
    def _matches(self, queries: SizedTable) -> DataFrame:
        """Return ``query_id`` and ``matches`` for deduplicated query vectors."""

    def _first_matches(self, queries: DataFrame) -> DataFrame:
        return self._merged(
            self._cells.answers(
                queries.withColumn("to_beat", lit(-math.inf)), self._n_matches
            )
        )

    def _merged(self, block_matches: DataFrame) -> DataFrame:
        """Merge the per-block matches into the overall top matches for each query."""
        top_matches = F.slice(
            sort_array(flatten(collect_list("matches"))), 1, self._n_matches
        )
        return block_matches.groupBy("query_id").agg(top_matches.alias("matches"))


class _PrunedIndex(_ClusteredIndex):
    """Exact index that takes a score threshold from the nearest cell and prunes the cells that cannot reach it.

    If too many cells remain, as with poorly clustered vectors, the query falls back to a full scan in a few large
    blocks instead of being replicated to each cell.
    """

    def _matches(self, queries: SizedTable) -> DataFrame:
        assigned = checkpoint(
            queries.frame.withColumn(
                "cells", self._cells.nearest(lit(1), self._n_matches)
            )
        )
        first_pass = checkpoint(self._first_matches(assigned))
        min_score = coalesce(
            -get("matches", self._n_matches - 1)["loss"], lit(-math.inf)
        )
        second_pass = assigned.join(first_pass.hint("merge"), "query_id").withColumns(
            {
                "to_beat": min_score,
                "cells": array_except(self._cells.promising(min_score), "cells"),
            }
        )
        second_pass = checkpoint(second_pass)
        needs_full_scan = size("cells") > self._cells.n_large_blocks
        pruned = second_pass.where(~needs_full_scan)
        cell_matches = pruned.select(*first_pass.columns).unionByName(
            self._cells.answers(pruned, self._n_matches)
        )
        full_scan_matches = self._cells.answers_from_all(
            second_pass.where(needs_full_scan), self._n_matches
        )
        return self._merged(cell_matches.unionByName(full_scan_matches))


class _ProbingIndex(_ClusteredIndex):
    """Approximate index that probes a fixed number of nearest cells per query, calibrated on a sample of queries."""

    def __init__(
        self, cells: VectorCells, k: int, max_excluded: int, probing: ProbeSettings
    ):
        super().__init__(cells, k, max_excluded)
        self._probing = probing

    def _matches(self, queries: SizedTable) -> DataFrame:
        is_popular = col("repeat_share") > self._probing.popular_share
        n_probes = when(is_popular, MAX_CELLS).otherwise(
            self._n_probes(queries) if queries.n_rows else 1
        )
        return self._first_matches(
            queries.frame.withColumn(
                "cells", self._cells.nearest(n_probes, self._n_matches)
            )
        )

    def _n_probes(self, queries: SizedTable) -> int:
        """Estimate the number of probes needed for the target recall from an exact search on sampled queries."""
        is_sampled = (
            uniform(["query_id"], 0, "calibration")
            < self._probing.n_trial_queries / queries.n_rows
        )
        sample = to_matrix(queries.frame.where(is_sampled).toArrow()["vector"])
        n_matches = self._n_matches

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_matches = ItemBlock(batch).best(sample, n_matches)
                yield pa.record_batch(
                    {"row": np.arange(len(sample)), "matches": batch_matches}
                )

        # Only the cell of each match is needed here, so use it as the item id.
        items = self._cells.items.frame.selectExpr("cell AS item_id", "vector")
        matches = items.mapInArrow(
            search_batches,
            f"row bigint, matches {match_list_type(items).simpleString()}",
        )
        rank = F.row_number().over(Window.partitionBy("row").orderBy("loss", "item_id"))
        top_k = (
            matches.selectExpr("row", "inline(matches)")
            .withColumn("place", rank)
            .where(f"place <= {n_matches}")
        )
        sims = sample @ self._cells.centres.T
        cell_ranks = [
            1 + np.count_nonzero(sims[row] > sims[row, cell])
            for row, _, cell, _ in top_k.collect()
        ]
        return int(np.quantile(cell_ranks, self._probing.recall, method="higher"))
