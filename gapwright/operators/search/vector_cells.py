"""Partition a vector table that is too large for one task into cells around trained centroids."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit
from pyspark.sql.types import ArrayType, FloatType, StructType

from gapwright.operators.arrays import row_slices, to_lists, to_matrix
from gapwright.operators.search.block_vectors import ItemBlock
from gapwright.operators.search.blocks import (
    CellTable,
    choose_block_sizes,
    search_cells,
)
from gapwright.operators.search.centres import (
    to_angles,
    may_contain_match,
    find_nearest_centroids,
    train_centroids,
)
from gapwright.runtime import SizedTable, checkpoint, checkpoint_with_size
from gapwright.session import get_max_group_rows, get_parallelism

# Caps the number of centroids that each task holds. Oversized cells are salted.
MAX_CELLS = 16_384
# Caps the vector data on each side of a block, regardless of dimension and precision.
BYTES_PER_SIDE = 64 * 1024 * 1024
QUERY_COLUMNS = ("query_id", "vector", "to_beat")


def match_list_type(items: DataFrame) -> ArrayType:
    """Return the data type of the ``matches`` column. ``loss`` is the negated score, so the best match sorts first."""
    return ArrayType(
        StructType()
        .add("loss", "double")
        .add("item_id", items.schema["item_id"].dataType)
    )


@dataclass(frozen=True)
class VectorCells:
    """Items partitioned by nearest unit-length centroid. ``radii`` holds each cell's maximum centroid-to-item angle."""

    items: CellTable
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, items: SizedTable, n_cells: int) -> VectorCells:
        """Train centroids and assign each item to the cell of its nearest one."""
        centres = train_centroids(items, min(n_cells, MAX_CELLS))

        def assign_cells(vectors):
            cells, similarities = find_nearest_centroids(to_matrix(vectors), centres)
            return pa.StructArray.from_arrays(
                [cells.astype(np.int32), to_angles(similarities)], ["cell", "angle"]
            )

        assigned = items.frame.withColumn(
            "place", arrow_udf(assign_cells, "cell int, angle double")("vector")
        )
        checkpointed = checkpoint(assigned.select("item_id", "vector", "place.*"))
        sizes, radii = {}, np.zeros(len(centres))
        for cell, size, radius in (
            checkpointed.groupBy("cell").agg(count("*"), F.max("angle")).collect()
        ):
            sizes[cell], radii[cell] = size, radius
        return cls(
            CellTable(checkpointed.drop("angle"), ["item_id"], sizes), centres, radii
        )

    def nearest(self, n_probes: Column, min_items: int) -> Column:
        """Return each query's ``n_probes`` nearest cells, adding more as needed to cover ``min_items`` items."""
        sizes = np.array(
            [self.items.sizes.get(cell, 0) for cell in range(len(self.centres))]
        )

        def build_probe_mask(
            similarities: np.ndarray, probes: np.ndarray
        ) -> np.ndarray:
            order = np.argsort(-similarities, axis=1, kind="stable")
            sorted_mask = (np.arange(len(sizes)) < probes) | (
                sizes[order].cumsum(axis=1) - sizes[order] < min_items
            )
            mask = np.empty(similarities.shape, bool)
            np.put_along_axis(mask, order, sorted_mask, axis=1)
            return mask

        return self._chosen(build_probe_mask, n_probes)

    def promising(self, to_beat: Column) -> Column:
        """Return the cells that may contain an item with a score of at least ``to_beat``."""
        radii = self.radii
        return self._chosen(
            lambda sims, scores: may_contain_match(
                to_angles(sims), radii, to_angles(scores)
            ),
            to_beat,
        )

    def answers(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id`` and the top k ``matches`` scoring at least ``to_beat`` per block of its ``cells``."""
        query_cells = CellTable.visiting(
            queries.select(*QUERY_COLUMNS, "cells"), ["query_id"]
        )
        # A block may have to score all its pairs, so use a lower row limit than for other groups.
        return _answers(
            query_cells, self.items, k, self._block_rows(4), self._block_rows(8)
        )

    @property
    def n_large_blocks(self) -> int:
        """The minimum number of times ``answers_from_all`` replicates a query."""
        return math.ceil(sum(self.items.sizes.values()) / self._block_rows())

    def answers_from_all(self, queries: DataFrame, k: int) -> DataFrame:
        """Like ``answers``, but search all items with a blocked cross join that minimizes replication."""
        query_table = checkpoint_with_size(queries.select(*QUERY_COLUMNS))
        n_items = sum(self.items.sizes.values())
        all_items = CellTable(
            self.items.frame.withColumn("cell", lit(0)), self.items.key, {0: n_items}
        )
        sizes = choose_block_sizes(
            n_items,
            max(query_table.n_rows, 1),
            self._block_rows(),
            get_parallelism(queries.sparkSession),
        )
        return _answers(
            CellTable.single(query_table, ["query_id"]), all_items, k, *sizes
        )

    def _block_rows(self, blocks_per_group: int = 1) -> int:
        """Return the maximum number of vectors on each side of a block."""
        df = self.items.frame
        vector_bytes = self.centres.shape[1] * (
            4 if df.schema["vector"].dataType.elementType == FloatType() else 8
        )
        return max(
            min(
                get_max_group_rows(df.sparkSession) // blocks_per_group,
                BYTES_PER_SIDE // vector_bytes,
            ),
            1,
        )

    def _chosen(
        self, mask_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], threshold: Column
    ) -> Column:
        """Return the cells that ``mask_fn`` selects, given query-centroid similarities and a per-query threshold."""
        centres = self.centres

        def select_cells(vectors, thresholds):
            matrix, cell_lists = to_matrix(vectors), []
            for chunk in row_slices(len(matrix), len(centres)):
                mask = mask_fn(
                    matrix[chunk] @ centres.T, thresholds[chunk].to_numpy()[:, None]
                )
                cell_lists.append(
                    to_lists(
                        pa.array(np.nonzero(mask)[1], pa.int32()), mask.sum(axis=1)
                    )
                )
            return pa.concat_arrays(cell_lists)

        return arrow_udf(select_cells, "array<int>")("vector", threshold)


def _answers(
    queries: CellTable,
    items: CellTable,
    k: int,
    items_per_block: int,
    queries_per_block: int,
) -> DataFrame:
    def search_block(
        batches: Iterable[pa.RecordBatch], item_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        block = ItemBlock(item_batch)
        for batch in batches:
            matches = block.best(
                to_matrix(batch["vector"]), k, batch["to_beat"].to_numpy()
            )
            yield pa.record_batch({"query_id": batch["query_id"], "matches": matches})

    schema = StructType([queries.frame.schema["query_id"]]).add(
        "matches", match_list_type(items.frame)
    )
    return search_cells(
        queries, items, search_block, schema, items_per_block, queries_per_block
    )
