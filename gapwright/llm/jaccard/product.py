"""Block matrix multiplication between groups of rows, in tiles of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from gapwright.llm.jaccard.similarity import Similarity
from gapwright.operators.joins import lookup
from gapwright.runtime import checkpoint_with_size
from gapwright.session import default_task_count

BLOCK_ENTRIES = 2**18
# Fixed overhead per row, measured in entries. This also bounds the number of rows in a block.
ROW_ENTRIES = 256
PANEL_COLUMNS = 2048


def multiply(
    matrix: DataFrame, members: DataFrame, pairs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find the links between the rows of each pair of groups, ``left`` and ``right``.

    ``members`` maps each row to the ``node`` that represents it in the result. Instead of emitting every pair, a tile
    maps each linked ``node`` to the ``first`` node of its connected component in that tile, which is in the left group.
    """

    def find_components(tile: pa.Table) -> pa.Table:
        tile, left, right, _ = find_linked_rows(tile, similarity)
        nodes = tile["node"].to_numpy()
        roots = nodes[_first_reachable(len(nodes), left, right)]
        return pa.table({"node": nodes[nodes != roots], "first": roots[nodes != roots]})

    return group_by_tile(matrix, members, pairs, ["row", "node"]).applyInArrow(
        find_components, "node long, first long"
    )


def group_by_tile(
    matrix: DataFrame, members: DataFrame, pairs: DataFrame, member_cols: list[str]
) -> GroupedData:
    """Group rows by tile, with their ``side``, ``size`` and ``grams`` plus ``member_cols`` from ``members``.

    ``members`` holds the ``size`` and ``group`` of each ``row``. Groups of any size are split into blocks, and a pair
    of groups produces one tile per pair of blocks. Each pair must satisfy ``left <= right``.
    """
    weight = F.sum(col("size") + ROW_ENTRIES)
    groups = checkpoint_with_size(
        members.groupBy("group").agg(
            least(ceil(weight / BLOCK_ENTRIES), count("*")).alias("n")
        )
    )
    tiles = pairs
    for side in ("left", "right"):
        with_block_counts = lookup(
            tiles.withColumn("group", col(side)), groups, ["group"]
        ).where("n IS NOT NULL")
        blocks = with_block_counts.withColumn(
            "number", explode(sequence(lit(0), col("n") - 1))
        )
        tiles = blocks.withColumn(side, struct("group", "number")).select(
            "left", "right"
        )

    tile = xxhash64("left", "right").alias("tile")
    tile_map = tiles.where("left <= right").select(
        tile, posexplode(array("left", "right")).alias("side", "block")
    )
    block = struct("group", pmod("row", "n").alias("number")).alias("block")
    tile_members = (
        lookup(members, groups, ["group"])
        .select(*member_cols, block)
        .join(tile_map, "block")
        .drop("block")
    )
    rows = tile_members.join(matrix.select("row", "size", "grams"), "row")
    return rows.repartition(default_task_count(matrix.sparkSession), "tile").groupBy(
        "tile"
    )


def find_linked_rows(
    tile: pa.Table, similarity: Similarity
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted tile and the left index, right index and overlap of each linked pair of distinct rows in it."""
    tile = tile.sort_by([("side", "ascending"), ("row", "ascending")])
    rows = tile["row"].to_numpy()
    sizes = tile["size"].to_numpy()
    n_left = len(rows) - tile["side"].to_numpy().sum()
    overlaps = overlap_counts(tile["grams"].combine_chunks(), n_left)
    is_link = similarity.links(overlaps, sizes[:n_left, None], sizes[n_left:])
    is_diagonal = np.array_equal(rows[:n_left], rows[n_left:])
    left, right = np.nonzero(np.triu(is_link, 1) if is_diagonal else is_link)
    return tile, left, right if is_diagonal else right + n_left, overlaps[left, right]


def overlap_counts(rows: pa.ListArray, n_left: int) -> np.ndarray:
    """Multiply the first ``n_left`` sparse rows by the transpose of the remaining rows.

    Only columns present on both sides are used. They are multiplied one panel at a time and the counts are summed.
    """
    row_idx = rows.value_parent_indices().to_numpy()
    grams, col_idx = np.unique(rows.flatten().to_numpy(), return_inverse=True)
    on_side = np.zeros((2, len(grams)), bool)
    on_side[(row_idx >= n_left).view(np.uint8), col_idx] = True
    is_common = on_side.all(axis=0)
    row_idx = row_idx[is_common[col_idx]]
    col_idx = (is_common.cumsum() - 1)[col_idx[is_common[col_idx]]]

    overlaps = np.zeros((n_left, len(rows) - n_left), np.int64)
    n_common = is_common.sum()
    for start in range(0, n_common, PANEL_COLUMNS):
        in_panel = (col_idx >= start) & (col_idx < start + PANEL_COLUMNS)
        panel = np.zeros((len(rows), min(PANEL_COLUMNS, n_common - start)), np.float32)
        panel[row_idx[in_panel], col_idx[in_panel] - start] = 1
        overlaps += (panel[:n_left] @ panel[n_left:].T).astype(np.int64)
    return overlaps


def _first_reachable(n_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(n_rows)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
