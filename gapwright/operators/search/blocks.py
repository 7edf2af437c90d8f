"""Cogroup queries and candidates into bounded-size blocks. Shared by all nearest-neighbour searches.

A search first partitions both sides into cells. Skewed cells are then salted on whichever side is large, so each
task holds a bounded number of rows while every query is still compared with every candidate in its cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, pmod
from pyspark.sql.types import StructType

from gapwright.operators.arrays import rebatch
from gapwright.runtime import SizedTable, checkpoint, local_table
from gapwright.session import MAX_TASKS, get_parallelism

QUERIES_PER_BATCH = 30_000
# Each block replicates and indexes its candidates. It takes at least this many queries to amortize that cost.
MIN_QUERIES_PER_BLOCK = 128

# Searches the candidates of one block for each batch of queries.
BlockSearchFn = Callable[
    [Iterable[pa.RecordBatch], pa.RecordBatch], Iterator[pa.RecordBatch]
]


@dataclass(frozen=True)
class CellTable:
    """A materialized DataFrame with an int ``cell`` column, plus its key columns and the row count per cell.

    Every search caps its number of cells, which bounds the per-cell metadata that is collected and broadcast.
    """

    frame: DataFrame
    key: Sequence[str]
    sizes: Mapping[int, int]

    @classmethod
    def single(cls, table: SizedTable, key: Sequence[str]) -> CellTable:
        """Assign all rows to a single cell."""
        return cls(
            table.frame.withColumn("cell", lit(0)),
            key,
            {0: table.n_rows} if table.n_rows else {},
        )

    @classmethod
    def visiting(cls, df: DataFrame, key: Sequence[str]) -> CellTable:
        """Checkpoint ``df`` and explode its ``cells`` array into one row per cell."""
        exploded = checkpoint(df).withColumn("cell", explode("cells")).drop("cells")
        return cls(exploded, key, dict(exploded.groupBy("cell").count().collect()))


def choose_block_sizes(
    n_candidates: int, n_queries: int, max_rows: int, cores: int
) -> tuple[int, int]:
    """Return the candidate and query counts per block, up to ``max_rows``, that minimize cross-join replication.

    Each side is replicated once per slice of the other. The block count is a multiple of ``cores``, so no core idles.
    """
    min_slices = math.ceil(n_candidates / max_rows), math.ceil(n_queries / max_rows)
    grids = (
        grid
        for grid in product(*(range(n, n + cores) for n in min_slices))
        if math.prod(grid) % cores == 0
    )
    candidate_slices, query_slices = min(
        grids, key=lambda grid: grid[0] * n_queries + grid[1] * n_candidates
    )
    return math.ceil(n_candidates / candidate_slices), math.ceil(
        n_queries / query_slices
    )


def search_cells(
    queries: CellTable,
    candidates: CellTable,
    search_fn: BlockSearchFn,
    schema: StructType,
    candidates_per_block: int,
    queries_per_block: int,
) -> DataFrame:
    """Compare each query with all candidates in its cell. A query gets one result per block it is replicated to."""
    spark = queries.frame.sparkSession
    cells = sorted(queries.sizes.keys() & candidates.sizes.keys())
    n_queries = sum(
        queries.sizes[cell] * math.ceil(candidates.sizes[cell] / candidates_per_block)
        for cell in cells
    )
    queries_per_core = math.ceil(n_queries / get_parallelism(spark))
    queries_per_block = max(
        min(queries_per_core, queries_per_block), MIN_QUERIES_PER_BLOCK
    )

    # Number the blocks by descending cell cost so that round-robin assignment balances the tasks.
    grids, n_blocks, n_candidates = [], 0, 0
    for cell in sorted(
        cells, key=lambda cell: -queries.sizes[cell] * candidates.sizes[cell]
    ):
        query_salts = math.ceil(queries.sizes[cell] / queries_per_block)
        candidate_salts = math.ceil(candidates.sizes[cell] / candidates_per_block)
        grids.append((cell, n_blocks, query_salts, candidate_salts))
        n_blocks += query_salts * candidate_salts
        n_candidates += query_salts * candidates.sizes[cell]
    layout = broadcast(
        local_table(
            spark,
            grids,
            "cell int, first_block int, query_salts int, candidate_salts int",
        )
    )
    n_tasks = max(
        get_parallelism(spark),
        round(n_queries / queries_per_block),
        n_candidates // candidates_per_block,
    )

    def group_blocks(table: CellTable, side: str, other_side: str) -> GroupedData:
        # Both sides often derive from the same table. Fresh aliases avoid ambiguous column references.
        columns = [
            col(name).alias(name) for name in table.frame.columns if name != "cell"
        ]
        return (
            table.frame.join(layout, "cell")
            .withColumn(f"{side}_salt", pmod(F.hash(*table.key), f"{side}_salts"))
            .withColumn(
                f"{other_side}_salt",
                expr(f"explode(sequence(0, {other_side}_salts - 1))"),
            )
            .withColumn(
                "block",
                expr("first_block + query_salt * candidate_salts + candidate_salt"),
            )
            .select("block", *columns)
            .repartitionById(min(n_tasks, max(n_blocks, 1), MAX_TASKS), "block")
            .groupBy("block")
        )

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and candidate_table.num_rows):
            return pa.table({})
        batches = rebatch(
            query_table.drop_columns("block").to_batches(QUERIES_PER_BATCH),
            QUERIES_PER_BATCH,
        )
        return pa.Table.from_batches(
            list(search_fn(batches, pa.concat_batches(candidate_table.to_batches())))
        )

    blocks = group_blocks(queries, "query", "candidate").cogroup(
        group_blocks(candidates, "candidate", "query")
    )
    return blocks.applyInArrow(search_block, schema)
