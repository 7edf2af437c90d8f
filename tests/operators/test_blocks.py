import pyarrow as pa
from pyspark.sql.types import StructType

from gapwright.operators.search.blocks import CellTable, search_cells
from tests.support import to_pandas


def test_skewed_cell_is_split_without_losing_candidate_pairs(spark):
    def count_block_rows(batches, candidates):
        (queries,) = batches
        sizes = {
            "n_candidates": [len(candidates)] * len(queries),
            "n_queries": [len(queries)] * len(queries),
        }
        yield pa.record_batch({"id": queries["id"], **sizes})

    queries = CellTable.visiting(
        spark.range(2020).selectExpr("id", "array(int(id div 2000), 7) AS cells"),
        ["id"],
    )
    candidates = CellTable.visiting(
        spark.range(1005).selectExpr("id", "array(int(id div 1000)) AS cells"), ["id"]
    )
    schema = StructType.fromDDL("id bigint, n_candidates bigint, n_queries bigint")
    block_sizes = to_pandas(
        search_cells(queries, candidates, count_block_rows, schema, 250, 200)
    )
    assert (
        block_sizes.groupby("id").n_candidates.sum().tolist()
        == [1000] * 2000 + [5] * 20
    )
    assert (
        block_sizes.n_candidates.max() < 1.3 * 250
        and block_sizes.n_queries.max() < 1.3 * 200
    )
