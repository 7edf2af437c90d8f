import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from gapwright.operators.arrays import from_matrix
from gapwright.operators.search import vector_cells
from gapwright.operators.search.block_vectors import ItemBlock
from gapwright.operators.search.blocks import (
    CellTable,
    choose_block_sizes,
    search_cells,
)
from gapwright.operators.search.encoders import TokenVectorEncoder, TransformerEncoder
from gapwright.operators.search.vector_index import approximate_index, exact_index
from gapwright.runtime import checkpoint_with_size
from gapwright.session import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from tests.operators.tiny_model import write_model
from tests.support import from_columns, peak_megabytes, settings, to_pandas, tuples


def clustered_vectors(n_vectors):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(12, 16))[rng.integers(0, 12, n_vectors)] + rng.normal(
        0, 0.4, (n_vectors, 16)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def search_neighbours(spark, make_index, vectors, k):
    items = from_columns(
        spark, item_id=np.arange(len(vectors)), vector=vectors.tolist()
    ).repartition(3)
    queries = items.selectExpr(
        "item_id AS query_id", "vector", "array(item_id) AS excluded"
    )
    return make_index(items, k, 1).search(queries)


def pairwise_scores(vectors):
    scores = (vectors[:, None] * vectors).sum(axis=2)
    np.fill_diagonal(scores, -np.inf)
    return scores


def test_exact_search_matches_brute_force_with_duplicate_and_zero_vectors(
    spark, either_plan
):
    vectors = clustered_vectors(300)
    vectors[::3], vectors[[4, 8]] = vectors[0], 0
    neighbours = to_pandas(
        search_neighbours(spark, exact_index, vectors, 3), "query_id", "rank"
    )
    scores = pairwise_scores(vectors)
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    np.testing.assert_array_equal(neighbours.item_id.unstack(), expected_ids)
    np.testing.assert_allclose(
        neighbours.score.unstack(),
        np.take_along_axis(scores, expected_ids, 1),
        atol=1e-12,
    )


def test_query_replication_is_bounded_when_pruning_is_ineffective(spark, monkeypatch):
    vectors = np.random.default_rng(9).normal(size=(800, 64))
    replica_counts = []
    original_answers = vector_cells._answers
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def record_replica_counts(queries, items, k, items_per_block, queries_per_block):
        replica_counts.extend(
            n * np.ceil(items.sizes.get(cell, 0) / items_per_block)
            for cell, n in queries.sizes.items()
        )
        return original_answers(queries, items, k, items_per_block, queries_per_block)

    monkeypatch.setattr(vector_cells, "_answers", record_replica_counts)
    with settings(spark, {GROUP_ROWS_SETTING: 400, BROADCAST_BYTES_SETTING: 0}):
        neighbours = to_pandas(
            search_neighbours(spark, exact_index, vectors, 3), "query_id", "rank"
        )
    np.testing.assert_array_equal(
        neighbours.item_id.unstack(),
        np.argsort(-pairwise_scores(vectors), axis=1)[:, :3],
    )
    assert sum(replica_counts) <= 3 * 800


def test_block_search_prunes_clusters_without_losing_matches():
    vectors = clustered_vectors(3200)
    vectors[[7, 8]], vectors[[9, 3001]] = vectors[3000], 0
    items = vectors[:3000]
    queries = np.vstack([vectors[3000:], -vectors[:5], vectors[3000:3002]])
    neighbours = ItemBlock(
        pa.table({"item_id": np.arange(3000), "vector": items.tolist()})
    ).best(queries, 4)
    expected_ids = np.argsort(
        -(queries[:, None] * items).sum(axis=2), axis=1, kind="stable"
    )[:, :4]
    assert [
        [match["item_id"] for match in matches] for matches in neighbours.to_pylist()
    ] == expected_ids.tolist()


@pytest.mark.parametrize("clustered", [True, False])
def test_approximate_search_meets_recall_target_on_clustered_and_random_vectors(
    spark, clustered
):
    noise = np.random.default_rng(11).normal(size=(900, 16))
    vectors = (
        clustered_vectors(900)
        if clustered
        else noise / np.linalg.norm(noise, axis=1, keepdims=True)
    )
    neighbours = to_pandas(search_neighbours(spark, approximate_index, vectors, 3))
    scores = pairwise_scores(vectors)
    assert len(neighbours) == 2700
    np.testing.assert_allclose(
        neighbours.score, scores[neighbours.query_id, neighbours.item_id], atol=1e-12
    )
    assert (
        np.mean(neighbours.score >= np.sort(scores)[neighbours.query_id, -3] - 1e-9)
        > 0.85
    )


@pytest.mark.parametrize("make_index", [exact_index, approximate_index])
def test_results_with_fewer_than_k_neighbours_are_not_padded(
    spark, either_plan, make_index
):
    opposite_vectors = np.array([[1.0, 0.0], [-1.0, 0.0]])
    assert tuples(search_neighbours(spark, make_index, opposite_vectors, 3)) == [
        (0, 1, 1, -1.0),
        (1, 1, 0, -1.0),
    ]


def test_token_vectors_are_summed_up_to_max_tokens(spark, either_plan):
    weights = [("é", [3.0, 0.0]), ("b", [0.0, 2.0]), ("c", [0.0, -2.0])]
    vocabulary = spark.createDataFrame(weights, "token string, weights array<float>")
    texts = from_columns(spark, id=[1, 2, 3, 4], text=["É, b-B", "x x b é", "b c", ""])
    encoded = to_pandas(
        TokenVectorEncoder(vocabulary, max_tokens=3).encode(texts, "text"), "id"
    )
    assert encoded.n_tokens.tolist() == [3, 1, 2, 0]
    np.testing.assert_allclose(
        np.stack(encoded.embedding), [[0.6, 0.8], [0, 1], [0, 0], [0, 0]], atol=1e-7
    )


def test_transformer_returns_cls_embedding_regardless_of_batching(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    pytest.importorskip("tokenizers")
    weights = np.random.default_rng(12).normal(size=(4, 768))
    write_model(tmp_path, ["red", "kettle"], weights)
    token_ids = {
        "red kettle": [1, 2, 3],
        "": [1],
        "red " * 400: [1] + [2] * 255,
        "blue": [1, 0],
        "kettle": [1, 3],
    }
    encoder = TransformerEncoder.load(spark, str(tmp_path), texts_per_call=2)
    texts = from_columns(spark, id=np.arange(5), text=list(token_ids)).coalesce(1)
    encoded = to_pandas(encoder.encode(texts, "text"), "id")
    cls_states = np.array(
        [weights[1] + weights[ids].sum(axis=0) for ids in token_ids.values()]
    )
    assert encoded.n_tokens.tolist() == [3, 1, 256, 2, 2]
    np.testing.assert_allclose(
        np.stack(encoded.embedding),
        cls_states / np.linalg.norm(cls_states, axis=1)[:, None],
        atol=1e-5,
    )


def test_block_search_uses_bounded_memory():
    angles = np.random.default_rng(11).permutation(60_000) / 10_000
    vectors = np.tile(np.column_stack([np.cos(angles), np.sin(angles)]), 16) / 4
    items = pa.record_batch(
        {"item_id": np.arange(len(angles))[::-1], "vector": from_matrix(vectors)}
    )
    results = []
    assert (
        peak_megabytes(
            lambda: results.append(ItemBlock(items).best(vectors[:30_000], 1))
        )
        < 50
    )
    assert results[0].flatten().field("item_id").equals(items["item_id"][:30_000])


def test_block_sizes_respect_vector_byte_limit(spark, monkeypatch):
    vectors = np.random.default_rng(9).normal(size=(800, 64))
    limits = []
    original_answers = vector_cells._answers
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    monkeypatch.setattr(vector_cells, "BYTES_PER_SIDE", vectors[:200].nbytes)
    monkeypatch.setattr(
        vector_cells,
        "_answers",
        lambda *args: limits.extend(args[3:]) or original_answers(*args),
    )
    with settings(spark, {GROUP_ROWS_SETTING: 1000, BROADCAST_BYTES_SETTING: 0}):
        neighbours = to_pandas(
            search_neighbours(spark, exact_index, vectors, 3), "query_id", "rank"
        )
    np.testing.assert_array_equal(
        neighbours.item_id.unstack(),
        np.argsort(-pairwise_scores(vectors), axis=1)[:, :3],
    )
    assert max(limits) == 200


def test_items_are_not_replicated_per_core(spark):
    def count_block_rows(batches, items):
        yield pa.record_batch(
            {"n_queries": [sum(map(len, batches))], "n_items": [len(items)]}
        )

    queries, items = (
        CellTable.single(checkpoint_with_size(spark.range(n)), ["id"])
        for n in (3000, 5000)
    )
    schema = StructType.fromDDL("n_queries bigint, n_items bigint")
    block_sizes = choose_block_sizes(5000, 3000, 2500, 4)
    blocks = to_pandas(
        search_cells(queries, items, count_block_rows, schema, *block_sizes)
    )
    assert (blocks.n_queries * blocks.n_items).sum() == 3000 * 5000
    assert len(blocks) == 4 and blocks.sum().tolist() == [2 * 3000, 2 * 5000]
    assert choose_block_sizes(500_000, 300_000, 250_000, 12) == (125_000, 100_000)
