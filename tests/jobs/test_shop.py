import numpy as np
import pandas as pd
import pytest

from gapwright.plans.shop import catalogue, histories, recommendations
from gapwright.plans.shop.sql import USER_ITEM_SCORES
from tests.operators.tiny_model import write_model
from tests.support import (
    run_sql,
    settings,
    read_pandas_table,
    to_pandas,
    tuples,
    write_table,
)


@pytest.fixture(scope="module")
def unseen_scores(data_dir):
    return run_sql(data_dir, USER_ITEM_SCORES).to_pandas()


def test_approximate_recommendations_have_exact_scores_and_high_recall(
    spark, data_dir, unseen_scores
):
    recs = to_pandas(
        recommendations.user_recommendations_approx(spark, data_dir),
        "user_id",
        "rec_rank",
    ).reset_index()
    top_scores = unseen_scores.groupby("user_id").score.nlargest(3)
    joined = recs.merge(unseen_scores, on=["user_id", "item_id"], validate="one_to_one")
    assert (
        len(joined) == len(top_scores)
        and recs.groupby("user_id").score.is_monotonic_decreasing.all()
    )
    np.testing.assert_allclose(joined.score_x, joined.score_y, atol=1e-6)
    assert (
        recs.score >= recs.user_id.map(top_scores.groupby("user_id").min()) - 1e-6
    ).mean() > 0.85
    assert recs.score.mean() == pytest.approx(top_scores.mean(), rel=0.02)


def test_list_length_is_configurable(spark, data_dir, unseen_scores):
    recs = to_pandas(
        recommendations.user_recommendations(spark, data_dir, list_length=5),
        "user_id",
        "rec_rank",
    )
    np.testing.assert_allclose(
        recs.score, unseen_scores.groupby("user_id").score.nlargest(5), atol=1e-6
    )


@pytest.mark.parametrize(
    ("history_length", "expected"), [(1, ["jam 2", "tea 1"]), (3, ["tea 3", "jam 2"])]
)
def test_history_length_is_configurable(spark, tmp_path, history_length, expected):
    # Synthetic data: one user clicks two tea products, then a jam product.
    items = ["tea 1", "tea 2", "jam 1", "tea 3", "jam 2"]
    write_table(
        tmp_path,
        "products",
        [
            {"item_id": x, "title": x, "description": "", "brand": "", "tags": ""}
            for x in items
        ],
    )
    write_table(
        tmp_path,
        "token_vectors",
        [
            {"token": "tea", "weights": [1.0, 0.0]},
            {"token": "jam", "weights": [0.0, 1.0]},
        ],
    )
    click = {"user_id": "u", "event_type": "click"}
    write_table(
        tmp_path,
        "shop_events",
        [
            click | {"item_id": items[i], "ts": f"2025-09-01 10:00:0{i}"}
            for i in range(3)
        ],
    )
    recs_df = recommendations.user_recommendations(
        spark, str(tmp_path), history_length, list_length=2
    )
    assert [row[2] for row in tuples(recs_df)] == expected


def test_invalid_timestamps_are_quarantined_regardless_of_time_zone(spark, tmp_path):
    # Synthetic events; the first timestamp falls in New York's daylight saving time gap.
    timestamps = [
        "2025-03-09 02:30:00",
        "2025-09-31 10:00:00",
        " 2025-09-01 10:00:00",
        "2025-09-01",
        "",
        None,
    ]
    write_table(
        tmp_path, "shop_events", ({"user_id": "u", "ts": ts} for ts in timestamps)
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        valid_df = histories.shop_event_ingest(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert [str(row.ts) for row in valid_df.collect()] == timestamps[:1]
    assert pd.read_parquet(tmp_path / "out/set_aside").ts.tolist() == timestamps[1:]


def test_onnx_model_embeds_every_product_text(spark, small_dir, tmp_path):
    pytest.importorskip("onnxruntime")
    pytest.importorskip("tokenizers")
    write_model(
        tmp_path, ["Brand", "Tags"], np.random.default_rng(13).normal(size=(4, 768))
    )
    vectors = to_pandas(
        catalogue.product_transformer_embeddings(spark, small_dir, str(tmp_path)),
        "item_id",
    )
    products = read_pandas_table(small_dir, "products", "item_id").dropna(
        subset=["title", "description", "brand", "tags"]
    )
    assert vectors.index.equals(products.index) and vectors.n_tokens.max() <= 256
    np.testing.assert_allclose(
        np.linalg.norm(np.stack(vectors.embedding), axis=1), 1, rtol=1e-5
    )


def test_precomputed_embeddings_produce_same_recommendations(
    spark, small_dir, tmp_path
):
    catalogue.product_embedding_build(spark, small_dir, str(tmp_path))
    recs_df = recommendations.user_recommendations(
        spark, small_dir, vectors_dir=f"{tmp_path}/product_vectors"
    )
    assert tuples(recs_df) == tuples(
        recommendations.user_recommendations(spark, small_dir)
    )
