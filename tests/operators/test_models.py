import numpy as np
import pandas as pd
import pytest
from gapwright.operators.models import forest as forest_module
from gapwright.operators.models.forest import ForestSettings
from gapwright.operators.models.linear import LinearModel
from gapwright.operators.models.tree import Tree
from tests.brute_force import rmse, tree_predictions
from tests.support import NAN, from_columns, settings, to_pandas, tuples


def test_linear_model_with_categorical_feature_matches_one_hot_least_squares(
    spark, either_plan
):
    rng = np.random.default_rng(5)
    levels = rng.choice(["a", "a", "b", "c", None], 299).tolist() + ["once"]
    one_hot = pd.get_dummies(pd.Series(levels), dummy_na=True).to_numpy(float)
    x = rng.normal([2000, 5e4], [10, 3e4], (300, 2)) + one_hot[:, :2] * 20
    y = x @ [2, 0.01] + one_hot @ [0, 50, 100, 7, -30] + rng.normal(size=300)
    df = from_columns(spark, id=np.arange(300), a=x[:, 0], b=x[:, 1], level=levels, y=y)
    model = LinearModel.fit(df, "y", ["a", "b"], "level")

    design_matrix = np.column_stack([x, one_hot])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, y)[0]
    np.testing.assert_allclose(
        to_pandas(model.predict(df), "id").predicted, expected, atol=1e-6
    )
    assert model.residual_std == pytest.approx(
        np.sqrt(((y - expected) ** 2).sum() / (300 - 7))
    )
    assert np.isfinite(
        model.predict(from_columns(spark, a=[1.0], b=[1.0], level=["new"]))
        .first()
        .predicted
    )


def test_linear_model_handles_constant_and_collinear_features(spark):
    x = np.arange(20.0)
    df = from_columns(
        spark, x=x, twice=2 * x, constant=[0.1] * 20, y=np.where(x == 3, NAN, 1 + 3 * x)
    )
    model = LinearModel.fit(df.repartition(3), "y", ["x", "twice", "constant"])
    assert set(model.slopes) == {"x", "twice"} and model.n_rows == 19
    np.testing.assert_allclose(to_pandas(model.predict(df), "x").predicted, 1 + 3 * x)


def make_nonlinear_dataset(n_rows):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 6, n_rows).round(1)
    level = rng.integers(0, 3, n_rows)
    return x, level, np.sin(x) + (level == 1) * x + rng.normal(0, 0.3, n_rows)


def test_weighted_tree_matches_brute_force_on_repeated_rows():
    x, level, y = make_nonlinear_dataset(300)
    weights = np.arange(300) % 3 + 1
    features = np.column_stack([x, level])
    tree = Tree.grow(features, y, weights.astype(float))
    encoded = np.column_stack([x, np.eye(3)[level]])
    row_indices = np.repeat(np.arange(300), weights)
    np.testing.assert_allclose(
        tree.mean[tree.leaves(features)],
        tree_predictions(encoded[row_indices], y[row_indices], encoded),
    )
    expected_shifted = tree_predictions(
        encoded[row_indices], y[row_indices], encoded + [0.07, 0, 0, 0]
    )
    assert (
        np.isclose(
            tree.mean[tree.leaves(features + [0.07, 0])], expected_shifted
        ).mean()
        > 0.95
    )


def test_bootstrap_counts_are_aggregated_per_batch(spark, monkeypatch):
    row_counts = []
    original_summed = forest_module.summed
    monkeypatch.setattr(
        forest_module,
        "summed",
        lambda df, shape: row_counts.append(df.count()) or original_summed(df, shape),
    )
    distinct_df = spark.range(0, 500, 1, 2).selectExpr(
        "array(double(id)) AS _point", "1D AS target", "1L AS count"
    )
    bootstrap_df, sizes = forest_module._draw_bootstraps(
        distinct_df, ForestSettings(n_trees=4)
    )
    assert (
        row_counts == [2]
        and sizes
        == np.count_nonzero(
            [row.weights for row in bootstrap_df.collect()], axis=0
        ).tolist()
    )
