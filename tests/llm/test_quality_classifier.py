import numpy as np
import pytest

from gapwright.llm import jobs
from gapwright.llm.quality import QualityClassifier, document_statistics
from gapwright.llm.quality.classifier import FourierFeatures, fit_isotonic
from gapwright.runtime import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    in_fold,
    texts_table,
    with_conflicting_columns,
)
from tests.support import from_columns, read_pandas_table, to_pandas

SCHEMA = "statistics array<double>, label int"


def make_radial_dataset(spark, seed, n_samples):
    """Generate points that are more likely to be positive near the origin, a pattern no linear model can fit."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_samples, 2))
    probabilities = 1 / (1 + np.exp(3 * ((points**2).sum(axis=1) - 1.5)))
    labels = (rng.random(n_samples) < probabilities).astype(int)
    return from_columns(
        spark,
        id=np.arange(n_samples),
        statistics=points.tolist(),
        label=labels,
        chance=probabilities,
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 5000))
    )(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 8), atol=0.05
    )


def test_distributed_fit_matches_ridge_solution_and_scores_are_calibrated(spark):
    train_df = make_radial_dataset(spark, 1, 6000)
    model = QualityClassifier.fit(
        with_conflicting_columns(train_df).repartition(7), bandwidth=2
    )
    train_data = to_pandas(train_df)
    features = model.features(np.stack(train_data.statistics))
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(257),
        features.T @ (2 * train_data.label - 1),
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-6)
    test_data = to_pandas(
        make_radial_dataset(spark, 2, 2000).withColumn(
            "score", model.score("statistics")
        )
    )
    assert (
        test_data.score.between(0, 1).all()
        and (test_data.score - test_data.chance).abs().mean() < 0.04
    )


def test_feature_scaling_ignores_non_finite_values(spark):
    non_finite_rows = [([np.nan, np.inf], 1), ([-np.inf, None], 0)]
    rows = [([1000.0 + 50 * i, 1e6 * (i % 2)], int(i < 20)) for i in range(40)]
    model = QualityClassifier.fit(local_table(spark, rows + non_finite_rows, SCHEMA))
    finite_values = np.array([statistics for statistics, _ in rows])
    np.testing.assert_allclose(
        [model.features.means, model.features.spreads],
        [finite_values.mean(0), finite_values.std(0)],
    )
    assert np.isfinite(model.weights).all()


def test_isotonic_regression_matches_minimax_definition():
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 9, 30)
    positives = rng.binomial(counts, np.linspace(0.2, 0.8, 30))

    def positive_rate(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(min(positive_rate(a, b) for b in range(i, 30)) for a in range(i + 1))
        for i in range(30)
    ]
    np.testing.assert_allclose(
        np.interp(np.arange(30), *fit_isotonic(np.arange(30), counts, positives)),
        expected,
    )


def test_document_statistics_match_expected_values_and_handle_edge_cases(spark):
    texts = [
        "Go go 42 #\nlonger word.\n\nlonger word.",
        "ab " * 500_000 + "Z",
        *EDGE_CASE_TEXTS,
    ]
    actual = np.stack(
        to_pandas(
            texts_table(spark, texts).withColumn("x", document_statistics("text")),
            "doc_id",
        ).x
    )
    expected_ratios = [
        1 / 29,
        2 / 29,
        2 / 29,
        1 / 29,
        4 / 8,
        3 / 8,
        2 / 8,
        1 / 8,
        1 / 3,
    ]
    np.testing.assert_allclose(
        actual[0], [*np.log1p([8, 29 / 8, 8 / 3]), *np.sqrt(expected_ratios)]
    )
    np.testing.assert_allclose(actual[1, [0, 3]], [np.log1p(500_001), 1_000_001**-0.5])
    assert not actual[2:5].any() and np.isfinite(actual).all()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], 0.5),
        ([(None, 1), ([1.0, 2.0], None), ([1.0, 2.0], 7)], 0.5),
        ([([1.0, 2.0], 1), ([1.0, 2.0], 0)] * 10, 0.5),
        ([([1.0, 2.0], 1), ([None, 3.0], 1)] * 10, 1),
        ([([float(i), 2.0], 0) for i in range(20)], 0),
    ],
    ids=[
        "no rows",
        "no usable rows",
        "tied repeats",
        "only good rows",
        "only bad rows",
    ],
)
def test_degenerate_training_sets(spark, rows, expected):
    model = QualityClassifier.fit(local_table(spark, rows, SCHEMA))
    test_df = spark.createDataFrame([([1.0, 2.0], None), (None, None)], SCHEMA)
    assert [row[0] for row in test_df.select(model.score("statistics")).collect()] == [
        pytest.approx(expected, abs=0.1),
        None,
    ]


def test_job_held_out_accuracy(spark, medium_dir):
    scored = to_pandas(jobs.quality_scores(spark, medium_dir), "doc_id")
    assert scored.index.equals(
        read_pandas_table(medium_dir, "documents", "doc_id").index
    )
    assert (scored.held_out == in_fold(scored.index, 3, 1)).all() and (
        scored.predicted == (scored.score >= 0.5)
    ).all()
    labelled = scored[scored.held_out].join(
        read_pandas_table(medium_dir, "labels", "doc_id"), how="inner"
    )
    assert (
        labelled.predicted[labelled.quality == 1].mean() > 0.97
        and labelled.predicted[labelled.quality == 0].mean() < 0.1
    )
