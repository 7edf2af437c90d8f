import numpy as np
import pandas as pd
import pytest

from gapwright.operators.correlation import correlation_error, correlation_matrix
from gapwright.operators.evaluation import union_versions
from gapwright.operators.frequencies import Frequencies
from gapwright.operators.missingness import missing_report
from gapwright.operators.normality import normality_test
from tests.support import NAN, from_columns, to_pandas, tuples

PUBLISHED_SAMPLE = [148.0, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]


def test_group_statistics_are_exact(spark, either_plan):
    rng = np.random.default_rng(1)
    values = np.where(rng.random(900) < 0.35, 7.5, rng.lognormal(2, 1, 900))
    values[::17] = NAN
    groups = rng.choice(["a", "a", "b", None], 898).tolist() + ["single", "other"]
    frequencies = Frequencies.of(from_columns(spark, g=groups, x=values), ["x"], ["g"])
    expected = pd.DataFrame({"g": groups, "x": values}).groupby("g").x
    summary = to_pandas(frequencies.describe(), "g").drop(columns="column_name")
    np.testing.assert_allclose(
        summary, expected.describe().assign(n=expected.nunique()), rtol=1e-12
    )
    probabilities = {"low": 0, "tenth": 0.1, "high": 1}
    quantiles = to_pandas(frequencies.quantiles(probabilities), "g")[
        list(probabilities)
    ]
    np.testing.assert_allclose(
        quantiles, expected.quantile(list(probabilities.values())).unstack(), rtol=1e-12
    )


def test_std_is_numerically_stable_with_large_offset(spark):
    summary = (
        Frequencies.of(from_columns(spark, x=1e12 + np.arange(5.0)), ["x"])
        .describe()
        .first()
    )
    assert summary.std == pytest.approx(np.arange(5).std(ddof=1))


def test_missing_percent_rounds_half_to_even(spark):
    df = spark.range(4000).selectExpr(
        "nullif(id < 107, true) AS a", "nullif(id < 5, true) AS b", "id AS c"
    )
    report = missing_report(df, ["a", "b", "c"]).select(
        "column_name", "missing_pct", "missing_rank"
    )
    assert tuples(report) == [("a", 2.68, 1), ("b", 0.12, 2), ("c", 0.0, None)]


def test_normality_matches_published_example_and_is_shift_invariant(spark):
    x = np.array(PUBLISHED_SAMPLE)
    df = from_columns(
        spark, x=x, shifted=x + 1e7, constant=[0.1] * 11, few=np.where(x > 166, NAN, x)
    )
    result = to_pandas(normality_test(df.repartition(3), df.columns), "column_name")
    np.testing.assert_allclose(
        result.loc[["x", "shifted"], "statistic"], 13.034263, atol=1e-6
    )
    assert result.p_value["x"] == pytest.approx(0.00147790, abs=1e-8)
    assert (
        result.loc[["constant", "few"]].drop(columns="n_values").isna().all(axis=None)
    )


def test_correlations_use_pairwise_complete_observations(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(size=(60, 3)).cumsum(axis=1), columns=list("abc"))
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(constant=0.1, empty=NAN)
    df = from_columns(spark, **pdf).repartition(7)
    matrix = to_pandas(correlation_matrix(df, list(pdf)), "column_a", "column_b")
    np.testing.assert_allclose(matrix.correlation.unstack(), pdf.corr(), atol=1e-12)
    np.testing.assert_array_equal(
        matrix.n_pairs.unstack(), pdf.notna().T.astype(int) @ pdf.notna().astype(int)
    )


def test_correlation_error_includes_diagonal_and_propagates_nulls(spark):
    ascending = [1.0, 2.0, 3.0]
    versions = {"same": ascending, "reversed": ascending[::-1], "flat": [1.0] * 3}
    union_df = union_versions(
        {name: from_columns(spark, x=ascending, y=y) for name, y in versions.items()}
    )
    errors = dict(correlation_error(union_df, ["x", "y"], "method", "same").collect())
    assert errors == {"same": 0.0, "reversed": pytest.approx(2**0.5), "flat": None}
