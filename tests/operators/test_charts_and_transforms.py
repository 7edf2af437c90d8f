import numpy as np
import pytest
from pyspark.sql.functions import col

from gapwright.errors import UnsuitableDataError
from gapwright.operators.boxcox import BoxCox
from gapwright.operators.charts import (
    auto_bin_count,
    box_summaries,
    density_grids,
    histogram,
    histogram_by_width,
)
from gapwright.operators.classes import QuantileClasses, category_shares, wide_shares
from gapwright.operators.frequencies import Frequencies
from tests.brute_force import best_boxcox_exponent
from tests.support import NAN, from_columns, to_pandas, tuples


def make_frequencies(spark, values):
    return Frequencies.of(from_columns(spark, x=np.array(values, float)), ["x"])


@pytest.mark.parametrize(
    "values", [np.random.default_rng(3).gamma(2, size=700), [4.0] * 3, [0, 10, 10]]
)
def test_histogram_matches_numpy(spark, values):
    bins = to_pandas(histogram(make_frequencies(spark, values), 10), "bin_no")
    counts, edges = np.histogram(values, 10)
    assert bins.n_rows.tolist() == counts.tolist()
    np.testing.assert_allclose([bins.bin_low, bins.bin_high], [edges[:-1], edges[1:]])


@pytest.mark.parametrize(
    ("values", "n_bins"),
    [([3] * 5, 1), ([0] * 15 + [9], 5), (range(8), 4), ([*range(26), 1000], 116)],
)
def test_auto_bin_count_uses_rule_with_more_bins(spark, values, n_bins):
    assert (
        histogram(make_frequencies(spark, values), auto_bin_count()).count() == n_bins
    )


def test_fixed_width_bins_are_left_inclusive(spark):
    bins = histogram_by_width(make_frequencies(spark, [3.2, 8.2, 8.1, 23.2]), 5).select(
        "bin_no", "n_rows", "share"
    )
    assert tuples(bins) == [(0, 2, 0.5), (1, 1, 0.25), (4, 1, 0.25)]


def test_box_plot_fences_are_inclusive_and_whiskers_are_clamped_to_quartiles(spark):
    stat_columns = ["whisker_low", "whisker_high", "n_below", "n_above"]
    assert tuples(
        box_summaries(make_frequencies(spark, [-9, 2, 3, 4, 7])).select(stat_columns)
    ) == [(2.0, 7.0, 1, 0)]
    assert tuples(
        box_summaries(make_frequencies(spark, [0, 0, 0, 100])).select(stat_columns)
    ) == [(0.0, 25.0, 0, 1)]


def test_density_grid_has_one_bin_for_constant_axis(spark):
    grid = density_grids(
        from_columns(spark, x=[0.0, 10, 99], y=[5.0, 5, NAN]), [("x", "y")]
    )
    assert tuples(grid) == [
        ("x", "y", 0, 0, 0.0, 5.0, 1),
        ("x", "y", 49, 0, 9.8, 5.0, 1),
    ]


def test_quantile_classes_are_right_inclusive(spark):
    df = from_columns(spark, x=[-1.0, 0, 2, 4, 9, None, NAN])
    classes = QuantileClasses.fit(df, "x", "abcd", floor=-1)
    assert classes.edges == (-1, 0, 2, 4)
    assert [row[0] for row in df.select(classes.label(col("x"))).collect()] == [
        None,
        *"abcd",
        None,
        None,
    ]
    with pytest.raises(UnsuitableDataError, match="edges of x"):
        QuantileClasses.fit(
            from_columns(spark, x=[1.0, 1, 1, 1, 5]), "x", "abcd", floor=-1
        )


def test_category_shares_include_unobserved_combinations(spark):
    df = from_columns(
        spark,
        size=["S", "S", "S", "L", "L", None],
        status=["Y", "Y", "", "Y", None, "Z"],
    )
    shares = category_shares(df, "size", ["status"])
    assert tuples(shares.drop("column_name")) == [
        ("L", "", 0, None),
        ("L", "Y", 1, 1.0),
        ("S", "", 1, 1 / 3),
        ("S", "Y", 2, 2 / 3),
    ]
    wide_df = wide_shares(shares, "size", "status")
    assert wide_df.columns == ["size", "share_", "share_Y"] and tuples(wide_df) == [
        ("L", None, 1.0),
        ("S", 1 / 3, 2 / 3),
    ]


def test_boxcox_maximizes_likelihood_even_for_extreme_exponents(spark):
    rng = np.random.default_rng(4)
    columns = {
        "lognormal": rng.lognormal(8, 1, 400),
        "zeros": rng.poisson(3, 400) * rng.integers(0, 2, 400) * 1.0,
        "left_tail": 300 - rng.gamma(2, 4, 400),
        "right_tail": 300 + rng.gamma(2, 4, 400),
    }
    model = BoxCox.fit(Frequencies.of(from_columns(spark, **columns), list(columns)))
    assert model.exponents["left_tail"] > 10 and model.exponents["right_tail"] < -10
    for name, values in columns.items():
        assert model.exponents[name] == pytest.approx(
            best_boxcox_exponent(values + 1), abs=1e-5
        )


@pytest.mark.parametrize(
    ("values", "reason"), [([2, 2, 2], "constant"), ([-1, 2, 3], "positive")]
)
def test_boxcox_rejects_unsuitable_columns(spark, values, reason):
    with pytest.raises(UnsuitableDataError, match=reason):
        BoxCox.fit(make_frequencies(spark, values))
