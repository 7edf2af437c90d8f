import numpy as np
import pandas as pd
import pytest

from gapwright.plans.taxi import tips
from tests.brute_force import knn_impute, least_squares, rmse
from tests.support import assert_proportion, read_pandas_table, to_pandas


@pytest.fixture(scope="module")
def rides(data_dir):
    return read_pandas_table(data_dir, "taxi_trips", "row_id")[
        list(tips.NUMERIC_COLUMNS)
    ].astype(float)


def test_pmm_imputes_from_five_nearest_donors(spark, data_dir, rides):
    result = to_pandas(tips.taxi_tip_pmm_fill(spark, data_dir), "row_id")
    features = rides.drop(columns="tip")
    has_tip = rides.tip.notna()
    predicted = pd.Series(
        least_squares(features.fillna(features.mean()), rides.tip, has_tip), rides.index
    )
    np.testing.assert_allclose(result.predicted, predicted[~has_tip], atol=1e-6)
    for row in result.itertuples():
        distances = (predicted[has_tip] - row.predicted).abs()
        assert distances[row.donor_row_id] <= distances.nsmallest(5).max() + 1e-6
        assert row.tip == rides.tip[row.donor_row_id]


def test_imputation_methods_are_evaluated_on_masked_tips_of_expensive_rides(
    spark, data_dir, is_given, rides
):
    mask = to_pandas(tips.taxi_induce_mar(spark, data_dir), "row_id")
    assert (
        mask.eligible.equals((rides.total > 25) & rides.tip.notna())
        and not mask.hidden[~mask.eligible].any()
    )
    assert mask.masked_tip.equals(rides.tip.mask(mask.hidden))
    assert_proportion(mask.hidden[mask.eligible], 0.5)

    scores = to_pandas(tips.taxi_tip_imputation_comparison(spark, data_dir), "method")
    tip_index = tips.NUMERIC_COLUMNS.index("tip")
    knn_tips = knn_impute(
        rides.assign(tip=mask.masked_tip).to_numpy(), 5, columns=[tip_index]
    )[:, tip_index]
    imputations = {
        "mean": mask.masked_tip.mean(),
        "median": mask.masked_tip.median(),
        "knn": knn_tips[mask.hidden],
    }
    for method, imputed in imputations.items():
        assert scores.rmse[method] == pytest.approx(
            rmse(rides.tip[mask.hidden], imputed)
        )
    assert (scores.n_hidden == mask.hidden.sum()).all() and scores.is_best.equals(
        scores.rmse == scores.rmse.min()
    )
    if is_given:
        assert 0 < scores.rmse.pmm < 0.75 * scores.rmse["mean"]
