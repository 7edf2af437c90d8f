import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from gapwright.plans.passengers import single, sql
from gapwright.plans.passengers.single import NUMERIC_COLUMNS
from tests.support import (
    assert_normal,
    report,
    read_pandas_table,
    to_pandas,
)


@pytest.fixture(scope="module")
def numbers(data_dir):
    return read_pandas_table(data_dir, "ship_passengers", "row_id")[
        list(NUMERIC_COLUMNS)
    ].astype(float)


def class_mean_age_diff(ages, classes):
    return ages[classes == 1].mean() - ages[classes == 3].mean()


def test_noise_imputation_preserves_mean_and_stddev(spark, data_dir, numbers):
    result = to_pandas(
        single.passenger_age_noise_fill(spark, data_dir), "dataset_no", "row_id"
    )
    ages, is_missing = numbers.age, numbers.age.isna()
    assert (
        result.drawn_mean.nunique() == 4
        and (result.drawn_mean - ages.mean()).abs().max() < 5 * ages.sem()
    )
    for dataset in (result.loc[dataset_no] for dataset_no in range(4)):
        assert dataset.age_noise[~is_missing].equals(ages.dropna())
        assert dataset.age_uncertain[~is_missing].equals(ages.dropna())
        assert_normal(dataset.age_noise[is_missing], ages.mean(), ages.std())
        assert_normal(
            dataset.age_uncertain[is_missing], dataset.drawn_mean.iloc[0], ages.std()
        )
