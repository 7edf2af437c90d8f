import numpy as np
import pandas as pd

from gapwright.plans.quakes import exploration
from tests.support import read_pandas_table, to_pandas


def test_normality_statistics_match_sample_moments(spark, data_dir):
    values = (
        read_pandas_table(data_dir, "quakes").select_dtypes("number").sort_index(axis=1)
    )
    result = to_pandas(exploration.quake_normality_test(spark, data_dir), "column_name")
    z_scores = (values - values.mean()) / values.std(ddof=0)
    np.testing.assert_array_equal(result.n_values, values.count())
    np.testing.assert_allclose(result.skewness, (z_scores**3).mean())
    np.testing.assert_allclose(result.excess_kurtosis, (z_scores**4).mean() - 3)
    np.testing.assert_allclose(result.p_value, np.exp(-result.statistic / 2))


def test_eda_report_writes_all_tables(spark, small_dir, tmp_path):
    exploration.quake_eda_report(spark, small_dir, str(tmp_path))
    row_counts = {path.name: len(pd.read_parquet(path)) for path in tmp_path.iterdir()}
    expected_counts = {
        "summary": 7,
        "column_types": 7,
        "histograms": 30,
        "normality": 4,
        "correlations": 16,
    }
    assert expected_counts.items() <= row_counts.items()
    assert all(
        row_counts[name]
        for name in (
            "duplicates",
            "depth_shares",
            "depth_by_type",
            "depth_by_magnitude",
        )
    )
