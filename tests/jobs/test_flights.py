import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import regexp_extract

from gapwright.plans.flights import etl, exploration, sql
from gapwright.sources.csv_files import read_csv
from tests.brute_force import rmse
from tests.support import (
    assert_same_rows,
    report,
    run_sql,
    settings,
    read_pandas_table,
    to_pandas,
    tuples,
    write_table,
)


@pytest.fixture(scope="module")
def flights(data_dir):
    return read_pandas_table(data_dir, "flights", "row_id")


@pytest.fixture(scope="module")
def numbers(flights):
    return flights.select_dtypes("number").astype(float)


def test_export_round_trips_and_rerun_overwrites_output(
    spark, small_dir, medium_dir, tmp_path
):
    etl.flight_etl(spark, medium_dir, str(tmp_path))
    assert (
        pd.read_parquet(tmp_path / "set_aside")
        .problem.str.endswith("fields instead of 109")
        .all()
    )
    loaded_df = etl.flight_etl(spark, small_dir, str(tmp_path))
    assert tuples(read_csv(spark, f"{tmp_path}/flights", loaded_df.schema)) == tuples(
        loaded_df
    )
    assert pd.read_parquet(tmp_path / "shape").to_numpy().tolist() == [
        [loaded_df.count(), 29]
    ]


def test_csv_input_with_many_splits_matches_table_input(spark, small_dir, tmp_path):
    (tmp_path / "in").mkdir()
    for file_id, content in read_pandas_table(
        small_dir, "flight_files", "file_id"
    ).content.items():
        (tmp_path / f"in/{file_id}.csv").write_bytes(content.encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 100,
        },
    ):
        loaded_df = etl.flight_etl(
            spark, "unused", str(tmp_path / "out"), csv_path=str(tmp_path / "in")
        )
    assert loaded_df.rdd.getNumPartitions() > 2 * len(list(tmp_path.glob("in/*")))
    actual_df = loaded_df.withColumn(
        "file_id", regexp_extract("file_id", r"(\d+)\.csv$", 1).cast("long")
    )
    assert_same_rows(actual_df.toArrow(), run_sql(small_dir, sql.LOADED_WITH_FEATURES))


def test_eda_report_writes_table_for_each_chart(spark, messy_dir, tmp_path):
    exploration.flight_eda_report(spark, messy_dir, str(tmp_path))
    queries = {
        "missing": sql.MISSING_COUNTS,
        "category_counts": sql.CATEGORY_COUNTS,
        "density_grids": sql.DENSITY_GRIDS,
    }
    queries["histograms"] = sql.AUTOMATIC_HISTOGRAMS
    queries["box_summaries"] = (
        f"FROM ({sql.BOX_SUMMARIES}) WHERE column_name != 'speed'"
    )
    for name, query in queries.items():
        assert_same_rows(pq.read_table(tmp_path / name), run_sql(messy_dir, query))
    flights = read_pandas_table(messy_dir, "flights", "row_id")
    assert pd.read_parquet(tmp_path / "shape").to_numpy().tolist() == [
        [len(flights), 29]
    ]
    pd.testing.assert_frame_equal(
        report(tmp_path, "first_rows", "row_id"), flights.head(5), check_dtype=False
    )
    counts_by_day = report(tmp_path, "flights_by_day", "column_name", "value").n_rows
    for name in ("day_of_month", "day_of_week"):
        assert counts_by_day[name].to_dict() == flights[name].value_counts().to_dict()


def test_feature_table_rerun_removes_stale_month_partitions(spark, tmp_path):
    for months in ([1, 2], [2, None]):
        write_table(
            tmp_path,
            "flights",
            ({"row_id": i, "flight_month": month} for i, month in enumerate(months)),
        )
        features_df = etl.flight_features_table(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert tuples(features_df.select("row_id", "flight_month")) == list(
            enumerate(months)
        )


def test_approximate_profile_is_within_error_bounds(spark, data_dir, numbers):
    profile = to_pandas(
        exploration.flight_profile_approx(spark, data_dir), "column_name"
    )
    assert set(profile.index) == set(numbers)
    for name, row in profile.iterrows():
        values = numbers[name].dropna()
        exact = [
            len(values),
            values.mean(),
            values.min(),
            values.max(),
            numbers[name].isna().mean(),
        ]
        assert [
            row.n_present,
            row["mean"],
            row.min_value,
            row.max_value,
            row.missing_fraction,
        ] == pytest.approx(exact)
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.03)
        for probability, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < quartile).sum() <= (probability + 0.005) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.005) * len(values) - 1


def test_sample_has_exact_size_and_preserves_row_values(spark, data_dir, flights):
    sample = to_pandas(exploration.flight_sample(spark, data_dir), "row_id")
    assert len(sample) == min(len(flights), 20_000)
    pd.testing.assert_frame_equal(sample, flights.loc[sample.index], check_dtype=False)
