"""Exploratory analysis of the flights table: column profiles, chart data and speed outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide

from gapwright.operators.charts import (
    auto_bin_count,
    box_summaries,
    density_grids,
    histogram,
)
from gapwright.operators.frequencies import Frequencies, rank_by_count
from gapwright.operators.missingness import missing_counts, null_patterns
from gapwright.operators.profile import (
    approximate_profile,
    is_continuous,
    numeric_columns,
    numeric_profile,
    shape,
)
from gapwright.operators.sampling import sample_exactly
from gapwright.plans.flights.etl import with_speed
from gapwright.sources.outputs import Outputs
from gapwright.sources.tables import ROW_KEY, read_table, value_columns

HISTOGRAM_COLUMNS = ("dep_time", "arr_delay", "dep_delay")
CALENDAR_COLUMNS = ("day_of_month", "day_of_week")
SCATTER_PAIRS = (("dep_time", "arr_delay"), ("distance", "air_time"))


def flight_eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every numeric flight column and write the tables for the standard EDA charts.

    The profile, box plot summaries, category counts and histograms share a single value-count pass.
    """
    flights = read_table(spark, data_dir, "flights")
    numeric_cols = numeric_columns(flights, exclude=ROW_KEY)
    frequencies = Frequencies.of(flights, numeric_cols)
    summary_df = frequencies.summary.frame
    reports = Outputs(spark, "flight_eda_report", out_dir).write_all(
        profile=lambda: numeric_profile(flights, numeric_cols, summary_df),
        shape=lambda: shape(flights.drop(*ROW_KEY)),
        first_rows=lambda: flights.orderBy(*ROW_KEY).limit(5),
        missing=lambda: flight_missing_report(spark, data_dir),
        box_summaries=lambda: box_summaries(frequencies, is_continuous()),
        category_counts=lambda: _category_counts(frequencies),
        flights_by_day=lambda: frequencies.only(CALENDAR_COLUMNS).counts.frame,
        histograms=lambda: _auto_binned_histograms(frequencies.only(HISTOGRAM_COLUMNS)),
        density_grids=lambda: density_grids(flights, SCATTER_PAIRS),
    )
    return reports["profile"]


def flight_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric flight columns with approximate sketches, avoiding the shuffle for exact quartiles."""
    flights = read_table(spark, data_dir, "flights")
    return approximate_profile(flights, numeric_columns(flights, exclude=ROW_KEY))


def flight_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values in every flight column, including string columns."""
    flights = read_table(spark, data_dir, "flights")
    return missing_counts(flights, value_columns(flights))


def flight_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by null pattern, such as the combination of columns missing for a cancelled flight."""
    flights = read_table(spark, data_dir, "flights")
    return null_patterns(flights, value_columns(flights))


def flight_sample(
    spark: SparkSession, data_dir: str, n_rows: int = 20_000
) -> DataFrame:
    """Return a reproducible random sample of exactly ``n_rows`` flights for use in a notebook."""
    return sample_exactly(read_table(spark, data_dir, "flights"), n_rows, ROW_KEY)


def flight_box_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each continuous column and for speed."""
    flights = with_speed(read_table(spark, data_dir, "flights"))
    frequencies = Frequencies.of(flights, numeric_columns(flights, exclude=ROW_KEY))
    return box_summaries(frequencies, is_continuous() | (col("column_name") == "speed"))


def flight_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for numeric columns that are categorical, such as the month or the cancelled flag."""
    flights = read_table(spark, data_dir, "flights")
    return _category_counts(
        Frequencies.of(flights, numeric_columns(flights, exclude=ROW_KEY))
    )


def flight_auto_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of departure times and delays, deriving bin widths from spread and sample size."""
    return _auto_binned_histograms(
        Frequencies.of(read_table(spark, data_dir, "flights"), HISTOGRAM_COLUMNS)
    )


def flight_density_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50x50 2D histograms of arrival delay vs. departure time and air time vs. distance."""
    return density_grids(read_table(spark, data_dir, "flights"), SCATTER_PAIRS)


def flight_fast_share(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_speed: float = 650.0,
) -> DataFrame:
    """Write the flights faster than ``min_speed`` mph and return their share of all flights.

    Speeds above the default of 650 mph are mostly recording errors. A positive distance with zero air time counts
    as infinite speed. Flights with a null speed are included in the denominator.
    """
    flights = with_speed(read_table(spark, data_dir, "flights"))
    has_infinite_speed = (col("air_time") == 0) & (col("distance") > 0)
    is_fast = has_infinite_speed | (col("speed") > min_speed)
    Outputs(spark, "flight_fast_share", out_dir).write(
        "fast_flights", flights.where(is_fast)
    )
    counts = flights.agg(
        count("*").alias("n_rows"),
        count_if(is_fast).alias("n_fast"),
        count_if(has_infinite_speed).alias("n_infinite"),
    )
    return counts.withColumn("fast_share", try_divide("n_fast", "n_rows"))


def _category_counts(frequencies: Frequencies) -> DataFrame:
    ranked_df = rank_by_count(frequencies.counts, frequencies.keys).where(
        ~is_continuous()
    )
    return ranked_df.selectExpr(
        "column_name", "value AS category", "n_rows", "int(count_rank) AS count_rank"
    )


def _auto_binned_histograms(frequencies: Frequencies) -> DataFrame:
    return histogram(frequencies, auto_bin_count(), keep_empty=False)
