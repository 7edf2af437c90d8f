"""Exploratory data analysis of the earthquake catalogue, prior to modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, translate, when

from gapwright.operators.charts import (
    auto_bin_count,
    density_grids,
    histogram,
    kernel_densities,
)
from gapwright.operators.correlation import correlation_matrix
from gapwright.operators.frequencies import Frequencies
from gapwright.operators.missingness import missing_report
from gapwright.operators.normality import normality_test
from gapwright.operators.profile import describe_all, duplicate_rows, numeric_columns
from gapwright.sources.csv_files import read_csv_inferred
from gapwright.sources.outputs import Outputs
from gapwright.sources.tables import read_table

HISTOGRAM_BINS = {"depth": 10, "magnitude": 20}


def quake_eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile columns of all types and write duplicate, normality, correlation and distribution reports."""
    quakes_df = read_table(spark, data_dir, "quakes")
    frequencies = Frequencies.of(quakes_df, numeric_columns(quakes_df))
    reports = Outputs(spark, "quake_eda_report", out_dir).write_all(
        summary=lambda: describe_all(quakes_df, frequencies.describe()),
        column_types=lambda: missing_report(quakes_df, quakes_df.columns),
        histograms=lambda: _histograms(frequencies.only(list(HISTOGRAM_BINS))),
        depth_shares=lambda: histogram(
            frequencies.only(["depth"]), auto_bin_count(), keep_empty=False
        ),
        duplicates=lambda: quake_duplicates(spark, data_dir),
        normality=lambda: quake_normality_test(spark, data_dir),
        correlations=lambda: quake_correlation_matrix(spark, data_dir),
        depth_by_type=lambda: quake_depth_density_by_type(spark, data_dir),
        depth_by_magnitude=lambda: quake_depth_magnitude_grid(spark, data_dir),
    )
    return reports["summary"]


def quake_inferred_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Export the catalogue to CSV, read it back and report each column's inferred type and missing-value count.

    If ``csv_path`` is set, those CSV files are read instead and the export is skipped.
    """
    if not csv_path:
        quakes_df = read_table(spark, data_dir, "quakes")
        # Keep each record on one line so that files of any size can be split across tasks.
        sanitized = {
            name: translate(col(name).cast("string"), "\r\n", "  ")
            for name in quakes_df.columns
        }
        csv_path = Outputs(spark, "quake_inferred_types", out_dir).export(
            "quakes", quakes_df.withColumns(sanitized)
        )
    inferred_df = read_csv_inferred(spark, csv_path)
    return missing_report(inferred_df, inferred_df.columns).select(
        "column_name", "data_type", "n_rows", "n_missing"
    )


def quake_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's duplicate records, excluding the first occurrence of each."""
    return duplicate_rows(read_table(spark, data_dir, "quakes"))


def quake_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a normality test on each numeric column."""
    quakes_df = read_table(spark, data_dir, "quakes")
    return normality_test(quakes_df, numeric_columns(quakes_df))


def quake_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns using pairwise-complete records."""
    quakes_df = read_table(spark, data_dir, "quakes")
    return correlation_matrix(quakes_df, numeric_columns(quakes_df))


def quake_depth_density_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate and quartiles of depth per magnitude type, e.g. for violin plots."""
    depth_frequencies = Frequencies.of(
        read_table(spark, data_dir, "quakes"), ["depth"], ["magnitude_type"]
    )
    return (
        kernel_densities(depth_frequencies)
        .drop("column_name")
        .withColumnRenamed("grid_value", "grid_depth")
    )


def quake_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of depth (10 bins) and magnitude (20 bins), with counts and relative frequencies."""
    return _histograms(
        Frequencies.of(read_table(spark, data_dir, "quakes"), list(HISTOGRAM_BINS))
    )


def quake_depth_magnitude_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of depth and magnitude on a 50 by 50 grid."""
    return density_grids(
        read_table(spark, data_dir, "quakes"), [("depth", "magnitude")]
    )


def _histograms(frequencies: Frequencies) -> DataFrame:
    n_bins = coalesce(
        *(when(col("column_name") == name, n) for name, n in HISTOGRAM_BINS.items())
    )
    return histogram(frequencies, n_bins)
