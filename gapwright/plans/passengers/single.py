"""Listwise deletion and imputation methods for the passenger data that don't use chained equations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from gapwright.operators.charts import histogram_by_width
from gapwright.operators.correlation import deletion_effect
from gapwright.operators.evaluation import union_versions
from gapwright.operators.frequencies import Frequencies
from gapwright.operators.imputation.knn import knn_category_fill, knn_fill
from gapwright.operators.imputation.noise import mean_plus_noise
from gapwright.operators.imputation.simple import (
    column_means,
    column_medians,
    column_modes,
    fill_missing,
)
from gapwright.operators.missingness import null_patterns
from gapwright.runtime import run_concurrently
from gapwright.sources.tables import ROW_KEY, read_table, value_columns

NUMERIC_COLUMNS = ("survived", "pclass", "age", "sibsp", "parch", "fare")
CATEGORICAL_COLUMNS = ("sex", "embarked", "deck")
# Sentinel values that are easy to identify as imputed.
CONSTANT_AGE = 100.0
CONSTANT_CATEGORY = "Unknown"
N_NEIGHBOURS = 3
AGE_BIN_WIDTH = 5


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passenger table."""
    return read_table(spark, data_dir, "ship_passengers")


def read_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the row key and the six numeric columns of the passenger table."""
    return read_passengers(spark, data_dir).select("row_id", *NUMERIC_COLUMNS)


def build_simple_age_variants(numeric_df: DataFrame) -> dict[str, DataFrame]:
    """Return the ``age`` column after dropping nulls and after constant, median and KNN imputation."""
    ages_df = numeric_df.select("age")
    medians, knn_df = run_concurrently(
        numeric_df.sparkSession,
        lambda: column_medians(ages_df, ["age"]),
        lambda: knn_fill(numeric_df, NUMERIC_COLUMNS, "row_id", N_NEIGHBOURS, ["age"]),
    )
    return {
        "observed": ages_df.dropna(),
        "constant": fill_missing(ages_df, {"age": CONSTANT_AGE}),
        "median": fill_missing(ages_df, medians),
        "knn": knn_df.select("age"),
    }


def passenger_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null patterns before and after dropping passengers with a missing age."""
    passengers_df = read_passengers(spark, data_dir)
    stages = {"all": passengers_df, "with_age": passengers_df.dropna(subset="age")}
    return union_versions(
        {name: null_patterns(df, value_columns(df)) for name, df in stages.items()},
        "stage",
    )


def passenger_complete_case_correlation(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare correlations before and after dropping passengers with a missing age."""
    return deletion_effect(
        read_numeric_columns(spark, data_dir), NUMERIC_COLUMNS, ["age"]
    )


def passenger_age_simple_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age with a constant, the mean and the median, returning one column per method."""
    df = read_passengers(spark, data_dir).select("row_id", "age")
    means, medians = run_concurrently(
        spark, lambda: column_means(df, ["age"]), lambda: column_medians(df, ["age"])
    )
    fill_values = {
        "age_constant": CONSTANT_AGE,
        "age_mean": means["age"],
        "age_median": medians["age"],
    }
    return df.select(
        "row_id",
        col("age").isNull().alias("was_missing"),
        *(
            coalesce("age", lit(value)).alias(name)
            for name, value in fill_values.items()
        ),
    )


def passenger_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute sex, embarkation port and deck in two ways: with the mode and with 'Unknown'."""
    passengers_df = read_passengers(spark, data_dir)
    modes = column_modes(passengers_df, CATEGORICAL_COLUMNS)
    return passengers_df.select(
        "row_id",
        *(
            coalesce(name, lit(modes[name])).alias(f"{name}_mode")
            for name in CATEGORICAL_COLUMNS
        ),
        *(
            coalesce(name, lit(CONSTANT_CATEGORY)).alias(f"{name}_constant")
            for name in CATEGORICAL_COLUMNS
        ),
    )


def passenger_age_noise_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age four times as mean plus noise to preserve variance, with and without uncertainty in the mean."""
    ages_df = read_passengers(spark, data_dir).selectExpr(
        "row_id", "age", "age IS NULL AS was_missing"
    )
    imputed_df = mean_plus_noise(ages_df, "age", ROW_KEY, n_datasets=4)
    return imputed_df.select(
        "dataset_no",
        "row_id",
        "was_missing",
        "drawn_mean",
        "age_noise",
        "age_uncertain",
    )


def passenger_knn_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing numeric value with the mean of the three nearest neighbours that have an observed value."""
    return knn_fill(
        read_numeric_columns(spark, data_dir), NUMERIC_COLUMNS, "row_id", N_NEIGHBOURS
    )


def passenger_knn_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing embarkation port with the mode of the three nearest neighbours."""
    passengers_df = read_passengers(spark, data_dir).selectExpr(
        "row_id", *NUMERIC_COLUMNS, "embarked IS NULL AS was_missing", "embarked"
    )
    return knn_category_fill(
        passengers_df, "embarked", NUMERIC_COLUMNS, "row_id", N_NEIGHBOURS
    ).drop(*NUMERIC_COLUMNS)


def passenger_age_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed, median-imputed and KNN-imputed ages in five-year bins.

    The imputed values lie within the observed range, so all three histograms start at the minimum observed age.
    """
    df = union_versions(
        build_simple_age_variants(read_numeric_columns(spark, data_dir))
    ).where("method != 'constant'")
    return histogram_by_width(
        Frequencies.of(df, ["age"], ["method"]), AGE_BIN_WIDTH
    ).drop("column_name")
