"""Regression models that predict seats and capacity from each other, the manufacture year and the manufacturer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapwright.functions.statistics import rmse
from gapwright.operators.encoding import Levels
from gapwright.operators.evaluation import union_versions, with_group_score
from gapwright.operators.models.forest import Forest, ForestSettings
from gapwright.operators.models.linear import LinearModel
from gapwright.operators.sampling import train_test_split, training_rows
from gapwright.plans.inventory.cleaning import MEASURES, read_cleaned
from gapwright.runtime import checkpoint, map_concurrently
from gapwright.sources.tables import ROW_KEY

# Numeric features for each target. Both models also use the one-hot encoded manufacturer.
INPUTS = {
    "number_of_seats": ["manufacture_year", "capacity_in_pounds"],
    "capacity_in_pounds": ["manufacture_year", "number_of_seats"],
}


def split_for_models(cleaned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the modeling columns and assign the 80:20 train/test split shared by all models."""
    return train_test_split(
        checkpoint(
            cleaned_df.select(*keys, "manufacture_year", "manufacturer", *MEASURES)
        ),
        keys,
    )


def linear_predictions(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit least squares on the training set and return ``actual`` and ``predicted`` for each target and row."""

    def fit_predict(target: str) -> DataFrame:
        return LinearModel.fit(
            training_rows(split_df), target, INPUTS[target], "manufacturer"
        ).predict(split_df)

    return _union_predictions(
        map_concurrently(split_df.sparkSession, fit_predict, INPUTS), keys
    )


def forest_predictions(
    split_df: DataFrame, keys: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Fit random forests on the training set and return ``actual`` and ``predicted`` for each target and row."""
    train_df = training_rows(split_df)
    manufacturer_levels = Levels.fit(train_df, "manufacturer")

    def fit_predict(target: str) -> DataFrame:
        return Forest.fit(
            train_df, target, INPUTS[target], manufacturer_levels, settings
        ).predict(split_df)

    return _union_predictions(
        map_concurrently(split_df.sparkSession, fit_predict, INPUTS), keys
    )


def inventory_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of the cleaned rows to the test set using a reproducible random split."""
    return train_test_split(
        checkpoint(read_cleaned(spark, data_dir).select(*ROW_KEY)), ROW_KEY
    )


def inventory_onehot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the capacity model's feature vectors: year, seats and one-hot encoded manufacturers seen in training."""
    split_df = split_for_models(read_cleaned(spark, data_dir), ROW_KEY)
    manufacturer_levels = Levels.fit(training_rows(split_df), "manufacturer")
    features_df = manufacturer_levels.with_features(
        split_df, INPUTS["capacity_in_pounds"]
    )
    return features_df.select("row_id", "split_side", "manufacturer", "features")


def inventory_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict seats and capacity with least squares regression, and add the train and test RMSE."""
    return _with_split_error(
        linear_predictions(
            split_for_models(read_cleaned(spark, data_dir), ROW_KEY), ROW_KEY
        )
    )


def inventory_random_forest(
    spark: SparkSession, data_dir: str, n_trees: int = ForestSettings.n_trees
) -> DataFrame:
    """Predict seats and capacity with random forests, and add the train and test RMSE.

    Each forest has ``n_trees`` fully grown trees (100 by default).
    """
    split_df = split_for_models(read_cleaned(spark, data_dir), ROW_KEY)
    return _with_split_error(
        forest_predictions(split_df, ROW_KEY, ForestSettings(n_trees))
    )


def _union_predictions(
    predictions: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    predictions_by_target = {
        target: df.select(*keys, "split_side", col(target).alias("actual"), "predicted")
        for target, df in predictions.items()
    }
    return union_versions(predictions_by_target, "target")


def _with_split_error(predictions: DataFrame) -> DataFrame:
    rmse_expr = rmse(col("actual"), col("predicted")).alias("side_rmse")
    return with_group_score(predictions, ["target", "split_side"], rmse_expr)
