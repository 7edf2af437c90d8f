"""Helpers for combining multiple versions of a result and scoring them against ground truth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, when

from gapwright.functions.statistics import pearson, rmse
from gapwright.operators.joins import lookup
from gapwright.runtime import local_table


def union_versions(
    versions: Mapping[str, DataFrame], label_col: str = "method"
) -> DataFrame:
    """Union table versions by column name, prepending a column with the version name. Missing columns become null."""
    labeled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in versions.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def score_imputations(
    trials: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Return ``n_hidden``, ``fill_value``, ``rmse`` and ``correlation`` for each imputation method.

    ``trials`` contains ``method``, ``truth`` and ``fill`` for every masked value. ``fill_values`` maps every method
    to its constant fill value, or None if it has none. Values that a method did not impute are not scored.
    """
    actual = when(col("fill").isNotNull(), col("truth"))
    imputed = col("fill")
    scores = trials.groupBy("method").agg(
        count("*").alias("n_hidden"),
        rmse(actual, imputed).alias("rmse"),
        pearson(actual, imputed).alias("correlation"),
    )
    methods = local_table(
        trials.sparkSession, fill_values.items(), "method string, fill_value double"
    )
    return methods.join(broadcast(scores), "method", "left").selectExpr(
        "method",
        "coalesce(n_hidden, 0) AS n_hidden",
        "fill_value",
        "rmse",
        "correlation",
    )


def with_group_score(
    predictions: DataFrame, by: Sequence[str], score: Column
) -> DataFrame:
    """Join a per-group aggregate back to each row, avoiding the shuffle that a window function would require."""
    return lookup(predictions, predictions.groupBy(*by).agg(score), by)
