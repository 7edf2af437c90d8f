"""Stochastic imputation, which adds noise to preserve the variance that mean or regression imputation would reduce."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    stddev,
)

from gapwright.functions.draws import normal
from gapwright.functions.missing import nan_to_null
from gapwright.operators.models.linear import LinearModel


def mean_plus_noise(
    df: DataFrame, column: str, key_cols: Sequence[str], n_datasets: int, seed: int = 42
) -> DataFrame:
    """Replicate the table once per ``dataset_no`` and add two imputed versions of a column.

    ``<column>_noise`` samples around the observed mean. ``<column>_uncertain`` samples around ``drawn_mean``, which is
    sampled once per dataset using the standard error of the mean. Nothing is imputed with fewer than two observations.
    """
    df = nan_to_null(df, [column])
    n, mean, std = df.agg(count(column), avg(column), stddev(column)).first()
    mean, std = lit(mean).cast("double"), lit(std).cast("double")
    replicated_df = df.withColumn(
        "dataset_no", explode(sequence(lit(0), lit(n_datasets - 1)))
    )
    drawn_mean = mean + std / math.sqrt(max(n, 1)) * normal(
        ["dataset_no"], seed, "drawn mean"
    )
    means_by_column = {f"{column}_noise": mean, f"{column}_uncertain": drawn_mean}
    imputed_cols = {
        name: coalesce(
            column, column_mean + std * normal(["dataset_no", *key_cols], seed, name)
        )
        for name, column_mean in means_by_column.items()
    }
    return replicated_df.withColumns({"drawn_mean": drawn_mean, **imputed_cols})


def regression_plus_noise(
    df: DataFrame,
    column: str,
    features: Sequence[str],
    key_cols: Sequence[str],
    seed: int = 42,
) -> DataFrame:
    """Impute a column with its least-squares prediction, added as ``predicted``, plus Gaussian residual noise.

    Nothing is predicted if all features are constant or there are too few rows to estimate the residual variance.
    """
    df = nan_to_null(df, [column])
    model = LinearModel.fit(df, column, features)
    if not model.slopes or model.residual_std is None:
        return df.withColumn("predicted", lit(None).cast("double"))
    noise = model.residual_std * normal(key_cols, seed, f"{column} residual")
    return model.predict(df).withColumn(
        column, coalesce(column, col("predicted") + noise)
    )
