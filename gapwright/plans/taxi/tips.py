"""Impute missing tips and evaluate the imputation methods against ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gapwright.operators.evaluation import score_imputations, union_versions
from gapwright.operators.imputation.chained.completions import complete
from gapwright.operators.imputation.chained.settings import ChainSettings
from gapwright.operators.imputation.knn import knn_fill
from gapwright.operators.imputation.matching import match_predictions
from gapwright.operators.imputation.simple import (
    column_means,
    column_medians,
    fill_missing,
)
from gapwright.operators.sampling import hide_at_random
from gapwright.runtime import run_concurrently
from gapwright.sources.outputs import Outputs
from gapwright.sources.tables import ROW_KEY, read_table

NUMERIC_COLUMNS = ("passengers", "distance", "fare", "tip", "tolls", "total")
EXPENSIVE_THRESHOLD = 25
MASK_FRACTION = 0.5
N_NEIGHBOURS = 5
CHAIN_SETTINGS = ChainSettings(n_datasets=4, n_sweeps=10, n_candidates=5, seed=42)


def taxi_induce_mar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate missing-at-random (MAR) data by masking half the tips where total > 25, keeping the ground truth."""
    return _read_masked_rides(spark, data_dir).selectExpr(
        "row_id",
        "total",
        "truth AS true_tip",
        "eligible",
        "hidden",
        "tip AS masked_tip",
    )


def taxi_tip_pmm_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing tips by predictive mean matching (PMM), drawing from the five closest donors."""
    predictors = [name for name in NUMERIC_COLUMNS if name != "tip"]
    matched_df = match_predictions(
        read_table(spark, data_dir, "taxi_trips"), "tip", predictors, "row_id"
    )
    return matched_df.withColumnRenamed("donor_key", "donor_row_id")


def taxi_tip_imputation_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate mean, median, KNN and predictive mean matching imputation on the same masked tips.

    ``is_best`` flags the lowest RMSE. Also writes each masked tip with the value imputed by each method.
    """
    masked_df = _read_masked_rides(spark, data_dir)
    means, medians, knn_df, pmm_df = run_concurrently(
        spark,
        lambda: column_means(masked_df, ["tip"]),
        lambda: column_medians(masked_df, ["tip"]),
        lambda: knn_fill(masked_df, NUMERIC_COLUMNS, "row_id", N_NEIGHBOURS, ["tip"]),
        lambda: complete(
            masked_df, NUMERIC_COLUMNS, "row_id", CHAIN_SETTINGS
        ).averaged(),
    )
    variants = {
        "mean": fill_missing(masked_df, means),
        "median": fill_missing(masked_df, medians),
        "knn": knn_df,
        "pmm": pmm_df,
    }
    imputed_df = (
        union_versions(variants)
        .where("hidden")
        .selectExpr("method", "row_id", "truth", "tip AS fill")
    )
    written_df = Outputs(spark, "taxi_tip_imputation_comparison", out_dir).write(
        "trials", imputed_df
    )
    scores_df = score_imputations(
        written_df,
        dict.fromkeys(variants) | {"mean": means["tip"], "median": medians["tip"]},
    )
    return (
        scores_df.agg(
            expr("collect_list(struct(method, n_hidden, fill_value, rmse)) AS methods")
        )
        .selectExpr("inline(methods)", "array_min(methods.rmse) AS least")
        .selectExpr(
            "method",
            "n_hidden",
            "fill_value",
            "rmse",
            "coalesce(rmse = least, false) AS is_best",
        )
    )


def _read_masked_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    rides_df = read_table(spark, data_dir, "taxi_trips").select(
        "row_id", *NUMERIC_COLUMNS
    )
    return hide_at_random(
        rides_df,
        "tip",
        ROW_KEY,
        MASK_FRACTION,
        where=col("total") > EXPENSIVE_THRESHOLD,
    )
