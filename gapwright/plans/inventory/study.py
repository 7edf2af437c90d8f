"""End-to-end aircraft inventory analysis, from the source archives to the evaluation of four models."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, when

from gapwright.functions.statistics import rmse
from gapwright.operators.boxcox import BoxCox
from gapwright.operators.classes import category_shares
from gapwright.operators.evaluation import union_versions
from gapwright.operators.frequencies import Frequencies
from gapwright.operators.missingness import missing_report, retention_report
from gapwright.operators.models.forest import ForestSettings
from gapwright.plans.inventory.cleaning import (
    MEASURES,
    REQUIRED_COLUMNS,
    drop_incomplete,
    repair,
)
from gapwright.plans.inventory.features import (
    BOXCOX_COLUMNS,
    STATUS_COLUMNS,
    fit_size_classes,
    measure_histograms,
    with_boxcox,
    with_size_class,
)
from gapwright.plans.inventory.ingest import (
    RECORD_KEY,
    read_source_archives,
    load_archives,
)
from gapwright.plans.inventory.regression import (
    forest_predictions,
    linear_predictions,
    split_for_models,
)
from gapwright.runtime import checkpoint, run_concurrently, local_table
from gapwright.sources.outputs import Outputs


def inventory_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zip_path: str | None = None,
    n_trees: int = ForestSettings.n_trees,
) -> DataFrame:
    """Load and clean the zipped filings, then compare linear and random forest models of seats and capacity.

    Returns the train and test RMSE of each model. Also writes the raw and cleaned tables, missing-value reports
    before and after cleaning, a row retention report, skewness and histograms before and after Box-Cox, and
    status shares by size class. The job fails if the data is unsuitable for a step, e.g. tied seat quartiles.
    If ``zip_path`` is set, those zip files are read instead of the archives table.
    """
    outputs = Outputs(spark, "inventory_study", out_dir)
    raw_df = load_archives(read_source_archives(spark, data_dir, zip_path), outputs)
    repaired_df = checkpoint(repair(raw_df))
    cleaned_df = drop_incomplete(repaired_df)
    columns = [name for name in raw_df.columns if name not in RECORD_KEY]
    scores_df, *_ = run_concurrently(
        spark,
        lambda: outputs.write(
            "scores", _score_models(cleaned_df, ForestSettings(n_trees))
        ),
        lambda: _write_features(cleaned_df, outputs),
        lambda: outputs.write_all(
            missing_before=missing_report(raw_df, columns),
            missing_after=missing_report(cleaned_df, columns),
            retention=retention_report(repaired_df, REQUIRED_COLUMNS),
        ),
    )
    return scores_df


def _score_models(cleaned_df: DataFrame, forest_settings: ForestSettings) -> DataFrame:
    split = split_for_models(cleaned_df, RECORD_KEY)
    linear_df, forest_df = run_concurrently(
        cleaned_df.sparkSession,
        lambda: linear_predictions(split, RECORD_KEY),
        lambda: forest_predictions(split, RECORD_KEY, forest_settings),
    )
    actual_by_split = {
        side: when(col("split_side") == side, col("actual"))
        for side in ("train", "test")
    }
    predictions = {"linear": linear_df, "random_forest": forest_df}
    scores_df = (
        union_versions(predictions, "regressor")
        .groupBy("target", "regressor")
        .agg(
            *(
                count(actual).alias(f"n_{side}")
                for side, actual in actual_by_split.items()
            ),
            *(
                rmse(actual, col("predicted")).alias(f"{side}_rmse")
                for side, actual in actual_by_split.items()
            ),
        )
    )
    models_df = local_table(
        cleaned_df.sparkSession,
        product(MEASURES, predictions),
        "target string, regressor string",
    )
    return models_df.join(broadcast(scores_df), models_df.columns, "left").fillna(
        {"n_train": 0, "n_test": 0}
    )


def _write_features(cleaned_df: DataFrame, outputs: Outputs) -> None:
    frequencies = Frequencies.of(cleaned_df, MEASURES)
    boxcox, size_classes = run_concurrently(
        cleaned_df.sparkSession,
        lambda: BoxCox.fit(frequencies),
        lambda: fit_size_classes(cleaned_df),
    )
    features_df = outputs.write(
        "cleaned", with_size_class(with_boxcox(cleaned_df, boxcox), size_classes)
    )
    outputs.write_all(
        skewness=lambda: boxcox.report(frequencies),
        histograms_before=lambda: measure_histograms(frequencies),
        histograms_after=lambda: measure_histograms(
            Frequencies.of(features_df, list(BOXCOX_COLUMNS))
        ),
        status_shares=lambda: category_shares(
            features_df, "size_class", STATUS_COLUMNS
        ),
    )
