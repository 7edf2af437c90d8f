"""Per-column model selection by cross-validation on observed values.

Per-fold Gram matrices are computed in one pass. Training and validation errors for every candidate are derived from
these matrices, so a larger search requires no additional scans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gapwright.functions.missing import nan_to_null
from gapwright.operators.arrays import from_matrix, summed
from gapwright.operators.imputation.chained.regression import Terms
from gapwright.operators.imputation.chained.settings import ModelSettings
from gapwright.operators.imputation.chained.shards import Shard, assign_shards
from gapwright.operators.imputation.chained.variables import Variables
from gapwright.runtime import local_table

CANDIDATES = tuple(
    ModelSettings(degree, 10.0**power)
    for degree in (1, 2, 3)
    for power in range(0, -6, -1)
)
TRIAL_SCHEMA = """
    column_name string, n_observed bigint, degree int, ridge double, validation_rmse double, baseline_rmse double,
    is_best boolean"""


def search_models(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    candidates: Sequence[ModelSettings] = CANDIDATES,
    n_folds: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Return the cross-validation error per column and candidate; ``is_best`` flags each column's best model.

    Missing feature values are mean-imputed. ``baseline_rmse`` is the error of predicting the training mean.
    Columns with observed values in fewer than two folds cannot be validated and are omitted.
    """
    df = nan_to_null(df, columns)
    variables = Variables.of(df, columns)
    terms = Terms.of(variables, max(candidate.degree for candidate in candidates))
    grams = _sums_by_fold(df, key, terms, n_folds, seed) if variables.names else {}

    trials = []
    for target, (name, n_observed) in enumerate(
        zip(variables.names, variables.n_observed, strict=True)
    ):
        fold_grams = [
            grams[fold, target]
            for fold in range(n_folds)
            if grams[fold, target][0, 0] > 0
        ]
        if len(fold_grams) < 2:
            continue
        total_gram = sum(fold_grams)
        baseline_error, *errors = (
            sum(
                terms.squared_error(
                    gram, target, terms.solve(total_gram - gram, target, model)
                )
                for gram in fold_grams
            )
            for model in (ModelSettings(degree=0), *candidates)
        )
        best_index = errors.index(min(errors))
        for i, (model, error) in enumerate(zip(candidates, errors, strict=True)):
            rmse = math.sqrt(error / n_observed)
            baseline_rmse = math.sqrt(baseline_error / n_observed)
            trials.append(
                (
                    name,
                    n_observed,
                    model.degree,
                    model.ridge,
                    rmse,
                    baseline_rmse,
                    i == best_index,
                )
            )
    return local_table(df.sparkSession, trials, TRIAL_SCHEMA)


def best_models(trials: DataFrame) -> dict[str, ModelSettings]:
    """Return each column's best settings from ``search_models``, for use as ``ChainSettings.column_models``."""
    return {
        row.column_name: ModelSettings(row.degree, row.ridge)
        for row in trials.where("is_best").collect()
    }


def _sums_by_fold(
    df: DataFrame, key: str, terms: Terms, n_folds: int, seed: int
) -> np.ndarray:
    """Compute a Gram matrix per fold and variable, over the fold's rows where that variable is observed."""

    def compute_shard_grams(table: pa.Table) -> pa.Table:
        shard = Shard.of(table, terms.variables)
        design_matrix = terms.expand(shard.start_values)
        fold_ids = shard.random(seed).permutation(len(table)) % n_folds
        grams = [
            terms.cross_products(design_matrix, ~missing & (fold_ids == fold))
            for fold in range(n_folds)
            for missing in shard.gaps
        ]
        return pa.table({"cells": from_matrix(np.reshape(grams, (1, -1)))})

    sharded_df, _ = assign_shards(df, key, terms.variables, len(terms), seed)
    partial_sums = sharded_df.groupBy("shard").applyInArrow(
        compute_shard_grams, "cells array<double>"
    )
    return summed(partial_sums, (n_folds, -1, len(terms), len(terms)))
