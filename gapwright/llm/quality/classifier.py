"""Kernel ridge regression with random Fourier features, calibrated by isotonic regression.

Reference: Rahimi and Recht (2007), Random features for large-scale kernel machines.

Training uses every labelled row. Each partition accumulates its normal equations per fold, so a single pass also
yields the cross-validation models, and the calibration is fitted on out-of-fold scores only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    when,
    xxhash64,
)

from gapwright.llm.sums import sum_over_partitions
from gapwright.operators.arrays import to_matrix
from gapwright.runtime import checkpoint_with_size
from gapwright.session import task_count_for_rows

N_FOLDS = 4
# Clip z-scores to this magnitude so that one extreme statistic can't put a document far from all others.
MAX_Z_SCORE = 4.0
# Bin width for ridge scores in [-2, 2]. Binning bounds the number of rows that calibration collects to the driver.
SCORE_STEP = 0.01
# Pseudo-count added for each class at its target score (-1 or 1), so that the fit is defined with few or no rows.
PRIOR_ROWS = 0.5


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner product approximates a Gaussian kernel on z-scores. The last is the intercept."""

    means: np.ndarray
    spreads: np.ndarray
    frequencies: np.ndarray

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.nan_to_num((statistics - self.means) / self.spreads).clip(
            -MAX_Z_SCORE, MAX_Z_SCORE
        )
        projections = z_scores @ self.frequencies
        features = np.hstack([np.cos(projections), np.sin(projections)]) / np.sqrt(
            projections.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: the feature map, its ridge weights and the knots of the calibration curve."""

    features: FourierFeatures | None
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_features: int = 256,
        bandwidth: float = 4.0,
        ridge: float = 0.1,
        seed: int = 42,
    ) -> QualityClassifier:
        """Fit on the columns ``statistics`` (equal-length arrays) and ``label`` (1 for good, 0 for bad).

        ``bandwidth`` is the kernel width in standard deviations. Rows with a null array or any other label are
        dropped, and rows are not deduplicated. If there are no valid rows, the model always predicts 0.5.
        """
        valid_df = examples.where("statistics IS NOT NULL AND label IN (0, 1)")
        fold = pmod(xxhash64("statistics"), lit(N_FOLDS)).alias("fold")
        checkpoint = checkpoint_with_size(
            valid_df.select("statistics", col("label").cast("double"), fold)
        )
        if not checkpoint.n_rows:
            return cls(None, *np.zeros((3, 0)))
        train_df = checkpoint.frame.coalesce(
            task_count_for_rows(examples.sparkSession, checkpoint.n_rows)
        )

        means, stddevs = _moments(train_df)
        frequencies = np.random.default_rng(seed).normal(
            0, 1 / bandwidth, (len(means), n_features // 2)
        )
        features = FourierFeatures(means, stddevs, frequencies)
        by_fold = _normal_equations(train_df, features)
        weights = _solve_ridge(by_fold.sum(axis=0), ridge)
        cv_weights = np.array(
            [
                _solve_ridge(by_fold.sum(axis=0) - held_out, ridge)
                for held_out in by_fold
            ]
        )
        cv_score = _make_row_udf(
            lambda statistics, folds: (features(statistics) * cv_weights[folds]).sum(
                axis=1
            )
        )
        return cls(
            features,
            weights,
            *_fit_calibration(train_df, cv_score("statistics", "fold")),
        )

    def score(self, statistics: Column | str) -> Column:
        """Return the calibrated probability of label 1, or null for a null array.

        As in training, null and NaN elements are imputed with the mean, and infinite ones get the clipped z-score.
        """
        statistics = col(statistics) if isinstance(statistics, str) else statistics
        if self.features is None:
            return when(statistics.isNotNull(), 0.5)
        predict = _make_row_udf(
            lambda x: np.interp(
                self.features(x) @ self.weights, self.knots, self.probabilities
            )
        )
        return when(
            statistics.isNotNull(),
            predict(coalesce(statistics, lit(self.features.means.tolist()))),
        )


def fit_isotonic(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on bins sorted by score. Return each pool's endpoints and positive rate."""
    pools = []
    for score, count, n_positive in zip(scores, counts, positives, strict=True):
        min_score = score
        while pools and pools[-1][3] * count >= n_positive * pools[-1][2]:
            min_score, _, prev_count, prev_positive = pools.pop()
            count = count + prev_count
            n_positive = n_positive + prev_positive
        pools.append((min_score, score, count, n_positive))
    table = np.array(pools)
    return table[:, :2].ravel(), np.repeat(table[:, 3] / table[:, 2], 2)


def _moments(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    exploded_df = train_df.select(posexplode("statistics").alias("position", "x"))
    finite = when(F.abs("x") < np.inf, col("x"))
    moments = (
        exploded_df.groupBy("position").agg(avg(finite), stddev_pop(finite)).collect()
    )
    _, means, stddevs = np.nan_to_num(np.array(sorted(moments), float)).T
    return means, np.where(stddevs > 1e-9, stddevs, 1.0)


def _normal_equations(train_df: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix ``[X^T X | X^T y]`` for each fold, with labels encoded as -1 or 1."""
    shape = (N_FOLDS, len(features), len(features) + 1)

    def add_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        rows = np.column_stack(
            [
                features(to_matrix(batch["statistics"])),
                2 * batch["label"].to_numpy() - 1,
            ]
        )
        for fold, equations in enumerate(sums.reshape(shape)):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            equations += fold_rows[:, :-1].T @ fold_rows

    return sum_over_partitions(
        train_df, (shape[0] * shape[1], shape[2]), add_batch
    ).reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    train_df: DataFrame, score: Column
) -> tuple[np.ndarray, np.ndarray]:
    step = (
        F.round(least(greatest(score, lit(-2.0)), lit(2.0)) / SCORE_STEP) * SCORE_STEP
    )
    bins = (
        train_df.select(step.alias("step"), "label")
        .groupBy("step")
        .agg(F.count("*"), F.sum("label"))
        .collect()
    )
    return fit_isotonic(
        *np.array(
            sorted([*bins, (-1.0, PRIOR_ROWS, 0.0), (1.0, PRIOR_ROWS, PRIOR_ROWS)])
        ).T
    )


def _make_row_udf(score_fn: Callable[..., np.ndarray]) -> Callable[..., Column]:
    def score_batch(statistics: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        return pa.array(
            score_fn(
                to_matrix(statistics), *(column.to_numpy() for column in extra_columns)
            )
        )

    return arrow_udf(score_batch, "double")
