"""Exact least-squares regression from covariances computed in a single pass.

A categorical feature is modelled as one intercept per level. The slopes follow from the within-level covariances
(the Frisch-Waugh theorem), so the size of the linear system depends only on the number of numeric inputs, not on
the number of levels, and the collinearity of a full set of indicator variables is not a problem.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from gapwright.functions.quoting import identifier
from gapwright.operators.encoding import level_key
from gapwright.operators.joins import lookup
from gapwright.runtime import SizedTable, checkpoint_with_size

# A standard deviation this small relative to the mean is treated as rounding error in a constant column.
NUMERICAL_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``slopes`` omits constant inputs. Predictions are null if there were no training rows."""

    target: str
    n_rows: int
    means: Mapping[str, float | None]
    slopes: Mapping[str, float]
    residual_squares: float
    category: str | None = None
    level_means: SizedTable | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        inputs: Sequence[str],
        category: str | None = None,
    ) -> LinearModel:
        """Fit on the rows with no missing target or inputs. A null category is treated as its own level."""
        names = [*inputs, target]
        pairs = list(combinations_with_replacement(range(len(names)), 2))
        quoted = [identifier(name) for name in names]
        group_cols = [level_key(category).alias("_level")] if category else []
        moments = (
            df.dropna(subset=names)
            .groupBy(*group_cols)
            .agg(
                expr("count(1) AS _n"),
                expr(
                    f"array({', '.join(f'avg(double({name}))' for name in quoted)}) AS _means"
                ),
                expr(
                    f"array({', '.join(f'covar_pop({quoted[a]}, {quoted[b]})' for a, b in pairs)}) AS _covariances"
                ),
            )
        )
        level_means = checkpoint_with_size(moments) if category else None

        def weighted_mean_sql(column: str, size: int) -> str:
            return f"array({', '.join(f'try_divide(sum(_n * {column}[{i}]), sum(_n))' for i in range(size))})"

        n_rows, means, covariances = (
            (level_means.frame if category else moments)
            .selectExpr(
                "coalesce(sum(_n), 0)",
                weighted_mean_sql("_means", len(names)),
                weighted_mean_sql("_covariances", len(pairs)),
            )
            .first()
        )
        slopes, residual_variance = {}, 0.0
        if n_rows:
            matrix = np.zeros((len(names), len(names)))
            for (a, b), covariance in zip(pairs, covariances):
                matrix[a, b] = matrix[b, a] = covariance
            slopes, residual_variance = _solve(matrix, np.array(means), names)
        return cls(
            target,
            n_rows,
            dict(zip(names, means)),
            slopes,
            n_rows * residual_variance,
            category,
            level_means,
        )

    @property
    def residual_std(self) -> float | None:
        """The residual standard error, or None if there are no residual degrees of freedom."""
        n_intercepts = self.level_means.n_rows if self.category else 1
        degrees_of_freedom = self.n_rows - len(self.slopes) - n_intercepts
        return (
            math.sqrt(self.residual_squares / degrees_of_freedom)
            if degrees_of_freedom > 0
            else None
        )

    def predict(self, df: DataFrame, output: str = "predicted") -> DataFrame:
        """Add a prediction column. Levels not seen during training use the average intercept."""
        mean_cols = {
            name: lit(mean).cast("double") for name, mean in self.means.items()
        }
        features_df = df
        if self.category:
            features_df = lookup(
                df.withColumn("_level", level_key(self.category)),
                self.level_means,
                ["_level"],
            )
            mean_cols = {
                name: coalesce(col("_means")[i], mean_cols[name])
                for i, name in enumerate(self.means)
            }
        terms = (
            slope * (col(name) - mean_cols[name]) for name, slope in self.slopes.items()
        )
        return features_df.select(
            *df.columns, sum(terms, mean_cols[self.target]).alias(output)
        )


def _solve(
    covariances: np.ndarray, means: np.ndarray, names: Sequence[str]
) -> tuple[dict[str, float], float]:
    """Regress the last variable on the others and return the slopes and the residual variance."""
    stddevs = np.sqrt(np.diag(covariances).clip(min=0))
    non_constant = np.flatnonzero(
        stddevs[:-1] > NUMERICAL_TOLERANCE * np.abs(means[:-1])
    )
    scale = stddevs[non_constant]
    correlations = covariances[np.ix_(non_constant, non_constant)] / np.outer(
        scale, scale
    )
    slopes = (
        np.linalg.lstsq(
            correlations, covariances[non_constant, -1] / scale, rcond=1e-12
        )[0]
        / scale
    )
    residual_variance = max(
        float(covariances[-1, -1] - slopes @ covariances[non_constant, -1]), 0.0
    )
    return {
        names[i]: float(slope) for i, slope in zip(non_constant, slopes)
    }, residual_variance
