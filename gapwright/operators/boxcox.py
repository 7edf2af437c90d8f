"""Box-Cox power transform with maximum likelihood estimation of the exponent."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expm1,
    expr,
    lit,
    log,
    sequence,
    sqrt,
    try_divide,
    when,
)

from gapwright.errors import UnsuitableDataError
from gapwright.operators.frequencies import Frequencies

GRID_STEPS = 64
INITIAL_INTERVAL = (-4.0, 4.0)
# At this grid spacing, three-point parabolic interpolation locates the optimum to well within 1e-6.
STEP_TOLERANCE = 2e-4
MAX_PASSES = 30


def boxcox(value: Column, exponent: Column | float, shift: float = 1.0) -> Column:
    """Return ``((value + shift) ** exponent - 1) / exponent``, or ``log(value + shift)`` if the exponent is 0."""
    return _boxcox_from_log(log(value + shift), lit(exponent))


@dataclass(frozen=True)
class BoxCox:
    """Fitted Box-Cox exponents by column name. Columns with no values are omitted."""

    exponents: Mapping[str, float]
    shift: float

    @classmethod
    def fit(cls, frequencies: Frequencies, shift: float = 1.0) -> BoxCox:
        """Fit all columns together from their value counts, refining a grid search over exponents on each pass.

        After dividing by the geometric mean, maximising the likelihood is equivalent to minimising the variance of
        the transformed values. This objective cannot overflow near the optimum and has a single minimum.
        """
        counts_df = frequencies.counts.frame
        mean_logs = _mean_logs(counts_df, shift)
        log_values_df = counts_df.withColumn(
            "log", log(col("value") + shift) - _lookup_by_column(mean_logs)
        )
        intervals = dict.fromkeys(mean_logs, INITIAL_INTERVAL)
        exponents = {}
        for _ in range(MAX_PASSES):
            if not intervals:
                return cls(exponents, shift)
            for name, variances in _variances(log_values_df, intervals).items():
                low, high = _narrow_interval(*intervals.pop(name), variances)
                if low == high:
                    exponents[name] = low
                else:
                    intervals[name] = (low, high)
        raise UnsuitableDataError(
            f"The Box-Cox likelihood of {', '.join(intervals)} has no clear maximum."
        )

    def transform(self, column: str) -> Column:
        """Apply the fitted Box-Cox transform to a column."""
        return boxcox(
            col(column), lit(self.exponents.get(column)).cast("double"), self.shift
        )

    def report(self, frequencies: Frequencies) -> DataFrame:
        """Return each column's count, minimum, exponent, and adjusted skewness before and after the transform."""
        exponent = _lookup_by_column(self.exponents)
        transformed_df = frequencies.counts.frame.withColumn(
            "after", boxcox(col("value"), exponent, self.shift)
        )
        means_df = transformed_df.groupBy("column_name").agg(
            *(
                expr(f"sum(n_rows * {name}) / sum(n_rows) AS mean_{name}")
                for name in ("value", "after")
            )
        )
        return (
            transformed_df.join(broadcast(means_df), "column_name")
            .groupBy("column_name")
            .agg(
                F.sum("n_rows").alias("n_values"),
                F.min("value").alias("min_value"),
                exponent.alias("boxcox_lambda"),
                _adjusted_skewness(col("value") - col("mean_value")).alias(
                    "skew_before"
                ),
                _adjusted_skewness(col("after") - col("mean_after")).alias(
                    "skew_after"
                ),
            )
        )


def _boxcox_from_log(log_value: Column, exponent: Column) -> Column:
    return when(exponent == 0, log_value).otherwise(
        try_divide(expm1(exponent * log_value), exponent)
    )


def _lookup_by_column(values_by_column: Mapping[str, float]) -> Column:
    cases = (
        when(col("column_name") == name, value)
        for name, value in values_by_column.items()
    )
    return coalesce(*cases, lit(None).cast("double"))


def _mean_logs(counts_df: DataFrame, shift: float) -> dict[str, float]:
    """Return the mean log of each column's shifted values, validating that they are positive and not constant."""
    shifted = col("value") + shift
    stats_df = counts_df.groupBy("column_name").agg(
        F.min(shifted),
        F.max(shifted),
        F.sum(col("n_rows") * log(shifted)) / F.sum("n_rows"),
    )
    mean_logs = {}
    for name, min_value, max_value, mean_log in stats_df.collect():
        if min_value <= 0:
            raise UnsuitableDataError(
                f"Box-Cox needs positive values, but {name} + {shift} falls to {min_value}."
            )
        if min_value == max_value:
            raise UnsuitableDataError(
                f"Box-Cox needs values that vary, but {name} is constant."
            )
        mean_logs[name] = mean_log
    return mean_logs


def _variances(
    log_values_df: DataFrame, intervals: Mapping[str, tuple[float, float]]
) -> dict[str, np.ndarray]:
    """Compute the variance of each column's transformed values at evenly spaced exponents."""
    low = _lookup_by_column({name: low for name, (low, _) in intervals.items()})
    step = _lookup_by_column(
        {name: (high - low) / GRID_STEPS for name, (low, high) in intervals.items()}
    )
    trials_df = (
        log_values_df.where(col("column_name").isin(*intervals))
        .withColumn("trial", explode(sequence(lit(0), lit(GRID_STEPS))))
        .withColumn("y", _boxcox_from_log(col("log"), low + col("trial") * step))
        .groupBy("column_name", "trial")
        .agg(
            expr(
                "sum(n_rows * y * y) / sum(n_rows) - pow(sum(n_rows * y) / sum(n_rows), 2)"
            )
        )
    )
    variances = {name: np.full(GRID_STEPS + 1, np.inf) for name in intervals}
    for name, trial, variance in trials_df.collect():
        variances[name][trial] = variance if np.isfinite(variance) else np.inf
    return variances


def _narrow_interval(
    low: float, high: float, variances: np.ndarray
) -> tuple[float, float]:
    """Return the next search interval. Both bounds equal the optimum once the search has converged."""
    best_idx = int(variances.argmin())
    step = (high - low) / GRID_STEPS
    exponent = low + best_idx * step
    if best_idx == 0:
        return low - 4 * (high - low), exponent + step
    if best_idx == GRID_STEPS:
        return exponent - step, high + 4 * (high - low)
    if step > STEP_TOLERANCE * max(1.0, abs(exponent)):
        return exponent - step, exponent + step
    left, middle, right = variances[best_idx - 1 : best_idx + 2]
    vertex = float(exponent + step * (left - right) / (2 * (left - 2 * middle + right)))
    return vertex, vertex


def _adjusted_skewness(deviation: Column) -> Column:
    n = F.sum("n_rows").cast("double")
    m2, m3 = (F.sum(col("n_rows") * F.pow(deviation, power)) / n for power in (2, 3))
    return when(n >= 3, try_divide(m3, F.pow(m2, 1.5)) * sqrt(n * (n - 1)) / (n - 2))
