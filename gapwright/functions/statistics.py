"""Aggregate expressions that return null for undefined statistics instead of an error or floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    covar_pop,
    greatest,
    least,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)


def is_non_constant(value: Column | str) -> Column:
    """Check for at least two distinct values. Variance is unreliable here: merging partials adds rounding error."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Every row must have both values."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    return when(is_non_constant(x) & is_non_constant(y), clamped)


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error over rows where both values are non-null."""
    return sqrt(avg(F.pow(actual - predicted, 2)))


def accuracy(actual: Column, predicted: Column) -> Column:
    """Return the fraction of correct predictions among rows where ``actual`` is non-null."""
    return try_divide(count_if(actual == predicted), count(actual))


def bounded_mean(value: Column | str) -> Column:
    """Return the mean, clamped to [min, max] to guard against rounding error."""
    return least(greatest(avg(value), F.min(value)), F.max(value))
