"""Column expressions for numeric arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_remove,
    array_size,
    forall,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)


def is_finite_vector(vector: Column, size: int) -> Column:
    """Check that an array has exactly ``size`` elements, none of them null, NaN or infinite."""
    return (array_size(vector) == size) & forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf)
    )


def unit_length(vector: Column) -> Column:
    """Cast a vector to doubles and L2-normalise it. A zero vector stays zero."""
    doubles = vector.cast("array<double>")
    return aggregate(
        doubles,
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_sq: when(
            sum_sq > 0, transform(doubles, lambda x: x / sqrt(sum_sq))
        ).otherwise(doubles),
    )


def array_mean(values: Column) -> Column:
    """Return the mean of a double array, clamped to [min, max] to guard against rounding error. Null if empty."""
    mean = try_divide(
        aggregate(values, lit(0.0), lambda acc, x: acc + x), array_size(values)
    )
    return least(greatest(mean, array_min(values)), array_max(values))


def array_std(values: Column) -> Column:
    """Return the sample standard deviation of a double array: exactly 0 if constant, null if empty."""
    n = array_size(values)
    shifted = transform(values, lambda x: x - values[0])
    total = aggregate(shifted, lit(0.0), lambda acc, x: acc + x)
    sum_sq = aggregate(shifted, lit(0.0), lambda acc, x: acc + x * x)
    return sqrt((sum_sq - try_divide(F.pow(total, 2), n)) / greatest(n - 1, lit(1)))


def array_mode(values: Column) -> Column:
    """Return the most frequent element of a short array, breaking ties by smallest value."""

    def sort_key(value: Column) -> Column:
        return struct(
            array_size(array_remove(values, value)).alias("n_others"),
            value.alias("value"),
        )

    return array_min(transform(values, sort_key))["value"]
