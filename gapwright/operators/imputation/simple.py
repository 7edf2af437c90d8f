"""Simple imputation using rules, constants, column statistics, or other rows in the same group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, when

from gapwright.functions.missing import nan_to_null
from gapwright.functions.statistics import bounded_mean
from gapwright.operators.frequencies import Frequencies, count_values, most_frequent
from gapwright.operators.joins import lookup
from gapwright.runtime import SizedTable, checkpoint_with_size


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column, or None if it has no observed values."""
    return dict(
        zip(columns, nan_to_null(df, columns).agg(*map(bounded_mean, columns)).first())
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None if it has no observed values."""
    medians = Frequencies.of(df, columns).quantiles({"median": 0.5})
    return dict.fromkeys(columns) | dict(
        medians.select("column_name", "median").collect()
    )


def column_modes(
    df: DataFrame, columns: Sequence[str], data_type: str = "string"
) -> dict[str, Any]:
    """Return the mode of each column, or None if it has no observed values. Ties resolve to the smallest value."""
    modes = most_frequent(
        count_values(df, columns, data_type=data_type), ["column_name"]
    )
    return dict.fromkeys(columns) | dict(
        modes.select("column_name", "top_value").collect()
    )


def fill_missing(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with per-column constants. Unlike ``fillna``, this widens integers to hold fractions."""
    return nan_to_null(df).withColumns(
        {name: coalesce(name, lit(value)) for name, value in values.items()}
    )


def set_where(df: DataFrame, condition: Column, values: Mapping[str, Any]) -> DataFrame:
    """Set columns to constants in rows matching ``condition``, which is evaluated on the original values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def unambiguous_group_values(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Return the column's value for each non-null group with missing values and exactly one distinct observed value."""
    is_fillable = (F.min(column) == F.max(column)) & (count(column) < count("*"))
    grouped = nan_to_null(df).where(col(group_col).isNotNull()).groupBy(group_col)
    return grouped.agg(when(is_fillable, F.min(column)).alias(column)).where(
        col(column).isNotNull()
    )


def group_medians(df: DataFrame, columns: Sequence[str], group_col: str) -> DataFrame:
    """Return exact medians, under the original column names, for each non-null group with any observed value."""
    medians = Frequencies.of(df, columns, [group_col]).quantiles({"_median": 0.5})
    return medians.groupBy(group_col).agg(
        *(
            F.max(when(col("column_name") == name, col("_median"))).alias(name)
            for name in columns
        )
    )


def approximate_group_medians(
    df: DataFrame, columns: Sequence[str], group_col: str, rank_error: float
) -> DataFrame:
    """Approximate ``group_medians`` to within ``rank_error``, using one quantile sketch per group and column."""
    grouped = (
        nan_to_null(df, columns).where(col(group_col).isNotNull()).groupBy(group_col)
    )
    return grouped.agg(
        *(
            percentile_approx(name, 0.5, round(1 / rank_error)).alias(name)
            for name in columns
        )
    )


def fill_from_groups(
    df: DataFrame, group_stats: DataFrame | SizedTable, group_col: str
) -> DataFrame:
    """Impute from a table with one row per group, such as ``group_medians``. ``<column>_filled`` flags imputed rows."""
    df, group_stats = nan_to_null(df), checkpoint_with_size(group_stats)
    fill_cols = {
        name: f"_fill_{name}" for name in group_stats.frame.columns if name != group_col
    }
    lookup_table = group_stats._replace(
        frame=group_stats.frame.withColumnsRenamed(fill_cols)
    )
    updates = {}
    for name, fill_col in fill_cols.items():
        updates[name] = coalesce(name, fill_col)
        updates[f"{name}_filled"] = col(name).isNull() & col(fill_col).isNotNull()
    return (
        lookup(df, lookup_table, [group_col])
        .withColumns(updates)
        .drop(*fill_cols.values())
    )
