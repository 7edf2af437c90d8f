"""Pearson correlation matrices with pairwise deletion, in long format with one row per column pair."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gapwright.functions.quoting import identifier, string_array
from gapwright.functions.statistics import pearson, rmse
from gapwright.runtime import local_table


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` per group and ordered pair (``column_a``, ``column_b``) in one pass.

    Each pair uses all rows where both values are present. The correlation is null if either column is constant
    over those rows.
    """
    by_pair = _explode_column_pairs(df, columns, by).groupBy(*by, "a", "b")
    return _mirror_upper_triangle(
        by_pair.agg(count("x").alias("n_pairs"), pearson("x", "y").alias("r")),
        columns,
        by,
    )


def version_correlations(
    common_df: DataFrame,
    versioned_df: DataFrame,
    columns: Sequence[str],
    version_col: str,
    n_versions: int,
) -> DataFrame:
    """Compute the ``correlation_matrix`` of each dataset version, numbered from 0.

    A version consists of all rows of ``common_df`` plus its rows in ``versioned_df``. The common rows are scanned
    once, and their moments are merged with those of each version.
    """
    products = ("xx", "yy", "xy")
    moments = struct(
        count("x").alias("n"),
        *(
            expr(f"{stat}({col}) AS {stat}_{col}")
            for stat in ("avg", "min", "max")
            for col in "xy"
        ),
        *(covar_pop(*product).alias(product) for product in products),
    )
    common_stats = (
        _explode_column_pairs(common_df, columns, ())
        .groupBy("a", "b")
        .agg(moments.alias("common"))
    )
    version_stats = (
        _explode_column_pairs(versioned_df, columns, [version_col])
        .groupBy(version_col, "a", "b")
        .agg(moments.alias("own"))
    )
    replicated_stats = common_stats.withColumn(
        version_col, explode(sequence(lit(0), lit(n_versions - 1)))
    )

    def merge_comoments(u: str, v: str) -> Column:
        delta_product = (
            f"(common.avg_{u} - own.avg_{u}) * (common.avg_{v} - own.avg_{v})"
        )
        correction = f"try_divide({delta_product} * common.n * own.n, common.n + own.n)"
        return sum(
            zeroifnull(expr(x))
            for x in (f"common.n * common.{u}{v}", f"own.n * own.{u}{v}", correction)
        )

    xx, yy, xy = (merge_comoments(*product) for product in products)
    has_variance = " AND ".join(
        f"least(common.min_{x}, own.min_{x}) < greatest(common.max_{x}, own.max_{x})"
        for x in "xy"
    )
    merged_df = replicated_stats.join(
        broadcast(version_stats), [version_col, "a", "b"], "left"
    ).withColumns(
        {
            "n_pairs": expr("common.n + zeroifnull(own.n)"),
            "r": try_divide(xy, sqrt(xx) * sqrt(yy)),
        }
    )
    clipped_corr = expr(f"if({has_variance}, if(abs(r) > 1, signum(r), r), NULL)")
    return _mirror_upper_triangle(
        merged_df.withColumn("r", clipped_corr), columns, [version_col]
    )


def _explode_column_pairs(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Explode rows by column index pair ``a`` <= ``b``. Values ``x`` and ``y`` are both null if either is missing."""
    group_cols = [identifier(name) for name in by]
    values_sql = ", ".join(
        f"nanvl(CAST({identifier(name)} AS DOUBLE), NULL)" for name in columns
    )
    values_df = df.selectExpr(*group_cols, f"array({values_sql}) AS cells")
    if not by:
        # Add a null row so that every pair appears even when the input is empty.
        values_df = values_df.unionByName(
            local_table(df.sparkSession, [(None,)], "cells array<double>")
        )
    upper_triangle = combinations_with_replacement(range(len(columns)), 2)
    pairs_sql = ", ".join(f"struct({a} AS a, {b} AS b)" for a, b in upper_triangle)
    return values_df.selectExpr("*", f"inline(array({pairs_sql}))").selectExpr(
        *group_cols,
        "a",
        "b",
        "nvl2(cells[b], cells[a], NULL) AS x",
        "nvl2(cells[a], cells[b], NULL) AS y",
    )


def _mirror_upper_triangle(
    upper_triangle: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    group_cols = [identifier(name) for name in by]
    names_sql = string_array(columns)
    return upper_triangle.selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS first"
    ).selectExpr(
        *group_cols,
        f"{names_sql}[first] AS column_a",
        f"{names_sql}[a + b - first] AS column_b",
        "n_pairs",
        "if(a = b AND r IS NOT NULL, 1D, r) AS correlation",
    )


def correlation_error(
    versions: DataFrame, columns: Sequence[str], version_col: str, baseline: str
) -> DataFrame:
    """Compare the correlation matrix of each version in a unioned table with that of the ``baseline`` version.

    ``correlation_rmse`` covers all entries, including the diagonal, and is null if any entry is undefined.
    """
    matrices = correlation_matrix(versions, columns, [version_col])
    pair_window = Window.partitionBy("column_a", "column_b")
    comparison_df = matrices.withColumn(
        "original",
        F.max(when(F.col(version_col) == baseline, F.col("correlation"))).over(
            pair_window
        ),
    )
    all_defined = bool_and(
        F.col("correlation").isNotNull() & F.col("original").isNotNull()
    )
    return comparison_df.groupBy(version_col).agg(
        when(all_defined, rmse(F.col("original"), F.col("correlation"))).alias(
            "correlation_rmse"
        )
    )


def deletion_effect(
    df: DataFrame, columns: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Return the correlations before and after listwise deletion on ``required_cols``, and their difference."""
    join_keys = ["column_a", "column_b"]
    before_df = correlation_matrix(df, columns).selectExpr(
        *join_keys, "correlation AS corr_all"
    )
    after_df = correlation_matrix(df.dropna(subset=list(required_cols)), columns)
    joined_df = before_df.join(
        broadcast(after_df.selectExpr(*join_keys, "correlation AS corr_complete")),
        join_keys,
    )
    return joined_df.withColumn("delta", F.col("corr_all") - F.col("corr_complete"))
