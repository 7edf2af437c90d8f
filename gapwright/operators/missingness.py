"""Missing-value reports by column, pattern, column pair and group. Each report scans the input once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from gapwright.functions.missing import row_missing_count, missing_sql, null_pattern
from gapwright.functions.quoting import identifier, string_array
from gapwright.operators.frequencies import name_columns
from gapwright.runtime import checkpoint, local_table


def missing_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` and unrounded ``missing_pct`` per group and column. Supports streaming input."""
    count_exprs = ", ".join(
        f"count_if({missing_sql(df.schema[name])})" for name in columns
    )
    wide_df = df.groupBy(*by).agg(
        count("*").alias("n_rows"), expr(f"array({count_exprs})").alias("gaps")
    )
    group_cols = [identifier(name) for name in by]
    long_df = wide_df.selectExpr(
        *group_cols, "n_rows", "posexplode(gaps) AS (column_no, n_missing)"
    ).selectExpr(
        *group_cols,
        "column_no",
        "n_rows",
        "n_missing",
        "try_divide(100 * n_missing, n_rows) AS missing_pct",
    )
    return name_columns(long_df, columns)


def missing_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's data type, present and missing counts, missing percentage and rank by missing count.

    The percentage is rounded to two decimals. Only columns with missing values are ranked.
    """
    data_types = string_array(
        df.schema[name].dataType.simpleString() for name in columns
    )
    # The window partition is small: it has one row per input column.
    rank = row_number().over(
        Window.partitionBy("n_rows").orderBy(desc("n_missing"), "column_name")
    )
    return missing_counts(df, columns).select(
        "column_name",
        expr(
            f"map_from_arrays({string_array(columns)}, {data_types})[column_name] AS data_type"
        ),
        "n_rows",
        expr("n_rows - n_missing AS n_present"),
        "n_missing",
        bround("missing_pct", 2).alias("missing_pct"),
        when(col("n_missing") > 0, rank).alias("missing_rank"),
    )


def null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each observed null pattern with its number of missing columns, row count and share of rows."""
    patterns = checkpoint(_pattern_counts(df, columns))
    (n_rows,) = patterns.agg(F.sum("n_rows")).first()
    return patterns.select(
        "null_pattern",
        expr("length(replace(null_pattern, '0')) AS n_missing_columns"),
        "n_rows",
        (col("n_rows") / lit(n_rows).cast("bigint")).alias("share"),
    )


def co_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each pair of columns, count the rows where both, only one or neither is missing."""
    columns = sorted(columns)
    names = string_array(columns)
    pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(len(columns)), 2)
    )
    # A zero-count placeholder pattern ensures that every pair appears even when the input is empty.
    placeholder_df = local_table(
        df.sparkSession, [("0" * len(columns), 0)], "null_pattern string, n_rows bigint"
    )
    pair_patterns = (
        _pattern_counts(df, columns)
        .unionByName(placeholder_df)
        .selectExpr("null_pattern", "n_rows", f"inline(array({pairs}))")
        .withColumn(
            "marks",
            expr("substr(null_pattern, a + 1, 1) || substr(null_pattern, b + 1, 1)"),
        )
    )
    cases = {"n_both": "11", "n_only_a": "10", "n_only_b": "01", "n_neither": "00"}
    pair_counts = pair_patterns.groupBy("a", "b").agg(
        *(
            expr(f"sum(if(marks = '{pattern}', n_rows, 0)) AS {name}")
            for name, pattern in cases.items()
        )
    )
    return pair_counts.selectExpr(
        f"{names}[a] AS column_a", f"{names}[b] AS column_b", *cases
    )


def retention_report(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return a one-row summary of row counts before and after dropping rows with a missing ``required`` value."""
    counts = df.agg(
        count("*").alias("rows_before"),
        count_if(row_missing_count(df, required) == 0).alias("rows_after"),
    )
    return counts.selectExpr(
        "*",
        "rows_before - rows_after AS rows_removed",
        "try_divide(100 * rows_after, rows_before) AS remaining_pct",
    )


def _pattern_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(null_pattern(df, columns).alias("null_pattern")).agg(
        count("*").alias("n_rows")
    )
