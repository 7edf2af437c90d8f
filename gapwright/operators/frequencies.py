"""Value counts, and the exact quantiles and moments derived from them.

Spark's exact ``percentile`` collects all of a group's values in one task. This module first aggregates rows to value
counts, which collapses frequent values before the shuffle, and then computes quantiles from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct

from gapwright.functions.quoting import identifier, string_array
from gapwright.operators.ranking import with_rank, with_running_total
from gapwright.runtime import SizedTable, checkpoint_with_size

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def unpivot_present_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    data_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per non-missing value, with ``by``, the column index ``column_no``, and ``value``."""
    values_sql = ", ".join(
        f"CAST({identifier(name)} AS {data_type})" for name in columns
    )
    values_df = df.selectExpr(
        *map(identifier, by), f"posexplode(array({values_sql})) AS (column_no, value)"
    )
    return values_df.where(
        "value IS NOT NULL" + (" AND NOT isnan(value)" if data_type == "double" else "")
    )


def name_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``. Apply this last, since grouping by index is cheaper."""
    name_expr = expr(f"CAST({string_array(columns)}[column_no] AS STRING)")
    return df.withColumn("column_no", name_expr).withColumnRenamed(
        "column_no", "column_name"
    )


def count_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    data_type: str = "double",
) -> DataFrame:
    """Compute ``n_rows`` per group, ``column_name`` and non-missing ``value`` for all columns in one pass."""
    values_df = unpivot_present_values(df, columns, by, data_type)
    return name_columns(
        values_df.groupBy(*by, "column_no", "value").agg(count("*").alias("n_rows")),
        columns,
    )


def rank_by_count(counts: DataFrame | SizedTable, by: Sequence[str]) -> DataFrame:
    """Add ``count_rank`` (by descending count, then ascending value) and ``n_distinct`` to value counts."""
    return with_rank(counts, by, [desc("n_rows"), "value"], "count_rank", "n_distinct")


def most_frequent(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate value counts to ``n_values``, ``n_distinct``, ``top_value`` and ``top_count`` per group.

    Ties for ``top_value`` resolve to the smallest value.
    """
    return counts.groupBy(*by).agg(
        F.sum("n_rows").alias("n_values"),
        count("*").alias("n_distinct"),
        F.min(struct(-col("n_rows"), "value"))["value"].alias("top_value"),
        F.max("n_rows").alias("top_count"),
    )


@dataclass(frozen=True)
class Frequencies:
    """Checkpointed value counts of numeric columns, used to compute statistics without rescanning the input.

    ``counts`` contains the ``keys`` columns, ``value`` and ``n_rows``. Groups with no observed values are omitted.
    """

    counts: SizedTable
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Frequencies:
        """Count the values of ``columns`` within each ``by`` group, excluding rows with a null grouping key."""
        filtered_df = df.dropna(subset=list(by)) if by else df
        return cls(
            checkpoint_with_size(count_values(filtered_df, columns, by)),
            (*by, "column_name"),
        )

    def only(self, columns: Sequence[str]) -> Frequencies:
        """Filter the counts to the given columns."""
        return self.where(col("column_name").isin(*columns))

    def where(self, condition: Column) -> Frequencies:
        """Filter the counts by a condition on the grouping keys. The measured size is retained as an upper bound."""
        return Frequencies(
            self.counts._replace(frame=self.counts.frame.where(condition)), self.keys
        )

    def quantiles(self, levels: Mapping[str, float]) -> DataFrame:
        """Return ``n_values`` and the named exact quantiles, interpolated linearly at position (n - 1) * level."""
        cumulative_df = with_running_total(
            self.counts, self.keys, ["value"], col("n_rows"), {"n": col("n_rows")}
        )
        return cumulative_df.groupBy(*self.keys).agg(
            F.sum("n_rows").alias("n_values"),
            *(_quantile(level).alias(name) for name, level in levels.items()),
        )

    def describe(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max, exact quartiles and exact distinct count."""
        totals = {"n": col("n_rows"), "total": col("n_rows") * col("value")}
        cumulative_df = with_running_total(
            self.counts, self.keys, ["value"], col("n_rows"), totals
        )
        sum_of_squares = "if(count(1) = 1, 0D, sum(n_rows * pow(value - total / n, 2)))"
        return cumulative_df.groupBy(*self.keys).agg(
            expr("sum(n_rows) AS n_values"),
            expr("if(count(1) = 1, min(value), max(total / n)) AS mean"),
            expr(f"sqrt(try_divide({sum_of_squares}, sum(n_rows) - 1)) AS std"),
            expr("min(value) AS min_value"),
            *(_quantile(level).alias(name) for name, level in QUARTILES.items()),
            expr("max(value) AS max_value"),
            expr("count(1) AS n_distinct"),
        )

    @cached_property
    def summary(self) -> SizedTable:
        """The checkpointed result of ``describe``, computed once and reused across charts."""
        return checkpoint_with_size(self.describe())


def _quantile(level: float) -> Column:
    if not 0 <= level <= 1:
        raise ValueError(f"A quantile level lies between 0 and 1, not at {level}.")
    position = f"(n - 1) * {level}D"
    lower = f"max(value) FILTER (WHERE preceding <= floor({position}))"
    upper = f"max(value) FILTER (WHERE preceding <= ceil({position}))"
    fraction = f"max({position} % 1)"
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
    )
