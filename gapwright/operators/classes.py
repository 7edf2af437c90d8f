"""Quantile binning into ordered classes, and category proportions within each class."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    isnan,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from gapwright.errors import UnsuitableDataError
from gapwright.operators.frequencies import Frequencies, count_values
from gapwright.runtime import checkpoint

MAX_PIVOT_COLUMNS = 1000


@dataclass(frozen=True)
class QuantileClasses:
    """Equal-frequency bins. Class i covers ``(edges[i], edges[i + 1]]``; the last class has no upper bound."""

    labels: tuple[str, ...]
    edges: tuple[float, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, labels: Sequence[str], floor: float
    ) -> QuantileClasses:
        """Compute bin edges from ``floor`` and the column's exact quantiles. Raise unless they strictly increase."""
        levels = {f"edge_{i}": i / len(labels) for i in range(1, len(labels))}
        quantiles = (
            Frequencies.of(df, [column]).quantiles(levels).select(*levels).first()
        )
        edges = (float(floor), *(quantiles or ()))
        if any(lower >= upper for lower, upper in pairwise(edges)):
            raise UnsuitableDataError(
                f"The class edges of {column} must rise and not be equal, but are {edges}."
            )
        return cls(tuple(labels), edges)

    def order(self, value: Column) -> Column:
        """Return the 1-based class index, or null if the value is missing or does not exceed the lowest edge."""
        n_edges_below = sum((value > edge).cast("int") for edge in self.edges)
        return when(~isnan(value) & (value > self.edges[0]), n_edges_below)

    def label(self, value: Column) -> Column:
        """Return the class label for a value."""
        return get(lit(list(self.labels)), self.order(value) - 1)


def category_shares(
    df: DataFrame, class_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and ``share`` for each column's values within each of a fixed set of classes.

    Null classes and values are excluded. A value absent from a class gets a row with a count of 0 and a null share.
    """
    group_cols = ["column_name", class_column]
    counts = checkpoint(
        count_values(
            df.dropna(subset=[class_column]), columns, [class_column], "string"
        )
    )
    class_sizes = counts.groupBy(*group_cols).agg(F.sum("n_rows").alias("class_size"))
    counts_by_value = counts.groupBy("column_name", "value").agg(
        map_from_entries(collect_list(struct(class_column, "n_rows"))).alias(
            "rows_by_class"
        )
    )
    n_rows = try_element_at("rows_by_class", col(class_column))
    return counts_by_value.join(class_sizes, "column_name").select(
        *group_cols,
        "value",
        coalesce(n_rows, lit(0)).alias("n_rows"),
        (n_rows / col("class_size")).alias("share"),
    )


def wide_shares(shares: DataFrame, class_column: str, column: str) -> DataFrame:
    """Pivot one column's ``category_shares`` to one row per class and one ``share_<value>`` column per value."""
    shares = shares.where(col("column_name") == column)
    values = sorted(
        row.value
        for row in shares.select("value").distinct().take(MAX_PIVOT_COLUMNS + 1)
    )
    if len(values) > MAX_PIVOT_COLUMNS:
        raise UnsuitableDataError(
            f"{column} has more than {MAX_PIVOT_COLUMNS} values, too many for a wide table."
        )
    pivoted_df = shares.groupBy(class_column).pivot("value", values).max("share")
    return pivoted_df.toDF(class_column, *(f"share_{value}" for value in values))
