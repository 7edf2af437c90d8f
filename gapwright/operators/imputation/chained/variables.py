"""The columns used in chained equations, and the statistics needed to standardise them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, lit, stddev_pop, struct, when

from gapwright.functions.quoting import identifier
from gapwright.functions.statistics import is_non_constant


@dataclass(frozen=True)
class Variables:
    """Columns with at least one observed value, in imputation order (fewest missing values first)."""

    n_rows: int
    names: tuple[str, ...]
    n_observed: tuple[int, ...]
    means: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Variables:
        """Compute statistics for NaN-free double columns in one pass. Constant columns get a standard deviation of 1."""

        def build_stats(position: int, column: str) -> Column:
            return struct(
                lit(position).alias("position"),
                count(column).alias("n_observed"),
                avg(column).alias("mean"),
                when(is_non_constant(column), stddev_pop(column))
                .otherwise(1.0)
                .alias("spread"),
            )

        n_rows, *stats = df.agg(
            count("*"), *(build_stats(i, identifier(x)) for i, x in enumerate(columns))
        ).first()
        non_empty = sorted(
            (row for row in stats if row.n_observed),
            key=lambda row: (-row.n_observed, row.position),
        )
        return cls(
            n_rows=n_rows,
            names=tuple(columns[row.position] for row in non_empty),
            n_observed=tuple(row.n_observed for row in non_empty),
            # Round off floating-point noise from summation order, which successive random draws would amplify.
            means=tuple(_round_to_spread(row.mean, row.spread) for row in non_empty),
            spreads=tuple(
                _round_to_spread(row.spread, row.spread) for row in non_empty
            ),
        )

    @property
    def incomplete(self) -> list[int]:
        """The indices of the variables with missing values."""
        return [
            i
            for i, n_observed in enumerate(self.n_observed)
            if n_observed < self.n_rows
        ]


def _round_to_spread(value: float, std: float) -> float:
    """Round to a precision of about ``std / 1000``. The irregular step keeps round numbers off rounding boundaries."""
    step = math.exp(round(math.log(std)) - 7.25)
    return round(value / step) * step
