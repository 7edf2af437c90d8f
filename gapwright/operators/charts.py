"""Aggregations for histograms, box plots, violin plots, scatter plots and proportion bar charts. No rendering."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    floor,
    greatest,
    lit,
    log2,
    when,
)

from gapwright.functions.quoting import identifier, string_array
from gapwright.operators.frequencies import QUARTILES, Frequencies
from gapwright.operators.joins import lookup
from gapwright.runtime import checkpoint_with_size

# Beyond this many bandwidths, a Gaussian kernel is below 1e-31 of its peak.
KERNEL_CUTOFF = 12


def histogram(
    frequencies: Frequencies, n_bins: int | Column, keep_empty: bool = True
) -> DataFrame:
    """Compute counts and proportions in equal-width bins between each group's minimum and maximum.

    The last bin includes its upper edge, and the range of a constant group is padded by 0.5 on both sides.
    ``n_bins`` may be an expression over the group's summary, such as ``auto_bin_count()``.
    """
    keys = frequencies.keys
    margin = expr("if(min_value = max_value, 0.5D, 0D)")
    axis_cols = {
        "n_bins": lit(n_bins).cast("bigint"),
        "low": col("min_value") - margin,
        "high": col("max_value") + margin,
        "n_values": col("n_values"),
    }
    binned_df = (
        _with_summary(frequencies)
        .withColumns(axis_cols)
        .selectExpr(
            *keys,
            *axis_cols,
            "least(floor((value - low) * n_bins / (high - low)), n_bins - 1) AS bin_no",
            "n_rows",
        )
    )
    if keep_empty:
        axes_df = frequencies.summary.frame.withColumns(axis_cols)
        binned_df = binned_df.union(
            axes_df.selectExpr(
                *keys, *axis_cols, "explode(sequence(0L, n_bins - 1))", "0L"
            )
        )
    return (
        binned_df.groupBy(*keys, *axis_cols, "bin_no")
        .agg(F.sum("n_rows").alias("n_rows"))
        .selectExpr(
            *keys,
            "bin_no",
            "n_bins",
            "low + bin_no * (high - low) / n_bins AS bin_low",
            "low + (bin_no + 1) * (high - low) / n_bins AS bin_high",
            "n_rows",
            "n_rows / n_values AS share",
        )
    )


def auto_bin_count() -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts."""
    sturges = log2("n_values") + 1
    freedman_diaconis = expr(
        "try_divide((max_value - min_value) * cbrt(n_values), 2 * (q75 - q25))"
    )
    n_bins = ceil(F.round(greatest(sturges, freedman_diaconis), 11))
    return when(col("n_distinct") > 1, n_bins).otherwise(1)


def histogram_by_width(
    frequencies: Frequencies, width: float, origin: float | None = None
) -> DataFrame:
    """Compute counts and proportions in non-empty fixed-width bins, aligned to ``origin`` or the group's minimum."""
    keys = frequencies.keys
    start = col("min_value") if origin is None else lit(float(origin))
    # Round first so that floating-point error doesn't put a value on a bin edge into the previous bin.
    bin_no = floor(F.round((col("value") - start) / width, 9))
    binned_df = _with_summary(frequencies).withColumns(
        {"bin_no": bin_no, "bin_low": start + width * bin_no}
    )
    return binned_df.groupBy(*keys, "bin_no", "bin_low").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") / F.max("n_values")).alias("share"),
    )


def box_summaries(
    frequencies: Frequencies, condition: Column | None = None
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the groups whose summary satisfies ``condition``.

    The fences lie 1.5 IQR outside the box, and the whiskers extend to the most extreme values within them.
    """
    values_df = _with_summary(frequencies)
    if condition is not None:
        values_df = values_df.where(condition)
    fences_df = values_df.selectExpr(
        "*", "q25 - 1.5D * (q75 - q25) AS low", "q75 + 1.5D * (q75 - q25) AS high"
    )
    return fences_df.groupBy(*frequencies.keys, "n_values", *QUARTILES).agg(
        expr("least(min(value) FILTER (WHERE value >= low), q25) AS whisker_low"),
        expr("greatest(max(value) FILTER (WHERE value <= high), q75) AS whisker_high"),
        expr("sum(if(value < low, n_rows, 0)) AS n_below"),
        expr("sum(if(value > high, n_rows, 0)) AS n_above"),
    )


def kernel_densities(frequencies: Frequencies, n_points: int = 100) -> DataFrame:
    """Return each group's quartiles and Gaussian kernel density estimate (KDE), using Scott's bandwidth.

    The grid extends two bandwidths beyond the minimum and maximum. Each distinct value contributes to the grid points
    within its kernel cutoff. A group with one distinct value produces a single row with a null density.
    """
    keys = frequencies.keys
    grids = checkpoint_with_size(
        frequencies.summary.frame.selectExpr(
            *keys,
            "n_values",
            *QUARTILES,
            "nullif(std * pow(n_values, -0.2D), 0) AS bandwidth",
            "min_value - 2 * coalesce(bandwidth, 0) AS start",
            f"(max_value + 2 * bandwidth - start) / {n_points - 1} AS step",
            f"nvl2(bandwidth, {n_points - 1}, 0) AS last_point",
        )
    )
    first = (
        f"int(greatest(floor((value - {KERNEL_CUTOFF} * bandwidth - start) / step), 0))"
    )
    last = f"int(least(ceil((value + {KERNEL_CUTOFF} * bandwidth - start) / step), last_point))"
    kernel = "exp(-pow((start + point_no * step - value) / bandwidth, 2) / 2)"
    densities_df = (
        lookup(frequencies.counts.frame, grids, keys)
        .where("bandwidth IS NOT NULL")
        .withColumn("point_no", expr(f"explode(sequence({first}, {last}))"))
        .groupBy(*keys, "point_no")
        .agg(expr(f"sum(n_rows * {kernel}) AS mass"))
    )
    points_df = grids.frame.withColumn(
        "point_no", expr("explode(sequence(0, last_point))")
    )
    return points_df.join(densities_df, [*keys, "point_no"], "left").selectExpr(
        *keys,
        "point_no",
        "start + point_no * coalesce(step, 0) AS grid_value",
        f"coalesce(mass, 0) / (n_values * bandwidth * {math.sqrt(2 * math.pi)}D) AS density",
        "n_values",
        *QUARTILES,
    )


def density_grids(
    df: DataFrame, pairs: Sequence[tuple[str, str]], n_bins: int = 50
) -> DataFrame:
    """Compute an equal-width 2D histogram per column pair as a scatter plot substitute, omitting empty bins."""
    structs_sql = ", ".join(
        f"struct(double({identifier(x)}) AS x, double({identifier(y)}) AS y)"
        for x, y in pairs
    )
    points_df = (
        df.selectExpr(f"posexplode(array({structs_sql})) AS (pair_no, point)")
        .select("pair_no", "point.*")
        .dropna()
    )
    ranges_df = points_df.groupBy("pair_no").agg(
        *(expr(f"min({axis}) AS {axis}_min") for axis in "xy"),
        *(expr(f"max({axis}) - min({axis}) AS {axis}_span") for axis in "xy"),
    )

    def get_bin_index(axis: str) -> Column:
        position = f"floor(({axis} - {axis}_min) * {n_bins} / {axis}_span)"
        return expr(f"int(if({axis}_span = 0, 0, least({position}, {n_bins - 1})))")

    # The ranges are safe to broadcast because there is only one row per column pair.
    binned_df = points_df.join(broadcast(ranges_df), "pair_no").withColumns(
        {"x_bin": get_bin_index("x"), "y_bin": get_bin_index("y")}
    )
    return (
        binned_df.groupBy(*ranges_df.columns, "x_bin", "y_bin")
        .count()
        .selectExpr(
            f"{string_array(x for x, _ in pairs)}[pair_no] AS x_column",
            f"{string_array(y for _, y in pairs)}[pair_no] AS y_column",
            "x_bin",
            "y_bin",
            *(
                f"{axis}_min + {axis}_bin * {axis}_span / {n_bins} AS {axis}_low"
                for axis in "xy"
            ),
            "count AS n_rows",
        )
    )


def _with_summary(frequencies: Frequencies) -> DataFrame:
    return lookup(frequencies.counts.frame, frequencies.summary, frequencies.keys)
