"""Brute-force reference implementations of the operators as DuckDB SQL fragments, not optimized for performance.

They are used to build the reference queries that the tests compare the jobs against.
"""

from collections.abc import Sequence

QUARTILES = "quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75"
STATISTICS = f"avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, {QUARTILES}, max(v) AS max_value"


def cells(
    table: str, columns: Sequence[str], data_type: str = "DOUBLE", keep: str = ""
) -> str:
    """Build SQL that unpivots ``columns`` into ``column_name`` and ``v``, retaining nulls and the ``keep`` columns."""
    values = ", ".join(f"{name}::{data_type}" for name in columns)
    return f"(SELECT unnest({list(columns)}) AS column_name, unnest([{values}]) AS v, {keep} FROM {table})"


def null_patterns(table: str, columns: Sequence[str]) -> str:
    """Build SQL for each observed null pattern, with its number of null columns, row count and share of rows."""
    return f"""(
        SELECT array_to_string(gaps, '') AS null_pattern, list_sum(gaps)::INT AS n_missing_columns,
               count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
        FROM (SELECT [{", ".join(f"({name} IS NULL)::INT" for name in columns)}] AS gaps FROM {table})
        GROUP BY gaps)"""


def correlations(table: str, columns: Sequence[str]) -> str:
    """Build SQL that computes ``n_pairs`` and ``correlation`` for every ordered pair of columns."""
    pairs = ", ".join(
        f"{{column_a: '{a}', column_b: '{b}', x: {a}::DOUBLE, y: {b}::DOUBLE}}"
        for a in columns
        for b in columns
    )
    return f"""(
        SELECT column_a, column_b, count(x + y) AS n_pairs,
               CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1
                    THEN corr(x, y) END AS correlation
        FROM (SELECT unnest([{pairs}], recursive := true) FROM {table})
        GROUP BY column_a, column_b)"""


def histograms(table: str, columns: Sequence[str], n_bins: str) -> str:
    """Build SQL for each column's equal-width bins, including empty ones. ``n_bins`` may be an aggregate over ``v``."""
    return f"""(
        WITH present AS (SELECT * FROM {cells(table, columns)} WHERE v IS NOT NULL),
        axes AS (
            SELECT column_name, count(*) AS n, ({n_bins})::BIGINT AS n_bins,
                   min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
            FROM present GROUP BY column_name),
        counts AS (
            SELECT column_name, least(floor((v - lo) * n_bins / (hi - lo)), n_bins - 1)::BIGINT AS bin_no,
                   count(*) AS n_rows
            FROM present JOIN axes USING (column_name) GROUP BY ALL)
        SELECT column_name, bin_no, n_bins, lo + bin_no * (hi - lo) / n_bins AS bin_low,
               lo + (bin_no + 1) * (hi - lo) / n_bins AS bin_high,
               coalesce(n_rows, 0) AS n_rows, coalesce(n_rows, 0) / n AS share
        FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM axes) LEFT JOIN counts USING (column_name, bin_no))"""


def density_grid(table: str, x: str, y: str) -> str:
    """Build SQL for the non-empty bins of a 50 by 50 histogram over two columns."""
    return f"""(
        SELECT '{x}' AS x_column, '{y}' AS y_column,
               if(x_span = 0, 0, least(floor((x - x_min) * 50 / x_span), 49))::INT AS x_bin,
               if(y_span = 0, 0, least(floor((y - y_min) * 50 / y_span), 49))::INT AS y_bin,
               x_min + x_bin * x_span / 50 AS x_low, y_min + y_bin * y_span / 50 AS y_low, count(*) AS n_rows
        FROM (SELECT {x} AS x, min({x}) OVER () AS x_min, max({x}) OVER () - x_min AS x_span,
                     {y} AS y, min({y}) OVER () AS y_min, max({y}) OVER () - y_min AS y_span
              FROM {table} WHERE {x} IS NOT NULL AND {y} IS NOT NULL)
        GROUP BY ALL)"""


def nearest_values(
    table: str, columns: Sequence[str], target: str, k: int, standardize: bool = False
) -> str:
    """Build SQL for the ``target`` values ``v`` of the k nearest donors of each ``row_id`` whose target is null."""
    scale = (
        "(SELECT coalesce(nullif(stddev_pop({}), 0), 1) FROM " + table + ")"
        if standardize
        else "1"
    )
    squared_diffs = ", ".join(
        f"pow((r.{name} - d.{name}) / {scale.format(name)}, 2)" for name in columns
    )
    return f"""(
        SELECT r.row_id, d.{target} AS v, round(list_avg([{squared_diffs}]), 8) AS distance
        FROM {table} r JOIN {table} d ON r.{target} IS NULL AND d.{target} IS NOT NULL
        WHERE distance IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY distance, d.row_id) <= {k})"""


def knn_impute(
    table: str, columns: Sequence[str], k: int, standardize: bool = False
) -> str:
    """Build SQL that selects ``row_id`` and ``columns``, imputing each null with the mean of its k nearest donors."""
    fill_exprs = ", ".join(
        f"coalesce({name}, {name}_fill, avg({name}) OVER ()) AS {name}"
        for name in columns
    )
    joins = " ".join(
        f"""LEFT JOIN (SELECT row_id, avg(v) AS {name}_fill
                       FROM {nearest_values("points", columns, name, k, standardize)} GROUP BY row_id) USING (row_id)"""
        for name in columns
    )
    return f"(WITH points AS MATERIALIZED (FROM {table}) SELECT row_id, {fill_exprs} FROM points {joins})"
