"""DuckDB reference queries for the earthquake jobs, run against a view of each table."""

from gapwright.functions.missing import MISSING_TOKENS
from gapwright.operators.sql import (
    QUARTILES,
    STATISTICS,
    cells,
    correlations,
    density_grid,
    histograms,
)
from gapwright.sources.sql import nan_to_null

_NUMERIC_COLUMNS = ("latitude", "longitude", "depth", "magnitude")
_QUAKES = nan_to_null("quakes", _NUMERIC_COLUMNS)

COLUMN_SUMMARIES = f"""
    SELECT column_name, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (v IS NOT NULL), 0)::BIGINT AS n_present,
           count(v) AS n_distinct, first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           max(n) FILTER (v IS NOT NULL) AS top_count
    FROM (SELECT column_name, v, count(*) AS n
          FROM {cells(_QUAKES, ["occurred_at", "magnitude_type", "place"], "VARCHAR")} GROUP BY ALL)
    GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, count(*) AS n_rows, count(v) AS n_present, {STATISTICS}
    FROM {cells(_QUAKES, _NUMERIC_COLUMNS)} GROUP BY column_name"""

INFERRED_TYPES = f"""
    SELECT column_name, CASE count(v) WHEN count(*) FILTER (TRY_CAST(v AS DOUBLE) % 1 = 0) THEN 'bigint'
                                      WHEN count(TRY_CAST(v AS DOUBLE)) THEN 'double'
                                      WHEN count(TRY_CAST(v AS TIMESTAMP)) THEN 'timestamp_ntz'
                                      ELSE 'string' END AS data_type,
           count(*) AS n_rows, count(*) - count(v) AS n_missing
    FROM (SELECT column_name, if(v IN {MISSING_TOKENS}, NULL, v) AS v
          FROM {cells(_QUAKES, ["occurred_at", *_NUMERIC_COLUMNS, "magnitude_type", "place"], "VARCHAR")})
    GROUP BY column_name"""

DUPLICATES = f"""
    SELECT *, row_number() OVER (
        PARTITION BY occurred_at, latitude, longitude, depth, magnitude, magnitude_type, place) AS copy_no
    FROM {_QUAKES} QUALIFY copy_no > 1"""

CORRELATIONS = f"SELECT * FROM {correlations(_QUAKES, _NUMERIC_COLUMNS)}"

DEPTH_DENSITIES = f"""
    WITH depths AS (
        SELECT magnitude_type, depth AS v FROM {_QUAKES} WHERE magnitude_type IS NOT NULL AND depth IS NOT NULL),
    types AS (
        SELECT magnitude_type, count(*) AS n_values, {QUARTILES}, min(v) AS lo, max(v) AS hi,
               CASE WHEN lo < hi THEN stddev_samp(v) * pow(count(*), -0.2) END AS h
        FROM depths GROUP BY magnitude_type),
    points AS (
        SELECT *, coalesce(lo - 2 * h + point_no * (hi - lo + 4 * h) / 99, lo) AS grid_depth
        FROM (SELECT *, unnest(range(if(lo < hi, 100, 1)))::INT AS point_no FROM types))
    SELECT magnitude_type, point_no, grid_depth,
           avg(exp(-pow((grid_depth - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density, n_values, q25, q50, q75
    FROM points JOIN depths USING (magnitude_type) GROUP BY ALL"""

HISTOGRAMS = f"""SELECT * FROM {histograms(_QUAKES, ["depth", "magnitude"], "if(column_name = 'depth', 10, 20)")}"""

DEPTH_MAGNITUDE_GRID = f"SELECT * FROM {density_grid(_QUAKES, 'depth', 'magnitude')}"
