"""DuckDB SQL equivalents of the flight jobs, run against a view of each table."""

from gapwright.functions.units import WEEKDAYS
from gapwright.operators.sql import (
    QUARTILES,
    STATISTICS,
    cells,
    density_grid,
    histograms,
    null_patterns,
)
from gapwright.plans.flights.etl import HEADERS
from gapwright.sources.sql import number, missing_token_to_null, nan_to_null
from gapwright.sources.tables import value_types

_TYPES = value_types("flights")
_NUMERIC_COLUMNS = [name for name, data_type in _TYPES.items() if data_type != "string"]
_FLIGHTS = nan_to_null(
    "flights",
    tuple(name for name, data_type in _TYPES.items() if data_type == "double"),
)


def _with_features(table: str) -> str:
    return f"""
        SELECT * RENAME (reporting_airline AS unique_carrier, flight_number_reporting_airline AS flight_num,
                         tail_number AS tail_num),
               CASE WHEN day_of_week > 0 THEN {list(WEEKDAYS)}[day_of_week] END AS weekday,
               CASE WHEN arr_delay > 0 THEN arr_delay ELSE 0 END AS arr_delay_positive,
               ln(1 + arr_delay_positive) AS arr_delay_log,
               floor(crs_dep_time / 100) + (crs_dep_time % 100 + 100) % 100 / 60 AS decimal_dep_time,
               distance / nullif(air_time, 0) * 60 AS speed
        FROM {table}"""


def _parse_field(header: str, data_type: str) -> str:
    field_expr = f"fields[list_position(headers, '{header}')]"
    return (
        missing_token_to_null(field_expr)
        if data_type == "string"
        else number(field_expr, data_type)
    )


_TYPED_FIELDS = ", ".join(
    f"{_parse_field(header, _TYPES[name])} AS {name}"
    for header, name in zip(HEADERS, _TYPES)
)
_RECORDS = rf"""(
    WITH files AS (
        SELECT file_id,
               list_filter(regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n'), lambda l: l != '') AS lines
        FROM flight_files),
    records AS (
        SELECT file_id, record_no,
               list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                              lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM (SELECT file_id, unnest(range(len(lines))) AS record_no, unnest(lines) AS line FROM files))
    SELECT file_id, record_no, {_TYPED_FIELDS}
    FROM records JOIN (SELECT file_id, fields AS headers FROM records WHERE record_no = 0) USING (file_id)
    WHERE record_no > 0 AND len(fields) = len(headers))"""

LOADED_WITH_FEATURES = _with_features(_RECORDS)
TABLE_WITH_FEATURES = _with_features(_FLIGHTS)

NUMERIC_PROFILE = f"""
    SELECT column_name, count(v) AS n_present, {STATISTICS}, (count(*) - count(v)) / count(*) AS missing_fraction,
           count(DISTINCT v) AS n_distinct, if(n_distinct >= 100, 'Continuous', 'Categorical') AS var_type
    FROM {cells(_FLIGHTS, _NUMERIC_COLUMNS)} GROUP BY column_name"""

MISSING_COUNTS = f"""
    SELECT column_name, count(*) AS n_rows, count(*) - count(v) AS n_missing, 100 * n_missing / n_rows AS missing_pct
    FROM {cells(_FLIGHTS, list(_TYPES), "VARCHAR")} GROUP BY column_name"""

NULL_PATTERNS = f"SELECT * FROM {null_patterns(_FLIGHTS, list(_TYPES))}"

BOX_SUMMARIES = f"""
    WITH present AS (FROM {cells(f"({TABLE_WITH_FEATURES})", ["speed"])} WHERE v IS NOT NULL
                     UNION ALL FROM {cells(_FLIGHTS, _NUMERIC_COLUMNS)} WHERE v IS NOT NULL),
    boxes AS (
        SELECT column_name, {QUARTILES}, q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
        FROM present GROUP BY column_name HAVING count(DISTINCT v) >= 100 OR column_name = 'speed')
    SELECT column_name, count(*) AS n_values, q25, q50, q75,
           least(min(v) FILTER (v >= low), q25) AS whisker_low,
           greatest(max(v) FILTER (v <= high), q75) AS whisker_high,
           count(*) FILTER (v < low) AS n_below, count(*) FILTER (v > high) AS n_above
    FROM present JOIN boxes USING (column_name) GROUP BY column_name, q25, q50, q75"""

CATEGORY_COUNTS = f"""
    SELECT column_name, v AS category, count(*) AS n_rows,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v)::INT AS count_rank
    FROM {cells(_FLIGHTS, _NUMERIC_COLUMNS)} WHERE v IS NOT NULL GROUP BY column_name, v
    QUALIFY count(*) OVER (PARTITION BY column_name) < 100"""

_AUTOMATIC_BINS = """if(min(v) = max(v), 1, ceil((max(v) - min(v)) / least(
    (max(v) - min(v)) / (log2(count(*)) + 1),
    nullif(2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / cbrt(count(*)), 0))))"""
AUTOMATIC_HISTOGRAMS = f"""
    SELECT * FROM {histograms(_FLIGHTS, ["dep_time", "arr_delay", "dep_delay"], _AUTOMATIC_BINS)} WHERE n_rows > 0"""

DENSITY_GRIDS = f"""
    SELECT * FROM {density_grid(_FLIGHTS, "dep_time", "arr_delay")}
    UNION ALL SELECT * FROM {density_grid(_FLIGHTS, "distance", "air_time")}"""

FAST_SHARE = f"""
    SELECT count(*) AS n_rows, count(*) FILTER (speed > 650 OR (air_time = 0 AND distance > 0)) AS n_fast,
           count(*) FILTER (air_time = 0 AND distance > 0) AS n_infinite, n_fast / nullif(n_rows, 0) AS fast_share
    FROM ({TABLE_WITH_FEATURES})"""

MISSING_BY_AIRLINE = f"""
    SELECT reporting_airline, column_name, count(*) AS n_rows, count(*) - count(v) AS n_missing,
           100 * n_missing / n_rows AS missing_pct
    FROM {cells(_FLIGHTS, list(_TYPES), "VARCHAR", "reporting_airline")}
    WHERE reporting_airline IS NOT NULL AND column_name != 'reporting_airline'
    GROUP BY reporting_airline, column_name"""
