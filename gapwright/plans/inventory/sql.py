"""DuckDB SQL equivalents of the inventory jobs, run against a view of each table."""

from gapwright.operators.sql import cells, histograms
from gapwright.plans.inventory.cleaning import MEASURES, REQUIRED_COLUMNS
from gapwright.plans.inventory.spellings import (
    CABIN_SUFFIXES,
    MANUFACTURER_SPELLINGS,
    STANDARDIZERS,
)
from gapwright.sources.sql import nan_to_null
from gapwright.sources.tables import value_types

_TYPES = value_types("aircraft_inventory")
_RAW = nan_to_null("aircraft_inventory", MEASURES)


def _strip_whitespace(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\s\v\x85\p{{Z}}]+|[\s\v\x85\p{{Z}}]+$', '', 'g')"
    )


def _fill_carrier(table: str) -> str:
    return f"""(
        SELECT * REPLACE (if(repaired, 'NA', carrier) AS carrier, if(repaired, 'NA', unique_carrier) AS unique_carrier)
        FROM (SELECT *, coalesce(carrier IS NULL AND carrier_name = 'North American Airlines', false) AS repaired
              FROM {table}))"""


def _fill_year(table: str) -> str:
    return f"""(
        SELECT * REPLACE (if(was_filled, known_year, manufacture_year) AS manufacture_year)
        FROM (SELECT *, max(manufacture_year) OVER aircraft AS known_year,
                     manufacture_year IS NULL AND tail_number IS NOT NULL
                         AND count(DISTINCT manufacture_year) OVER aircraft = 1 AS was_filled
              FROM {table} WINDOW aircraft AS (PARTITION BY tail_number)))"""


def _fill_medians(table: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(number_of_seats, seats) AS number_of_seats,
                          coalesce(capacity_in_pounds, capacity) AS capacity_in_pounds),
               number_of_seats IS NULL AND seats IS NOT NULL AS seats_filled,
               capacity_in_pounds IS NULL AND capacity IS NOT NULL AS capacity_filled
        FROM {table} LEFT JOIN (SELECT model, median(number_of_seats) AS seats, median(capacity_in_pounds) AS capacity
                                FROM {_RAW} GROUP BY model) USING (model))"""


def _standardize(table: str) -> str:
    mfr = f"upper({_strip_whitespace('manufacturer')})"
    cases = " ".join(
        f"WHEN {mfr} IN {list(aliases)} THEN '{name}'"
        for name, aliases in MANUFACTURER_SPELLINGS.items()
    )
    model = f"upper({_strip_whitespace('model')})"
    for suffix in CABIN_SUFFIXES:
        model = f"replace({model}, '{suffix}', '')"
    model = rf"regexp_replace({model}, '^B-?(7[1-8]7-)', '\1')"
    return f"""(
        SELECT * REPLACE (upper({_strip_whitespace("aircraft_status")}) AS aircraft_status,
                          nullif(upper({_strip_whitespace("operating_status")}), '') AS operating_status,
                          CASE {cases} ELSE {mfr} END AS manufacturer,
                          {_strip_whitespace(model)} AS model)
        FROM {table})"""


def _drop_incomplete(table: str) -> str:
    return f"(FROM {table} WHERE {' AND '.join(f'{name} IS NOT NULL' for name in REQUIRED_COLUMNS)})"


_STAGES = {"raw": _RAW, "carrier_filled": _fill_carrier(_RAW)}
_STAGES["year_filled"] = _fill_year(_STAGES["carrier_filled"])
_STAGES["medians_filled"] = _fill_medians(_STAGES["year_filled"])
_STAGES["standardized"] = _standardize(_STAGES["medians_filled"])
_STAGES["dropped"] = _CLEANED = _drop_incomplete(_STAGES["standardized"])

CARRIER_FILLED = f"SELECT row_id, carrier, unique_carrier, carrier_name, repaired FROM {_fill_carrier(_RAW)}"
YEAR_FILLED = (
    f"SELECT row_id, tail_number, manufacture_year, was_filled FROM {_fill_year(_RAW)}"
)
MEDIANS_FILLED = f"""
    SELECT row_id, model, number_of_seats, capacity_in_pounds, seats_filled, capacity_filled
    FROM {_fill_medians(_RAW)}"""
STANDARD_STATUSES = (
    f"SELECT row_id, aircraft_status, operating_status FROM {_standardize(_RAW)}"
)
STANDARD_MANUFACTURERS = f"SELECT row_id, manufacturer FROM {_standardize(_RAW)}"
STANDARD_MODELS = f"SELECT row_id, model FROM {_standardize(_RAW)}"
CLEANED = f"SELECT row_id, {', '.join(_TYPES)} FROM {_CLEANED}"

RETENTION = f"""
    SELECT *, rows_before - rows_after AS rows_removed, 100 * rows_after / nullif(rows_before, 0) AS remaining_pct
    FROM (SELECT (SELECT count(*) FROM aircraft_inventory) AS rows_before, count(*) AS rows_after FROM {_CLEANED})"""

CLEANING_AUDIT = " UNION ALL ".join(
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, column_name, count(*) AS n_rows,
               count(*) - count(v) AS n_missing
        FROM {cells(table, list(_TYPES), "VARCHAR")} GROUP BY column_name"""
    for stage_no, (stage, table) in enumerate(_STAGES.items())
)

MISSING_REPORT = f"""
    SELECT column_name, MAP {_TYPES}[column_name] AS data_type, n_rows, n_rows - n_missing AS n_present, n_missing,
           round_even(10000 * n_missing / n_rows, 0) / 100 AS missing_pct,
           CASE WHEN n_missing > 0 THEN row_number() OVER (ORDER BY n_missing DESC, column_name) END::INT
               AS missing_rank
    FROM (SELECT column_name, count(*) AS n_rows, count(*) - count(v) AS n_missing
          FROM {cells(_RAW, list(_TYPES), "VARCHAR")} GROUP BY column_name)"""

CO_MISSING = f"""
    WITH marks AS (SELECT row_id, column_name, v IS NULL AS gap FROM {cells(_RAW, list(_TYPES), "VARCHAR", "row_id")})
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           count(*) FILTER (a.gap AND b.gap) AS n_both, count(*) FILTER (a.gap AND NOT b.gap) AS n_only_a,
           count(*) FILTER (NOT a.gap AND b.gap) AS n_only_b, count(*) FILTER (NOT a.gap AND NOT b.gap) AS n_neither
    FROM marks a JOIN marks b ON a.row_id = b.row_id AND a.column_name < b.column_name
    GROUP BY ALL"""

MISSING_BY_TYPE = f"""
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY missing_pct DESC, aircraft_type)::INT AS pct_rank,
              row_number() OVER (PARTITION BY column_name ORDER BY n_missing DESC, aircraft_type)::INT AS count_rank
    FROM (SELECT column_name, aircraft_type, count(*) AS n_rows, count(*) - count(v) AS n_missing,
                 100 * n_missing / n_rows AS missing_pct
          FROM {cells(_RAW, MEASURES, keep="aircraft_type")}
          WHERE aircraft_type IS NOT NULL GROUP BY column_name, aircraft_type)
    QUALIFY pct_rank <= 20 OR (count_rank <= 10 AND n_missing > 0)"""

CARRIER_EVIDENCE = """
    SELECT carrier, unique_carrier, carrier_name, airline_id, count(*) AS n_rows
    FROM aircraft_inventory
    WHERE carrier IS NULL OR carrier_name IS NULL
       OR carrier IN (SELECT carrier FROM aircraft_inventory WHERE carrier_name IS NULL)
       OR carrier_name IN (SELECT carrier_name FROM aircraft_inventory WHERE carrier IS NULL)
    GROUP BY ALL"""

YEAR_EVIDENCE = """
    SELECT tail_number, count(*) AS n_rows, count(*) - count(manufacture_year) AS n_missing,
           list_sort(list_distinct(list(manufacture_year))) AS known_years,
           list_sort(list_distinct(list(model))) AS models, count(DISTINCT manufacture_year) = 1 AS fillable
    FROM aircraft_inventory WHERE tail_number IS NOT NULL
    GROUP BY tail_number HAVING n_missing > 0"""

MODEL_MEDIANS = f"""
    SELECT model, count(*) AS n_rows, count(number_of_seats) AS n_seats, count(capacity_in_pounds) AS n_capacity,
           median(number_of_seats) AS median_seats, median(capacity_in_pounds) AS median_capacity,
           n_seats = 0 OR n_capacity = 0 AS needs_lookup
    FROM {_RAW} WHERE model IS NOT NULL GROUP BY model"""

SPELLING_COUNTS = f"""
    SELECT column_name, stage, v AS spelling, count(*) AS n_rows,
           row_number() OVER (PARTITION BY column_name, stage ORDER BY count(*) DESC, v) AS count_rank,
           count(*) OVER (PARTITION BY column_name, stage) AS n_distinct
    FROM (SELECT 'raw' AS stage, * FROM {cells(_RAW, list(STANDARDIZERS), "VARCHAR")}
          UNION ALL SELECT 'standardized', * FROM {cells(_standardize(_RAW), list(STANDARDIZERS), "VARCHAR")})
    WHERE v IS NOT NULL GROUP BY column_name, stage, v"""

MEASURE_HISTOGRAMS = f"""
    SELECT column_name, bin_no::INT AS bin_no, bin_low, bin_high, n_rows FROM {histograms(_CLEANED, MEASURES, "50")}"""

SIZE_CLASSES = f"""
    SELECT row_id, number_of_seats, ['SMALL', 'MEDIUM', 'LARGE', 'XLARGE'][size_order] AS size_class, size_order
    FROM (SELECT *, CASE WHEN number_of_seats > edges[3] THEN 4 WHEN number_of_seats > edges[2] THEN 3
                         WHEN number_of_seats > edges[1] THEN 2 WHEN number_of_seats > -1 THEN 1 END AS size_order
          FROM (SELECT *, quantile_cont(number_of_seats, [0.25, 0.5, 0.75]) OVER () AS edges FROM {_CLEANED}))"""

_CLASSIFIED = f"({SIZE_CLASSES}) JOIN {_CLEANED} USING (row_id)"
STATUS_SHARES = f"""
    WITH counts AS (
        SELECT column_name AS status_column, size_class, v AS status, count(*) AS n
        FROM {cells(_CLASSIFIED, ["operating_status", "aircraft_status"], "VARCHAR", "size_class")}
        WHERE v IS NOT NULL AND size_class IS NOT NULL GROUP BY ALL)
    SELECT status_column, size_class, status, coalesce(n, 0) AS n_rows,
           n / sum(n) OVER (PARTITION BY status_column, size_class) AS share
    FROM (SELECT DISTINCT status_column, size_class FROM counts)
    JOIN (SELECT DISTINCT status_column, status FROM counts) USING (status_column)
    LEFT JOIN counts USING (status_column, size_class, status)"""

TYPE_COUNTS = """
    SELECT aircraft_type, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, aircraft_type) AS count_rank
    FROM aircraft_inventory WHERE aircraft_type IS NOT NULL GROUP BY aircraft_type"""
