"""DuckDB reference queries for the passenger jobs that use no random sampling, run against a view of each table."""

from gapwright.operators.sql import (
    correlations,
    knn_impute,
    nearest_values,
    null_patterns,
)
from gapwright.plans.passengers.single import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from gapwright.sources.sql import nan_to_null
from gapwright.sources.tables import value_types

_PASSENGERS = nan_to_null("ship_passengers", NUMERIC_COLUMNS)
_COLUMNS = list(value_types("ship_passengers"))


def _mode(column: str) -> str:
    return f"""(SELECT {column} FROM ship_passengers WHERE {column} IS NOT NULL
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


NULL_PATTERNS = f"""
    SELECT 'all' AS stage, * FROM {null_patterns(_PASSENGERS, _COLUMNS)}
    UNION ALL SELECT 'with_age', * FROM {null_patterns(f"{_PASSENGERS} WHERE age IS NOT NULL", _COLUMNS)}"""

DELETION_EFFECT = f"""
    SELECT column_a, column_b, everyone.correlation AS corr_all, with_age.correlation AS corr_complete,
           corr_all - corr_complete AS delta
    FROM {correlations(_PASSENGERS, NUMERIC_COLUMNS)} everyone
    LEFT JOIN {correlations(f"{_PASSENGERS} WHERE age IS NOT NULL", NUMERIC_COLUMNS)} with_age USING (column_a, column_b)"""

SIMPLE_AGE_IMPUTATIONS = f"""
    SELECT row_id, age IS NULL AS was_missing, coalesce(age, 100) AS age_constant,
           coalesce(age, avg(age) OVER ()) AS age_mean, coalesce(age, median(age) OVER ()) AS age_median
    FROM {_PASSENGERS}"""

CATEGORY_IMPUTATIONS = f"""
    SELECT row_id, {", ".join(f"coalesce({name}, {_mode(name)}) AS {name}_mode" for name in CATEGORICAL_COLUMNS)},
           {", ".join(f"coalesce({name}, 'Unknown') AS {name}_constant" for name in CATEGORICAL_COLUMNS)}
    FROM ship_passengers"""

KNN_IMPUTATIONS = f"SELECT * FROM {knn_impute(_PASSENGERS, NUMERIC_COLUMNS, 3)}"

KNN_PORT_IMPUTATIONS = f"""
    WITH votes AS (
        SELECT row_id, v FROM {nearest_values(_PASSENGERS, NUMERIC_COLUMNS, "embarked", 3)} GROUP BY row_id, v
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, v) = 1)
    SELECT row_id, embarked IS NULL AS was_missing, coalesce(embarked, v, {_mode("embarked")}) AS embarked
    FROM ship_passengers LEFT JOIN votes USING (row_id)"""

AGE_HISTOGRAMS = f"""
    WITH ages AS (
        SELECT 'observed' AS method, age FROM {_PASSENGERS}
        UNION ALL SELECT 'median', age_median FROM ({SIMPLE_AGE_IMPUTATIONS})
        UNION ALL SELECT 'knn', age FROM ({KNN_IMPUTATIONS})),
    binned AS (
        SELECT method, lo, floor(round((age - lo) / 5, 9))::BIGINT AS bin_no
        FROM ages, (SELECT min(age) AS lo FROM {_PASSENGERS}) WHERE age IS NOT NULL)
    SELECT method, bin_no, lo + 5 * bin_no AS bin_low, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY method) AS share
    FROM binned GROUP BY method, bin_no, lo"""
