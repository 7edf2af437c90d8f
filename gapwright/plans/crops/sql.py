"""DuckDB reference queries for the crop jobs that use no randomness. They run against a view of each table."""

from gapwright.operators.sql import cells, correlations, knn_impute
from gapwright.plans.crops.samples import MEASURES
from gapwright.sources.sql import number

PARSED_LINES = f"""
    SELECT row_id, {", ".join(f"{number(f'fields[{i}]')} AS {name}" for i, name in enumerate(MEASURES, 1))},
           nullif(fields[8], '') AS label
    FROM (SELECT row_id, string_split(line, ',') AS fields FROM crop_lines)"""

LABEL_CODES = f"""
    SELECT row_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_code
    FROM ({PARSED_LINES}) WHERE label IS NOT NULL"""

SCALED_KNN_IMPUTATIONS = (
    f"SELECT * FROM {knn_impute(f'({PARSED_LINES})', MEASURES, 3, standardize=True)}"
)


def _correlation_error(method: str) -> str:
    fill_exprs = ", ".join(
        f"coalesce({name}, {method}({name}) OVER ()) AS {name}" for name in MEASURES
    )
    return f"""
        SELECT '{method}' AS method,
               (SELECT count(v) FROM {cells(f"(SELECT {fill_exprs} FROM parsed)", MEASURES)})
                   - (SELECT count(v) FROM {cells("parsed", MEASURES)}) AS n_filled,
               CASE WHEN count(a.correlation - b.correlation) = 49
                    THEN sqrt(avg(pow(a.correlation - b.correlation, 2))) END AS correlation_rmse
        FROM {correlations("parsed", MEASURES)} a
        JOIN {correlations(f"(SELECT {fill_exprs} FROM parsed)", MEASURES)} b USING (column_a, column_b)"""


CORRELATION_ERRORS = f"""
    WITH parsed AS MATERIALIZED ({PARSED_LINES})
    {_correlation_error("mean")} UNION ALL {_correlation_error("median")}"""
