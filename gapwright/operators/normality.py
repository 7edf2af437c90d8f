"""The D'Agostino-Pearson normality test, using moments computed in a single pass.

Formulas: D'Agostino, Belanger and D'Agostino (1990), The American Statistician 44(4), 316-321.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, kurtosis, skewness, when

from gapwright.functions.statistics import is_non_constant
from gapwright.operators.frequencies import name_columns, unpivot_present_values
from gapwright.runtime import local_table

MIN_VALUES = 8

# Each expression may reference earlier ones as lateral column aliases.
SKEWNESS_SCORE = (
    "skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS scaled_skewness",
    "3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS beta2",
    "sqrt(2 * (beta2 - 1)) - 1 AS w2",
    "asinh(scaled_skewness * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2) AS skewness_score",
)
KURTOSIS_SCORE = (
    "24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5)) AS kurtosis_variance",
    "(excess_kurtosis + 6 / (n + 1)) / sqrt(kurtosis_variance) AS scaled_kurtosis",
    "6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS tilt",
    "6 + 8 / tilt * (2 / tilt + sqrt(1 + 4 / (tilt * tilt))) AS a",
    "cbrt(try_divide(1 - 2 / a, 1 + scaled_kurtosis * sqrt(2 / (a - 4)))) AS root",
    "(1 - 2 / (9 * a) - root) / sqrt(2 / (9 * a)) AS kurtosis_score",
)


def normality_test(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the population skewness, excess kurtosis, K-squared statistic and p-value for each column.

    All four are null for a constant column or one with fewer than eight values.
    """
    placeholder_df = local_table(
        df.sparkSession,
        ((i, None) for i in range(len(columns))),
        "column_no int, value double",
    )
    is_testable = (count("value") >= MIN_VALUES) & is_non_constant("value")
    moments = (
        unpivot_present_values(df, columns)
        .unionByName(placeholder_df)
        .groupBy("column_no")
        .agg(
            count("value").alias("n_values"),
            when(is_testable, count("value").cast("double")).alias("n"),
            when(is_testable, skewness("value")).alias("skewness"),
            when(is_testable, kurtosis("value")).alias("excess_kurtosis"),
        )
    )
    return (
        name_columns(moments, columns)
        .selectExpr("*", *SKEWNESS_SCORE, *KURTOSIS_SCORE)
        .selectExpr(
            "column_name",
            "n_values",
            "skewness",
            "excess_kurtosis",
            "pow(skewness_score, 2) + pow(kurtosis_score, 2) AS statistic",
            "exp(-statistic / 2) AS p_value",
        )
    )
