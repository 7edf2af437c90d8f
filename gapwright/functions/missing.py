"""Missing-value handling. The library accepts both null and NaN as missing and always outputs null."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from gapwright.functions.quoting import identifier

# Strings that represent missing values in source CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

FLOATING_TYPES = (DoubleType, FloatType)


def null_if_token(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~text.isin(*tokens), text)


def missing_sql(field: StructField) -> str:
    """Return a SQL predicate that checks a column for null or NaN. Empty strings don't count as missing."""
    name = identifier(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if isinstance(field.dataType, FLOATING_TYPES)
        else f"{name} IS NULL"
    )


def null_pattern(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a string with one flag per column: '1' if the value is missing, otherwise '0'."""
    flags = (f"if({missing_sql(df.schema[name])}, '1', '0')" for name in columns)
    return expr(f"concat({', '.join(flags)})")


def pattern_contains(pattern: Column, flag: str) -> Column:
    """Check whether a ``null_pattern`` contains ``flag``. Safe to use as a filter over any number of columns.

    Spark's constraint propagation expands a plain filter for every combination of its computed columns, so planning
    hangs at two dozen of them. Referencing the partition id makes the predicate nondeterministic, which prevents this.
    """
    return when(spark_partition_id() >= 0, pattern.contains(flag))


def row_missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the missing values across ``columns`` in each row."""
    return expr(
        " + ".join(["0", *(f"int({missing_sql(df.schema[name])})" for name in columns)])
    )


def nan_to_null(df: DataFrame, as_double: Collection[str] = ()) -> DataFrame:
    """Cast the ``as_double`` columns to double, then replace NaN with null in all floating-point columns."""

    def to_select_expr(field: StructField) -> str:
        name = identifier(field.name)
        if field.name in as_double:
            return f"nanvl(CAST({name} AS DOUBLE), NULL) AS {name}"
        return (
            f"nanvl({name}, NULL) AS {name}"
            if isinstance(field.dataType, FLOATING_TYPES)
            else name
        )

    return df.selectExpr(*map(to_select_expr, df.schema))
