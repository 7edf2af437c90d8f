"""Inventory cleaning: restore the 'NA' carrier code, impute nulls, standardize text and drop incomplete rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, posexplode, when

from gapwright.functions.missing import row_missing_count, null_pattern
from gapwright.functions.quoting import string_array
from gapwright.operators.frequencies import name_columns
from gapwright.operators.imputation.simple import (
    unambiguous_group_values,
    approximate_group_medians,
    fill_from_groups,
    group_medians,
    set_where,
)
from gapwright.operators.missingness import retention_report
from gapwright.plans.inventory.spellings import STANDARDIZERS
from gapwright.runtime import run_concurrently, local_table, checkpoint_with_size
from gapwright.sources.outputs import Outputs
from gapwright.sources.tables import read_table, value_columns

MEASURES = ("number_of_seats", "capacity_in_pounds")
# Columns that must be non-null after cleaning.
REQUIRED_COLUMNS = (
    "carrier",
    "carrier_name",
    "unique_carrier",
    "manufacture_year",
    "number_of_seats",
    "capacity_in_pounds",
    "airline_id",
    "operating_status",
)
# This carrier's code matches a missing-value token, so ingestion parses it as null.
LOST_CODE = "NA"
LOST_CODE_OWNER = "North American Airlines"

Stage = Callable[[DataFrame], DataFrame]


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw inventory table."""
    return read_table(spark, data_dir, "aircraft_inventory")


def is_carrier_code_parsed_as_null() -> Column:
    """Return a predicate matching rows whose 'NA' carrier code was parsed as null during ingestion."""
    return col("carrier").isNull() & col("carrier_name").eqNullSafe(LOST_CODE_OWNER)


def restore_carrier(inventory: DataFrame) -> DataFrame:
    """Set ``carrier`` and ``unique_carrier`` back to 'NA' where the code was parsed as null."""
    return set_where(
        inventory,
        is_carrier_code_parsed_as_null(),
        {"carrier": LOST_CODE, "unique_carrier": LOST_CODE},
    )


def standardize(
    inventory: DataFrame, columns: Iterable[str] = STANDARDIZERS
) -> DataFrame:
    """Normalize the free-text columns to their canonical values."""
    return inventory.withColumns(
        {name: STANDARDIZERS[name](col(name)) for name in columns}
    )


def repair_stages(raw_df: DataFrame) -> dict[str, Stage]:
    """Build the ordered cleaning stages that run before incomplete rows are dropped.

    Fill values are computed from all raw rows, so medians are grouped by the unstandardized model name.
    """
    years, medians = run_concurrently(
        raw_df.sparkSession,
        lambda: checkpoint_with_size(
            unambiguous_group_values(raw_df, "manufacture_year", "tail_number")
        ),
        lambda: checkpoint_with_size(group_medians(raw_df, MEASURES, "model")),
    )
    return {
        "carrier_filled": restore_carrier,
        "year_filled": lambda df: fill_from_groups(df, years, "tail_number"),
        "medians_filled": lambda df: fill_from_groups(df, medians, "model"),
        "standardized": standardize,
    }


def repair(raw_df: DataFrame) -> DataFrame:
    """Impute missing values and standardize text without dropping any rows."""
    df = raw_df
    for stage in repair_stages(raw_df).values():
        df = stage(df)
    return df.selectExpr(*raw_df.columns)


def drop_incomplete(repaired_df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any required column."""
    return repaired_df.dropna(subset=list(REQUIRED_COLUMNS))


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw inventory and clean it."""
    return drop_incomplete(repair(read_inventory(spark, data_dir)))


def inventory_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned inventory and a retention report, then check the output for missing required values."""
    repaired_df = repair(read_inventory(spark, data_dir))
    written_tables = Outputs(spark, "inventory_clean", out_dir).write_all(
        cleaned=drop_incomplete(repaired_df),
        retention=retention_report(repaired_df, REQUIRED_COLUMNS),
    )
    cleaned_df = written_tables["cleaned"]
    if n_incomplete := cleaned_df.where(
        row_missing_count(cleaned_df, REQUIRED_COLUMNS) > 0
    ).count():
        raise RuntimeError(
            f"{n_incomplete} rows of the cleaned inventory still miss a required column."
        )
    return cleaned_df


def inventory_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows are retained and dropped by cleaning."""
    return retention_report(repair(read_inventory(spark, data_dir)), REQUIRED_COLUMNS)


def inventory_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column after each cleaning stage to show the effect of that stage.

    Each row's null pattern is recorded at every stage, so a single pass covers all six stages.
    """
    raw_df = read_inventory(spark, data_dir)
    columns = value_columns(raw_df)
    transforms = repair_stages(raw_df)
    df = raw_df.withColumn("raw", null_pattern(raw_df, columns))
    for name, transform in transforms.items():
        df = transform(df).withColumn(name, null_pattern(raw_df, columns))
    df = df.withColumn(
        "dropped",
        when(row_missing_count(df, REQUIRED_COLUMNS) == 0, col("standardized")),
    )

    stages = ["raw", *transforms, "dropped"]
    patterns = (
        df.groupBy(*stages)
        .count()
        .select("count", posexplode(array(*stages)).alias("stage_no", "gaps"))
    )
    zero_counts = [(0, stage_no, "0" * len(columns)) for stage_no in range(len(stages))]
    null_flags = patterns.union(
        local_table(spark, zero_counts, "count bigint, stage_no int, gaps string")
    ).selectExpr(
        "count", "stage_no", "posexplode(split(gaps, '')) AS (column_no, mark)"
    )
    audit_df = null_flags.groupBy("stage_no", "column_no").agg(
        expr("sum(count) AS n_rows"), expr("sum(if(mark = '1', count, 0)) AS n_missing")
    )
    return name_columns(audit_df, columns).selectExpr(
        "stage_no",
        f"{string_array(stages)}[stage_no] AS stage",
        "column_name",
        "n_rows",
        "n_missing",
    )


def inventory_fill_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the 'NA' carrier code and flag the repaired rows."""
    flagged_df = read_inventory(spark, data_dir).withColumn(
        "repaired", is_carrier_code_parsed_as_null()
    )
    return restore_carrier(flagged_df).select(
        "row_id", "carrier", "unique_carrier", "carrier_name", "repaired"
    )


def inventory_fill_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a missing manufacture year from other filings with the same tail number, if they all agree."""
    df = read_inventory(spark, data_dir).select(
        "row_id", "tail_number", "manufacture_year"
    )
    filled_df = fill_from_groups(
        df,
        unambiguous_group_values(df, "manufacture_year", "tail_number"),
        "tail_number",
    )
    return filled_df.withColumnRenamed("manufacture_year_filled", "was_filled")


def inventory_fill_model_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute seats and capacity with the exact median per aircraft model."""
    df = read_inventory(spark, data_dir).select("row_id", "model", *MEASURES)
    return _fill_measures(df, group_medians(df, MEASURES, "model"))


def inventory_fill_model_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute seats and capacity with the approximate median per model (0.1% rank error) to reduce shuffles."""
    df = read_inventory(spark, data_dir).select("row_id", "model", *MEASURES)
    return _fill_measures(
        df, approximate_group_medians(df, MEASURES, "model", rank_error=0.001)
    )


def inventory_standardize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase both status codes. A blank operating status becomes null."""
    return _read_standardized(spark, data_dir, "aircraft_status", "operating_status")


def inventory_standardize_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map manufacturer aliases to their canonical names."""
    return _read_standardized(spark, data_dir, "manufacturer")


def inventory_standardize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize model names by removing cabin suffixes and manufacturer prefixes."""
    return _read_standardized(spark, data_dir, "model")


def _read_standardized(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return standardize(
        read_inventory(spark, data_dir).select("row_id", *columns), columns
    )


def _fill_measures(df: DataFrame, medians: DataFrame) -> DataFrame:
    return fill_from_groups(df, medians, "model").withColumnsRenamed(
        {
            "number_of_seats_filled": "seats_filled",
            "capacity_in_pounds_filled": "capacity_filled",
        }
    )
