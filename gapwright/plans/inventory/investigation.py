"""Missing-value analysis before cleaning: where values are missing and which can be imputed from other filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    when,
)

from gapwright.operators.frequencies import count_values, rank_by_count
from gapwright.operators.imputation.simple import group_medians
from gapwright.operators.joins import lookup
from gapwright.operators.missingness import co_missing, missing_counts, missing_report
from gapwright.operators.ranking import with_rank
from gapwright.plans.inventory.cleaning import MEASURES, read_inventory
from gapwright.plans.inventory.spellings import STANDARDIZERS
from gapwright.runtime import checkpoint
from gapwright.sources.tables import value_columns

TOP_TYPES_BY_PERCENT = 20
TOP_TYPES_BY_COUNT = 10


def inventory_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type, missing count and missing percentage, and rank the columns with missing values."""
    inventory = read_inventory(spark, data_dir)
    return missing_report(inventory, value_columns(inventory))


def inventory_co_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring missing values for every pair of columns, which can indicate a common cause."""
    inventory = read_inventory(spark, data_dir)
    return co_missing(inventory, value_columns(inventory))


def inventory_missing_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft types most often missing seats or capacity, to check whether missingness is random."""
    known_type_df = read_inventory(spark, data_dir).where("aircraft_type IS NOT NULL")
    ranked_df = missing_counts(known_type_df, MEASURES, ["aircraft_type"])
    for metric_col, rank_col in (
        ("missing_pct", "pct_rank"),
        ("n_missing", "count_rank"),
    ):
        ranked_df = with_rank(
            ranked_df, ["column_name"], [desc(metric_col), "aircraft_type"], rank_col
        )
    top_n_filter = f"pct_rank <= {TOP_TYPES_BY_PERCENT} OR (count_rank <= {TOP_TYPES_BY_COUNT} AND n_missing > 0)"
    return ranked_df.where(top_n_filter).selectExpr(
        "column_name",
        "aircraft_type",
        "n_rows",
        "n_missing",
        "missing_pct",
        "int(pct_rank) AS pct_rank",
        "int(count_rank) AS count_rank",
    )


def inventory_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank aircraft types by descending filing count, as a baseline for the missing counts by type."""
    counts = count_values(
        read_inventory(spark, data_dir), ["aircraft_type"], data_type="int"
    )
    return rank_by_count(counts, ["column_name"]).selectExpr(
        "value AS aircraft_type", "n_rows", "count_rank"
    )


def inventory_carrier_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all identifier combinations of carriers with any null code or name, to show what can be restored."""
    id_cols = ["carrier", "unique_carrier", "carrier_name", "airline_id"]
    carrier_counts = checkpoint(
        read_inventory(spark, data_dir)
        .groupBy(*id_cols)
        .agg(count("*").alias("n_rows"))
    )
    flagged_df = carrier_counts
    for key, null_col in (("carrier", "carrier_name"), ("carrier_name", "carrier")):
        null_flags = carrier_counts.where(col(null_col).isNull()).select(
            key, lit(True).alias(f"lacks_{null_col}")
        )
        flagged_df = lookup(flagged_df, null_flags.distinct(), [key])
    missing_id_filter = (
        "carrier IS NULL OR carrier_name IS NULL OR lacks_carrier OR lacks_carrier_name"
    )
    return flagged_df.where(missing_id_filter).select(*id_cols, "n_rows")


def inventory_year_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reported years and models of each aircraft with a null manufacture year in any filing."""
    filing_counts = (
        read_inventory(spark, data_dir)
        .where("tail_number IS NOT NULL")
        .groupBy("tail_number", "manufacture_year", "model")
        .count()
    )
    aircraft_summary = filing_counts.groupBy("tail_number").agg(
        expr("sum(count) AS n_rows"),
        expr("sum(count) FILTER (WHERE manufacture_year IS NULL) AS n_missing"),
        expr("sort_array(collect_set(manufacture_year)) AS known_years"),
        expr("sort_array(collect_set(model)) AS models"),
    )
    return aircraft_summary.where("n_missing > 0").withColumn(
        "fillable", array_size("known_years") == 1
    )


def inventory_model_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median seats and capacity per model, and flag models where either is missing from every filing."""
    df = read_inventory(spark, data_dir).where("model IS NOT NULL")
    counts = df.groupBy("model").agg(
        count("*").alias("n_rows"),
        count("number_of_seats").alias("n_seats"),
        count("capacity_in_pounds").alias("n_capacity"),
    )
    medians = group_medians(df, MEASURES, "model").toDF(
        "model", "median_seats", "median_capacity"
    )
    return counts.join(medians, "model", "left").selectExpr(
        "*", "median_seats IS NULL OR median_capacity IS NULL AS needs_lookup"
    )


def inventory_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank status, manufacturer and model values by descending count, before and after standardization.

    Standardization runs on the distinct raw values rather than on every row.
    """
    raw_df = count_values(
        read_inventory(spark, data_dir), list(STANDARDIZERS), data_type="string"
    )
    canonical = coalesce(
        *(
            when(col("column_name") == name, rule(col("value")))
            for name, rule in STANDARDIZERS.items()
        )
    )
    df = raw_df.select(
        "column_name",
        "n_rows",
        col("value").alias("raw"),
        canonical.alias("standardized"),
    ).unpivot(["column_name", "n_rows"], ["raw", "standardized"], "stage", "value")
    counts = df.groupBy("column_name", "stage", "value").agg(
        F.sum("n_rows").alias("n_rows")
    )
    return rank_by_count(
        counts.where("value IS NOT NULL"), ["column_name", "stage"]
    ).selectExpr(
        "column_name",
        "stage",
        "value AS spelling",
        "n_rows",
        "count_rank",
        "n_distinct",
    )
