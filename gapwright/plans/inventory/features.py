"""Feature engineering for the cleaned inventory: Box-Cox transforms to reduce skewness, and size classes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gapwright.operators.boxcox import BoxCox
from gapwright.operators.charts import histogram
from gapwright.operators.classes import QuantileClasses, category_shares, wide_shares
from gapwright.operators.frequencies import Frequencies
from gapwright.plans.inventory.cleaning import MEASURES, read_cleaned
from gapwright.runtime import checkpoint, local_table
from gapwright.sources.outputs import Outputs

N_BINS = 50
SIZE_LABELS = ("SMALL", "MEDIUM", "LARGE", "XLARGE")
# Exclusive lower bound of the smallest class, chosen to include freighters with zero seats.
SEATS_FLOOR = -1
STATUS_COLUMNS = ("operating_status", "aircraft_status")
BOXCOX_COLUMNS = {f"{name}_boxcox": name for name in MEASURES}


def with_boxcox(cleaned_df: DataFrame, boxcox: BoxCox) -> DataFrame:
    """Add the Box-Cox transformed seats and capacity columns."""
    return cleaned_df.withColumns(
        {
            output_col: boxcox.transform(name)
            for output_col, name in BOXCOX_COLUMNS.items()
        }
    )


def fit_size_classes(cleaned_df: DataFrame) -> QuantileClasses:
    """Fit four size classes from the seat count quartiles."""
    return QuantileClasses.fit(cleaned_df, "number_of_seats", SIZE_LABELS, SEATS_FLOOR)


def with_size_class(cleaned_df: DataFrame, classes: QuantileClasses) -> DataFrame:
    """Add the ``size_class`` label and its ordinal, ``size_order``."""
    seats = col("number_of_seats")
    return cleaned_df.withColumns(
        {"size_class": classes.label(seats), "size_order": classes.order(seats)}
    )


def measure_histograms(frequencies: Frequencies) -> DataFrame:
    """Compute a 50-bin histogram for each column, including empty bins."""
    return histogram(frequencies, N_BINS).selectExpr(
        "column_name", "int(bin_no) AS bin_no", "bin_low", "bin_high", "n_rows"
    )


def inventory_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the cleaned seats and capacity to show their skewness."""
    return measure_histograms(Frequencies.of(read_cleaned(spark, data_dir), MEASURES))


def inventory_boxcox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Box-Cox lambdas that bring seats and capacity closest to normal, and report the effect on skewness."""
    frequencies = Frequencies.of(read_cleaned(spark, data_dir), MEASURES)
    return BoxCox.fit(frequencies).report(frequencies)


def inventory_boxcox_transform(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add Box-Cox transformed seats and capacity to each cleaned row, and write the two fitted lambdas."""
    cleaned_df = checkpoint(read_cleaned(spark, data_dir).select("row_id", *MEASURES))
    boxcox = BoxCox.fit(Frequencies.of(cleaned_df, MEASURES))
    exponents = local_table(
        spark, boxcox.exponents.items(), "column_name string, boxcox_lambda double"
    )
    Outputs(spark, "inventory_boxcox_transform", out_dir).write("exponents", exponents)
    return with_boxcox(cleaned_df, boxcox)


def inventory_boxcox_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of seats and capacity after the Box-Cox transform to show its effect."""
    cleaned_df = checkpoint(read_cleaned(spark, data_dir).select(*MEASURES))
    transformed_df = with_boxcox(
        cleaned_df, BoxCox.fit(Frequencies.of(cleaned_df, MEASURES))
    )
    return measure_histograms(Frequencies.of(transformed_df, list(BOXCOX_COLUMNS)))


def inventory_size_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bin the cleaned rows from SMALL to XLARGE by seat count quartile, and write the bin edges and class counts.

    Upper edges are inclusive. The job fails on duplicate edges.
    """
    seats_df = checkpoint(
        read_cleaned(spark, data_dir).select("row_id", "number_of_seats")
    )
    classes = fit_size_classes(seats_df)
    binned_df = with_size_class(seats_df, classes)
    Outputs(spark, "inventory_size_classes", out_dir).write_all(
        class_edges=local_table(
            spark,
            zip(classes.labels, classes.edges[1:]),
            "size_class string, upper_edge double",
        ),
        class_sizes=binned_df.groupBy("size_class", "size_order").agg(
            count("*").alias("n_rows")
        ),
    )
    return binned_df


def inventory_status_shares_by_size(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the share of each status within each size class, and write a pivot table for each status column.

    The shares are written first so they are available even if a column has too many distinct statuses to pivot.
    """
    cleaned_df = checkpoint(
        read_cleaned(spark, data_dir).select("number_of_seats", *STATUS_COLUMNS)
    )
    binned_df = with_size_class(cleaned_df, fit_size_classes(cleaned_df))
    outputs = Outputs(spark, "inventory_status_shares_by_size", out_dir)
    shares = outputs.write(
        "shares", category_shares(binned_df, "size_class", STATUS_COLUMNS)
    )
    outputs.write_all(
        **{
            f"{name}_by_size": partial(wide_shares, shares, "size_class", name)
            for name in STATUS_COLUMNS
        }
    )
    return shares.withColumnsRenamed(
        {"column_name": "status_column", "value": "status"}
    )
