"""ETL jobs that read raw flight files or the flight table and add features for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from gapwright.functions.units import (
    decimal_hours,
    per_hour,
    positive_part,
    weekday_name,
)
from gapwright.operators.profile import shape
from gapwright.runtime import checkpoint
from gapwright.sources.delimited import (
    CsvColumn,
    accepted,
    parse_files,
    parse_path,
    set_aside,
)
from gapwright.sources.outputs import Outputs
from gapwright.sources.tables import read_table, value_types

# Source CSV headers to ingest, in the column order of the flight table.
HEADERS = (
    "Year",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "DepTime",
    "CRSDepTime",
    "ArrTime",
    "CRSArrTime",
    "Reporting_Airline",
    "Flight_Number_Reporting_Airline",
    "Tail_Number",
    "ActualElapsedTime",
    "CRSElapsedTime",
    "AirTime",
    "ArrDelay",
    "DepDelay",
    "Origin",
    "Dest",
    "Distance",
    "TaxiIn",
    "TaxiOut",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)
COLUMNS = [
    CsvColumn(header, *field)
    for header, field in zip(HEADERS, value_types("flights").items(), strict=True)
]
SHORT_NAMES = {
    "reporting_airline": "unique_carrier",
    "flight_number_reporting_airline": "flight_num",
    "tail_number": "tail_num",
}
PARTITION_COLUMNS = ("flight_year", "flight_month")


def parse_flight_files(files: DataFrame) -> DataFrame:
    """Parse raw flight files into records, including malformed ones. See ``parse_files``."""
    return parse_files(files, "file_id", COLUMNS)


def with_speed(flights: DataFrame) -> DataFrame:
    """Add the average ``speed`` in miles per hour."""
    return flights.withColumn("speed", per_hour(col("distance"), col("air_time")))


def with_features(flights: DataFrame) -> DataFrame:
    """Apply ``SHORT_NAMES`` and add weekday, delay clamped at 0 and its log1p, decimal departure time and speed.

    A null delay, such as on a cancelled flight, is treated as 0.
    """
    delay = positive_part(col("arr_delay"))
    features = {
        "weekday": weekday_name(col("day_of_week")),
        "arr_delay_positive": delay,
        "arr_delay_log": log1p(delay),
        "decimal_dep_time": decimal_hours(col("crs_dep_time")),
    }
    return with_speed(flights.withColumnsRenamed(SHORT_NAMES).withColumns(features))


def flight_etl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Ingest 29 columns from the raw CSV files, add the features, and export the records as CSV.

    Malformed records and the shape of the loaded data are written alongside the export. If ``csv_path`` (a file,
    directory or glob) is set, CSVs of any size are read from it instead of ``flight_files``; ``file_id`` is their path.
    """
    outputs = Outputs(spark, "flight_etl", out_dir)
    if csv_path:
        parsed = checkpoint(parse_path(spark, csv_path, "file_id", COLUMNS))
    else:
        parsed = checkpoint(
            parse_flight_files(read_table(spark, data_dir, "flight_files"))
        )
    valid_records = accepted(parsed)
    flights = with_features(valid_records)
    outputs.export("flights", flights)
    outputs.write_all(
        set_aside=set_aside(parsed, "file_id"),
        shape=shape(valid_records.drop("file_id", "record_no")),
    )
    return flights


def flight_features_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the features to the full flight table and write it as Parquet, partitioned by year and month."""
    flights = with_features(read_table(spark, data_dir, "flights"))
    return Outputs(spark, "flight_features_table", out_dir).write(
        "flights", flights, PARTITION_COLUMNS
    )
