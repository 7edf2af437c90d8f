"""Input table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from gapwright.functions.missing import nan_to_null

ROW_KEY = ("row_id",)

SCHEMAS = {
    "aircraft_inventory": """
        row_id bigint, report_year int, carrier string, carrier_name string, manufacture_year int,
        unique_carrier_name string, serial_number string, tail_number string, aircraft_status string,
        operating_status string, number_of_seats double, manufacturer string, aircraft_type int, model string,
        capacity_in_pounds double, airline_id bigint, unique_carrier string""",
    "inventory_archives": "archive_id bigint, file_name string, content binary",
    "flights": """
        row_id bigint, flight_year int, flight_month int, day_of_month int, day_of_week int, dep_time double,
        crs_dep_time int, arr_time double, crs_arr_time int, reporting_airline string,
        flight_number_reporting_airline int, tail_number string, actual_elapsed_time double,
        crs_elapsed_time double, air_time double, arr_delay double, dep_delay double, origin string, dest string,
        distance double, taxi_in double, taxi_out double, cancelled double, cancellation_code string,
        diverted double, carrier_delay double, weather_delay double, nas_delay double, security_delay double,
        late_aircraft_delay double""",
    "flight_files": "file_id bigint, file_name string, content string",
    "taxi_trips": """
        row_id bigint, pickup timestamp_ntz, passengers int, distance double, fare double, tip double,
        tolls double, total double, payment string""",
    "crop_lines": "row_id bigint, line string",
    "ship_passengers": """
        row_id bigint, survived int, pclass int, sex string, age double, sibsp int, parch int, fare double,
        embarked string, deck string""",
    "quakes": """
        occurred_at timestamp_ntz, latitude double, longitude double, depth double, magnitude double,
        magnitude_type string, place string""",
    "products": """
        item_id string, title string, description string, category string, brand string, price double,
        tags string""",
    "shop_events": """
        user_id string, item_id string, ts string, event_type string, session_id string, device string,
        dwell_seconds int, price_at_event double, category_at_event string""",
    "token_vectors": "token string, weights array<float>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without any cleaning."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, replacing NaN with null."""
    return nan_to_null(read_raw(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly added Parquet files as a stream, replacing NaN with null."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob matching either a file or a directory.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(data_dir))
    return nan_to_null(reader.parquet(f"{escaped_dir}/{{{name}}}.parquet"))


def value_columns(df: DataFrame) -> list[str]:
    """Return all column names except the row ID assigned at load time."""
    return [name for name in df.columns if name not in ROW_KEY]


def value_types(name: str) -> dict[str, str]:
    """Return the declared type of each of a table's value columns, in schema order."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    return {column: data_type for column, data_type in fields if column not in ROW_KEY}
