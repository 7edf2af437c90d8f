"""Ingestion of inventory filings, each delivered as one zipped CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwright.runtime import checkpoint
from gapwright.sources.archives import read_archives, unzip_texts
from gapwright.sources.delimited import CsvColumn, accepted, parse_files, set_aside
from gapwright.sources.outputs import Outputs
from gapwright.sources.tables import read_table, value_types

RECORD_KEY = ("archive_id", "record_no")


def read_source_archives(
    spark: SparkSession, data_dir: str, zip_path: str | None
) -> DataFrame:
    """Read the zip files at ``zip_path`` with their paths as ``archive_id``, or the archives table if it is unset."""
    if zip_path:
        return read_archives(spark, zip_path).withColumnRenamed("path", "archive_id")
    return read_table(spark, data_dir, "inventory_archives")


def load_archives(archives: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the typed records to ``inventory`` and return them. Quarantine unreadable input in ``set_aside``."""
    columns = [
        CsvColumn(name.removeprefix("report_").upper(), name, data_type)
        for name, data_type in value_types("aircraft_inventory").items()
    ]
    parsed_df = checkpoint(
        parse_files(unzip_texts(archives, "archive_id"), "archive_id", columns)
    )
    return outputs.write_all(
        inventory=accepted(parsed_df), set_aside=set_aside(parsed_df, "archive_id")
    )["inventory"]


def inventory_zip_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zip_path: str | None = None,
) -> DataFrame:
    """Load the zipped filings into one typed table, and quarantine corrupt archives and records with the reason.

    Missing-value tokens become null in every column. This includes the carrier code 'NA', which cleaning restores.
    ``zip_path`` is a zip file, directory or glob pattern to read instead of the archives table.
    """
    archives = read_source_archives(spark, data_dir, zip_path)
    return load_archives(archives, Outputs(spark, "inventory_zip_ingest", out_dir))
