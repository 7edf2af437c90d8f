"""Streaming ingestion and missing-value monitoring for flight data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gapwright.operators.missingness import missing_counts
from gapwright.plans.flights.etl import parse_flight_files, with_features
from gapwright.runtime import checkpoint
from gapwright.sources.delimited import accepted
from gapwright.sources.outputs import Outputs
from gapwright.sources.tables import stream_table, value_columns
from gapwright.streaming.upserts import KeyedTable, run_until_caught_up

MONITOR_SCHEMA = "reporting_airline string, column_name string, n_rows bigint, n_missing bigint, missing_pct double"


def stream_flight_etl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse new flight files, derive features and append the records to a single output table.

    Valid and malformed records are two partitions of that table, so each micro-batch commits both atomically.
    """
    outputs = Outputs(spark, "stream_flight_etl", out_dir)
    parsed = parse_flight_files(
        stream_table(spark, data_dir, "flight_files", files_per_batch)
    )
    records = with_features(parsed).withColumn(
        "outcome", expr("if(problem IS NULL, 'loaded', 'set_aside')")
    )
    path = outputs.path("flights")
    run_until_caught_up(
        records.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path),
        outputs,
    )
    stored_df = spark.read.schema(records.schema).parquet(path)
    return accepted(stored_df.where("outcome = 'loaded'").drop("outcome"))


def stream_flight_missing_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain missing-value counts and percentages per airline and column to detect degraded feeds.

    The state is one row of counters per airline, so late records are never dropped.
    """
    outputs = Outputs(spark, "stream_flight_missing_monitor", out_dir)
    metrics = KeyedTable(
        spark, outputs, "missing_by_airline", MONITOR_SCHEMA, "reporting_airline"
    )
    flights = stream_table(spark, data_dir, "flights", files_per_batch).where(
        "reporting_airline IS NOT NULL"
    )
    counts = missing_counts(
        flights, value_columns(flights.drop("reporting_airline")), ["reporting_airline"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a replayed batch, because that is what commits the counters to the state store.
        checkpointed_df = checkpoint(batch_df)
        metrics.upsert(batch_id, lambda: checkpointed_df)

    run_until_caught_up(
        counts.writeStream.outputMode("update").foreachBatch(upsert_batch), outputs
    )
    return metrics.read()
