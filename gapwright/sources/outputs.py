"""Write a job's tables and reports to its output directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gapwright.runtime import map_concurrently, new_scratch_path
from gapwright.sources.csv_files import write_csv

log = logging.getLogger(__name__)

Report = DataFrame | Callable[[], DataFrame]


class Outputs:
    """A writer for named tables under ``out_dir``. Rerunning with the same directory overwrites them.

    If ``out_dir`` is not set, each run gets a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, job_name: str, out_dir: str | None):
        self._spark = spark
        self.folder = out_dir or new_scratch_path(spark, job_name)
        if not out_dir:
            log.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        """Return the output path of the named table."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, report: Report, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame, or the result of a callable that builds one, as Parquet and read it back."""
        df = report if isinstance(report, DataFrame) else report()
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        stored_df = self._spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(df.columns) if partition_by else stored_df

    def export(self, name: str, df: DataFrame) -> str:
        """Write a DataFrame as CSV files and return their directory."""
        write_csv(df, self.path(name), "overwrite")
        return self.path(name)

    def write_all(self, **reports: Report) -> dict[str, DataFrame]:
        """Write several tables concurrently. Pass a callable for any table that triggers jobs while being built."""
        return map_concurrently(
            self._spark, lambda name: self.write(name, reports[name]), reports
        )
