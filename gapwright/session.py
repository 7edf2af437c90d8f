"""SparkSession defaults and the two size thresholds used to choose execution plans."""

from __future__ import annotations

from pyspark.sql import SparkSession

BROADCAST_BYTES_SETTING = "spark.gapwright.broadcastBytes"
GROUP_ROWS_SETTING = "spark.gapwright.groupRows"
ROWS_PER_TASK = 1_000_000
MAX_TASKS = 200_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gapwright", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. All operators also work with an externally created session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "250000"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for an expensive step whose row count is unknown."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and targets a million rows per task, capped to limit scheduler load."""
    return max(get_parallelism(spark), min(n_rows // ROWS_PER_TASK, MAX_TASKS))
