"""Running totals and ranks within groups of any size.

A plain window sorts each group in a single task, so it is only used when the table's row count is small. Larger
tables are range-partitioned, and each partition's running total is offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from gapwright.runtime import SizedTable, checkpoint, checkpoint_with_size
from gapwright.session import get_max_group_rows, task_count_for_rows


def with_running_total(
    table: DataFrame | SizedTable,
    by: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``preceding``, the sum of ``weight`` over the group's preceding rows, and a group sum for each of ``totals``.

    ``order`` must uniquely identify each row within a group.
    """
    table, totals = checkpoint_with_size(table), totals or {}
    if table.n_rows > get_max_group_rows(table.frame.sparkSession):
        return with_partitioned_running_total(table, by, order, weight, totals)
    group_sums = {
        name: F.sum(value).over(Window.partitionBy(*by))
        for name, value in totals.items()
    }
    return table.frame.withColumns(
        {"preceding": _sum_preceding(weight, by, order), **group_sums}
    )


def with_partitioned_running_total(
    table: DataFrame | SizedTable,
    by: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like ``with_running_total``, but always range-partitioned. Use for unaggregated data, which is usually large."""
    table, totals = checkpoint_with_size(table), totals or {}
    spark = table.frame.sparkSession
    # Checkpoint so that both passes below see the same assignment of rows to partitions.
    partitioned_df = checkpoint(
        table.frame.repartitionByRange(
            task_count_for_rows(spark, table.n_rows), *by, *order
        ).withColumns(
            {
                "_slice": spark_partition_id(),
                "_group": struct(lit(0).alias("_all"), *by),
            }
        )
    )
    partition_keys = ["_group", "_slice"]
    partial_sums = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(weight).alias("_weight"),
        *(F.sum(value).alias(name) for name, value in totals.items()),
    )
    offsets = partial_sums.select(
        *partition_keys,
        _sum_preceding(col("_weight"), ["_group"], ["_slice"]).alias("_offset"),
        *(
            F.sum(name).over(Window.partitionBy("_group")).alias(name)
            for name in totals
        ),
    )
    return (
        partitioned_df.join(offsets.hint("merge"), partition_keys)
        .withColumn(
            "preceding", col("_offset") + _sum_preceding(weight, partition_keys, order)
        )
        .drop(*partition_keys, "_offset")
    )


def with_rank(
    table: DataFrame | SizedTable,
    by: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as ``rank_col`` and, optionally, the group size as ``size_col``."""
    counts_df = with_running_total(
        table, by, order, lit(1), {size_col: lit(1)} if size_col else None
    )
    return counts_df.withColumn("preceding", col("preceding") + 1).withColumnRenamed(
        "preceding", rank_col
    )


def _sum_preceding(
    weight: Column, by: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))
