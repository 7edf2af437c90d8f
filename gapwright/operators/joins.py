"""Lookup joins that attach per-key values to rows, handling large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from gapwright.functions.quoting import identifier
from gapwright.runtime import SizedTable, checkpoint_with_size
from gapwright.session import get_broadcast_threshold, get_max_group_rows

# Broadcast hot keys up to this size regardless of the broadcast threshold: shuffling on them would reintroduce skew.
HOT_KEY_BYTES = 64 * 1024 * 1024


def lookup(
    df: DataFrame,
    table: DataFrame | SizedTable,
    on: Sequence[str],
    needed: Column | None = None,
) -> DataFrame:
    """Left-join a lookup table with at most one row per join key. Null keys never match.

    The table is checkpointed to measure its size, and broadcast if small enough. Otherwise, the keys in ``df`` are
    counted once and ``salted_lookup`` performs the join. If ``needed`` is given, rows that do not satisfy it are
    scanned separately, bypass that shuffle and may be returned unmatched.
    """
    table, on = checkpoint_with_size(table), list(on)
    if table.n_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(table.compact()), on, "left").selectExpr(
            *_output_columns(df, table.frame, on)
        )
    filtered_df = df if needed is None else df.where(needed)
    joined_df = salted_lookup(
        filtered_df,
        table.frame,
        on,
        filtered_df.groupBy(*on).agg(count("*").alias("n_rows")),
    )
    if needed is None:
        return joined_df
    return joined_df.unionByName(
        df.where(~needed.eqNullSafe(True)), allowMissingColumns=True
    )


def salted_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Perform ``lookup`` as a salted shuffle join. ``key_counts`` must provide ``n_rows`` for every hot key in ``df``.

    Rows with a hot or null key are salted by source partition ID. This also spreads duplicate rows, and reads
    only the key columns, so column pruning still applies to the scan of ``df``.
    """
    on, columns = list(on), _output_columns(df, table, on)
    hot_keys = _hot_keys(key_counts, on)
    n_salts = lit(1)
    if hot_keys.n_rows:
        df, table = (
            side.join(broadcast(hot_keys.compact()), on, "left") for side in (df, table)
        )
        n_salts = coalesce("_n_salts", n_salts)
    has_null_key = expr(" OR ".join(f"{identifier(name)} IS NULL" for name in on))
    partition_id = spark_partition_id()
    salted_df = df.withColumn(
        "_salt", when(has_null_key, partition_id).otherwise(partition_id % n_salts)
    )
    salted_table = table.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop("_n_salts")
    return salted_df.join(
        salted_table.hint("merge"), [*on, "_salt"], "left"
    ).selectExpr(*columns)


def _hot_keys(key_counts: DataFrame, on: list[str]) -> SizedTable:
    """Return the keys that exceed the per-task row limit, doubling the limit until the result can be broadcast."""
    n_salts = ceil(col("n_rows") / get_max_group_rows(key_counts.sparkSession)).cast(
        "int"
    )
    hot_keys = checkpoint_with_size(
        key_counts.select(*on, n_salts.alias("_n_salts")).where("_n_salts > 1")
    )
    while hot_keys.n_bytes > HOT_KEY_BYTES:
        halved_df = hot_keys.frame.withColumn(
            "_n_salts", ceil(col("_n_salts") / 2).cast("int")
        )
        hot_keys = checkpoint_with_size(halved_df.where("_n_salts > 1"))
    return hot_keys


def _output_columns(df: DataFrame, table: DataFrame, on: Sequence[str]) -> list[str]:
    return [
        identifier(name)
        for name in df.columns + [name for name in table.columns if name not in on]
    ]
