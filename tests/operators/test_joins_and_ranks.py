import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from gapwright.operators.joins import lookup
from gapwright.operators.ranking import with_rank, with_running_total
from gapwright.session import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from tests.support import from_columns, settings, to_pandas, tuples

FORCE_SPLIT_CONF = {
    GROUP_ROWS_SETTING: 100,
    BROADCAST_BYTES_SETTING: 0,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 16,
}


def largest_task_share(df, column):
    partition_sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(column))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_is_a_left_join(spark, either_plan):
    keys = ["hot"] * 200 + [None] * 100 + ["rare", "unknown"]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, k string")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("rare", 2), ("unused", 3), (None, 4)], "k string, v int"
    )
    expected = [(i, key, {"hot": 1, "rare": 2}.get(key)) for i, key in enumerate(keys)]
    assert tuples(lookup(df, lookup_df, ["k"])) == expected

    partial_result = tuples(lookup(df, lookup_df, ["k"], needed=col("k") == "hot"))
    assert partial_result[:200] == expected[:200] and [
        row[:2] for row in partial_result
    ] == [row[:2] for row in expected]


def test_lookup_distributes_hot_and_null_keys_across_partitions(spark):
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    with settings(spark, FORCE_SPLIT_CONF):
        assert (
            largest_task_share(
                lookup(df, spark.range(6000).selectExpr("id AS k", "id AS v"), ["k"]),
                "v",
            )
            < 0.2
        )


def test_lookup_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(6000, numPartitions=12).selectExpr("least(id, 0) AS k")
    with settings(spark, FORCE_SPLIT_CONF):
        assert (
            largest_task_share(
                lookup(df, spark.range(3).selectExpr("id AS k", "id AS v"), ["k"]), "v"
            )
            < 0.4
        )


def test_lookup_salts_any_number_of_hot_keys(spark):
    df = spark.range(1500 * 8, numPartitions=8).selectExpr("id % 1500 AS k")
    with settings(spark, FORCE_SPLIT_CONF | {GROUP_ROWS_SETTING: 1}):
        joined_df = lookup(
            df, spark.range(1500).selectExpr("id AS k", "id AS v"), ["k"]
        )
        result = to_pandas(joined_df.withColumn("task", spark_partition_id()))
    assert (result.k == result.v).all() and result.groupby("k").task.nunique().min() > 1


def test_running_totals_match_pandas_cumsum(spark, either_plan):
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "hot", "hot", "a", "b", None], 500).tolist()
    df = from_columns(
        spark, id=rng.permutation(500), g=groups, w=rng.integers(0, 9, 500)
    )
    result = to_pandas(
        with_running_total(df, ["g"], [desc("id")], col("w"), {"total": col("w")}), "id"
    )
    reversed_weights = result[::-1].groupby("g", dropna=False).w
    pd.testing.assert_series_equal(
        result.preceding, reversed_weights.cumsum()[::-1] - result.w, check_names=False
    )
    pd.testing.assert_series_equal(
        result.total, reversed_weights.transform("sum")[::-1], check_names=False
    )


def test_ranking_splits_large_group_across_partitions(spark):
    with settings(spark, FORCE_SPLIT_CONF):
        ranked_df = with_rank(spark.range(5000), [], ["id"], "rank", "size")
        assert ranked_df.where("rank = id + 1 AND size = 5000").count() == 5000
        assert largest_task_share(ranked_df, "rank") < 0.6
