"""Check physical plans for performance regressions that would not change job results."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from gapwright.jobs import JOBS
from gapwright.plans.inventory.cleaning import read_cleaned
from gapwright.session import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from tests.support import settings


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_job(job_name):
        JOBS[job_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("inventory_standardize_model", {"row_id", "model"}),
        (
            "inventory_fill_carrier",
            {"row_id", "carrier", "carrier_name", "unique_carrier"},
        ),
        ("taxi_induce_mar", {"row_id", "tip", "total"}),
    ],
)
def test_row_wise_jobs_prune_columns_and_avoid_shuffles_and_python_udfs(
    plan_of, job, columns
):
    plan = plan_of(job)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert not re.search("Exchange|Python|InArrow", plan)


def test_chained_large_lookups_scan_input_once_and_prune_columns(
    spark, small_dir, capsys
):
    with settings(spark, {BROADCAST_BYTES_SETTING: 0, GROUP_ROWS_SETTING: 10}):
        read_cleaned(spark, small_dir).select("number_of_seats").explain("formatted")
    plan = capsys.readouterr().out
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert not {"serial_number", "manufacturer", "report_year"} & set(
        re.findall(r"(\w+):", schema)
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= 4


def test_exact_sample_avoids_shuffle_and_sort(plan_of):
    assert not re.search("Exchange|Sort|TakeOrdered", plan_of("flight_sample"))


def test_histories_are_truncated_before_shuffle(plan_of):
    plan = plan_of("user_recent_events")
    assert "row_number(), 3, Partial" in plan and "IsNotNull(user_id)" in plan


def test_user_scoring_uses_default_parallelism(spark, small_dir):
    recs_df = JOBS["user_recommendations"](spark, small_dir)
    assert (
        recs_df.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
