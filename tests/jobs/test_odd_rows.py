"""Edge-case tests for stochastic and model-fitting jobs, using small synthetic inputs with hand-computed results."""

import pytest

from gapwright.jobs import JOBS
from tests.support import NAN, tuples, write_table


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a table built from column values. Unspecified columns are null, and row_id starts at 0."""

    def run_job(job_name, table_name, **columns):
        records = enumerate(zip(*columns.values(), strict=True))
        rows = [
            dict(zip(columns, values, strict=True), row_id=i) for i, values in records
        ]
        return JOBS[job_name](spark, write_table(tmp_path, table_name, rows))

    return run_job


def test_mar_masks_only_observed_tips_with_total_strictly_above_threshold(run):
    masked_df = run(
        "taxi_induce_mar",
        "taxi_trips",
        total=[25, 25.01, 99, NAN, None],
        tip=[1, 0, NAN, 1, 1],
    )
    assert tuples(masked_df.where("eligible OR hidden").select("row_id")) == [(1,)]


def test_pmm_reuses_single_donor_and_returns_null_without_donors(run):
    assert tuples(
        run("taxi_tip_pmm_fill", "taxi_trips", fare=[5, -5, None], tip=[2, NAN, None])
    ) == [
        (1, 2.0, 0, 2.0),
        (2, 2.0, 0, 2.0),
    ]
    assert tuples(run("taxi_tip_pmm_fill", "taxi_trips", fare=[5], tip=[None])) == [
        (0, None, None, None)
    ]


def test_noise_imputation_returns_null_with_single_observed_age(run):
    imputed_df = run("passenger_age_noise_fill", "ship_passengers", age=[30, NAN])
    assert tuples(imputed_df.drop("dataset_no").distinct()) == [
        (0, False, None, 30, 30),
        (1, True, None, None, None),
    ]


def test_approximate_medians_group_by_exact_model_name(run):
    imputed_df = run(
        "inventory_fill_model_median_approx",
        "aircraft_inventory",
        model=["A", "A", "a", None, None],
        number_of_seats=[0, NAN, None, 9, None],
    )
    assert [
        row[1] for row in tuples(imputed_df.select("row_id", "number_of_seats"))
    ] == [0, 0, None, 9, None]
