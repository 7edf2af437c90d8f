import csv
import io
import re
import zipfile

import numpy as np
import pandas as pd
import pytest

from gapwright.errors import UnsuitableDataError
from gapwright.functions.missing import MISSING_TOKENS
from gapwright.plans.inventory import cleaning, features, ingest, regression, study
from gapwright.plans.inventory.cleaning import MEASURES, REQUIRED_COLUMNS
from gapwright.plans.inventory.sql import CLEANED
from gapwright.sources.tables import value_types
from tests.brute_force import best_boxcox_exponent, least_squares, rmse
from tests.support import (
    assert_proportion,
    report,
    run_sql,
    read_pandas_table,
    to_pandas,
    tuples,
    write_table,
)


@pytest.fixture(scope="module")
def cleaned(data_dir):
    return run_sql(data_dir, CLEANED).to_pandas().set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def is_train(spark, data_dir):
    return (
        to_pandas(
            regression.inventory_train_test_split(spark, data_dir), "row_id"
        ).split_side
        == "train"
    )


def model_inputs(cleaned, target):
    return np.column_stack(
        [
            cleaned[regression.INPUTS[target]],
            pd.get_dummies(cleaned.manufacturer, dummy_na=True),
        ]
    )


def parse_field(text, data_type):
    if text in MISSING_TOKENS or data_type == "string":
        return None if text in MISSING_TOKENS else text
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    return float(text) if data_type == "double" or float(text).is_integer() else None


def test_zip_ingest_matches_standard_library(spark, medium_dir, tmp_path):
    loaded, rejected = [], []
    types = {
        name.replace("report_", "").upper(): dtype
        for name, dtype in value_types("aircraft_inventory").items()
    }
    for archive_id, content in read_pandas_table(
        medium_dir, "inventory_archives", "archive_id"
    ).content.items():
        if not zipfile.is_zipfile(io.BytesIO(content)):
            rejected.append((archive_id, None))
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        header, *records = filter(
            None,
            csv.reader(
                io.StringIO(archive.read(*archive.namelist()).decode("utf-8-sig"))
            ),
        )
        for record_no, record in enumerate(records, 1):
            if len(record) == len(header):
                loaded.append(
                    (
                        archive_id,
                        record_no,
                        *(
                            parse_field(record[header.index(h)], types[h])
                            for h in types
                        ),
                    )
                )
            else:
                rejected.append((archive_id, record_no))

    assert (
        tuples(ingest.inventory_zip_ingest(spark, medium_dir, str(tmp_path))) == loaded
    )
    assert (
        tuples(
            spark.read.parquet(f"{tmp_path}/set_aside").select(
                "archive_id", "record_no"
            )
        )
        == rejected
        != []
    )


def test_approximate_medians_are_within_rank_tolerance(spark, data_dir):
    raw = read_pandas_table(data_dir, "aircraft_inventory", "row_id")
    result = to_pandas(
        cleaning.inventory_fill_model_median_approx(spark, data_dir), "row_id"
    )
    for name, flag_column in zip(
        MEASURES, ("seats_filled", "capacity_filled"), strict=True
    ):
        imputable = raw[name].isna() & raw.groupby("model")[name].transform("count").gt(
            0
        )
        assert result[flag_column].equals(imputable) and result[name][
            ~imputable
        ].equals(raw[name][~imputable])
        for model, imputed in result[imputable].groupby("model")[name]:
            observed, (median,) = (
                raw[name][raw.model == model].dropna(),
                imputed.unique(),
            )
            assert max((observed < median).sum(), (observed > median).sum()) <= np.ceil(
                0.51 * len(observed)
            )


def test_boxcox_exponents_skewness_and_values(spark, data_dir, cleaned, tmp_path):
    fitted = to_pandas(features.inventory_boxcox_fit(spark, data_dir), "column_name")
    transformed = to_pandas(
        features.inventory_boxcox_transform(spark, data_dir, str(tmp_path)), "row_id"
    )
    bins = to_pandas(
        features.inventory_boxcox_histograms(spark, data_dir), "column_name", "bin_no"
    )
    for name in MEASURES:
        values = cleaned[name]
        exponent = best_boxcox_exponent(cleaned[name] + 1)
        boxcox_values = ((values + 1) ** exponent - 1) / exponent
        expected = [
            len(values),
            values.min(),
            exponent,
            values.skew(),
            boxcox_values.skew(),
        ]
        np.testing.assert_allclose(fitted.loc[name], expected, atol=1e-5)
        assert report(tmp_path, "exponents").boxcox_lambda[name] == pytest.approx(
            exponent, abs=1e-5
        )
        np.testing.assert_allclose(
            transformed[f"{name}_boxcox"], boxcox_values, rtol=1e-5
        )
        np.testing.assert_array_equal(
            bins.n_rows[f"{name}_boxcox"], np.histogram(boxcox_values, 50)[0]
        )


def test_size_classes_writes_bin_edges_and_counts(spark, data_dir, cleaned, tmp_path):
    features.inventory_size_classes(spark, data_dir, str(tmp_path))
    labels = ["SMALL", "MEDIUM", "LARGE", "XLARGE"]
    quartiles = cleaned.number_of_seats.quantile([0.25, 0.5, 0.75])
    classes = pd.cut(cleaned.number_of_seats, [-1, *quartiles, np.inf], labels=labels)
    assert report(tmp_path, "class_edges", "size_class").upper_edge.to_dict() == dict(
        zip(labels, quartiles)
    )
    assert (
        report(tmp_path, "class_sizes", "size_class").n_rows.to_dict()
        == classes.value_counts().to_dict()
    )


def test_study_from_zip_file_raises_on_tied_quartiles(spark, tmp_path):
    # Synthetic filings, mostly for cargo aircraft with zero seats.
    headers = [
        name.replace("report_", "").upper()
        for name in value_types("aircraft_inventory")
    ]
    records = [
        dict.fromkeys(headers, 1)
        | {"NUMBER_OF_SEATS": max(i - 30, 0), "CAPACITY_IN_POUNDS": i}
        for i in range(50)
    ]
    with zipfile.ZipFile(tmp_path / "filings.zip", "w") as archive:
        archive.writestr("filings.csv", pd.DataFrame(records).to_csv(index=False))
    with pytest.raises(UnsuitableDataError, match="class edges of number_of_seats"):
        study.inventory_study(
            spark,
            "unused",
            str(tmp_path / "out"),
            str(tmp_path / "filings.zip"),
            n_trees=2,
        )
    assert (
        pd.read_parquet(tmp_path / "out/inventory")
        .archive_id.str.endswith("filings.zip")
        .sum()
        == 50
    )


def test_rejects_constant_seat_counts(spark, tmp_path):
    codes = {
        "carrier": "A",
        "carrier_name": "A",
        "unique_carrier": "A",
        "operating_status": "Y",
    }
    rows = [
        dict.fromkeys(REQUIRED_COLUMNS, 1)
        | codes
        | {"row_id": i, "capacity_in_pounds": i}
        for i in range(5)
    ]
    write_table(tmp_path, "aircraft_inventory", rows)
    for job in (features.inventory_boxcox_fit, features.inventory_size_classes):
        with pytest.raises(UnsuitableDataError, match="number_of_seats"):
            job(spark, str(tmp_path))


def test_train_test_split_is_exact_and_uniform(cleaned, is_train):
    assert is_train.index.equals(cleaned.index) and (~is_train).sum() == np.ceil(
        len(cleaned) / 5
    )
    assert_proportion(is_train[: len(is_train) // 2], 0.8)


def test_one_hot_encodes_training_set_manufacturers(spark, data_dir, cleaned, is_train):
    manufacturers = cleaned.manufacturer
    indicators = [
        manufacturers == name
        for name in sorted(manufacturers[is_train].dropna().unique())
    ]
    indicators += [manufacturers.isna()] if manufacturers[is_train].isna().any() else []
    expected = np.column_stack(
        [cleaned.manufacture_year, cleaned.number_of_seats, *indicators]
    )
    result = to_pandas(regression.inventory_onehot_features(spark, data_dir), "row_id")
    np.testing.assert_array_equal(np.stack(result.features), expected)


def test_linear_model_matches_ols_and_random_forest_has_lower_rmse(
    spark, data_dir, is_given, cleaned, is_train
):
    linear_results = to_pandas(
        regression.inventory_linear_regression(spark, data_dir), "target", "row_id"
    )
    forest_results = to_pandas(
        regression.inventory_random_forest(spark, data_dir), "target", "row_id"
    )
    seen_in_train = cleaned.manufacturer.isin(cleaned.manufacturer[is_train])
    for target in MEASURES:
        actual = cleaned[target]
        linear = linear_results.loc[target]
        forest = forest_results.loc[target]
        expected = least_squares(model_inputs(cleaned, target), actual, is_train)
        np.testing.assert_allclose(
            linear.predicted[seen_in_train],
            expected[seen_in_train],
            atol=1e-6 * actual.std(),
        )
        assert forest.predicted.between(
            actual[is_train].min(), actual[is_train].max()
        ).all()
        for result in (linear, forest):
            for split in (is_train, ~is_train):
                np.testing.assert_allclose(
                    result.side_rmse[split],
                    rmse(actual[split], result.predicted[split]),
                )
        assert (forest.side_rmse < linear.side_rmse)[is_train | is_given].all()


def test_study_evaluates_four_models_and_writes_reports(spark, medium_dir, tmp_path):
    scores = to_pandas(
        study.inventory_study(spark, medium_dir, str(tmp_path)), "target", "regressor"
    )
    reports = {path.name: pd.read_parquet(path) for path in tmp_path.iterdir()}
    cleaned = reports["cleaned"]
    assert (scores.n_test == np.ceil(len(cleaned) / 5)).all() and (
        scores.n_train + scores.n_test == len(cleaned)
    ).all()
    for target in MEASURES:
        linear = scores.loc[target, "linear"]
        forest = scores.loc[target, "random_forest"]
        full_fit_rmse = rmse(
            cleaned[target],
            least_squares(model_inputs(cleaned, target), cleaned[target], slice(None)),
        )
        assert linear.n_train * linear.train_rmse**2 <= len(cleaned) * full_fit_rmse**2
        assert linear.train_rmse == pytest.approx(full_fit_rmse, rel=0.1)
        assert (
            forest.train_rmse < linear.train_rmse
            and forest.test_rmse < linear.test_rmse
        )

    assert reports["retention"].iloc[0, :2].tolist() == [
        len(reports["inventory"]),
        len(cleaned),
    ]
    assert (
        not reports["missing_after"]
        .set_index("column_name")
        .n_missing[list(REQUIRED_COLUMNS)]
        .any()
    )
    assert (
        reports["histograms_before"].n_rows.sum()
        == reports["histograms_after"].n_rows.sum()
        == 2 * len(cleaned)
    )
    assert {"size_class", *features.BOXCOX_COLUMNS} <= set(cleaned)
    loaded = reports["inventory"].drop(columns=["archive_id", "record_no"])
    assert (
        report(tmp_path, "missing_before").n_missing.to_dict()
        == loaded.isna().sum().to_dict()
    )
    assert len(reports["set_aside"])
    for name, skewness in report(tmp_path, "skewness").iterrows():
        assert [skewness.skew_before, skewness.skew_after] == pytest.approx(
            list(cleaned[[name, f"{name}_boxcox"]].skew())
        )
    shares = report(
        tmp_path, "status_shares", "column_name", "size_class", "value"
    ).share.dropna()
    for name in ("operating_status", "aircraft_status"):
        assert shares[name].to_dict() == pytest.approx(
            cleaned.groupby("size_class")[name].value_counts(normalize=True).to_dict()
        )
