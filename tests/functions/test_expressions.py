import numpy as np
import pytest

from gapwright.functions.draws import normal, uniform
from gapwright.functions.text import upper_stripped, words
from gapwright.functions.units import (
    decimal_hours,
    per_hour,
    positive_part,
    weekday_name,
)
from gapwright.functions.vectors import is_finite_vector, unit_length
from gapwright.plans.inventory.spellings import (
    standard_manufacturer,
    standard_model,
    standard_operating_status,
)
from tests.support import NAN, assert_normal, assert_proportion, evaluate, to_pandas


def test_strips_unicode_whitespace(spark):
    expected = {" a\t": "A", "\xa0é b \n": "É B", "  ": "", None: None}
    assert evaluate(spark, upper_stripped, expected) == expected
    assert evaluate(spark, standard_operating_status, ["\xa0", " y"]) == {
        "\xa0": None,
        " y": "Y",
    }


def test_manufacturer_aliases_match_whole_values_only(spark):
    expected = {
        " boeingco. ": "BOEING",
        "MCDO": "MCDONNELL DOUGLAS",
        "mcdo jets": "MCDO JETS",
        " ": "",
        None: None,
    }
    assert evaluate(spark, standard_manufacturer, expected) == expected
    assert (
        evaluate(
            spark,
            lambda text: standard_manufacturer(standard_manufacturer(text)),
            expected,
        )
        == expected
    )


def test_removes_cabin_markers_in_order_before_model_prefix(spark):
    expected = {
        "b-737-8q-pax": "737-8Q",
        "B767-3 PSGR": "767-3",
        "X1ALLPAX": "X1ALL",
        "X1PASSENGERONLY": "X1ONLY",
        "B7378Q": "B7378Q",
        "B-707-3": "B-707-3",
        "B737-PAX": "B737",
        "PAXB-747-4": "747-4",
        "pax": "",
        None: None,
    }
    assert evaluate(spark, standard_model, expected) == expected


def test_tokenization_preserves_accents_and_digits(spark):
    expected = {
        "Café-proof, 防水 ★ 12x_Ø": ["café", "proof", "防水", "12x", "ø"],
        "": [],
    }
    assert evaluate(spark, words, expected) == expected


def test_weekday_name_and_decimal_hours(spark):
    days = {1: "Monday", 7: "Sunday", 0: None, -1: None, 9: None, None: None}
    assert evaluate(spark, weekday_name, days, "int") == days
    hours = {0: 0.0, 945: 9.75, 1330: 13.5, 2400: 24.0, -70: -0.5, None: None}
    assert evaluate(spark, decimal_hours, hours, "int") == hours


def test_per_hour_and_positive_part(spark):
    assert evaluate(spark, lambda x: per_hour(x + 30, x), [30.0, 0.0], "double") == {
        30.0: 120.0,
        0.0: None,
    }
    assert evaluate(spark, positive_part, [-5.0, 3.0, None], "double") == {
        -5.0: 0.0,
        3.0: 3.0,
        None: 0.0,
    }
    assert evaluate(
        spark, lambda x: positive_part(x, keep_missing=True), [None], "double"
    ) == {None: None}


def test_vector_normalization_and_validation(spark):
    normalized = {(3.0, 4.0): [0.6, 0.8], (0.0, 0.0): [0.0, 0.0]}
    assert evaluate(spark, unit_length, normalized, "array<float>") == normalized
    finite = {
        (1.0, 2.0): True,
        (1.0,): False,
        (1.0, None): False,
        (1.0, NAN): False,
        (1.0, -np.inf): False,
    }
    assert (
        evaluate(
            spark, lambda vector: is_finite_vector(vector, 2), finite, "array<float>"
        )
        == finite
    )


def test_random_draws_match_distribution_and_are_independent_across_salts(spark):
    draws = to_pandas(
        spark.range(100_000).select(
            uniform(["id"], 1, "a").alias("a"),
            uniform(["id"], 1, "b").alias("b"),
            normal(["id"], 1, "a").alias("z"),
        )
    )
    assert draws.a.between(0, 1, inclusive="neither").all()
    assert_proportion(draws.a < 0.1, 0.1)
    assert_proportion((draws.a < 0.2) & (draws.b < 0.2), 0.04)
    assert_normal(draws.z, 0, 1)
    assert draws.a.corr(draws.z) == pytest.approx(0, abs=0.02)
