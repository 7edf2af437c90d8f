from datetime import datetime

import pytest
from pyspark.sql.functions import col

from gapwright.functions.missing import (
    row_missing_count,
    nan_to_null,
    null_if_token,
    null_pattern,
)
from gapwright.functions.parsing import parse_as
from tests.support import NAN, evaluate, settings, tuples

# The malformed strings in this file are synthetic test data.
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "nan",
    "inf",
    "Infinity",
    "6d",
    "1f",
    "0x1A",
    "1.2.3",
    "1e",
    ".",
    "- 1",
    "\t1",
    "1\n",
    "١",
]


def test_parses_decimal_numbers(spark):
    valid = {
        "1": 1.0,
        " -6.00 ": -6.0,
        "+.5": 0.5,
        "5.": 5.0,
        "0951": 951.0,
        "1.5E-2": 0.015,
        "1e-999": 0.0,
    }
    expected = valid | dict.fromkeys([*INVALID_NUMBERS, "1e999"])
    assert evaluate(spark, lambda text: parse_as(text, "double"), expected) == expected


def test_int_parsing_rejects_fractions_and_overflow(spark):
    valid = {
        "2019.0": 2019,
        "1.2e3": 1200,
        " +7 ": 7,
        "-0": 0,
        "5.": 5,
        "2147483647": 2**31 - 1,
    }
    expected = valid | dict.fromkeys(
        [*INVALID_NUMBERS, "7.5", "1e-30", "2147483648", "1e999"]
    )
    assert evaluate(spark, lambda text: parse_as(text, "int"), expected) == expected


def test_bigint_parsing_preserves_precision(spark):
    expected = {
        "9007199254740993": 9007199254740993,
        "9007199254740993.5": None,
        "9223372036854775808": None,
    }
    assert evaluate(spark, lambda text: parse_as(text, "bigint"), expected) == expected


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(spark):
    valid = ["2025-03-09 02:30:00", "2024-02-29 23:59:59"]
    invalid = [
        None,
        "",
        "2025-09-31 10:00:00",
        "2025-02-29 00:00:00",
        "2025-09-01 24:00:00",
        "2025-09-01 10:00:60",
        "0000-01-01 00:00:00",
        "2025-09-01",
        "2025-09-01 1",
        " 2025-09-01 10:00:00",
        "2025-09-01 10:00:00\n",
        "2025-9-1 10:00:00",
        "2025-09-01T10:00:00",
        "2025-09-01 10:00:00.5",
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            evaluate(spark, lambda text: parse_as(text, "timestamp_ntz"), expected)
            == expected
        )


def test_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="can't be read as 'map'"):
        parse_as(col("text"), "map")


def test_missing_tokens_match_exactly(spark):
    expected = {
        "NA": None,
        "": None,
        "#N/A N/A": None,
        "none": "none",
        " ": " ",
        "NA ": "NA ",
    }
    assert evaluate(spark, null_if_token, expected) == expected


def test_nan_is_missing_and_empty_string_is_not(spark):
    df = spark.createDataFrame(
        [(1, NAN, ""), (2, 1.5, None), (None, None, "NaN")],
        "k int, `a.b` double, t string",
    )
    missingness_df = df.select(
        null_pattern(df, df.columns), row_missing_count(df, df.columns)
    )
    assert tuples(missingness_df) == [("001", 1), ("010", 1), ("110", 2)]
    assert tuples(nan_to_null(df, ["k"])) == [
        (None, None, "NaN"),
        (1.0, None, ""),
        (2.0, 1.5, None),
    ]
