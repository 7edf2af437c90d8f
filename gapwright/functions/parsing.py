"""Strict parsers for numbers and timestamps. Malformed input becomes null and never fails a job.

Spark's built-in casts are too lenient for data files (they accept '6d', 'Infinity' and a date without a time),
so each parser validates the format first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
DATE_AND_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, with an optional sign and surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a number that has no fractional part and fits in ``data_type``, such as '0951' or '1.2e3'."""
    decimal = text.try_cast("decimal(38,18)")
    integer = decimal.try_cast(data_type)
    return when(
        text.rlike(DECIMAL_NUMBER)
        & (integer == decimal)
        & (integer == text.try_cast("double")),
        integer,
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format 'yyyy-MM-dd HH:mm:ss' as ``timestamp_ntz``."""
    return when(text.rlike(DATE_AND_TIME), text.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as 'string', 'double', 'int', 'bigint' or 'timestamp_ntz'."""
    match data_type:
        case "string":
            return text
        case "double":
            return parse_double(text)
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "timestamp_ntz":
            return parse_timestamp(text)
    raise ValueError(f"Text can't be read as {data_type!r}.")
