"""Parse and format dates of birth, and map them to surrogate dates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    left,
    lit,
    overlay,
    try_to_date,
    when,
)

from gapwright.llm.expressions import first_match

DATE = r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}"
# Formats are tried in order, so ambiguous slash-separated dates are parsed month-first.
FORMATS = (
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "M/d/yyyy",
    "dd/MM/yyyy",
    "d/M/yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
)
LEAP_YEAR, COMMON_YEAR = 2000, 2001


def iso_date(mention: Column) -> Column:
    """Normalise a date mention to ``yyyy-MM-dd``, or return null if the date is invalid."""
    return coalesce(*(try_to_date(mention, fmt) for fmt in FORMATS)).cast("string")


def format_date_like(mention: Column, day: Column) -> Column:
    """Format the ISO date ``day`` using the date format of ``mention``."""
    return first_match(
        (try_to_date(mention, fmt).isNotNull(), date_format(day, fmt))
        for fmt in FORMATS
    )


def interchangeable_days() -> list[list[str]]:
    """Group the dates of a leap year and of a common year, separating days 1-12, which could be parsed as months."""
    days = [date(LEAP_YEAR, 1, 1) + timedelta(n) for n in range(366 + 365)]
    return [
        [
            day.isoformat()
            for day in days
            if day.year == year and (day.day <= 12) == is_ambiguous
        ]
        for year in (LEAP_YEAR, COMMON_YEAR)
        for is_ambiguous in (True, False)
    ]


def remap_day_within_year(day: Column, day_mapping: Column) -> Column:
    """Remap the ISO date ``day`` using a map over ``interchangeable_days``, preserving its year."""
    year = left(day, lit(4))
    is_leap = try_to_date(concat(year, lit("-02-29"))).isNotNull()
    lookup_key = overlay(
        day, when(is_leap, str(LEAP_YEAR)).otherwise(str(COMMON_YEAR)), 1
    )
    return overlay(day_mapping[lookup_key], year, 1)
