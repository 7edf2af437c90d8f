"""Conversions for weekday codes, times of day and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    element_at,
    floor,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_name(day: Column) -> Column:
    """Map ISO weekday numbers 1-7 to 'Monday' through 'Sunday', and any other value to null."""
    return when(day.between(1, len(WEEKDAYS)), element_at(lit(list(WEEKDAYS)), day))


def decimal_hours(clock: Column) -> Column:
    """Convert an HHMM time to decimal hours, e.g. 945 to 9.75."""
    return floor(clock / 100) + pmod(clock, lit(100)) / 60


def per_hour(amount: Column, minutes: Column) -> Column:
    """Return the hourly rate of ``amount`` over ``minutes``, or null if the duration is zero."""
    return try_divide(amount, minutes) * 60


def positive_part(value: Column, keep_missing: bool = False) -> Column:
    """Clamp negative values to 0. Nulls also become 0 unless ``keep_missing`` is set."""
    clamped = greatest(value, lit(0.0))
    return when(value.isNotNull(), clamped) if keep_missing else clamped
