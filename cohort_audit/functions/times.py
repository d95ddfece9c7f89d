"""Durations and UTC calendar fields that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds, year

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def stay_hours(start: Column | str, end: Column | str) -> Column:
    """Return the hours from ``start`` to ``end``, each floored to whole seconds. May be fractional or negative."""
    return (unix_seconds(end) - unix_seconds(start)) / float(SECONDS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_date(timestamp))


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its UTC ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return trunc(utc_date(timestamp), period)
