"""Derive UTC calendar periods from timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(timestamp_col: str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp_col: str) -> Column:
    """Return the first day (Monday) of the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp_col), "week")


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp_col), "month")


def utc_year(timestamp_col: str) -> Column:
    return F.year(utc_day(timestamp_col))
