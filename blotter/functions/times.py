"""Exact arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check that `timestamp` is in the inclusive date range, including all of `end_date`."""
    return (timestamp >= start_of_day(start_date)) & (
        timestamp < start_of_day(end_date + DAY)
    )


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    # Subtract directly because `timestampdiff` would apply the session time zone's DST rules.
    return ((end - start).cast("decimal(18,6)") * to_micros(SECOND)).cast("bigint")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return whole units from `start` to `end`, rounded down (-1 hour becomes -1 day)."""
    return floor_div(elapsed_micros(start, end), to_micros(unit))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return elapsed_micros(start_of_day(date(1970, 1, 1)), timestamp)


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing `timestamp`."""
    return floor_div(epoch_micros(timestamp), to_micros(bucket_width))


def report_delay(unit: timedelta = DAY) -> Column:
    """Return the delay between an incident's offense and its report, in whole units."""
    return elapsed(F.col("offense_date"), F.col("report_date_time"), unit)
