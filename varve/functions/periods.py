"""Arithmetic on integer periods, and conversion between calendar months and period numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.layout import Periods


def overlaps(start: Column, end: Column, periods: Periods) -> Column:
    """Check whether the inclusive range overlaps `periods`. Null bounds follow SQL null logic."""
    return (start <= end) & (start <= periods.last) & (end >= periods.first)


def periods_between(start: Column, end: Column, periods: Periods) -> Column:
    """Return an array of the `periods` from `start` to `end`, or null if there are none.

    Clamping to `periods` bounds the array size for any input, such as an end of 9999.
    """
    clamped_periods = F.sequence(
        F.greatest(start, F.lit(periods.first)), F.least(end, F.lit(periods.last))
    )
    return F.when(overlaps(start, end, periods), clamped_periods)


def lookup_year(timestamp: Column, latest_year: int) -> Column:
    """Return the year of `timestamp` for a lookup, capped at the dimension's `latest_year`."""
    return F.when(F.year(timestamp) > latest_year, latest_year).otherwise(
        F.year(timestamp)
    )


def month_number(timestamp: Column) -> Column:
    """Convert a date or timestamp to the number of months since January of year 0."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` value."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )


def months_of(years: Periods) -> Periods:
    """Return the month numbers from January of the first year to December of the last."""
    return Periods(years.first * 12, years.last * 12 + 11)
