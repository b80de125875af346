"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def completed_years(start: Column, end: Column) -> Column:
    """Return the whole years from `start` to `end`; negative if `end` is a year or more earlier.

    A year is complete on its anniversary. For 29 February, that is 1 March in non-leap years.
    """
    return ((_yyyymmdd(end) - _yyyymmdd(start)) / 10_000).cast("int")


def add_years(day: Column, years: Column) -> Column:
    """Add whole years to a date, returning null if the result is outside the years 1 to 9999."""
    is_valid_year = (F.year(day) + years.cast("long")).between(1, 9999)
    return F.add_months(day, F.when(is_valid_year, years) * 12)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(moment)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def _yyyymmdd(day: Column) -> Column:
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
