"""Day and year differences between dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(later, earlier) -> Column:
    """``later - earlier`` in whole days (signed int), NULL if either is NULL."""
    return F.datediff(_col(later), _col(earlier))


def _anniversary(start: Column, years: Column) -> Column:
    # add_months keeps the day of month, or moves 29 February to 28 February.
    return F.add_months(start, years * 12)


def years_between(start, end) -> Column:
    """Fractional calendar years from ``start`` to ``end``.

    Whole years completed, plus the days since the last anniversary divided
    by the length in days of that anniversary year.  1960-07-01 to
    2021-01-01 gives 60 + 184/365.
    """
    start, end = _col(start), _col(end)
    approx = F.floor(F.months_between(end, start) / 12).cast("int")
    # months_between may round up at month ends; step back one year if the
    # anniversary it implies lies after the end date.
    whole = F.when(_anniversary(start, approx) > end, approx - 1).otherwise(approx)
    last = _anniversary(start, whole)
    nxt = _anniversary(start, whole + 1)
    return whole + F.datediff(end, last) / F.datediff(nxt, last)


def age_years(dob, on_date, digits: int = 1) -> Column:
    """Age at a date in calendar years, rounded half to even."""
    return F.bround(years_between(dob, on_date), digits)
