"""Three-valued conditionals, windows, pattern tests and labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def if_else(cond: Column, yes, no) -> Column:
    """Two-way choice; a NULL condition gives NULL (never the 'no' branch)."""
    yes = yes if isinstance(yes, Column) else F.lit(yes)
    no = no if isinstance(no, Column) else F.lit(no)
    return F.when(cond, yes).when(~cond, no)


def in_list(c, values: Iterable) -> Column:
    """Membership in a literal list that is never NULL: NULL is not a member."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def case_recode(branches: Sequence[tuple[Column, object]]) -> Column:
    """First matching branch wins; no match gives NULL."""
    out = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def within_window(gap, low: int | None, high: int | None) -> Column:
    """Inclusive window test; ``None`` leaves a side open."""
    gap = _col(gap)
    tests = []
    if low is not None:
        tests.append(gap >= F.lit(low))
    if high is not None:
        tests.append(gap <= F.lit(high))
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def validity_flag(value, gap, low: int | None, high: int | None) -> Column:
    """A value is usable when present and its gap lies in the window.

    False when the value is missing, NULL when the value is present but the
    gap unknown, else the window test.
    """
    return _col(value).isNotNull() & within_window(gap, low, high)


def regex_detect(c, pattern: str, ignore_case: bool = False) -> Column:
    """Unanchored regular-expression test."""
    prefix = "(?iu)" if ignore_case else ""
    return _col(c).rlike(prefix + pattern)


def round_half_even(c, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals, deciding ties on the value
    rounded to 12 decimals first, so that binary noise such as
    2.0949999999999998 for the midpoint 2.095 does not break a tie."""
    return F.bround(_col(c).cast("decimal(38,12)"), digits).cast("double")


def format_decimal(c, digits: int = 2) -> Column:
    """Fixed-decimals label ('0.72'), NULL for NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(f"%.{digits}f", round_half_even(c, digits)))
