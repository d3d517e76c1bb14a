"""Column selection and bulk transformation, resolved against the schema
without running a job."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_alias(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep, order and relabel columns from (new name, old name) pairs."""
    return df.select(*[_q(old).alias(new) for new, old in mapping])


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns; dates, booleans and text are not numeric."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def columns_matching(df: DataFrame, pattern: str | None = None, suffix: str | None = None, ignore_case: bool = True) -> list[str]:
    """Columns whose name ends with ``suffix`` or matches the regular
    expression ``pattern`` (unanchored), ignoring case by default."""
    flags = re.IGNORECASE if ignore_case else 0
    out = []
    for c in df.columns:
        if suffix is not None and (c.lower().endswith(suffix.lower()) if ignore_case else c.endswith(suffix)):
            out.append(c)
        elif pattern is not None and re.search(pattern, c, flags):
            out.append(c)
    return out


def columns_at(df: DataFrame, first: int, last: int) -> list[str]:
    """Names at 1-based positions ``first`` to ``last``, inclusive."""
    return df.columns[first - 1 : last]


def drop_positions(df: DataFrame, *ranges: tuple[int, int]) -> DataFrame:
    """Drop columns at inclusive 1-based position ranges."""
    gone = {c for lo, hi in ranges for c in columns_at(df, lo, hi)}
    return df.select(*[_q(c) for c in df.columns if c not in gone])


def relocate(df: DataFrame, cols: Sequence[str], before: str | None = None) -> DataFrame:
    """Move ``cols`` to the front, or just before column ``before``."""
    moving = list(cols)
    rest = [c for c in df.columns if c not in moving]
    if before is None:
        order = moving + rest
    else:
        i = rest.index(before)
        order = rest[:i] + moving + rest[i:]
    return df.select(*[_q(c) for c in order])


def transform_across(
    df: DataFrame,
    cols: Sequence[str],
    fns: dict[str, Callable[[Column], Column]] | Callable[[Column], Column],
    names: str | None = None,
) -> DataFrame:
    """Apply one function in place, or several under a name template such as
    ``"{col}_{fn}"``, to every selected column in one projection."""
    if callable(fns):
        template = names or "{col}"
        return df.withColumns({template.format(col=c, fn=""): fns(_q(c)) for c in cols})
    template = names or "{col}_{fn}"
    return df.withColumns({template.format(col=c, fn=n): f(_q(c)) for c in cols for n, f in fns.items()})
