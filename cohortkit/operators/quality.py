"""Data-quality flags: presence and window-validity of measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.logic import validity_flag


def presence_flags(df: DataFrame, columns: Sequence[str], suffix: str = "_Present") -> DataFrame:
    """Add a never-NULL ``{col}{suffix}`` flag per column: value is not NULL."""
    return df.withColumns({f"{c}{suffix}": F.col(f"`{c}`").isNotNull() for c in columns})


def window_flags(df: DataFrame, specs: Sequence[tuple[str, str, str, int | None, int | None]]) -> DataFrame:
    """Add validity flags from (name, value column, gap column, low, high)."""
    return df.withColumns({name: validity_flag(F.col(v), F.col(g), lo, hi) for name, v, g, lo, hi in specs})
