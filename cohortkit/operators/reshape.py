"""Long/wide reshaping and category ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.records import number_rows, top_one


def unpivot_columns(df: DataFrame, ids: Sequence[str], values: Sequence[str], names_to: str = "variable", values_to: str = "value") -> DataFrame:
    """Wide to long; NULL values are kept (one row per id row and column)."""
    return df.unpivot(list(ids), list(values), names_to, values_to)


def split_last(name: Column, sep: str, first: str, second: str) -> list[Column]:
    """Split a name at the last separator into two columns, so variables that
    themselves contain the separator stay whole."""
    pattern = f"^(.*){_re_escape(sep)}(.*)$"
    return [F.regexp_extract(name, pattern, 1).alias(first), F.regexp_extract(name, pattern, 2).alias(second)]


def _re_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def pivot_wide(
    df: DataFrame,
    ids: Sequence[str],
    names_from: str,
    names: Sequence[str],
    values: Sequence[str],
    order: Sequence[Column] | None = None,
    sep: str = "_",
    keys_unique: bool = False,
) -> DataFrame:
    """Long to wide with one or many value columns, named ``{value}{sep}{name}``
    and grouped by value (all names of the first value, then the next).

    ``names`` fixes the output schema without a job.  Several rows for one id
    and name are an error unless ``order`` is given; then the first whole row
    under ``order`` fills the cells (values are never mixed across rows).
    ``keys_unique`` says the caller has already reduced the input to one row
    per id and name, so neither a pick nor a check is run.
    """
    key = [*ids, names_from]
    if order is not None:
        df = top_one(df, key, order)
    elif not keys_unique:
        dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise ValueError("several rows share an id and a name; pass an order to choose one")
    aggs = [F.first(F.col(v), ignorenulls=False).alias(v) for v in values]
    wide = df.groupBy(*ids).pivot(names_from, list(names)).agg(*aggs)
    # Spark names the cells {name}_{value}; rename to {value}{sep}{name}.
    renamed = []
    for v in values:
        for n in names:
            src = f"{n}_{v}" if len(values) > 1 else n
            renamed.append(F.col(f"`{src}`").alias(f"{v}{sep}{n}"))
    return wide.select(*[F.col(i) for i in ids], *renamed)


def category_codes(df: DataFrame, label: str, order: Column, code: str = "code", first_seen: str = "first_seen") -> DataFrame:
    """Encode labels as 1, 2, ... in order of first appearance.

    First appearance is the least ``order`` value of each label (NULL last),
    ties broken by the label's binary order.  The row-level data is only
    aggregated to one row per label, and the labels are numbered by
    :func:`number_rows`, so many labels never meet in one task.
    """
    firsts = df.groupBy(label).agg(F.min(order).alias(first_seen))
    ranked = number_rows(firsts, [F.col(first_seen).asc_nulls_last(), F.col(label).asc_nulls_last()], "__code")
    return ranked.withColumn(code, F.col("__code").cast("int")).drop("__code")


def preferred_order(labels: DataFrame, label: str, preferred: Sequence[str], position: str = "position") -> DataFrame:
    """Position of each label: listed labels first in list order, then the rest
    alphabetically."""
    listed = F.array(*[F.lit(p) for p in preferred])
    pos = F.array_position(listed, F.col(label))
    rank = F.when(pos > 0, pos).otherwise(F.lit(len(preferred) + 1))
    distinct = labels.select(label).distinct()
    ranked = number_rows(distinct, [rank.asc(), F.col(label).asc_nulls_last()], "__position")
    return ranked.withColumn(position, F.col("__position").cast("int")).drop("__position")
