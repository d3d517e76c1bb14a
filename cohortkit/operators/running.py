"""Running totals over ordered rows of groups of any size."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import settled


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys of which NULL is a value like others."""
    renamed = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    on = [left[k].eqNullSafe(renamed[f"__{k}"]) for k in keys]
    return left.join(renamed, on).drop(*(f"__{k}" for k in keys))


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    columns: Sequence[str],
    combine: Callable[[Column], Column] = F.sum,
    join: Callable[[Column, Column], Column] = operator.add,
    neutral: float = 0,
) -> DataFrame:
    """``df`` with ``<column>_before``, the total of the group's earlier rows,
    and ``<column>_total``, that of the whole group, for each column.

    ``df`` holds one row per (group, order).  Rows are cut into ranges by
    group and order, so a large group is spread over tasks.  Totals are taken
    within each range and moved on by those of the group's earlier ranges,
    read from a table of one row per range and group.  ``combine`` and
    ``join`` may be a product and a multiplication, with ``neutral`` 1.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = df.repartitionByRange(parts, *group, order).withColumn("__range", F.spark_partition_id())
    # Settled, as a second plan could cut the ranges at other sampled bounds.
    ranges = settled(ranges)
    keys = ["__range", *group]
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*keys).agg(*(combine(F.col(c)).alias(f"__{c}") for c in columns))
    carried = [F.coalesce(combine(F.col(f"__{c}")).over(earlier), F.lit(neutral)).alias(f"__{c}_carried") for c in columns]
    totals = [combine(F.col(f"__{c}")).over(Window.partitionBy(*group)).alias(f"{c}_total") for c in columns]
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranges.withColumns({f"__{c}_local": F.coalesce(combine(F.col(c)).over(within), F.lit(neutral)) for c in columns})
    joined = join_groups(local, sizes.select(*keys, *carried, *totals), keys)
    before = [join(F.col(f"__{c}_carried"), F.col(f"__{c}_local")).alias(f"{c}_before") for c in columns]
    return joined.select(*df.columns, *before, *(f"{c}_total" for c in columns))
