"""Rank correlation of two columns, from counts of ordered pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.running import join_groups, running_totals


def _tied(counts: DataFrame, group: Sequence[str], column: str) -> DataFrame:
    """Pairs of rows that agree in ``column``."""
    same = counts.groupBy(*group, column).agg(F.sum("c").alias("c"))
    return same.groupBy(*group).agg(F.sum(_pairs(F.col("c"))).alias(f"tied_{column}"))


def _pairs(n: Column) -> Column:
    return (n * (n - 1) / 2).cast("long")


def kendall_tau(df: DataFrame, group: Sequence[str], x: str, y: str) -> DataFrame:
    """Kendall's tau-b of ``x`` and ``y`` per group, with n, n_concordant and
    n_discordant pairs.  Rows where either is NULL or NaN are left out; a group
    without others is missing.  tau_b is NULL where x or y is constant.

    Pairs are counted without being formed.  Values of y are numbered, and two
    numbers differ first in one binary digit.  For each digit, the rows that
    agree in all higher ones are put in order of x, and those with a 1 meet the
    count of earlier ones with a 0 (concordant), and the reverse.  So every
    pair counts once, and the work is rows times digits.  Equal rows are
    counted beforehand, and the running counts are spread over tasks.
    """
    known = F.lit(True)
    for c in (x, y):
        known = known & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    counts = df.where(known).groupBy(*group, F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count("*").alias("c"))
    values = counts.select(*group, "y", F.lit(1).alias("one")).distinct()
    numbers = running_totals(values, group, "y", ["one"]).select(*group, "y", F.col("one_before").alias("rank"), F.length(F.bin("one_total")).alias("digits"))
    ranked = join_groups(counts, numbers, [*group, "y"])
    digit = F.explode(F.sequence(F.lit(0), F.col("digits") - 1))
    spread = ranked.select(*group, "x", "c", "rank", digit.alias("digit"))
    one = F.expr("shiftright(rank, digit) & 1") == 1
    blocks = spread.groupBy(*group, "digit", F.expr("shiftright(rank, digit + 1)").alias("block"), "x").agg(
        F.sum(F.when(one, 0).otherwise(F.col("c"))).alias("low"), F.sum(F.when(one, F.col("c")).otherwise(0)).alias("high")
    )
    met = running_totals(blocks, [*group, "digit", "block"], "x", ["low", "high"])
    ordered = met.groupBy(*group).agg(
        F.sum(F.col("high") * F.col("low_before")).alias("n_concordant"), F.sum(F.col("low") * F.col("high_before")).alias("n_discordant")
    )
    out = counts.groupBy(*group).agg(F.sum("c").alias("n"))
    for part in (_tied(counts, group, "x"), _tied(counts, group, "y"), ordered):
        out = join_groups(out, part, group)
    spans = [(_pairs(F.col("n")) - F.col(f"tied_{c}")).cast("double") for c in "xy"]
    product = spans[0] * spans[1]
    tau = F.when(product > 0, (F.col("n_concordant") - F.col("n_discordant")) / F.sqrt(product))
    return out.select(*group, "n", "n_concordant", "n_discordant", tau.alias("tau_b"))
