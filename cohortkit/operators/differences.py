"""Which records two copies of a table do not share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranges of hashed keys that are compared by digest, as a power of two, and how
# many of them make up one branch.
RANGE_BITS, BRANCH_BITS = 20, 10


def _ranges(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the range of its key's hash and the branch of that range."""
    place = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - RANGE_BITS)
    return df.withColumn("__range", place).withColumn("__branch", F.shiftright("__range", BRANCH_BITS))


def _digests(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Number and two hash totals of the records in each range: equal for
    equal records in any order."""
    one, two = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)), F.xxhash64(F.lit(1), *columns, *(F.col(c).isNull() for c in columns))
    return df.groupBy(*by).agg(F.count("*").alias("n"), F.bit_xor(one).alias("a"), F.sum(two.cast("decimal(20,0)")).alias("b"))


def _unequal(older: DataFrame, newer: DataFrame, by: Sequence[str]) -> DataFrame:
    """Ranges whose digests differ or that only one copy has."""
    both = older.unionByName(newer).groupBy(*by).agg(F.count("*").alias("copies"), *(F.count_distinct(c).alias(c) for c in ("n", "a", "b")))
    return both.where("copies < 2 or n > 1 or a > 1 or b > 1").select(*by)


def record_differences(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """The records left over when equal ones of two copies cancel one for one.

    Both copies have the same columns; NULLs are equal to each other.  Returns
    copy ('older' or 'newer'), the columns, n_records (how many are left) and
    change: 'changed' where the key has records left in both copies, else
    'removed' or 'added'.

    Each copy is reduced to digests of hashed key ranges.  Only ranges whose
    digests differ have their records shuffled and compared, so two nearly
    equal copies cost little more than reading them.
    """
    columns = older.columns
    sides = [_ranges(df.select(columns), key) for df in (older, newer)]
    leaves = [_digests(df, ["__branch", "__range"], columns) for df in sides]
    suspect = _unequal(*leaves, ["__branch", "__range"])
    signed = [df.join(suspect, ["__branch", "__range"], "left_semi").select(*columns, F.lit(sign).alias("__n")) for df, sign in zip(sides, (1, -1))]
    left = signed[0].unionByName(signed[1]).groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n <> 0")
    spread = left.groupBy(F.col(key).alias("__key")).agg((F.count_distinct(F.signum("__n")) > 1).alias("__both"))
    marked = left.join(spread, left[key].eqNullSafe(spread["__key"]))
    is_older = F.col("__n") > 0
    change = F.when(F.col("__both"), "changed").when(is_older, "removed").otherwise("added")
    return marked.select(F.when(is_older, "older").otherwise("newer").alias("copy"), *columns, F.abs("__n").alias("n_records"), change.alias("change"))
