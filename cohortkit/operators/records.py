"""Key-based record operators: restriction to a cohort, linking, per-group picks
and set operations.

All joins are single-key equi-joins and are left for Catalyst and AQE to plan:
a side is broadcast only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``, otherwise both sides are shuffled on
the key, and skewed keys are split at runtime by AQE's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import settled


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def restrict_to(df: DataFrame, members: DataFrame, key: str = "SubjectID", member_key: str | None = None) -> DataFrame:
    """Keep rows whose key occurs in ``members`` (a semi join: no fan-out and
    no collection of keys to the driver).  NULL keys never match."""
    member_key = member_key or key
    right = members.select(F.col(member_key).alias(key))
    return df.join(right, on=key, how="left_semi")


def exclude(df: DataFrame, others: DataFrame, key: str = "SubjectID", other_key: str | None = None) -> DataFrame:
    """Keep rows whose key does not occur in ``others`` (anti join).

    A row with a NULL key is kept, as it matches nothing."""
    other_key = other_key or key
    right = others.select(F.col(other_key).alias("__k")).where(F.col("__k").isNotNull())
    return df.join(right, df[key] == right["__k"], "left_anti")


def exclude_records(df: DataFrame, bad: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove known bad records listed by their key columns; a NULL in a key
    matches a NULL."""
    listed = bad.select(*[F.col(k).alias(f"__bad_{k}") for k in keys]).distinct()
    same = [df[k].eqNullSafe(listed[f"__bad_{k}"]) for k in keys]
    return df.join(listed, same, "left_anti")


def join_left_many(one: DataFrame, many: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left join of one row per key with any number of rows per key.

    Spark can't split a skewed right side of a left join.  So the matches come
    from an inner join, whose sides it can split, and the rows without a match
    from an anti join on distinct keys."""
    matched = one.join(many, key)
    lone = one.join(many.select(key).distinct(), key, "left_anti")
    return matched.unionByName(lone, allowMissingColumns=True)


def link_through(df: DataFrame, crosswalk: DataFrame, df_key: str, cw_key: str, carry: Sequence[str]) -> DataFrame:
    """Inner join ``df`` to a crosswalk on differently named keys.

    Crosswalk rows with a blank key are dropped first so that unrelated
    records are never linked through an empty ID.  The result keeps
    ``df``'s key name and adds the crosswalk's ``carry`` columns.
    """
    cw = (
        crosswalk.where(F.col(cw_key).isNotNull() & (F.col(cw_key) != F.lit("")))
        .select(F.col(cw_key).alias(df_key), *[F.col(c) for c in carry])
    )
    return df.join(cw, on=df_key, how="inner")


def _order_window(partition: Sequence[str], order: Sequence[Column]) -> Window:
    return Window.partitionBy(*partition).orderBy(*order)


def top_with_ties(df: DataFrame, partition: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep every row at the top of its group under ``order``.

    Order columns should say where NULLs go (``desc_nulls_last`` etc.); with
    NULLs last a group whose order values are all NULL is kept whole.  The
    ``rank() == 1`` filter lets Spark insert a partial per-partition limit
    before the shuffle, so a hot key ships only its candidates.
    """
    w = _order_window(_keys(partition), order)
    return df.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank")


def top_one(df: DataFrame, partition: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per group: the first under ``order``.

    ``order`` must break all ties that matter; rows still tied are identical
    in the output columns the caller cares about.
    """
    w = _order_window(_keys(partition), order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_with_ties(df: DataFrame, partition: str | Sequence[str], by: str) -> DataFrame:
    """Rows at each group's greatest ``by``; all-NULL groups are kept whole."""
    return top_with_ties(df, partition, [F.col(by).desc_nulls_last()])


def earliest_single(df: DataFrame, partition: str | Sequence[str], by: str, tie_breakers: Sequence[Column]) -> DataFrame:
    return top_one(df, partition, [F.col(by).asc_nulls_last(), *tie_breakers])


def latest_single(df: DataFrame, partition: str | Sequence[str], by: str, tie_breakers: Sequence[Column]) -> DataFrame:
    return top_one(df, partition, [F.col(by).desc_nulls_last(), *tie_breakers])


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... in one global ``order``, which should leave no
    ties for the numbering to be deterministic.

    A window without a partition would move every row into a single task.
    Instead the rows are range-partitioned on ``order`` into slices, numbered
    within each slice, and shifted by the total size of the slices before
    theirs.  The slices are settled first: planned twice, they could be cut at
    different sampled bounds.  The offsets table has one row per slice, so its size is bounded
    by the number of shuffle partitions and it is broadcast.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sliced = settled(df.repartitionByRange(parts, *order).withColumn("__slice", F.spark_partition_id()))
    local = sliced.withColumn("__local", F.row_number().over(Window.partitionBy("__slice").orderBy(*order)))
    sizes = local.groupBy("__slice").agg(F.max("__local").alias("__size"))
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__slice", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return local.join(F.broadcast(offsets), "__slice").select(
        *[local[f"`{c}`"] for c in df.columns], (F.col("__offset") + F.col("__local")).alias(name)
    )


# Largest number of copies produced from one array when identical records are
# expanded back into rows; larger counts are expanded in chunks of this size.
EXPAND_CHUNK = 4096


def split_counts(df: DataFrame, count: str, part: str) -> DataFrame:
    """Rows with ``count`` cut into parts of at most :data:`EXPAND_CHUNK`,
    numbered from 0 in ``part``.

    A count ``n`` has no part above ``n / EXPAND_CHUNK``.  A shuffle or join on
    ``part`` besides other keys deals the copies of a very common row to many
    tasks.
    """
    n = F.col(count)
    chunks = F.concat(
        F.array_repeat(F.lit(EXPAND_CHUNK), (n / EXPAND_CHUNK).cast("int")),
        F.array((n % EXPAND_CHUNK).cast("int")),
    )
    cols = [c for c in df.columns if c != count]
    return df.select(*cols, F.posexplode(chunks).alias(part, count)).where(F.col(count) > 0)


def repeat_rows(df: DataFrame, count: str, dealt: bool = False) -> DataFrame:
    """Each row ``count`` times, without ``count``.

    Counts are first cut into parts, so no generated array is longer than a
    part or than count / part.  The parts are dealt to all tasks before they
    are expanded, so the copies of one very common row aren't made by one task.
    With ``dealt`` the caller has done both, by :func:`split_counts` and a join
    or shuffle on the parts, and rows are expanded where they are.
    """
    cols = [c for c in df.columns if c != count]
    if not dealt:
        df = split_counts(df, count, "__part").repartition(F.xxhash64("__part", *(F.col(f"`{c}`") for c in cols)))
    return df.select(*cols, F.explode(F.array_repeat(F.lit(True), F.col(count))).alias("__copy")).drop("__copy")


def check_union_types(left: DataFrame, right: DataFrame) -> None:
    """Raise when two tables share a column name with different types
    (Spark would otherwise coerce silently)."""
    lt = {f.name: f.dataType for f in left.schema.fields}
    for f in right.schema.fields:
        if f.name in lt and lt[f.name] != f.dataType:
            raise TypeError(f"column {f.name!r} is {lt[f.name].simpleString()} on one side and {f.dataType.simpleString()} on the other")


def stack_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name keeping duplicates; missing columns are
    NULL.  Types must agree."""
    out = frames[0]
    for nxt in frames[1:]:
        check_union_types(out, nxt)
        out = out.unionByName(nxt, allowMissingColumns=True)
    return out


def distinct_values(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    return df.select(*_keys(cols)).distinct()
