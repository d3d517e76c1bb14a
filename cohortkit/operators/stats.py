"""Aggregates: counts, numeric summaries, exact and approximate quantiles,
pairwise correlation and fixed-width histograms.

Every operator is a shuffle-once aggregation with map-side partial
aggregation, so a hot key is pre-reduced in each task before it moves.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import relax_constraint_inference, settled

# Histogram bins that one row lists at once.
BIN_CHUNK = 1 << 16
QUANTILE_LEVELS = (0.05, 0.25, 0.5, 0.75, 0.95)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per key; NULL is a key of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def repeated_keys(df: DataFrame, keys: Sequence[str], name: str = "n", more_than: int = 1) -> DataFrame:
    """Keys with more than ``more_than`` rows."""
    return count_by(df, keys, name).where(F.col(name) > more_than)


def summarise_across(
    df: DataFrame,
    columns: Sequence[str],
    functions: Mapping[str, Callable[[Column], Column]],
    names: str = "{col}_{fn}",
) -> DataFrame:
    """Every aggregate in ``functions`` over every column in ``columns``, as
    one row named by ``names`` (column by column, functions in the given
    order).  It is one global aggregation: each task reduces its rows to one
    partial row before anything moves.
    """
    return df.agg(
        *[fn(F.col(f"`{c}`")).alias(names.format(col=c, fn=name)) for c in columns for name, fn in functions.items()]
    )


def min_all_or_null(x) -> Column:
    """Minimum that is NULL when any input is NULL."""
    x = _col(x)
    return F.when(F.count(x) == F.count(F.lit(1)), F.min(x))


def count_distinct_with_null(x) -> Column:
    """Distinct count in which NULL counts as one value."""
    x = _col(x)
    return F.count_distinct(x) + F.max(x.isNull().cast("int"))


def sorted_distinct_list(x, sep: str = ", ") -> Column:
    """The group's distinct values, sorted in binary order and joined."""
    return F.array_join(F.sort_array(F.collect_set(_col(x))), sep)


def exact_quantiles(x, levels: Sequence[float] = QUANTILE_LEVELS) -> Column:
    """Linearly interpolated quantiles (the h = (n-1)p rule) as an array.

    ``percentile`` keeps a count per distinct value of the group, so it suits
    bounded scores; use :func:`approx_quantiles` for unbounded columns.
    """
    return F.percentile(_col(x), F.array(*[F.lit(p) for p in levels]))


def _holds(idx: Column) -> Column:
    """The distinct value whose run of sorted positions contains ``idx``."""
    return (F.col("__start") <= idx) & (idx < F.col("__end"))


def cumulative_counts(counts: DataFrame, group: Sequence[str], value: str, count: str) -> DataFrame:
    """Add ``__start``, ``__end`` (the 0-based run of sorted positions each
    distinct value covers within its group) and ``__n`` (the group's total).

    ``counts`` holds one row per (group, value) with its ``count``.  The rows
    are range-partitioned on (group, value), so a group with many distinct
    values is cut into slices on several tasks; running counts are taken
    within each slice, and each slice's offset is the size of the same
    group's earlier slices, read from a table of at most one row per
    (slice, group).  No task ever holds a whole large group.
    """
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = counts.repartitionByRange(max(1, parts), *[F.col(g).asc_nulls_last() for g in group], F.col(value).asc()).withColumn(
        "__slice", F.spark_partition_id()
    )
    within = Window.partitionBy("__slice", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Settled, as a second plan could cut the slices at other sampled bounds.
    sliced = settled(sliced.withColumn("__local_end", F.sum(count).over(within)))
    sizes = sliced.groupBy("__slice", *group).agg(F.max("__local_end").alias("__size"))
    earlier = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("__slice").alias("__o_slice"),
        *[F.col(g).alias(f"__o_{g}") for g in group],
        F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset"),
        F.sum("__size").over(Window.partitionBy(*group)).alias("__n"),
    )
    on = sliced["__slice"] == offsets["__o_slice"]
    for g in group:
        on = on & sliced[g].eqNullSafe(offsets[f"__o_{g}"])
    joined = sliced.join(offsets, on, "inner")
    return joined.select(
        *[sliced[c] for c in counts.columns],
        (F.col("__offset") + F.col("__local_end")).alias("__end"),
        (F.col("__offset") + F.col("__local_end") - F.col(count)).alias("__start"),
        F.col("__n"),
    )


def interpolated_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    levels: Sequence[float] = QUANTILE_LEVELS,
    names: Sequence[str] = ("q5", "q25", "median", "q75", "q95"),
) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics.

    With the n non-NULL values sorted as x[0..n-1], the p-quantile at
    h = (n-1)p is x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]),
    evaluated in exactly that form.  Rows are first reduced to counts per
    distinct value (a partial aggregation, so repeats never travel); the
    order statistics are then read off cumulative counts
    (:func:`cumulative_counts`), which cut a large group into range slices
    over several tasks, and a final aggregation keeps only the values at the
    wanted positions.

    Returns the group columns, ``n`` and one column per level (only groups
    with at least one value).
    """
    v = F.col(value)
    counts = (
        df.select(*group, v.cast("double").alias("__v"))
        .where(F.col("__v").isNotNull() & ~F.isnan("__v"))
        .groupBy(*group, "__v")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    cum = cumulative_counts(counts, group, "__v", "__c")
    aggs = [F.first("__n").alias("n")]
    for i, p in enumerate(levels):
        h = (F.col("__n") - 1).cast("double") * F.lit(float(p))
        k = F.floor(h)
        k1 = F.least(k + 1, F.col("__n") - 1)
        aggs.append(F.max(F.when(_holds(k), F.col("__v"))).alias(f"__lo{i}"))
        aggs.append(F.max(F.when(_holds(k1), F.col("__v"))).alias(f"__hi{i}"))
        aggs.append(F.first(h - k).alias(f"__f{i}"))
    picked = cum.groupBy(*group).agg(*aggs)
    return picked.select(
        *group,
        "n",
        *[
            (F.col(f"__lo{i}") + F.col(f"__f{i}") * (F.col(f"__hi{i}") - F.col(f"__lo{i}"))).alias(name)
            for i, name in enumerate(names)
        ],
    )


def attach_quantiles(
    summary: DataFrame,
    df: DataFrame,
    group: Sequence[str],
    value: str,
    levels: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """``summary`` (one row per group) with exact interpolated quantiles of
    ``value`` from ``df`` added as ``names``, matched on the group columns
    with NULL as a group of its own; groups without values get NULL.

    Unlike Spark's ``median``/``percentile`` aggregates, whose final merge
    holds every distinct value of a group in one task, this uses
    :func:`interpolated_quantiles`, which splits a large group over tasks.
    """
    q = interpolated_quantiles(df, group, value, levels, names)
    q = q.select(*[F.col(g).alias(f"__q_{g}") for g in group], *names)
    on = F.lit(True)
    for g in group:
        on = on & summary[g].eqNullSafe(q[f"__q_{g}"])
    return summary.join(q, on, "left").drop(*[f"__q_{g}" for g in group])


def approx_quantiles(x, levels: Sequence[float] = QUANTILE_LEVELS, accuracy: int = 10000) -> Column:
    """Quantile sketch: returned values occur in the data and their rank is
    within ``n / accuracy`` of the exact rank, in bounded memory per group."""
    return F.percentile_approx(_col(x), [float(p) for p in levels], accuracy)


def numeric_summary(df: DataFrame, group: Sequence[str], value: str, with_quantiles: bool = True) -> DataFrame:
    """n, mean, sample sd, min, quantiles and max of ``value`` per group."""
    v = F.col(value)
    aggs = [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    if with_quantiles:
        aggs.append(exact_quantiles(v).alias("quantiles"))
    out = df.groupBy(*group).agg(*aggs)
    if with_quantiles:
        names = ["q5", "q25", "median", "q75", "q95"]
        out = out.select(
            "*", *[F.col("quantiles")[i].alias(n) for i, n in enumerate(names)]
        ).drop("quantiles")
    return out


def pairwise_correlation(df: DataFrame, columns: Sequence[str], full_matrix: bool = False) -> DataFrame:
    """Pearson correlation for every pair of columns with pairwise deletion.

    Each row is exploded into its present pairs (i <= j) and one
    aggregation by pair accumulates the co-moments with Spark's numerically
    stable ``regr_*`` aggregates, which skip a pair where either value is
    NULL.  Map-side partial aggregation leaves one row per pair and task, so
    only p(p+1)/2 small rows per task are shuffled, however many rows there
    are.  r is NULL (never an error) when fewer than two pairs exist or a
    column is constant over them.

    Returns (var1, var2, n_pairs, r); the upper triangle with the diagonal,
    or the full symmetric matrix when ``full_matrix``.
    """
    names = list(columns)
    values = F.array(*[F.col(f"`{c}`").cast("double") for c in names])
    relax_constraint_inference(df.sparkSession)
    # Two position-exploding generators over one small array keep the
    # generated code compact (a literal list of all pairs would not fit a
    # Java method), and the pair filter runs in the same stage.
    exploded = (
        df.select(values.alias("v"))
        .select(F.posexplode("v").alias("i", "x"), "v")
        .where(F.col("x").isNotNull() & ~F.isnan("x"))
        .select("i", "x", F.posexplode("v").alias("j", "y"))
        .where((F.col("j") >= F.col("i")) & F.col("y").isNotNull() & ~F.isnan("y"))
    )
    moments = exploded.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_sxy(F.col("y"), F.col("x")).alias("sxy"),
        F.regr_sxx(F.col("y"), F.col("x")).alias("sxx"),
        F.regr_syy(F.col("y"), F.col("x")).alias("syy"),
    )
    last = len(names) - 1
    grid = df.sparkSession.range(len(names)).select(
        F.col("id").cast("int").alias("i"), F.explode(F.sequence(F.col("id").cast("int"), F.lit(last))).alias("j")
    )
    # Every pair is reported, also pairs that never occur together.
    moments = F.broadcast(grid).join(moments, ["i", "j"], "left").withColumn(
        "n_pairs", F.coalesce(F.col("n_pairs"), F.lit(0))
    )
    r = F.when(
        (F.col("n_pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
    )
    # r of a column with itself is exactly 1 when defined.
    r = F.when((F.col("i") == F.col("j")) & r.isNotNull(), F.lit(1.0)).otherwise(r)
    # Clamp the last-bit overshoot of floating sums into [-1, 1]
    # (greatest and least skip NULLs, so keep NULL apart).
    r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    label = F.array(*[F.lit(c) for c in names])
    tri = moments.select("i", "j", "n_pairs", r.alias("r"))
    if full_matrix:
        mirrored = tri.where(F.col("i") != F.col("j")).select(
            F.col("j").alias("i"), F.col("i").alias("j"), "n_pairs", "r"
        )
        tri = tri.unionByName(mirrored)
    return tri.select(
        label[F.col("i")].alias("var1"), label[F.col("j")].alias("var2"), "n_pairs", "r"
    )


def histogram_bins(df: DataFrame, value: str, width: float, center_type: str = "double") -> DataFrame:
    """Fixed-width bin counts, bins centred on multiples of ``width`` and closed
    on the right: centre c holds c - w/2 < x <= c + w/2.  When the smallest
    value lies exactly on a bin edge, its rows join the bin above.  Every
    centre from the lowest to the highest non-empty bin is returned, empty
    inner bins with count 0.

    The work is one aggregation by distinct value; the bin range is filled
    from the (small) aggregated table, never from row-level data.
    """
    x = F.col(value).cast("double")
    half = width / 2.0
    counts = df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x")).groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    lowest = counts.agg(F.min("x")).scalar()
    pos = (F.col("x") - F.lit(half)) / F.lit(width)
    idx = F.ceil(pos)
    on_edge = (F.col("x") == lowest) & (pos == F.floor(pos))
    binned = (
        counts.select(F.when(on_edge, idx + 1).otherwise(idx).alias("b"), "n")
        .groupBy("b")
        .agg(F.sum("n").alias("n"))
    )
    span = binned.agg(F.min("b").alias("lo"), F.max("b").alias("hi"))
    # Bins are listed chunk by chunk, so that a stray value far from the rest
    # doesn't put them all into one array.
    chunks = span.where(F.col("lo").isNotNull()).select("lo", "hi", F.explode(F.sequence("lo", "hi", F.lit(BIN_CHUNK).cast("long"))).alias("first"))
    grid = chunks.select(F.explode(F.sequence("first", F.least("hi", F.col("first") + BIN_CHUNK - 1))).alias("b"))
    filled = grid.join(binned, "b", "left").select(
        (F.col("b") * F.lit(width)).cast(center_type).alias("bin_center"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return filled
