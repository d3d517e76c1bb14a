"""As-of matching: for each dated record, the nearest record of the same key
strictly before it, within a tolerance.

Spark has no as-of join.  A plain equi-join on the key followed by a range
filter emits every pair of a key's records, which explodes for a hot key.
Here the right side is first reduced to one row per (key, date) - at most one
per calendar day, however many records a key has.  Each of these is the nearest
one for the days after it, up to the next one's date or the tolerance.  These
spans don't overlap, so a left row meets one at most, and a left join on
(key, date bucket) gives the result without regrouping any rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a date bucket in tolerances.  A span that reaches into a second
# bucket is sent to both, which wide buckets make rare; narrow ones spread the
# rows of a hot key over more tasks.
BUCKET_TOLERANCES = 2


def nearest_prior(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_date: str,
    right_date: str,
    payload: str,
    tolerance_days: int,
    gap_name: str = "gap_days",
) -> DataFrame:
    """Attach to every ``left`` row the ``right`` record with the smallest gap
    ``left_date - right_date`` in ``(0, tolerance_days]``.

    Among ``right`` records on the chosen date the smallest ``payload`` (NULL
    last) wins.  Rows without a candidate, or with a NULL date, get NULL
    ``right_date``, gap and payload.  Every left row is kept, repeats
    included.  ``left`` must not already hold the ``right_date``, gap or
    ``payload`` columns.
    """
    days = int(tolerance_days)
    epoch = F.lit("1970-01-01").cast("date")

    def bucket(d: Column) -> Column:
        return F.floor(F.datediff(d, epoch) / F.lit(max(1, days * BUCKET_TOLERANCES)))

    # One candidate per (key, date): the smallest payload, NULL only if all are.
    cands = (
        right.where(F.col(right_date).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__key"), right_date)
        .agg(F.min(payload).alias(payload))
    )
    following = F.lead(right_date).over(Window.partitionBy("__key").orderBy(right_date))
    spans = cands.withColumn("__last", F.least(F.date_add(right_date, days), following))
    buckets = F.sequence(bucket(F.date_add(right_date, 1)), bucket(F.col("__last")))
    spans = spans.withColumn("__bucket", F.explode(buckets))
    date = F.col(left_date)
    match = (
        (F.col(key) == F.col("__key"))
        & (bucket(date) == F.col("__bucket"))
        & (date > F.col(right_date))
        & (date <= F.col("__last"))
    )
    gap = F.datediff(date, F.col(right_date)).alias(gap_name)
    return left.join(spans, match, "left").select(*(F.col(f"`{c}`") for c in left.columns), right_date, gap, payload)
