"""Time until an event, with subjects who leave before it."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.running import running_totals


def product_limit(df: DataFrame, group: Sequence[str], time: str, event: str) -> DataFrame:
    """The product-limit estimate of the share still without the event.

    ``df`` holds a row per subject: ``time`` observed and whether it ended
    with the ``event``.  Returns the group columns and one row per time with
    an event: n_at_risk (subjects observed up to that time or longer),
    n_events and share, the product of 1 - n_events / n_at_risk up to then.
    Rows without a time are left out; NULL is a group of its own.

    Subjects are counted per time first.  The counts of subjects at risk and
    the products run over ranges of times, so no task holds a whole group.
    """
    ended = F.count_if(F.col(event))
    counts = df.where(F.col(time).isNotNull()).groupBy(*group, time).agg(F.count("*").alias("n"), ended.alias("n_events"))
    at_risk = running_totals(counts, group, time, ["n"]).where("n_events > 0").select(
        *group, time, (F.col("n_total") - F.col("n_before")).alias("n_at_risk"), "n_events"
    )
    factors = at_risk.withColumn("stay", 1 - F.col("n_events") / F.col("n_at_risk"))
    products = running_totals(factors, group, time, ["stay"], F.product, operator.mul, 1.0)
    return products.select(*group, time, "n_at_risk", "n_events", (F.col("stay_before") * F.col("stay")).alias("share"))
