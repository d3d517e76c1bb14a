"""Reports from small mergeable summaries: overlaps and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import site_of
from cohortkit.operators.records import number_rows
from cohortkit.sources.tables import read_table

# A sketch keeps up to 2 ** 13 subjects.  Larger groups are estimated with a
# standard error of about 1.1 % of the subjects found in either group.
SUBJECTS_BITS = 13
# Ranks from a quantile sketch of this size are off by less than 1 %.
QUANTILE_SIZE = 800
LEVELS = {"q5": 0.05, "q25": 0.25, "median": 0.5, "q75": 0.75, "q95": 0.95}


def form_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subjects each two forms and events share, and how many only
    one of them has.

    The form table is read once into one sketch per form and event; pairs are
    made of these few sketches, never of rows."""
    forms = read_table(spark, data_dir, "form_entries")
    groups = forms.groupBy("FormName", "StudyEvent").agg(F.theta_sketch_agg("SubjectID", SUBJECTS_BITS).alias("subjects"))
    numbered = number_rows(groups, [F.col("FormName"), F.col("StudyEvent")], "place")
    pairs = numbered.where("place > 1").select("place", F.explode(F.sequence(F.lit(1), F.col("place") - 1)).alias("first"))
    a = numbered.select(F.col("place").alias("first"), F.col("FormName").alias("form_a"), F.col("StudyEvent").alias("event_a"), F.col("subjects").alias("a"))
    b = numbered.select("place", F.col("FormName").alias("form_b"), F.col("StudyEvent").alias("event_b"), F.col("subjects").alias("b"))
    sets = {"n_both": F.theta_intersection("a", "b"), "n_only_a": F.theta_difference("a", "b"), "n_only_b": F.theta_difference("b", "a")}
    counts = [F.theta_sketch_estimate(s).alias(n) for n, s in sets.items()]
    return pairs.join(a, "first").join(b, "place").select("form_a", "event_a", "form_b", "event_b", *counts)


def add_visit_scores(visits: DataFrame, store: str) -> None:
    """Add a delivery of visits to the ``store`` of pain scores.

    A delivery leaves one quantile sketch per site and month.  Visits without
    a date or score don't count; what was stored before is not read."""
    scored = visits.where("PainImpactDate is not null and mBPI is not null and not isnan(mBPI)")
    site = site_of("SubjectID").alias("site")
    month = F.trunc("PainImpactDate", "month").alias("month")
    summaries = scored.groupBy(site, month).agg(F.count("*").alias("n"), F.kll_sketch_agg_double("mBPI", QUANTILE_SIZE).alias("scores"))
    summaries.write.mode("append").parquet(store)


def site_score_quantiles(spark: SparkSession, store: str) -> DataFrame:
    """Pain-score quantiles per site and year, merged from the ``store``."""
    stored = spark.read.schema("site string, month date, n long, scores binary").parquet(store)
    merged = stored.groupBy("site", F.year("month").alias("year")).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("scores", QUANTILE_SIZE).alias("scores"))
    return merged.select("site", "year", "n", *(F.kll_sketch_get_quantile_double("scores", F.lit(p)).alias(q) for q, p in LEVELS.items()))
