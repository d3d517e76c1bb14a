"""Pain-inventory jobs: typing the inventory's text fields, scores at the
randomisation event, the nearest score before treatment, as-of matching of
visits to inventory entries, and one dated timeline per subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import days_between
from cohortkit.functions.text import blank_to_null, parse_int32, parse_number, parse_text_date
from cohortkit.operators.asof import nearest_prior
from cohortkit.operators.records import EXPAND_CHUNK, repeat_rows, split_counts, top_one
from cohortkit.plans.common import ONLINE_BPI, RANDOMIZATION_BPI, cohort
from cohortkit.sources.tables import read_table

SCORE_OUT = [
    "SubjectID",
    "P2RANDOMDATE",
    "P2InterventionDate",
    "Interval_RandtoInter",
    "P2Direct",
    "Treated",
    "StudyEvent",
    "Yourk_Date",
    "Interval_YOURKtoRand",
    "Interval_YOURKtoInter",
    "_AVERAGE",
]


def bpi_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry date and average pain typed beside their raw text."""
    b = read_table(spark, data_dir, "bpi_entries")
    avg = parse_number("_AVERAGE")
    return b.select(
        "SubjectID",
        "StudyEvent",
        "_TDATE",
        parse_text_date("_TDATE").alias("entry_date"),
        "_AVERAGE",
        avg.alias("average"),
        parse_int32("_AVERAGE").alias("average_int"),
    )


def event_scores(spark: SparkSession, data_dir: str, event: str) -> DataFrame:
    """Inventory rows of one event joined to the cohort, blank text as NULL,
    with the entry date and its gaps to both anchors."""
    b = read_table(spark, data_dir, "bpi_entries").where(F.col("StudyEvent") == event).select(
        blank_to_null("SubjectID").alias("SubjectID"),
        blank_to_null("StudyEvent").alias("StudyEvent"),
        blank_to_null("_TDATE").alias("_TDATE"),
        blank_to_null("_AVERAGE").alias("_AVERAGE"),
    )
    joined = b.join(cohort(spark, data_dir), "SubjectID", "inner")
    d = parse_text_date("_TDATE")
    return joined.withColumn("Yourk_Date", d).withColumns(
        {
            "Interval_YOURKtoRand": days_between("P2RANDOMDATE", "Yourk_Date"),
            "Interval_YOURKtoInter": days_between("P2InterventionDate", "Yourk_Date"),
        }
    ).select(*SCORE_OUT)


def randomisation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_scores(spark, data_dir, RANDOMIZATION_BPI)


def nearest_prior_score(spark: SparkSession, data_dir: str, max_days: int = 30) -> DataFrame:
    """Nearest online score before treatment per subject, kept when 1 to
    ``max_days - 1`` days before it or undated, and only if scored.

    The nearest row is chosen before the score test, so a nearer unscored row
    hides an earlier scored one.
    """
    rows = event_scores(spark, data_dir, ONLINE_BPI)
    gap = F.col("Interval_YOURKtoInter")
    rows = rows.where((gap > 0) | gap.isNull())
    order = [gap.asc_nulls_last(), F.col("_AVERAGE").asc_nulls_last(), F.col("Yourk_Date").asc_nulls_last()]
    nearest = top_one(rows, "SubjectID", order)
    return nearest.where((((gap > 0) & (gap < max_days)) | gap.isNull()) & F.col("_AVERAGE").isNotNull())


def prior_bpi_asof(spark: SparkSession, data_dir: str, tolerance_days: int = 30) -> DataFrame:
    """Each visit row with the nearest inventory entry of its subject strictly
    before it, at most ``tolerance_days`` earlier."""
    v = read_table(spark, data_dir, "pain_visits").select("SubjectID", "StudyEvent", "PainImpactDate")
    b = read_table(spark, data_dir, "bpi_entries").select(
        "SubjectID", parse_text_date("_TDATE").alias("bpi_date"), "_AVERAGE"
    )
    matched = nearest_prior(v, b, "SubjectID", "PainImpactDate", "bpi_date", "_AVERAGE", tolerance_days)
    return matched.select("SubjectID", "StudyEvent", "PainImpactDate", "bpi_date", "gap_days", "_AVERAGE")


def timeline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    v = read_table(spark, data_dir, "pain_visits").select(
        "SubjectID", F.lit("visit").alias("source"), "StudyEvent", F.col("PainImpactDate").alias("event_date")
    )
    b = read_table(spark, data_dir, "bpi_entries").select(
        "SubjectID", F.lit("bpi").alias("source"), "StudyEvent", parse_text_date("_TDATE").alias("event_date")
    )
    f = read_table(spark, data_dir, "form_entries").select(
        "SubjectID", F.col("FormName").alias("source"), "StudyEvent", parse_text_date("_TDATE").alias("event_date")
    )
    return v.unionByName(b).unionByName(f).withColumn("StudyEvent", blank_to_null("StudyEvent"))


def subject_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of a subject with its date rank and days since the first.

    Identical records are first collapsed to one row with a count (a partial
    aggregation, so each table is scanned and its dates parsed once).  The
    rank of a date is one plus the number of the subject's records on
    earlier dates (NULL dates last); it is computed on per-(subject, date)
    counts - at most one row per calendar day per subject - and joined back
    on (subject, date), so a subject with a huge share of all records never
    lands whole in one window task.  Collapsed records are then expanded
    back to one row per input record.  Large counts are cut into parts before
    the join, which also matches on the part: so the join itself deals the
    copies of a very common record to many tasks, without another shuffle.
    """
    recs = timeline_records(spark, data_dir)
    keys = ["SubjectID", "source", "StudyEvent", "event_date"]
    collapsed = recs.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    per_day = collapsed.groupBy("SubjectID", "event_date").agg(F.sum("__n").alias("n"))
    w = Window.partitionBy("SubjectID").orderBy(F.col("event_date").asc_nulls_last())
    before = F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    first = F.min("event_date").over(Window.partitionBy("SubjectID"))
    ranks = per_day.select(
        F.col("SubjectID").alias("__sid"),
        F.col("event_date").alias("__date"),
        (F.coalesce(before, F.lit(0)) + 1).cast("int").alias("seq"),
        days_between(F.col("event_date"), first).alias("days_since_first"),
        "n",
    )
    # No record of a day has more parts than the day's total would have.  In
    # one select with the ranks, Spark would repeat the days before ranking them.
    day_parts = F.sequence(F.lit(0), (F.col("n") / EXPAND_CHUNK).cast("int"))
    ranks = ranks.withColumn("__day_part", F.explode(day_parts)).drop("n")
    parts = split_counts(collapsed, "__n", "__part")
    cond = (
        parts["SubjectID"].eqNullSafe(ranks["__sid"])
        & parts["event_date"].eqNullSafe(ranks["__date"])
        & (parts["__part"] == ranks["__day_part"])
    )
    ranked = parts.join(ranks, cond, "inner").select(*keys, "seq", "days_since_first", "__n")
    return repeat_rows(ranked, "__n", dealt=True)
