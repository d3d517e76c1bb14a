"""Cohort jobs: the analysis cohort, its subsets, the treatment-delay report
and the site exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import days_between
from cohortkit.functions.text import site_of
from cohortkit.operators.stats import attach_quantiles, histogram_bins
from cohortkit.plans.common import BASELINE, cohort
from cohortkit.session import new_run_dir
from cohortkit.sources.csv import write_csv_checked
from cohortkit.sources.tables import read_table


def cohort_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis cohort, persisted for the other cohort jobs."""
    return cohort(spark, data_dir)


def cohort_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated, direct and sequential membership as one long table."""
    subjects = read_table(spark, data_dir, "subjects")
    member = F.array(
        F.when(F.col("P2InterventionDate").isNotNull(), F.lit("treated")),
        F.when(F.col("P2Direct") == 1, F.lit("direct")),
        F.when(F.col("P2Direct") == 0, F.lit("sequential")),
    )
    return (
        subjects.select("SubjectID", F.explode(member).alias("subset"), "P2RANDOMDATE", "P2InterventionDate")
        .where(F.col("subset").isNotNull())
    )


def absolute_delay(df: DataFrame) -> DataFrame:
    return df.select(F.abs(days_between("P2RANDOMDATE", "P2InterventionDate")).alias("delay"))


def treatment_delay_histogram(spark: SparkSession, data_dir: str, width: int = 10, mark: int = 180) -> DataFrame:
    """10-day bins of the absolute delay, marking the bin that holds day 180."""
    delays = absolute_delay(read_table(spark, data_dir, "subjects"))
    bins = histogram_bins(delays, "delay", float(width), center_type="int")
    half = width / 2.0
    holds_mark = (F.col("bin_center") - F.lit(half) < F.lit(mark)) & (F.lit(mark) <= F.col("bin_center") + F.lit(half))
    return bins.select("bin_center", F.col("n").alias("n_subjects"), holds_mark.alias("contains_180"))


def treatment_delay_counts(spark: SparkSession, data_dir: str, limit_days: int = 180) -> DataFrame:
    """Subjects whose absolute delay is over the limit, not over, or unknown."""
    delays = absolute_delay(read_table(spark, data_dir, "subjects"))
    return delays.groupBy((F.col("delay") > limit_days).alias("over_180")).agg(F.count(F.lit(1)).alias("n"))


def site_export(spark: SparkSession, data_dir: str, site: str = "K04", out_dir: str | None = None) -> DataFrame:
    """Treated subjects whose ID contains ``site``, written as a headed CSV
    folder and returned as read back from it."""
    rows = (
        read_table(spark, data_dir, "subjects")
        .where(F.col("P2InterventionDate").isNotNull() & F.col("SubjectID").contains(site))
        .select("SubjectID", "P2RANDOMDATE", "P2InterventionDate")
    )
    target = out_dir or new_run_dir(spark, f"site_export_{site}")
    return write_csv_checked(spark, rows, target)


def enrolment_by_site_month(spark: SparkSession, data_dir: str, limit_days: int = 180) -> DataFrame:
    """Randomised, treated and late-treated subjects per site and month."""
    s = read_table(spark, data_dir, "subjects").where(F.col("P2RANDOMDATE").isNotNull())
    delay = F.abs(days_between("P2RANDOMDATE", "P2InterventionDate"))
    return s.groupBy(
        site_of("SubjectID").alias("site"), F.trunc("P2RANDOMDATE", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_randomised"),
        F.count("P2InterventionDate").alias("n_treated"),
        F.count(F.when(delay > limit_days, 1)).alias("n_over_180"),
    )


def site_enrolment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: subjects, treated, direct recruits, median delay and the
    share with a baseline visit.  Every site of the lookup is reported."""
    subjects = read_table(spark, data_dir, "subjects")
    sites = read_table(spark, data_dir, "sites").select("site_code", "site_name")
    with_baseline = (
        read_table(spark, data_dir, "pain_visits")
        .where(F.col("StudyEvent") == BASELINE)
        .select("SubjectID")
        .distinct()
        .withColumn("has_baseline", F.lit(True))
    )
    per_subject = subjects.select(
        "SubjectID",
        site_of("SubjectID").alias("site_code"),
        "P2InterventionDate",
        "P2Direct",
        days_between("P2InterventionDate", "P2RANDOMDATE").alias("delay"),
    ).join(with_baseline, "SubjectID", "left")
    per_site = per_subject.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.count("P2InterventionDate").alias("n_treated"),
        F.count(F.when(F.col("P2Direct") == 1, 1)).alias("n_direct"),
        F.count("has_baseline").alias("n_baseline"),
    )
    # The median needs only each subject's site and delay, not the visit join.
    delays = subjects.select(site_of("SubjectID").alias("site_code"), days_between("P2InterventionDate", "P2RANDOMDATE").alias("delay"))
    per_site = attach_quantiles(per_site, delays, ["site_code"], "delay", [0.5], ["median_delay"])
    return sites.join(per_site, "site_code", "left").select(
        "site_code",
        "site_name",
        F.coalesce("n_subjects", F.lit(0)).alias("n_subjects"),
        F.coalesce("n_treated", F.lit(0)).alias("n_treated"),
        F.coalesce("n_direct", F.lit(0)).alias("n_direct"),
        F.col("median_delay").cast("double").alias("median_delay"),
        F.when(F.col("n_subjects") > 0, F.col("n_baseline") / F.col("n_subjects")).alias("baseline_share"),
    )


def final_status_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Subjects whose final and discontinuation statuses both read as 2, with
    their insurance-denial details, written as a headed CSV and read back."""
    from cohortkit.functions.text import parse_number

    status = read_table(spark, data_dir, "status_final").where(
        (parse_number("_FINALSTATUS") == 2) & (parse_number("_DCSTATUS") == 2)
    )
    rows = cohort(spark, data_dir).join(status, "SubjectID", "inner").select(
        "SubjectID",
        "SiteIDchar",
        "P2RANDOMDATE",
        "P2InterventionDate",
        "P2Direct",
        "Treated",
        "_FINALSTATUS",
        "_FINALSTATUSDATE",
        "_DCSTATUS",
        "_DCINSURDENIALDATE",
        "_DCINSURANCEREASON",
        "_DCINSURANCEDETAILS",
    )
    target = out_dir or new_run_dir(spark, "final_status_export")
    # These texts are never NULL, so an NA among them is a stored one.
    return write_csv_checked(spark, rows, target, null_text="\0")
