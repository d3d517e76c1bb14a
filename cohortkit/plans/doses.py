"""Opioid-dose jobs: doses from the screening form and the screening survey,
their combination and reconciliation, opioid-use logs and checklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import is_blank, parse_int32, parse_number, site_of
from cohortkit.operators.records import join_left_many, latest_with_ties, restrict_to, stack_by_name
from cohortkit.operators.stats import interpolated_quantiles
from cohortkit.plans.common import (
    ONLINE_DIRECT,
    ONLINE_SEQUENTIAL,
    P2_PRE_INTERVENTION,
    SCREENING_DIRECT,
    SCREENING_SEQUENTIAL,
    WEEK4,
    WEEK8,
    WEEK12,
    randomised_ids,
)
from cohortkit.sources.tables import read_table

DOSE = "Total_Daily_Opioid_Dose"


def forms(spark: SparkSession, data_dir: str, form_name: str) -> DataFrame:
    """Rows of one case-report form from the long form export."""
    return read_table(spark, data_dir, "form_entries").where(F.col("FormName") == form_name)


def _present_dose(df: DataFrame, text_col: str) -> DataFrame:
    dose = parse_number(text_col)
    return df.select("SubjectID", dose.alias(DOSE)).where(F.col(DOSE).isNotNull() & (F.col(DOSE) != 0))


def screening_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, non-zero daily doses from the screening form of cohort subjects."""
    rows = restrict_to(forms(spark, data_dir, "p2screen"), randomised_ids(spark, data_dir))
    return _present_dose(rows, "_TOTALOPIOIDCALC")


def linked_survey(spark: SparkSession, data_dir: str, phase: str, members: DataFrame) -> DataFrame:
    """Survey rows paired with crosswalk rows of ``phase`` for ``members``.

    Blank record IDs never link.  Each crosswalk row pairs with every survey
    row of its record (an inner join on the record ID).
    """
    links = read_table(spark, data_dir, "eligibility_links").where(
        (F.col("Phase") == phase) & ~is_blank(F.col("RedcapID"))
    )
    links = restrict_to(links, members).select("SubjectID", F.col("RedcapID").alias("record_id"))
    survey = read_table(spark, data_dir, "survey_responses")
    return links.join(survey, "record_id", "inner")


def survey_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dose from each cohort subject's latest survey repeat, linked
    through the phase-2 crosswalk; zero and missing doses drop out after the
    latest repeat is chosen."""
    paired = linked_survey(spark, data_dir, "P2", randomised_ids(spark, data_dir))
    latest = latest_with_ties(paired, "SubjectID", "redcap_repeat_instance")
    return _present_dose(latest, "totalopioid_dailydose_calc")


def dose_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening-form doses followed by survey doses, with a use flag."""
    a = screening_dose(spark, data_dir).withColumn("source", F.lit("screening_form"))
    b = survey_dose(spark, data_dir).withColumn("source", F.lit("survey"))
    both = stack_by_name(a, b)
    return both.select("SubjectID", DOSE, F.col(DOSE).isNotNull().alias("Opioid"), "source")


def repeat_log_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort subjects with more than one opioid-use log row, with their doses."""
    # Counting before the cohort match sends one row per subject to the join.
    per_subject = forms(spark, data_dir, "opioiduse").groupBy("SubjectID").agg(F.count(F.lit(1)).alias("n_log"))
    repeated = restrict_to(per_subject.where(F.col("n_log") > 1), randomised_ids(spark, data_dir))
    doses = dose_combined(spark, data_dir).select("SubjectID", DOSE, "Opioid")
    return join_left_many(repeated, doses, "SubjectID").select("SubjectID", "n_log", DOSE, "Opioid")


def preintervention_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-intervention checklist rows of cohort subjects reporting opioid use."""
    rows = forms(spark, data_dir, "checklist").where(F.col("StudyEvent") == P2_PRE_INTERVENTION)
    rows = restrict_to(rows, randomised_ids(spark, data_dir))
    out = rows.select(
        "SubjectID",
        "StudyEvent",
        "_TDATE",
        parse_int32("_OPIOIDUSEREPORT").alias("_OPIOIDUSEREPORT"),
        parse_int32("_OPIOIDUSERECORD").alias("_OPIOIDUSERECORD"),
    )
    return out.where(F.col("_OPIOIDUSEREPORT").isNotNull() & (F.col("_OPIOIDUSEREPORT") != 0))


def followup_use_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-12 answers of cohort subjects whose opioid use changed (code 1 or 2)."""
    rows = forms(spark, data_dir, "p2painq").where(F.col("StudyEvent") == WEEK12)
    rows = restrict_to(rows, randomised_ids(spark, data_dir))
    out = rows.select(
        "SubjectID",
        parse_int32("_P2QOPDUSECHNG").alias("_P2QOPDUSECHNG"),
        parse_int32("_P2QOPDUNRELATED").alias("_P2QOPDUNRELATED"),
    )
    return out.where(F.col("_P2QOPDUSECHNG").isin(1, 2))


def log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opioid log rows per subject, over the whole log."""
    return forms(spark, data_dir, "opioidlog").groupBy("SubjectID").agg(F.count(F.lit(1)).alias("n"))


def _max_dose(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("SubjectID").agg(F.max(DOSE).alias(name))


def opioid_dose_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: dosed subjects and the median and maximum of their highest dose."""
    per_subject = _max_dose(dose_combined(spark, data_dir), "dose").select(site_of("SubjectID").alias("site_code"), "dose")
    # One pass gives the count (n), the median and the maximum (the 1.0 level).
    per_site = interpolated_quantiles(per_subject, ["site_code"], "dose", [0.5, 1.0], ["median_dose", "max_dose"])
    per_site = per_site.withColumnRenamed("n", "n_dosed")
    sites = read_table(spark, data_dir, "sites").select("site_code")
    return sites.join(per_site, "site_code", "left").select(
        "site_code",
        F.coalesce("n_dosed", F.lit(0)).alias("n_dosed"),
        F.col("median_dose").cast("double").alias("median_dose"),
        "max_dose",
    )


def dose_source_agreement(spark: SparkSession, data_dir: str, tolerance: float = 0.5) -> DataFrame:
    """Subjects with both a form and a survey dose, and whether they agree."""
    form = _max_dose(screening_dose(spark, data_dir), "form_dose")
    survey = _max_dose(survey_dose(spark, data_dir), "survey_dose_max")
    diff = F.col("form_dose") - F.col("survey_dose_max")
    return form.join(survey, "SubjectID", "inner").select(
        "SubjectID", "form_dose", "survey_dose_max", diff.alias("difference"), (F.abs(diff) <= tolerance).alias("agree")
    )


def checklist_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checklist opioid-use report codes per event; unreadable codes are NULL."""
    rows = forms(spark, data_dir, "checklist")
    return rows.groupBy("StudyEvent", parse_int32("_OPIOIDUSEREPORT").alias("code")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("SubjectID").alias("n_subjects")
    )


CHECKLIST_EVENTS = [
    ONLINE_DIRECT,
    ONLINE_SEQUENTIAL,
    P2_PRE_INTERVENTION,
    SCREENING_DIRECT,
    SCREENING_SEQUENTIAL,
    WEEK12,
    WEEK4,
    WEEK8,
]
CHECKLIST_ITEMS = ["_CHK10", "_CHK11", "_CHK12", "_CHK13", "_CHK14", "_CHK15"]


def checklist_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checklist rows of cohort subjects at eight events, item codes as integers."""
    rows = forms(spark, data_dir, "checklist").where(F.col("StudyEvent").isin(CHECKLIST_EVENTS))
    rows = restrict_to(rows, randomised_ids(spark, data_dir))
    return rows.select("SubjectID", "StudyEvent", *[parse_int32(c).alias(c) for c in CHECKLIST_ITEMS])
