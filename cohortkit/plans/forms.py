"""Form jobs: demographics, chronic opioid use, medications, insurance and
body measures, and per-form subject counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import days_between
from cohortkit.functions.logic import case_recode
from cohortkit.functions.text import nan_to_null, parse_int32, parse_text_date
from cohortkit.operators.records import join_left_many, latest_with_ties, restrict_to, stack_by_name, top_one
from cohortkit.operators.stats import attach_quantiles, min_all_or_null, sorted_distinct_list
from cohortkit.plans.common import ONLINE_DIRECT, P1_PRE_INTERVENTION, cohort, randomised_ids
from cohortkit.plans.doses import forms
from cohortkit.sources.tables import read_table


def demographics_preferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest demographics row per subject, flagged when its event suits the
    subject's route."""
    subjects = read_table(spark, data_dir, "subjects").select("SubjectID", "P2Direct")
    # The pick is per subject and the roster join below keeps roster subjects
    # only, so the raw rows need no cohort match of their own: each task cuts
    # every subject to its latest row before anything is shuffled.
    demo = forms(spark, data_dir, "demographics").select("SubjectID", "StudyEvent", "_TDATE")
    latest = top_one(demo, "SubjectID", [F.col("_TDATE").desc_nulls_last(), F.col("StudyEvent").asc_nulls_last()])
    preferred = ((F.col("P2Direct") == 1) & (F.col("StudyEvent") == ONLINE_DIRECT)) | (
        (F.col("P2Direct") == 0) & (F.col("StudyEvent") == P1_PRE_INTERVENTION)
    )
    return subjects.join(latest, "SubjectID", "left").select(
        "SubjectID", "P2Direct", "StudyEvent", "_TDATE", F.coalesce(preferred, F.lit(False)).alias("is_preferred")
    )


def chronic_use_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronic opioid use in one shape: symptoms form for sequential recruits
    (non-responders kept), chronic-pain form at the online assessment for
    direct recruits (non-responders absent)."""
    c = cohort(spark, data_dir).select("SubjectID", "P2RANDOMDATE", "P2InterventionDate", "P2Direct", "Treated")
    seq_rows = forms(spark, data_dir, "symptoms_problems").select(
        "SubjectID", F.col("_TDATE").alias("Date"), "_OPIOIDUSEYN"
    )
    sequential = join_left_many(c.where(F.col("P2Direct") == 0), seq_rows, "SubjectID").withColumn("route", F.lit("sequential"))
    dir_rows = forms(spark, data_dir, "crncpain").where(F.col("StudyEvent") == ONLINE_DIRECT).select(
        "SubjectID", F.col("_TDATEP1BASELINE").alias("Date"), "_OPIOIDUSEYN"
    )
    direct = c.where(F.col("P2Direct") == 1).join(dir_rows, "SubjectID", "inner").withColumn("route", F.lit("direct"))
    both = stack_by_name(sequential, direct)
    return both.select(
        "route",
        "SubjectID",
        "P2RANDOMDATE",
        "P2InterventionDate",
        "P2Direct",
        "Treated",
        "Date",
        parse_int32("_OPIOIDUSEYN").alias("_OPIOIDUSEYN"),
    )


def medication_class(name) -> F.Column:
    """Fish Oil, Glucosamine or Both from a free-text medicine name (substring
    search ignoring letter case; accents are not folded)."""
    low = F.lower(name)
    fish = low.contains("fish") | low.contains("omega")
    gluc = low.contains("glucosamine")
    return case_recode([(fish & gluc, "Both"), (fish, "Fish Oil"), (gluc, "Glucosamine")])


def build_medication_classes(medications: DataFrame) -> DataFrame:
    classed = medications.select("SubjectID", medication_class(F.col("_MEDNAME")).alias("cls")).where(
        F.col("cls").isNotNull()
    )
    # Deduplicate first: a subject has at most three distinct classes, so the
    # per-subject list stays tiny however many medicine rows it has.
    distinct = classed.distinct()
    return distinct.groupBy("SubjectID").agg(
        F.count(F.lit(1)).alias("Number_of_Medications"), sorted_distinct_list("cls").alias("Medication_List")
    )


def medication_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    meds = restrict_to(read_table(spark, data_dir, "medications"), randomised_ids(spark, data_dir))
    return build_medication_classes(meds)


def outcome_by_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline pain intensity per medication class list, no-class subjects included."""
    subjects = read_table(spark, data_dir, "subjects").select(
        "SubjectID", nan_to_null(F.col("P2BLBPIIntensScore")).alias("score")
    )
    classes = medication_classes(spark, data_dir).select("SubjectID", "Medication_List")
    s = F.col("score")
    joined = subjects.join(classes, "SubjectID", "left")
    summary = joined.groupBy("Medication_List").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(s).alias("mean"),
        F.stddev_samp(s).alias("sd"),
        min_all_or_null(s).alias("min"),
        F.max(s).alias("max"),
    )
    with_median = attach_quantiles(summary, joined, ["Medication_List"], "score", [0.5], ["median"])
    return with_median.select("Medication_List", "n", "mean", "sd", "min", "median", "max")


INSURANCE_FIELDS = [
    "_MEDINSURANCEYN",
    "_PARTICIPIANTPAY",
    "_INSURANCETYPE",
    "_MEDICARENAME",
    "_MEDICAIDNAME",
    "_PPONAME",
    "_HMONAME",
    "_OTHRINSNAME",
]


def _latest_dated(spark: SparkSession, data_dir: str, date_text: str, date_name: str, fields: list[str]) -> DataFrame:
    """Distinct dated rows of the insurance form at each subject's latest date,
    joined to the cohort with both 180-day validity flags."""
    rows = read_table(spark, data_dir, "insurance_forms").select(
        "SubjectID", parse_text_date(date_text).alias(date_name), *fields
    ).where(F.col(date_name).isNotNull())
    # Duplicates never move a subject's latest date, so the pick (cut per task
    # before its shuffle) runs first and the distinct sees only latest rows.
    latest = latest_with_ties(rows, "SubjectID", date_name).distinct()
    c = cohort(spark, data_dir).select("SubjectID", "P2RANDOMDATE", "P2InterventionDate", "Interval_RandtoInter")
    return latest.join(c, "SubjectID", "inner").withColumns(
        {
            "Valid_for_Randomisation": days_between(date_name, "P2RANDOMDATE") <= 180,
            "Valid_for_Treatment": days_between(date_name, "P2InterventionDate") <= 180,
        }
    )


def latest_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _latest_dated(spark, data_dir, "_INS_VERIFY_DATE", "verify_date", INSURANCE_FIELDS)
    return out.select(
        "SubjectID",
        "P2RANDOMDATE",
        "P2InterventionDate",
        "Interval_RandtoInter",
        "verify_date",
        "_MEDINSURANCEYN",
        "Valid_for_Randomisation",
        "Valid_for_Treatment",
    )


def latest_body_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _latest_dated(spark, data_dir, "_HEIGHT_WEIGHT_DATE", "measure_date", ["_HEIGHT_LENGTH", "_WEIGHT"])
    return out.select(
        "SubjectID",
        "P2RANDOMDATE",
        "P2InterventionDate",
        "Interval_RandtoInter",
        "measure_date",
        "_HEIGHT_LENGTH",
        "_WEIGHT",
        "Valid_for_Randomisation",
        "Valid_for_Treatment",
    )


def insurance_category(text) -> F.Column:
    """Fixed insurance categories from free text, first match wins."""
    t = F.lower(F.trim(text))
    return case_recode(
        [
            (t.isNull() | (t == ""), F.lit(None).cast("string")),
            (t.contains("medicare"), "Medicare"),
            (t.contains("medicaid"), "Medicaid"),
            (t.contains("ppo"), "PPO"),
            (t.contains("hmo"), "HMO"),
            (t == "none", "None"),
            (F.lit(True), "Other"),
        ]
    )


def insurance_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "insurance_forms")
    return rows.groupBy(insurance_category(F.col("_INSURANCETYPE")).alias("category")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("SubjectID").alias("n_subjects")
    )


def form_subjects_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct subjects per form: memory per form
    is fixed by ``rsd``, whatever the skew of subjects."""
    rows = read_table(spark, data_dir, "form_entries")
    return rows.groupBy("FormName").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("SubjectID", rsd).alias("approx_subjects")
    )
