"""Screening-survey jobs: linking recruits to their latest survey through the
crosswalk of their route, and survey and crosswalk audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import is_blank
from cohortkit.operators.records import join_left_many, latest_with_ties
from cohortkit.operators.stats import sorted_distinct_list
from cohortkit.plans.common import route_of
from cohortkit.sources.tables import read_table

INSURANCE_COLUMNS = [
    "ins_has_coverage",
    "ins_primary_type",
    "ins_medicare_plan",
    "ins_medicaid_plan",
    "ins_ppo_name",
    "ins_hmo_name",
    "ins_other_name",
    "ins_policy_holder",
    "ins_secondary_yn",
    "ins_secondary_type",
    "ins_copay_text",
    "ins_auth_required",
    "ins_verified_by",
    "ins_notes",
]

# Crosswalk phase of each recruitment route.
ROUTE_PHASE = {"direct": "P2", "sequential": "P1"}


def recruits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with a known route and the crosswalk phase of that route."""
    s = read_table(spark, data_dir, "subjects").select("SubjectID", route_of(F.col("P2Direct")).alias("route"))
    phase = F.when(F.col("route") == "direct", ROUTE_PHASE["direct"]).when(F.col("route") == "sequential", ROUTE_PHASE["sequential"])
    return s.where(F.col("route").isNotNull()).withColumn("Phase", phase)


def latest_linked_survey(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Each recruit's survey rows at the latest screening time, linked through
    the crosswalk of the recruit's route; recruits without a linked row appear
    once with NULL survey columns.  Both routes are handled in one pass."""
    r = recruits(spark, data_dir)
    links = read_table(spark, data_dir, "eligibility_links").where(~is_blank(F.col("RedcapID")))
    linked = links.join(r, ["SubjectID", "Phase"], "inner").select("SubjectID", "route", F.col("RedcapID").alias("record_id"))
    survey = read_table(spark, data_dir, "survey_responses")
    paired = linked.join(survey, "record_id", "inner")
    kept = latest_with_ties(paired, ["SubjectID", "route"], "screening_timestamp").select("SubjectID", "route", *columns)
    return join_left_many(r.select("SubjectID", "route"), kept, ["SubjectID", "route"]).select("route", "SubjectID", *columns)


def screening_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_linked_survey(spark, data_dir, INSURANCE_COLUMNS)


def screening_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    survey_columns = read_table(spark, data_dir, "survey_responses").columns
    return latest_linked_survey(spark, data_dir, survey_columns)


def survey_latest_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each survey record's highest repeat instance (ties kept)."""
    survey = read_table(spark, data_dir, "survey_responses")
    return latest_with_ties(survey.where(~is_blank(F.col("record_id"))), "record_id", "redcap_repeat_instance")


def crosswalk_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey record IDs linked to more than one subject within a phase."""
    links = read_table(spark, data_dir, "eligibility_links").where(~is_blank(F.col("RedcapID")))
    pairs = links.select("Phase", "RedcapID", "SubjectID").distinct()
    groups = pairs.groupBy("Phase", "RedcapID").agg(
        F.count("SubjectID").alias("n_subjects"), sorted_distinct_list("SubjectID").alias("subjects")
    )
    return groups.where(F.col("n_subjects") > 1)
