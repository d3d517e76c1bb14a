"""Outcomes over time: waiting for treatment and recovery after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import age_years, days_between
from cohortkit.functions.text import nan_to_null
from cohortkit.operators.rank_correlation import kendall_tau
from cohortkit.operators.regression import least_squares
from cohortkit.operators.survival import product_limit
from cohortkit.plans.common import route_of
from cohortkit.plans.features import VISIT_SCORES
from cohortkit.plans.forms import medication_classes
from cohortkit.sources.tables import read_table


def treatment_waiting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subjects still waiting for treatment by days since
    randomisation, per route.

    Days count in either order of the two dates.  Untreated subjects are
    observed until the latest date of the roster and then leave untreated."""
    subjects = read_table(spark, data_dir, "subjects").select("P2RANDOMDATE", "P2InterventionDate", "P2Direct")
    last = subjects.agg(F.max(F.greatest("P2RANDOMDATE", "P2InterventionDate"))).scalar()
    waits = subjects.where("P2RANDOMDATE is not null").select(
        route_of(F.col("P2Direct")).alias("route"),
        F.abs(F.datediff(F.coalesce("P2InterventionDate", last), "P2RANDOMDATE")).alias("day"),
        F.col("P2InterventionDate").isNotNull().alias("treated"),
    )
    return product_limit(waits, ["route"], "day", "treated").withColumnsRenamed({"n_events": "n_treated", "share": "share_waiting"})


def recovery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of each visit score with the days since treatment,
    over all visits on or after it.  Scores never taken then get 0 and NULL."""
    treated = read_table(spark, data_dir, "subjects").where("P2InterventionDate is not null").select("SubjectID", "P2InterventionDate")
    visits = read_table(spark, data_dir, "pain_visits").select("SubjectID", "PainImpactDate", *VISIT_SCORES)
    day = days_between("PainImpactDate", "P2InterventionDate").alias("day")
    since = visits.join(treated, "SubjectID").select(day, *VISIT_SCORES).where("day >= 0")
    long = since.unpivot("day", list(VISIT_SCORES), "score", "value")
    names = spark.createDataFrame([(s,) for s in VISIT_SCORES], "score string")
    zero = [F.coalesce(n, F.lit(0)).alias(n) for n in ("n", "n_concordant", "n_discordant")]
    return names.join(kendall_tau(long, ["score"], "day", "value"), "score", "left").select("score", *zero, "tau_b")


def adjusted_pain_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-12 pain of treated subjects by supplement taken, adjusted for
    baseline pain, BMI, age, sex and route.  Subjects lacking a value drop
    out."""
    classes = medication_classes(spark, data_dir).select("SubjectID", "Medication_List")
    taken = F.coalesce("Medication_List", F.lit(""))
    terms = {
        **{n: (taken.contains(c) | taken.contains("Both")).cast("int") for n, c in (("fish_oil", "Fish Oil"), ("glucosamine", "Glucosamine"))},
        "baseline_pain": nan_to_null("P2BLBPIIntensScore"),
        "bmi": nan_to_null("BMI"),
        "age": age_years("DOB", "P2RANDOMDATE", 1),
        "female": F.when(F.col("Sex") == "Female", 1).when(F.col("Sex") == "Male", 0),
        "direct": F.when(F.col("P2Direct").isin(0, 1), F.col("P2Direct")),
        "pain": nan_to_null("P2W12BPIIntensScore_both"),
    }
    treated = read_table(spark, data_dir, "subjects").where("P2InterventionDate is not null").join(classes, "SubjectID", "left")
    values = treated.select(*(v.cast("double").alias(n) for n, v in terms.items())).dropna()
    return least_squares(values, [t for t in terms if t != "pain"], "pain")
