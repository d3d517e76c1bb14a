"""Reports over several extracts: participant flow, adherence to the visit
windows, readiness for analysis, opioid evidence and score statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import days_between
from cohortkit.functions.text import nan_to_null
from cohortkit.operators.records import number_rows
from cohortkit.operators.stats import QUANTILE_LEVELS, attach_quantiles
from cohortkit.plans import doses, features, forms, postcodes, visits
from cohortkit.sources.tables import read_table


def _per_subject(df: DataFrame, **values: Column) -> DataFrame:
    return df.groupBy("SubjectID").agg(*[v.alias(name) for name, v in values.items()])


def _beside(subjects: DataFrame, *frames: DataFrame) -> DataFrame:
    """``subjects`` with the columns of tables that have one row per subject."""
    return reduce(lambda left, right: left.join(right, "SubjectID", "left"), frames, subjects)


def participant_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects screened, randomised, treated and scored at each follow-up, in
    total and per recruitment route; one row per stage, also without subjects."""
    roster = _per_subject(
        read_table(spark, data_dir, "subjects"),
        randomised=F.count("*") > 0,
        treated=F.max(F.col("P2InterventionDate").isNotNull()),
        direct=F.max(F.col("P2Direct") == 1),
        sequential=F.max(F.col("P2Direct") == 0),
    )
    screened = read_table(spark, data_dir, "eligibility_links").select("SubjectID").distinct()
    weeks = ["week4", "week8", "week12"]
    followed = _per_subject(visits.followup_completion(spark, data_dir), **{w: F.max(f"has_{w}") for w in weeks})
    people = _beside(screened.join(roster, "SubjectID", "full_outer"), followed).where("SubjectID is not null")
    people = people.withColumn("screened", F.lit(True))
    stages = ["screened", "randomised", "treated", *weeks]
    counts = people.agg(
        *[
            F.struct(
                F.lit(i).alias("step"),
                F.lit(s).alias("stage"),
                F.count_if(F.col(s)).alias("n_subjects"),
                F.count_if(F.col(s) & F.col("direct")).alias("n_direct"),
                F.count_if(F.col(s) & F.col("sequential")).alias("n_sequential"),
            ).alias(f"at_{s}")
            for i, s in enumerate(stages, 1)
        ]
    )
    return counts.select(F.inline(F.array(*[f"at_{s}" for s in stages])))


def visit_window_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per follow-up event, how many treated subjects were seen inside the
    protocol window, and how many days outside it the others were seen.

    A subject counts once per event, with the visit nearest to the window."""
    treated = read_table(spark, data_dir, "subjects").where("P2InterventionDate is not null").select("SubjectID", "P2InterventionDate")
    windows = read_table(spark, data_dir, "protocol_windows")
    seen = read_table(spark, data_dir, "pain_visits").where("PainImpactDate is not null").select("SubjectID", "StudyEvent", "PainImpactDate")
    day = days_between("PainImpactDate", "P2InterventionDate")
    early = F.col("target_day") - F.col("days_before") - day
    late = day - F.col("target_day") - F.col("days_after")
    gaps = seen.join(windows, "StudyEvent").join(treated, "SubjectID").select("StudyEvent", "SubjectID", F.greatest(early, late, F.lit(0).cast("long")).alias("gap"))
    nearest = gaps.groupBy("StudyEvent", "SubjectID").agg(F.min("gap").alias("gap"))
    summary = nearest.groupBy("StudyEvent").agg(
        F.count("*").alias("n_visited"), F.count_if(F.col("gap") == 0).alias("n_inside"), F.max(F.when(F.col("gap") > 0, F.col("gap"))).alias("max_days_outside")
    )
    summary = attach_quantiles(summary, nearest.where("gap > 0"), ["StudyEvent"], "gap", [0.5], ["median_days_outside"])
    rows = windows.select("StudyEvent", treated.agg(F.count("*")).scalar().alias("n_treated")).join(summary, "StudyEvent", "left")
    visited, inside = (F.coalesce(c, F.lit(0)) for c in ("n_visited", "n_inside"))
    return rows.select(
        "StudyEvent", "n_treated", visited.alias("n_visited"), inside.alias("n_inside"),
        F.try_divide(inside, "n_treated").alias("share_inside"), "median_days_outside", "max_days_outside",
    )


def visit_score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every summary statistic of every visit score at every study event, in
    long form; statistics without values are NULL."""
    group = ["StudyEvent", "variable"]
    long = read_table(spark, data_dir, "pain_visits").unpivot(["StudyEvent"], features.VISIT_SCORES, "variable", "value")
    long = long.withColumn("value", nan_to_null("value"))
    moments = long.groupBy(*group).agg(F.mean("value").alias("mean"), F.stddev_samp("value").alias("sd"), F.min("value").alias("min"), F.max("value").alias("max"))
    names = ["q5", "q25", "median", "q75", "q95"]
    table = attach_quantiles(moments, long, group, "value", QUANTILE_LEVELS, names).withColumn("IQR", F.col("q75") - F.col("q25"))
    return table.unpivot(group, ["mean", "sd", "min", *names, "max", "IQR"], "statistic", "value")


# The order in which a correlation heat map lists the features.
HEAT_MAP_ORDER = [
    "Baseline BPI Intensity", "Week 12 BPI Intensity", "Diffused Pain Phenotype", "High Impact Chronic Pain", "WPI Score",
    "Symptom Severity Score", "Baseline KOOS Summary Score", "Week 12KOOS Summary Score", "Week 12 BPI Interference",
    "Baseline BPI Interference", "PROMIS Physical Function Score", "PROMIS Fatigue Score", "PROMIS Sleep Disturbance Score",
    "Sleep Duration Score", "Baseline Pain Catastrophising", "Week 12 Pain Catastrophising", "Chronic Pain Coping",
    "Self-Efficacy for Disease Management", "Resiliency", "PGIC", "Race", "Ethnicity", "Age at Randomisation", "Sex",
]


def strongest_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature the other one it correlates with most strongly.

    Correlations less than 1e-9 apart are equal; the earlier feature wins."""
    order = F.array(*[F.lit(x) for x in HEAT_MAP_ORDER])
    cells = features.correlation_cells(spark, data_dir).where("var1 <> var2")
    best = F.max("abs_r").over(Window.partitionBy("var1"))
    near = cells.withColumn("place", F.when(F.col("abs_r") > best - 1e-9, F.array_position(order, F.col("var2"))))
    top = near.groupBy("var1").agg(F.min_by(F.struct("var2", "abs_r", "n_pairs"), "place").alias("top"))
    return top.select(
        F.array_position(order, F.col("var1")).cast("int").alias("position"), F.col("var1").alias("feature"), F.col("top.var2").alias("partner"), "top.abs_r", "top.n_pairs"
    )


def opioid_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every source says about each subject's opioid use, and whether
    another source contradicts a denial."""
    found = _beside(
        read_table(spark, data_dir, "subjects").select("SubjectID"),
        _per_subject(doses.dose_combined(spark, data_dir), max_dose=F.max(doses.DOSE)),
        doses.log_counts(spark, data_dir).withColumnRenamed("n", "n_log"),
        _per_subject(doses.preintervention_use(spark, data_dir), n_checklist=F.count("*")),
        _per_subject(forms.chronic_use_by_route(spark, data_dir), chronic_code=F.max("_OPIOIDUSEYN")),
        _per_subject(doses.followup_use_change(spark, data_dir), changed_week12=F.count("*") > 0),
    ).fillna({"n_log": 0, "n_checklist": 0, "changed_week12": False})
    shown = [F.col("max_dose") > 0, F.col("n_log") > 0, F.col("n_checklist") > 0, F.col("chronic_code") == 1]
    found = found.withColumn("n_sources", sum(F.coalesce(s, F.lit(False)).cast("int") for s in shown))
    denied = F.coalesce(F.col("chronic_code") == 0, F.lit(False))
    return found.select("SubjectID", "max_dose", "n_log", "n_checklist", "chronic_code", "changed_week12", "n_sources", (denied & (F.col("n_sources") > 0)).alias("contradicted"))


def analysis_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs of the analysis each subject has, as a numbered worklist
    with the most gaps first."""
    gap = F.abs(days_between("P2RANDOMDATE", "P2InterventionDate"))
    zips = postcodes.postcode_scan(spark, data_dir).withColumnRenamed("subjectid", "SubjectID")
    found = _beside(
        read_table(spark, data_dir, "subjects").select("SubjectID", F.col("P2InterventionDate").isNotNull().alias("treated"), (gap <= 180).alias("in_time")),
        _per_subject(visits.visit_usability(spark, data_dir), baseline_score=F.max("mBPI_Any_Useful_For_Baseline")),
        _per_subject(visits.bmi_viability(spark, data_dir), bmi=F.max("Viable_for_Randomisation")),
        _per_subject(forms.latest_insurance(spark, data_dir), insurance=F.max("Valid_for_Treatment")),
        _per_subject(zips, has_zip=F.count("zip") > 0),
        _per_subject(visits.followup_completion(spark, data_dir), week12_score=F.max("has_week12")),
    )
    flags = ["treated", "in_time", "baseline_score", "bmi", "insurance", "has_zip", "week12_score"]
    found = found.fillna(False, flags).withColumn("n_gaps", sum((~F.col(f)).cast("int") for f in flags))
    return number_rows(found, [F.desc("n_gaps"), F.asc("SubjectID")], "position").select("position", "SubjectID", *flags, "n_gaps")
