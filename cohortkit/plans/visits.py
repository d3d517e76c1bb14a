"""Pain-impact visit jobs: the wide visit matrix and its usability flags,
per-subject picks, reshapes, per-event summaries and visit audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import days_between
from cohortkit.functions.text import nan_to_null
from cohortkit.operators.columns import columns_matching, drop_positions, relocate, select_alias, transform_across
from cohortkit.operators.quality import presence_flags, window_flags
from cohortkit.operators.records import exclude, exclude_records, join_left_many, latest_with_ties, top_one
from cohortkit.operators.reshape import category_codes, pivot_wide, split_last, unpivot_columns
from cohortkit.operators.stats import histogram_bins, interpolated_quantiles, pairwise_correlation, summarise_across
from cohortkit.plans.common import (
    BASELINE,
    ONLINE_DIRECT,
    ONLINE_SEQUENTIAL,
    WEEK4,
    WEEK8,
    WEEK12,
    cohort,
)
from cohortkit.plans.features import VISIT_SCORES
from cohortkit.session import relax_constraint_inference
from cohortkit.sources.tables import read_table

ASSESSMENT_EVENTS = [ONLINE_DIRECT, ONLINE_SEQUENTIAL, BASELINE]
ONLINE_EVENTS = [ONLINE_DIRECT, ONLINE_SEQUENTIAL]
COHORT_OUT = ["SubjectID", "P2RANDOMDATE", "P2InterventionDate", "Interval_RandtoInter", "P2Direct", "Treated"]

# Visit-matrix values in output order; the first three are dates and gaps.
MATRIX_VALUES = [
    "PainImpactDate",
    "Interval_PItoRand",
    "Interval_PItoInter",
    "BPI_Intensity",
    "mBPI",
    "BPIinterferScore",
    "KOOSPainScaleScore",
    "KOOSFuncScaleScore",
    "KOOSQOLScaleScore",
    "KOOSSummScore",
    "PCQTotalScore",
]
MATRIX_EVENTS = ["Randomisation", "Baseline"]

# Usability windows in days (inclusive) per measure.
USABILITY_WINDOWS = [
    ("BPI_Intensity", 0, 30),
    ("mBPI", 0, 30),
    ("BPIinterferScore", 0, 30),
    ("KOOSPainScaleScore", 0, 30),
    ("KOOSFuncScaleScore", 0, 30),
    ("KOOSQOLScaleScore", 0, 30),
    ("KOOSSummScore", 0, 30),
    ("PCQTotalScore", 0, 90),
]


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pain_visits")


def build_visit_matrix(pain_visits: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """One wide row per treated subject with an assessment visit.

    Each (subject, event) cell takes one whole visit row: the latest date,
    then the greatest value of each later value in order (NULL last).
    """
    relax_constraint_inference(pain_visits.sparkSession)
    treated = cohort_df.where(F.col("Treated")).select(*COHORT_OUT)
    rows = pain_visits.where(F.col("StudyEvent").isin(ASSESSMENT_EVENTS)).select(
        "SubjectID",
        F.when(F.col("StudyEvent").isin(ONLINE_EVENTS), F.lit("Randomisation")).otherwise(F.lit("Baseline")).alias("event"),
        "PainImpactDate",
        nan_to_null(F.col("BPIintensScore_Orig")).alias("BPI_Intensity"),
        nan_to_null(F.col("BPIintensScore")).alias("mBPI"),
        *[nan_to_null(F.col(c)).alias(c) for c in MATRIX_VALUES[5:]],
    )
    # The pick depends on visit columns only, so it runs before the join: each
    # task keeps at most one row per (subject, event) before anything moves,
    # and a subject with a huge share of visits reaches the join as two rows.
    order = [F.col(c).desc_nulls_last() for c in ["PainImpactDate", *MATRIX_VALUES[3:]]]
    picked = top_one(rows, ["SubjectID", "event"], order)
    joined = picked.join(treated, "SubjectID", "inner").withColumns(
        {
            "Interval_PItoRand": days_between("P2RANDOMDATE", "PainImpactDate"),
            "Interval_PItoInter": days_between("P2InterventionDate", "PainImpactDate"),
        }
    )
    wide = pivot_wide(joined, COHORT_OUT, "event", MATRIX_EVENTS, MATRIX_VALUES, keys_unique=True)
    return presence_flags(wide, [c for e in MATRIX_EVENTS for c in columns_matching(wide, suffix=f"_{e}")])


def visit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_visit_matrix(visits(spark, data_dir), cohort(spark, data_dir))


def visit_matrix_without_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit matrix after removing the visit records listed as bad, so
    another row of the same subject and event takes a removed one's place."""
    bad = read_table(spark, data_dir, "excluded_records")
    kept = exclude_records(visits(spark, data_dir), bad, ["SubjectID", "StudyEvent", "PainImpactDate"])
    return build_visit_matrix(kept, cohort(spark, data_dir))


def build_visit_usability(matrix: DataFrame) -> DataFrame:
    """Per measure, whether each visit value is usable for each anchor.

    The randomisation value is tested for baseline use against the baseline
    visit's randomisation gap, as the trial's definition has it.
    """
    specs, names = [], []
    for m, lo, hi in USABILITY_WINDOWS:
        rr = f"{m}_Randomisation_Useful_For_Randomisation"
        bb = f"{m}_Baseline_Useful_For_Baseline"
        rb = f"{m}_Randomisation_Useful_For_Baseline"
        specs += [
            (rr, f"{m}_Randomisation", "Interval_PItoRand_Randomisation", lo, hi),
            (bb, f"{m}_Baseline", "Interval_PItoInter_Baseline", lo, hi),
            (rb, f"{m}_Randomisation", "Interval_PItoRand_Baseline", lo, hi),
        ]
        names += [rr, bb, rb, f"{m}_Any_Useful_For_Baseline"]
    flagged = window_flags(matrix, specs)
    flagged = flagged.withColumns(
        {
            f"{m}_Any_Useful_For_Baseline": F.col(f"{m}_Baseline_Useful_For_Baseline")
            | F.col(f"{m}_Randomisation_Useful_For_Baseline")
            for m, _, _ in USABILITY_WINDOWS
        }
    )
    return flagged.select("SubjectID", *names)


def visit_usability(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_visit_usability(visit_matrix(spark, data_dir))


def bmi_viability(spark: SparkSession, data_dir: str, low: int = 0, high: int = 180) -> DataFrame:
    """Each subject's stored BMI dated by every online assessment visit."""
    subjects = read_table(spark, data_dir, "subjects").select(
        "SubjectID", "P2RANDOMDATE", nan_to_null(F.col("BMI")).alias("BMI")
    )
    online = visits(spark, data_dir).where(F.col("StudyEvent").isin(ONLINE_EVENTS)).select(
        "SubjectID", F.col("PainImpactDate").alias("BMI_Date")
    )
    gap = days_between("P2RANDOMDATE", "BMI_Date")
    return join_left_many(subjects, online, "SubjectID").select(
        "SubjectID",
        "P2RANDOMDATE",
        "BMI",
        "BMI_Date",
        gap.alias("Days_BMI_to_Random"),
        (F.col("BMI").isNotNull() & (gap >= low) & (gap <= high)).alias("Viable_for_Randomisation"),
    )


def scored(c: str = "mBPI"):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def same_day_assessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with a scored visit dated on their randomisation day."""
    subjects = read_table(spark, data_dir, "subjects").select("SubjectID", "P2RANDOMDATE")
    v = visits(spark, data_dir).where(scored() & F.col("PainImpactDate").isNotNull()).select(
        F.col("SubjectID").alias("vid"), "PainImpactDate"
    )
    cond = (subjects["SubjectID"] == v["vid"]) & (subjects["P2RANDOMDATE"] == v["PainImpactDate"])
    return subjects.join(v, cond, "left_semi").select("SubjectID").distinct()


def _visit_cols(df: DataFrame) -> DataFrame:
    return df.select("SubjectID", "StudyEvent", "PainImpactDate", nan_to_null(F.col("mBPI")).alias("mBPI"))


def latest_visit_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visit rows at each subject's latest date (ties kept)."""
    return _visit_cols(latest_with_ties(visits(spark, data_dir), "SubjectID", "PainImpactDate"))


def earliest_visit_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """One earliest visit per subject: date, then event, then score (NULLs last)."""
    v = _visit_cols(visits(spark, data_dir))
    order = [F.col("PainImpactDate").asc_nulls_last(), F.col("StudyEvent").asc_nulls_last(), F.col("mBPI").asc_nulls_last()]
    return top_one(v, "SubjectID", order)


# Follow-up events and their wide column names.
WIDE_EVENTS = [(BASELINE, "mBPI_baseline"), (WEEK4, "mBPI_week4"), (WEEK8, "mBPI_week8"), (WEEK12, "mBPI_week12")]


def mbpi_by_event_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """mBPI per follow-up event, one row per subject."""
    labels = [e for e, _ in WIDE_EVENTS]
    v = _visit_cols(visits(spark, data_dir).where(F.col("StudyEvent").isin(labels)))
    order = [F.col("PainImpactDate").desc_nulls_last(), F.col("mBPI").desc_nulls_last()]
    wide = pivot_wide(v, ["SubjectID"], "StudyEvent", labels, ["mBPI"], order=order, sep="|")
    return wide.select("SubjectID", *[F.col(f"`mBPI|{e}`").alias(name) for e, name in WIDE_EVENTS])


def event_label_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event labels of visits and forms: in both, or in only one."""
    a = visits(spark, data_dir).select(F.col("StudyEvent").alias("label")).distinct().withColumn("in_a", F.lit(True))
    b = read_table(spark, data_dir, "form_entries").select(F.col("StudyEvent").alias("label")).distinct().withColumn("in_b", F.lit(True))
    both = a.join(b, "label", "full_outer")
    side = F.when(F.col("in_a") & F.col("in_b"), "both").when(F.col("in_a"), "visits_only").otherwise("forms_only")
    return both.select("label", side.alias("side"))


def visit_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, subjects and score summary per visit event."""
    v = visits(spark, data_dir).select("StudyEvent", "SubjectID", "PainImpactDate", nan_to_null(F.col("mBPI")).alias("m"))
    return v.groupBy("StudyEvent").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("SubjectID").alias("n_subjects"),
        F.count("m").alias("n_scored"),
        F.avg("m").alias("mean_mbpi"),
        F.stddev_samp("m").alias("sd_mbpi"),
        F.max("m").alias("max_mbpi"),
        F.min("PainImpactDate").alias("first_date"),
        F.max("PainImpactDate").alias("last_date"),
    )


def mbpi_histogram(spark: SparkSession, data_dir: str, width: float = 1.0) -> DataFrame:
    return histogram_bins(visits(spark, data_dir), "mBPI", width, center_type="double")


def visit_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for each unordered pair of the nine visit scores."""
    v = visits(spark, data_dir).select(*[nan_to_null(F.col(c)).alias(c) for c in VISIT_SCORES])
    cells = pairwise_correlation(v, VISIT_SCORES).where(F.col("var1") != F.col("var2"))
    return cells.select(
        F.least("var1", "var2").alias("var1"), F.greatest("var1", "var2").alias("var2"), "n_pairs", "r"
    )


def score_quantiles_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated mBPI quantiles per event; events without a score get n 0
    and NULL quantiles."""
    v = visits(spark, data_dir).select("StudyEvent", nan_to_null(F.col("mBPI")).alias("m"))
    names = ["q05", "q25", "median", "q75", "q95"]
    q = interpolated_quantiles(v, ["StudyEvent"], "m", names=names).drop("n").withColumnRenamed("StudyEvent", "__e")
    n = v.groupBy("StudyEvent").agg(F.count("m").alias("n"))
    return n.join(q, F.col("StudyEvent").eqNullSafe(F.col("__e")), "left").select("StudyEvent", "n", *names)


def visit_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, mean and spread of every visit score over all visits.

    The scores are all columns after the three that tell the visit, so a score
    that an extract adds is summarised too.  One aggregation gives every
    statistic of every score in one row, which is then split by its names."""
    scores = drop_positions(visits(spark, data_dir), (1, 3))
    scores = transform_across(scores, scores.columns, nan_to_null)
    statistics = {"min": F.min, "max": F.max, "mean": F.avg, "sd": F.stddev_samp, "n": F.count}
    row = summarise_across(scores, scores.columns, statistics)
    row = transform_across(row, row.columns, lambda c: c.cast("double"))
    long = unpivot_columns(row, [], row.columns).select(*split_last(F.col("variable"), "_", "score", "statistic"), "value")
    table = pivot_wide(long, ["score"], "statistic", list(statistics), ["value"], keys_unique=True)
    table = select_alias(table, [("score", "score"), *((s, f"value_{s}") for s in statistics)])
    return relocate(table.withColumn("n", F.col("n").cast("long")), ["n"], before="min")


def score_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment-event pain scores of cohort subjects with gaps and a missing
    flag.  The listing's mBPI is the pain intensity score of the visit."""
    c = cohort(spark, data_dir).select("SubjectID", "P2RANDOMDATE", "P2InterventionDate")
    v = visits(spark, data_dir).where(F.col("StudyEvent").isin(ASSESSMENT_EVENTS)).select(
        "SubjectID", "StudyEvent", "PainImpactDate", "BPIintensScore"
    )
    return v.join(c, "SubjectID", "inner").select(
        "SubjectID",
        "StudyEvent",
        "PainImpactDate",
        nan_to_null(F.col("BPIintensScore")).alias("mBPI"),
        days_between("P2RANDOMDATE", "PainImpactDate").alias("gap_rand"),
        days_between("P2InterventionDate", "PainImpactDate").alias("gap_inter"),
        (~scored("BPIintensScore")).alias("is_missing"),
    )


def subjects_without_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cohort(spark, data_dir).select("SubjectID", "Treated")
    return exclude(c, visits(spark, data_dir).select("SubjectID").distinct())


def duplicate_visit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject-event pairs with several visit rows; whether they are exact copies."""
    v = visits(spark, data_dir)
    per_row = v.groupBy(*v.columns).agg(F.count(F.lit(1)).alias("copies"))
    cells = per_row.groupBy("SubjectID", "StudyEvent").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return cells.where(F.col("n_rows") > 1).select(
        "SubjectID", "StudyEvent", "n_rows", "n_distinct", (F.col("n_distinct") == 1).alias("exact_copies_only")
    )


def pain_visits_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits(spark, data_dir).distinct()


def followup_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which scored week-4, -8 and -12 follow-ups each treated subject has."""
    treated = cohort(spark, data_dir).where(F.col("Treated")).select("SubjectID")
    flags = [("has_week4", WEEK4), ("has_week8", WEEK8), ("has_week12", WEEK12)]
    v = visits(spark, data_dir).where(F.col("StudyEvent").isin([e for _, e in flags]) & scored())
    per_subject = v.groupBy("SubjectID").agg(*[F.max(F.col("StudyEvent") == e).alias(n) for n, e in flags])
    out = treated.join(per_subject, "SubjectID", "left").select(
        "SubjectID", *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n, _ in flags]
    )
    n = sum(F.col(name).cast("int") for name, _ in flags)
    return out.withColumn("n_followups", n.cast("int"))


def event_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit event labels numbered by first appearance in time."""
    return category_codes(visits(spark, data_dir), "StudyEvent", F.col("PainImpactDate")).select(
        "StudyEvent", "first_seen", "code"
    )
