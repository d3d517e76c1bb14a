"""Subject-level features: the labelled analysis table, its correlation cells
and numeric profile, and roster-level summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import age_years
from cohortkit.functions.logic import case_recode, format_decimal, round_half_even
from cohortkit.functions.text import blank_to_null_all, nan_to_null
from cohortkit.operators.stats import approx_quantiles, attach_quantiles, interpolated_quantiles, pairwise_correlation
from cohortkit.plans.common import route_of
from cohortkit.session import relax_constraint_inference
from cohortkit.sources.tables import read_table

# The 20 roster scores and their analysis labels, in roster order.
SCORE_LABELS = [
    ("P2PROMISFat4aTScore", "PROMIS Fatigue Score"),
    ("P2BLPROMISSlpDist6TScore", "PROMIS Sleep Disturbance Score"),
    ("P2BLPROMISPhysFx6TScore", "PROMIS Physical Function Score"),
    ("P2W12PGIC", "PGIC"),
    ("P2BLBPIIntensScore", "Baseline BPI Intensity"),
    ("P2W12BPIIntensScore_both", "Week 12 BPI Intensity"),
    ("P2BLBPIInterferScore", "Baseline BPI Interference"),
    ("P2W12BPIInterferScore", "Week 12 BPI Interference"),
    ("P2BLKOOSSummScore", "Baseline KOOS Summary Score"),
    ("P2W12KOOSSummScore", "Week 12KOOS Summary Score"),
    ("P2WPIPast7DayScore", "WPI Score"),
    ("P2SympSevrPast6MoScore", "Symptom Severity Score"),
    ("P2WPITotalScore", "Diffused Pain Phenotype"),
    ("P2BLPCQTotalScore", "Baseline Pain Catastrophising"),
    ("P2W12PCQTotalScore", "Week 12 Pain Catastrophising"),
    ("P2BLCPCIsummaryScore", "Chronic Pain Coping"),
    ("P2BLASESscore", "Self-Efficacy for Disease Management"),
    ("P2CDRISCScore", "Resiliency"),
    ("P2BLHighImpChronPainYN", "High Impact Chronic Pain"),
    ("P2BLSleepDurationCat", "Sleep Duration Score"),
]
SCORE_COLUMNS = [raw for raw, _ in SCORE_LABELS]

AGE = "Age at Randomisation"

# The numeric columns of the analysis table, in table order.
FEATURE_COLUMNS = ["Sex", "Ethnicity", "Race", *[label for _, label in SCORE_LABELS], AGE]

# Sex codes of the analysis table; other spellings are unmatched (NULL).
SEX_CODES = [("Male", 1.0), ("Female", 2.0), ("Unknown", 0.0)]


def build_analysis_features(subjects: DataFrame) -> DataFrame:
    """Blank- and NaN-cleaned roster with labelled scores, coded sex and age
    at randomisation to one decimal."""
    relax_constraint_inference(subjects.sparkSession)
    s = blank_to_null_all(subjects)
    sex = case_recode([(F.col("Sex") == text, code) for text, code in SEX_CODES])
    return s.select(
        "SubjectID",
        "P2RANDOMDATE",
        sex.alias("Sex"),
        F.col("Ethnic").alias("Ethnicity"),
        "Race",
        "DOB",
        *[F.col(raw).alias(label) for raw, label in SCORE_LABELS],
        age_years("DOB", "P2RANDOMDATE", 1).alias(AGE),
    )


def analysis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_analysis_features(read_table(spark, data_dir, "subjects"))


def correlation_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """|r| for every ordered pair of the 24 features, with a two-decimal label."""
    feats = analysis_features(spark, data_dir)
    cells = pairwise_correlation(feats, FEATURE_COLUMNS, full_matrix=True)
    abs_r = F.abs(F.col("r"))
    return cells.select("var1", "var2", "n_pairs", abs_r.alias("abs_r"), format_decimal(abs_r, 2).alias("label"))


def _long_features(feats: DataFrame, columns: list[str]) -> DataFrame:
    return feats.unpivot(["SubjectID"], [f"`{c}`" for c in columns], "variable", "value").select(
        F.col("variable"), nan_to_null(F.col("value").cast("double")).alias("value")
    )


def _every(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per name, so that a column without any row is reported too."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("variable"))


def _round2(c):
    return round_half_even(c, 2)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: min, 5/25/50/75/95% quantiles, max, mean, sd and IQR,
    rounded half to even to two decimals."""
    feats = analysis_features(spark, data_dir)
    long = _long_features(feats, FEATURE_COLUMNS)
    v = F.col("value")
    moments = long.groupBy("variable").agg(
        F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")
    )
    quantiles = interpolated_quantiles(long, ["variable"], "value")
    agg = moments.join(quantiles, "variable", "left")
    agg = _every(spark, FEATURE_COLUMNS).join(agg, "variable", "left")
    return agg.select(
        "variable",
        *[_round2(F.col(c)).alias(c) for c in ["min", "q5", "q25", "median", "q75", "q95", "max", "mean", "sd"]],
        _round2(F.col("q75") - F.col("q25")).alias("IQR"),
    )


VISIT_SCORES = [
    "BPIintensScore_Orig",
    "BPIintensScore",
    "BPIinterferScore",
    "KOOSPainScaleScore",
    "KOOSFuncScaleScore",
    "KOOSQOLScaleScore",
    "KOOSSummScore",
    "PCQTotalScore",
    "mBPI",
]


def numeric_profile_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Profile of the visit scores with sketch quantiles (bounded memory per
    column, one pass): each quantile is a value of the column whose rank is
    within n/accuracy of the exact rank."""
    visits = read_table(spark, data_dir, "pain_visits")
    long = visits.unpivot([], VISIT_SCORES, "variable", "value").select(
        "variable", nan_to_null(F.col("value")).alias("value")
    )
    v = F.col("value")
    agg = long.groupBy("variable").agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        approx_quantiles(v, accuracy=accuracy).alias("q"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
    )
    return _every(spark, VISIT_SCORES).join(agg, "variable", "left").select(
        "variable",
        F.coalesce("n", F.lit(0)).alias("n"),
        "min",
        F.col("q")[0].alias("q5"),
        F.col("q")[1].alias("q25"),
        F.col("q")[2].alias("median"),
        F.col("q")[3].alias("q75"),
        F.col("q")[4].alias("q95"),
        "max",
        "mean",
        "sd",
        (F.col("q")[3] - F.col("q")[1]).alias("IQR"),
    )


def age_by_sex_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at randomisation per coded sex, NULL code included."""
    feats = analysis_features(spark, data_dir).select("Sex", F.col(f"`{AGE}`").alias("age"))
    age = F.col("age")
    summary = feats.groupBy("Sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(age).alias("n_age"),
        F.avg(age).alias("mean_age"),
        F.stddev_samp(age).alias("sd_age"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
    )
    with_median = attach_quantiles(summary, feats, ["Sex"], "age", [0.5], ["median_age"])
    return with_median.select("Sex", "n", "n_age", "mean_age", "sd_age", "min_age", "median_age", "max_age")


def subject_scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 roster scores in long form, missing values kept."""
    s = read_table(spark, data_dir, "subjects")
    return s.unpivot(["SubjectID"], SCORE_COLUMNS, "variable", "value").select(
        "SubjectID", "variable", nan_to_null(F.col("value")).alias("value")
    )


def presence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of roster rows with a present value, per column."""
    s = read_table(spark, data_dir, "subjects")
    present = {}
    for f in s.schema.fields:
        if f.name == "SubjectID":
            continue
        c = F.col(f"`{f.name}`")
        kind = f.dataType.typeName()
        if kind == "string":
            test = c.isNotNull() & (c != F.lit(""))
        elif kind in ("double", "float"):
            test = c.isNotNull() & ~F.isnan(c)
        else:
            test = c.isNotNull()
        present[f.name] = F.count(F.when(test, 1))
    names = list(present)
    counts = s.agg(*[present[n].alias(n) for n in names], F.count(F.lit(1)).alias("__rows"))
    long = counts.unpivot(["__rows"], names, "column_name", "n_present")
    return long.select(
        "column_name",
        F.col("n_present").cast("long").alias("n_present"),
        F.try_divide("n_present", "__rows").alias("share_present"),
    )


# Score changes from baseline to week 12: (measure, week-12 column, baseline
# column, True when a fall is an improvement).
CHANGE_MEASURES = [
    ("intensity", "P2W12BPIIntensScore_both", "P2BLBPIIntensScore", True),
    ("interference", "P2W12BPIInterferScore", "P2BLBPIInterferScore", True),
    ("koos", "P2W12KOOSSummScore", "P2BLKOOSSummScore", False),
]


def score_change_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline-to-week-12 change per route and measure."""
    s = read_table(spark, data_dir, "subjects")
    changes = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                (nan_to_null(F.col(w12)) - nan_to_null(F.col(bl))).alias("d"),
                F.lit(fall).alias("fall_improves"),
            )
            for m, w12, bl, fall in CHANGE_MEASURES
        ]
    )
    long = s.select(route_of(F.col("P2Direct")).alias("route"), F.inline(changes))
    d = F.col("d")
    improved = F.when(F.col("fall_improves"), d < 0).otherwise(d > 0)
    return long.groupBy("route", "measure").agg(
        F.count(d).alias("n"),
        F.avg(d).alias("mean_change"),
        F.stddev_samp(d).alias("sd_change"),
        F.count(F.when(improved, 1)).alias("improved"),
    )


def baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline characteristics of direct and sequential recruits side by side.

    Measures have one row each; codes have one per level, whose mean is the
    share of subjects with that code.  std_diff is the difference of the means
    over the pooled standard deviation."""
    routes = {"direct": F.col("P2Direct") == 1, "sequential": F.col("P2Direct") == 0}
    subjects = read_table(spark, data_dir, "subjects").where(F.col("P2Direct").isin(0, 1))
    measures = ["BMI", "Age", *[c for c in SCORE_COLUMNS if not c.startswith("P2W12")]]
    sex = case_recode([(F.col("Sex") == text, code) for text, code in SEX_CODES])
    rows = subjects.withColumns({"Age": age_years("DOB", "P2RANDOMDATE", 1), "Sex": sex})

    long = rows.unpivot(["P2Direct"], measures, "variable", "value").withColumn("value", nan_to_null("value"))
    stats = {"n": F.count, "mean": F.avg, "sd": F.stddev_samp}
    summary = long.groupBy("variable").agg(*[fn(F.when(is_route, F.col("value"))).alias(f"{s}_{r}") for r, is_route in routes.items() for s, fn in stats.items()])
    summary = _every(spark, measures).join(summary, "variable", "left").fillna(0, [f"n_{r}" for r in routes]).withColumn("level", F.lit(None).cast("double"))

    codes = rows.unpivot(["P2Direct"], ["Sex", "Ethnic", "Race"], "variable", "level").withColumn("level", nan_to_null("level")).where("level is not null")
    levels = codes.groupBy("variable", "level").agg(*[F.count_if(is_route).alias(r) for r, is_route in routes.items()])
    levels = levels.withColumns({f"n_{r}": F.sum(r).over(Window.partitionBy("variable")) for r in routes})
    for r in routes:
        n, k = F.col(f"n_{r}"), F.col(r)
        levels = levels.withColumns({f"mean_{r}": F.try_divide(k, n), f"sd_{r}": F.sqrt(F.try_divide(k * (n - k), n * (n - 1)))})

    both = summary.unionByName(levels.drop(*routes))
    pooled = F.sqrt((F.col("sd_direct") ** 2 + F.col("sd_sequential") ** 2) / 2)
    diff = F.try_divide(F.col("mean_direct") - F.col("mean_sequential"), pooled)
    return both.select("variable", "level", *[f"{s}_{r}" for r in routes for s in stats], diff.alias("std_diff"))
