"""Shared definitions of the trial: event labels, cohort and anchors."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import days_between
from cohortkit.sources.tables import read_table, table_path

# Study-event labels, compared as exact text.
ONLINE_DIRECT = "P2 Online Direct Recruit Assessments"
ONLINE_SEQUENTIAL = "P2 Online Sequential Recruits Assessments"
BASELINE = "P2 Baseline"
P1_PRE_INTERVENTION = "P1 Pre-Intervention"
P2_PRE_INTERVENTION = "P2 Pre-Intervention"
SCREENING_DIRECT = "P2 Screening (Direct Recruits)"
SCREENING_SEQUENTIAL = "P2 Screening (Sequential Recruits)"
WEEK4 = "P2 Week 4 Follow-up"
WEEK8 = "P2 Week 8 Follow-up"
WEEK12 = "P2 Week 12 Follow-up"
RANDOMIZATION_BPI = "P2 Randomization BPI"
ONLINE_BPI = "P2 BPI Online Assessment (ALL)"

COHORT_COLUMNS = ["SubjectID", "SiteIDchar", "P2RANDOMDATE", "P2InterventionDate", "P2Direct"]

_PERSISTED: dict[tuple[str, str], tuple[set[str], DataFrame]] = {}


def build_cohort(subjects: DataFrame) -> DataFrame:
    """One row per subject: ID, site, both anchor dates, route, the signed
    randomisation-minus-intervention gap in days and a never-NULL treated
    flag."""
    return subjects.select(
        *COHORT_COLUMNS,
        days_between("P2RANDOMDATE", "P2InterventionDate").alias("Interval_RandtoInter"),
        F.col("P2InterventionDate").isNotNull().alias("Treated"),
    )


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort of ``data_dir``, persisted once per session for reuse.

    The cohort is one narrow row per subject; keeping it in memory (spilling
    to disk when needed) saves rescanning the roster for every job.  A lost
    block is rebuilt from lineage, so no job depends on an executor staying
    alive.  When the roster's files have changed, it is built anew.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    subjects = read_table(spark, data_dir, "subjects")
    files = set(subjects.inputFiles())
    known, cached = _PERSISTED.get(key, (None, None))
    if cached is not None and cached.sparkSession is spark:
        if known == files:
            return cached
        cached.unpersist()
        spark.catalog.refreshByPath(table_path(data_dir, "subjects"))
    df = build_cohort(read_table(spark, data_dir, "subjects")).persist(StorageLevel.MEMORY_AND_DISK)
    _PERSISTED[key] = (files, df)
    return df


def randomised_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster's subject IDs, for semi joins."""
    return read_table(spark, data_dir, "subjects").select("SubjectID")


def route_of(p2direct: Column) -> Column:
    """'direct' for P2Direct = 1, 'sequential' for 0, else NULL."""
    return F.when(p2direct == 1, F.lit("direct")).when(p2direct == 0, F.lit("sequential"))
