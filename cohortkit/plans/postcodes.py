"""Zip-code jobs: typed scan of the zip-code list and missing-zip reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import site_of
from cohortkit.operators.records import restrict_to, stack_by_name
from cohortkit.plans.common import cohort
from cohortkit.sources.csv import read_csv_text
from cohortkit.sources.tables import table_path

POSTCODE_SCHEMA = "subjectid string, zipcode string"


def zip_missing(z: Column) -> Column:
    """A zip is missing when NULL, or empty or 'NA' once trimmed of spaces."""
    t = F.trim(z)
    return z.isNull() | t.isin("", "NA")


def clean_zip(z: Column) -> Column:
    """Trimmed zip kept as text (leading zeros intact); missing gives NULL."""
    return F.when(~zip_missing(z), F.trim(z))


def read_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zip-code list read with a declared schema (no type inference)."""
    return spark.read.schema(POSTCODE_SCHEMA).parquet(table_path(data_dir, "postcodes"))


def read_postcode_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zip-code list from its headed CSV form, zip codes kept as text."""
    return read_csv_text(spark, path, POSTCODE_SCHEMA)


def postcode_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_postcodes(spark, data_dir)
    return p.select("subjectid", clean_zip(F.col("zipcode")).alias("zip"))


def missing_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking a zip code for cohort subjects, and again for treated ones."""
    missing = read_postcodes(spark, data_dir).where(zip_missing(F.col("zipcode")))
    c = cohort(spark, data_dir)
    in_cohort = restrict_to(missing, c.select(F.col("SubjectID").alias("subjectid")), key="subjectid")
    treated = restrict_to(missing, c.where(F.col("Treated")).select(F.col("SubjectID").alias("subjectid")), key="subjectid")
    return stack_by_name(
        in_cohort.select(F.lit("cohort").alias("scope"), "subjectid", "zipcode"),
        treated.select(F.lit("treated").alias("scope"), "subjectid", "zipcode"),
    )


def zip_area(z: Column) -> Column:
    """The first three digits of a zip code, alone or with its four-digit
    addition.  A code of three or four digits has lost its leading zeros and
    gets them back; anything else has no area."""
    t = F.trim(z)
    short = F.when(t.rlike(r"^\d{3,4}$"), F.lpad(t, 5, "0"))
    return F.substring(F.when(t.rlike(r"^\d{5}(-\d{4})?$"), t).otherwise(short), 1, 3)


def site_catchment(listed: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subjects per site and three-digit zip area, and how many were treated.

    ``listed`` is the zip-code list; rows of unknown subjects don't count.  A
    subject listed in two areas counts in both, and one without a readable zip
    code in the area NULL."""
    areas = listed.select(F.col("subjectid").alias("SubjectID"), zip_area(F.col("zipcode")).alias("zip3")).distinct()
    roster = subjects.groupBy("SubjectID").agg(F.max(F.col("P2InterventionDate").isNotNull()).alias("treated"))
    site = site_of("SubjectID").alias("site")
    return areas.join(roster, "SubjectID").groupBy(site, "zip3").agg(
        F.count("*").alias("n_subjects"), F.count_if("treated").alias("n_treated")
    )
