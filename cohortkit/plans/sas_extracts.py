"""Raw SAS extracts: landing their records, and comparing rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import nan_to_null
from cohortkit.operators.differences import record_differences
from cohortkit.session import new_run_dir
from cohortkit.sources.sas_records import sas_records
from cohortkit.sources.tables import read_table

ROSTER = "SubjectID string, SiteIDchar string, Sex string, P2RANDOMDATE date, P2InterventionDate date, P2Direct double"
VARIABLES = f"{ROSTER}, StudyEvent string, _TDATE date, _AVERAGE double, _NOTE string"


def land_sas_records(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the records of all readable files to ``folder`` as Parquet, and
    the names of the others beside them; returns both as read back."""
    records = sas_records(files, VARIABLES).withColumn("readable", F.col("row_no").isNotNull())
    records.write.partitionBy("readable").parquet(folder)
    landed = files.sparkSession.read.schema(records.schema).parquet(folder)
    return landed.where("readable").drop("readable"), landed.where("not readable").select("file_name")


def sas_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of the readable SAS extracts, landed in a new folder."""
    return land_sas_records(read_table(spark, data_dir, "sas_extracts"), new_run_dir(spark, "sas"))[0]


def roster_copy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that the roster of the SAS files and the one in use don't share.

    In both, texts lose trailing spaces, and blank texts and NaN are missing."""
    files = read_table(spark, data_dir, "sas_extracts").where(F.col("file_name").startswith("roster"))
    older = sas_records(files, ROSTER).where("row_no is not null").drop("file_name", "row_no")
    newer = read_table(spark, data_dir, "subjects").select(older.columns)
    texts = {c: F.rtrim(c) for c in ("SubjectID", "SiteIDchar", "Sex")}
    newer = newer.withColumns({c: F.when(t != "", t) for c, t in texts.items()} | {"P2Direct": nan_to_null(F.col("P2Direct"))})
    return record_differences(older, newer, "SubjectID")
