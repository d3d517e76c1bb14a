"""Continuous, restartable ingest of form entries.

New Parquet files of form entries are picked up as they land, typed (blank
text as NULL, the entry date parsed) and appended to a Parquet table
partitioned by form.  The streaming file sink commits each micro-batch
atomically in its ``_spark_metadata`` log and the checkpoint records which
input files were consumed, so after any number of stops, crashes or lost
executors a restart resumes where the last committed batch ended: no input
row is lost or written twice.  Readers of the table see committed batches
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.text import blank_to_null, parse_text_date
from cohortkit.session import lasting_dir

FORM_ENTRY_SCHEMA = (
    "SubjectID string, FormName string, StudyEvent string, _TDATE string, _TOTALOPIOIDCALC string, "
    "_OPIOIDUSEREPORT string, _OPIOIDUSERECORD string, _P2QOPDUSECHNG string, _P2QOPDUNRELATED string, "
    "_OPIOIDUSEYN string, _TDATEP1BASELINE string, _CHK10 string, _CHK11 string, _CHK12 string, "
    "_CHK13 string, _CHK14 string, _CHK15 string"
)
OUTPUT_SCHEMA = "SubjectID string, StudyEvent string, _TDATE string, entry_date date, FormName string"
OUTPUT_COLUMNS = ["SubjectID", "FormName", "StudyEvent", "_TDATE", "entry_date"]


def typed_entries(stream: DataFrame) -> DataFrame:
    """Blank text as NULL (' ' stays) and the parsed entry date."""
    return stream.select(
        blank_to_null("SubjectID").alias("SubjectID"),
        blank_to_null("FormName").alias("FormName"),
        blank_to_null("StudyEvent").alias("StudyEvent"),
        F.col("_TDATE"),
        parse_text_date("_TDATE").alias("entry_date"),
    )


def start_form_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int = 256,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the ingest from ``source_dir`` into ``table_dir``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps watching the folder.  Reusing ``checkpoint_dir``
    resumes exactly after the last committed batch.  ``files_per_batch``
    bounds each micro-batch, so a backlog of many files is taken in
    batches of a predictable size rather than all at once.
    """
    stream = (
        spark.readStream.schema(FORM_ENTRY_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = (
        typed_entries(stream)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("FormName")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """Committed rows of the ingested table, in output column order."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(table_dir).select(*OUTPUT_COLUMNS)


def form_entries_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream what is new of the form-entry extract of ``data_dir`` into its
    partitioned table and return all committed rows.

    The table and the progress belong to the data folder, so a later call, in
    this session or another, takes only the files that have landed since."""
    run = lasting_dir(spark, "form_entries_stream", data_dir)
    # Braces make the path a pattern, which may name one file or a folder.
    source = f"{data_dir.rstrip('/')}/{{form_entries.parquet}}"
    q = start_form_ingest(spark, source, f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_ingested(spark, f"{run}/table")
