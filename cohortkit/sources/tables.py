"""Parquet landing zone of the trial extracts.

Each extract is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters into the
scan, so callers simply select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "subjects",
    "pain_visits",
    "bpi_entries",
    "form_entries",
    "survey_responses",
    "eligibility_links",
    "insurance_forms",
    "medications",
    "status_final",
    "postcodes",
    "sites",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one extract."""
    return spark.read.parquet(table_path(data_dir, name))
