"""A codebook of the raw extracts: what every column holds, before it's used."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import read_table

EXTRACTS = (
    "subjects", "pain_visits", "bpi_entries", "form_entries", "survey_responses",
    "eligibility_links", "insurance_forms", "medications", "status_final", "postcodes",
)
_TYPES = {"string": "text", "date": "date", "timestamp": "timestamp", "timestamp_ntz": "timestamp"}


def _value(df: DataFrame, name: str, kind: str) -> Column:
    """A column's value as exact text, NULL where it's missing."""
    column = df[f"`{name}`"]
    if kind in ("double", "float"):
        # Adding 0 makes one value of 0 and -0.
        column = F.when(~F.isnan(column), column + F.lit(0.0))
    text = column.cast("string")
    return F.when(text != "", text)


def codebook(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table, also of an empty one: its place and
    type, its rows, missing and distinct values, and the rows that hold its
    most frequent value.

    NULL, NaN and the empty text are missing.  All missing values together are
    one further distinct value.  Rows become (column, value) counts before the
    shuffle, so a value that most rows share costs one row per task.
    """
    columns = [(table, name, i, _TYPES.get(kind, "number")) for table, df in tables.items() for i, (name, kind) in enumerate(df.dtypes, 1)]
    listed = spark.createDataFrame(columns, "table_name string, column_name string, position int, type string")

    def counted(table: str, df: DataFrame) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(i).alias("position"), _value(df, name, kind).alias("value")) for i, (name, kind) in enumerate(df.dtypes, 1)))
        return df.select(F.inline(cells)).groupBy("position", "value").count().select(F.lit(table).alias("table_name"), "position", "value", "count")

    counts = reduce(DataFrame.union, (counted(table, df) for table, df in tables.items()))
    summed = counts.groupBy("table_name", "position").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("n_missing"),
        F.count("*").alias("n_distinct"),
        F.max("count").alias("n_top"),
    )
    figures = [F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_rows", "n_missing", "n_distinct", "n_top")]
    return listed.join(summed, ["table_name", "position"], "left").select("table_name", "column_name", "position", "type", *figures)


def extract_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codebook of all ten raw extracts."""
    return codebook(spark, {name: read_table(spark, data_dir, name) for name in EXTRACTS})
