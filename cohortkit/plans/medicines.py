"""Names of medicines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.spelling import nearest_names


def plain_name(name: Column) -> Column:
    """A medicine's name without outer spaces, in lower case."""
    return F.lower(F.trim(name))


def medicine_name_repair(typed: DataFrame, medications: DataFrame) -> DataFrame:
    """The likeliest right name for each typed one (column typed).

    Right names are those that ``medications`` holds; a candidate is at most
    two typing errors away, and the commoner of two equally near ones is
    suggested."""
    names = medications.select(plain_name(F.col("_MEDNAME")).alias("name")).where("name <> ''")
    known = names.groupBy("name").agg(F.count("*").alias("weight"))
    rows = typed.groupBy("typed").agg(F.count("*").alias("n_rows"))
    return rows.join(nearest_names(rows, known), "typed")
