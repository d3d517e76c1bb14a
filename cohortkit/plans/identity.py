"""Who is who: subjects that share records, and copies of the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.components import components
from cohortkit.plans.common import randomised_ids
from cohortkit.sources.tables import read_table


def linked_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects that may be one person: those that share survey records,
    directly or through others, get the group's smallest ID.

    Blank record IDs link nobody.  Each subject of a record is linked to the
    record's smallest one, so a record that many share makes no more links
    than it has subjects."""
    links = read_table(spark, data_dir, "eligibility_links").where("SubjectID is not null").select("SubjectID", "RedcapID").distinct()
    shared = links.where("trim(RedcapID) <> ''")
    first = shared.groupBy("RedcapID").agg(F.min("SubjectID").alias("b"))
    groups = components(shared.join(first, "RedcapID").select(F.col("SubjectID").alias("a"), "b"))
    roster = randomised_ids(spark, data_dir).distinct().withColumn("randomised", F.lit(1))
    people = links.select("SubjectID").distinct().join(groups.withColumnRenamed("a", "SubjectID"), "SubjectID", "left").join(roster, "SubjectID", "left")
    people = people.select("SubjectID", F.coalesce("b", "SubjectID").alias("group_id"), "randomised")
    sizes = people.groupBy("group_id").agg(F.count("*").alias("n_subjects"), F.count("randomised").alias("n_randomised"))
    return people.join(sizes, "group_id").select("SubjectID", "group_id", "n_subjects", "n_randomised")
