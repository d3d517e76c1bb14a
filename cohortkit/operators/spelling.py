"""Search of a list of names for those that are a few typing errors away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters from the start of a name that are indexed.
INDEXED = 16


def _shorter(names: Column) -> Column:
    """Every text of an array with each single character left out."""
    def cut(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)))

    return F.array_distinct(F.flatten(F.transform(names, cut)))


def deletions(name: Column, distance: int) -> Column:
    """The start of a name with up to ``distance`` characters left out.

    Names within that edit distance have one of these in common: what both
    keep of their starts when the edited characters go."""
    found = [F.array(F.substring(name, 1, INDEXED))]
    for _ in range(distance):
        found.append(_shorter(found[-1]))
    return F.array_distinct(F.concat(*found))


def nearest_names(typed: DataFrame, known: DataFrame, distance: int = 2) -> DataFrame:
    """For each distinct ``typed`` name the known ones within an edit distance.

    ``typed`` holds a column typed, ``known`` distinct names with a weight.
    Returns typed, n_candidates, and the nearest name as suggestion with its
    distance; ties go to the greater weight, then to the smaller name.  Typed
    names without candidates get 0 and NULLs; NULL names are left out.

    An index of deletions proposes pairs through an equality join, and only
    these are compared in full.  Both sides are distinct names, so frequent
    ones cost no more than rare ones.
    """
    asked = typed.where("typed is not null").select("typed").distinct()
    index = known.where("name is not null").select("name", "weight", F.explode(deletions(F.col("name"), distance)).alias("part"))
    pairs = asked.select("typed", F.explode(deletions(F.col("typed"), distance)).alias("part")).join(index, "part").select("typed", "name", "weight").distinct()
    near = pairs.withColumn("distance", F.levenshtein("typed", "name", distance)).where("distance >= 0")
    best = F.min(F.struct("distance", (-F.col("weight")).alias("weight"), "name"))
    found = near.groupBy("typed").agg(F.count("*").alias("n"), best.alias("best"))
    return asked.join(found, "typed", "left").select(
        "typed", F.coalesce("n", F.lit(0)).alias("n_candidates"), F.col("best.name").alias("suggestion"), F.col("best.distance").alias("distance")
    )
