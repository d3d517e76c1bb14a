"""The codebook against figures worked out by hand, on rows made up for it."""

from __future__ import annotations

import datetime

from cohortkit.plans.codebook import codebook


def test_missing_values_count_as_one_value(spark):
    nan, day = float("nan"), datetime.date(2020, 1, 2)
    rows = [("a", 0.0, day), ("A", -0.0, day), ("", nan, None), (None, None, day), (None, 2.5, day)]
    table = spark.createDataFrame(rows, "`a.b` string, score double, seen date")
    empty = spark.createDataFrame([], "n int, at timestamp")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in codebook(spark, {"forms": table, "none": empty}).collect()}
    assert found == {
        ("forms", "a.b"): (1, "text", 5, 3, 3, 3),
        ("forms", "score"): (2, "number", 5, 2, 3, 2),
        ("forms", "seen"): (3, "date", 5, 1, 2, 4),
        ("none", "n"): (1, "number", 0, 0, 0, 0),
        ("none", "at"): (2, "timestamp", 0, 0, 0, 0),
    }


def test_blank_and_na_are_values(spark):
    table = spark.createDataFrame([(" ",), ("NA",), ("NA",), ("é",), ("e",)], "t string")
    (row,) = codebook(spark, {"forms": table}).collect()
    assert (row.n_missing, row.n_distinct, row.n_top) == (0, 4, 2)
