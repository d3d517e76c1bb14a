"""Duplicate counts of raw tables, on odd rows made up for the tests."""

from __future__ import annotations

import pytest

from cohortkit.plans.audit import DIGEST_ABOVE_COLUMNS, key_counts

NAN = float("nan")
ROWS = [
    ("A", "ab", "c", 0.0),
    ("A", "ab", "c", -0.0),
    ("A", "a", "bc", 0.0),
    ("A", "", "abc", 0.0),
    ("A", None, "abc", 0.0),
    ("A", "abc", None, 0.0),
    ("A", "1:a", "-", 0.0),
    ("A", "1:a", None, 0.0),
    ("B", None, None, NAN),
    ("B", None, None, NAN),
    ("B", None, None, None),
    ("", "x", "y", 1.0),
    (None, "x", "y", 1.0),
    (None, "x", "y", 1.0),
]


@pytest.mark.parametrize("filler", [0, DIGEST_ABOVE_COLUMNS])
def test_rows_are_duplicates_only_if_all_columns_are_equal(spark, filler):
    """Tables of few and of many columns count alike."""
    schema = "SubjectID string, first string, second string, score double"
    more = "".join(f", `odd.name {i}` string" for i in range(filler))
    df = spark.createDataFrame([(*r, *[None] * filler) for r in ROWS], schema + more)
    got = {r["__key"]: (r["__rows"], r["__distinct"]) for r in key_counts(df, "forms").collect()}
    assert got == {"A": (8, 7), "B": (3, 2), "": (1, 1), None: (2, 1)}


def test_wide_rows_are_not_held_whole(spark):
    """Tasks keep every distinct row they read, so a wide one must not be the
    key of an aggregation."""
    wide = spark.createDataFrame([("A", *"abcdefgh")], ["SubjectID", *(f"c{i}" for i in range(8))])
    plan = key_counts(wide, "forms")._jdf.queryExecution().optimizedPlan().toString()
    keys = [line.split("[")[1] for line in plan.splitlines() if "Aggregate [" in line]
    assert len(keys) == 2 and all("c7" not in k for k in keys)
