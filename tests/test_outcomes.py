"""Survival, rank correlation and regression on small tables made up for these
tests, worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from cohortkit.operators.rank_correlation import kendall_tau
from cohortkit.operators.regression import least_squares
from cohortkit.operators.running import running_totals
from cohortkit.operators.survival import product_limit
from cohortkit.plans import visits


def test_product_limit_with_ties_and_censoring(spark):
    rows = [("a", 5, True), ("a", 5, True), ("a", 8, False), ("a", 12, True), (None, 3, False), (None, 3, True), ("b", 1, False), ("b", None, True)]
    got = {tuple(r) for r in product_limit(spark.createDataFrame(rows, "g string, t int, e boolean"), ["g"], "t", "e").collect()}
    assert got == {("a", 5, 4, 2, 0.5), ("a", 12, 1, 1, 0.0), (None, 3, 2, 1, 0.5)}


def test_running_totals_over_many_ranges(spark):
    r = random.Random(1)
    rows = [(g, t, r.randint(0, 9)) for g in ("x", None) for t in range(200)]
    r.shuffle(rows)
    got = running_totals(spark.createDataFrame(rows, "g string, t int, c int"), ["g"], "t", ["c"]).collect()
    assert len(got) == 400
    for row in got:
        same = [(t, c) for g, t, c in rows if g == row.g]
        assert row.c_before == sum(c for t, c in same if t < row.t) and row.c_total == sum(c for _, c in same)


def pairs_by_hand(points: list[tuple]) -> tuple:
    con = dis = d = s = 0
    for i, (x, y) in enumerate(points):
        for u, v in points[:i]:
            con += (x - u) * (y - v) > 0
            dis += (x - u) * (y - v) < 0
            d += x != u
            s += y != v
    return len(points), con, dis, (con - dis) / math.sqrt(d * s) if d * s else None


def test_kendall_tau_matches_all_pairs(spark):
    r = random.Random(2)
    groups = {"example": [(1, 5.0), (2, 4.0), (2, 3.0), (3, 3.0)], "flat": [(1, 2.0), (2, 2.0)], "one": [(1, 1.0)]}
    groups |= {f"random{k}": [(r.randint(0, 30), r.randint(-k, k) / 2) for _ in range(150)] for k in (1, 5, 60)}
    rows = [(g, x, y) for g, points in groups.items() for x, y in points] + [("example", None, 1.0), ("example", 1, None), ("example", 1, float("nan"))]
    got = {r.g: tuple(r)[1:] for r in kendall_tau(spark.createDataFrame(rows, "g string, x int, y double"), ["g"], "x", "y").collect()}
    assert got["example"] == (4, 0, 4, -0.8)
    assert got == {g: pytest.approx(pairs_by_hand(p)) for g, p in groups.items()}


def test_least_squares_matches_numpy(spark):
    r = np.random.default_rng(3)
    x = r.normal([50, 0.2, 3], [9, 0.1, 1], (200, 3))
    y = x @ [0.1, 4, -2] + 7 + r.normal(0, 0.5, 200)
    df = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)], "a double, b double, c double, y double")
    got = least_squares(df, ["a", "b", "c"], "y").collect()
    full = np.c_[np.ones(200), x]
    beta, rest, _, _ = np.linalg.lstsq(full, y, rcond=None)
    error = np.sqrt(rest[0] / 196 * np.diag(np.linalg.inv(full.T @ full)))
    assert [g.term for g in got] == ["intercept", "a", "b", "c"] and {g.n for g in got} == {200}
    assert np.allclose([(g.estimate, g.std_error) for g in got], np.c_[beta, error], rtol=1e-9)
    twin = df.withColumn("c", df["a"] * 2)
    for unsolved in (twin, df.limit(4), df.limit(0)):
        assert {(g.estimate, g.std_error) for g in least_squares(unsolved, ["a", "b", "c"], "y").collect()} == {(None, None)}


def test_missingness_lists_the_intensity_score(spark, tmp_path):
    day = dt.date(2022, 1, 10)
    spark.createDataFrame([("A", "K01", day, None, 1.0)], "SubjectID string, SiteIDchar string, P2RANDOMDATE date, P2InterventionDate date, P2Direct double").write.parquet(f"{tmp_path}/subjects.parquet")
    rows = [("A", "P2 Baseline", dt.date(2022, 1, 7), 4.0, None), ("A", "P2 Baseline", None, None, 6.0), ("A", "P2 Week 4 Follow-up", day, 1.0, 1.0)]
    spark.createDataFrame(rows, "SubjectID string, StudyEvent string, PainImpactDate date, BPIintensScore double, mBPI double").write.parquet(f"{tmp_path}/pain_visits.parquet")
    got = {tuple(r)[2:] for r in visits.score_missingness(spark, str(tmp_path)).collect()}
    assert got == {(dt.date(2022, 1, 7), 4.0, 3, None, False), (None, None, None, None, True)}
