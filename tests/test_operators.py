"""Table operators checked against brute-force answers on hand-built rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.asof import nearest_prior
from cohortkit.operators.records import EXPAND_CHUNK, exclude_records, join_left_many, latest_with_ties, number_rows, repeat_rows, stack_by_name, top_one
from cohortkit.operators.reshape import category_codes, pivot_wide, preferred_order
from cohortkit.operators.stats import (
    attach_quantiles,
    histogram_bins,
    interpolated_quantiles,
    min_all_or_null,
    pairwise_correlation,
    summarise_across,
)


def test_latest_with_ties_keeps_ties_and_all_null_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", None), ("a", 1), ("b", None), ("b", None)], "k string, o int")
    got = sorted(tuple(r) for r in latest_with_ties(df, "k", "o").collect())
    assert got == [("a", 3), ("a", 3), ("b", None), ("b", None)]


def test_top_one_uses_tie_breakers(spark):
    df = spark.createDataFrame([("a", 1, "y"), ("a", 1, "x"), ("a", None, "a")], "k string, o int, t string")
    got = top_one(df, "k", [F.col("o").asc_nulls_last(), F.col("t").asc_nulls_last()]).collect()
    assert [tuple(r) for r in got] == [("a", 1, "x")]


def test_min_is_null_when_any_input_is(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", None), ("g", 3.0), ("h", 2.0)], "k string, x double")
    got = dict(df.groupBy("k").agg(min_all_or_null("x").alias("m")).collect())
    assert got == {"g": None, "h": 2.0}


def test_interpolated_quantiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [("a", float(v)) for v in [1, 2, 4, 10]] + [("a", None)]
    rows += [("b", float(rng.randint(0, 20))) for _ in range(257)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in interpolated_quantiles(df, ["g"], "x").collect()}
    a = got["a"]
    assert [round(a[c], 10) for c in ["q5", "q25", "median", "q75", "q95"]] == [1.15, 1.75, 3.0, 5.5, 9.1]
    bvals = np.array([x for g, x in rows if g == "b"])
    expect = np.quantile(bvals, [0.05, 0.25, 0.5, 0.75, 0.95], method="linear")
    assert np.allclose([got["b"][c] for c in ["q5", "q25", "median", "q75", "q95"]], expect)


def test_interpolated_quantiles_split_a_hot_group_across_slices(spark):
    rng = random.Random(11)
    # One group holds most rows and thousands of distinct values, so its
    # range slices span several tasks; a NULL group, NaN and a one-value
    # group ride along.
    rows = [("hot", rng.uniform(-50, 50)) for _ in range(6000)]
    rows += [("hot", 1.5)] * 300 + [("hot", float("nan")), ("hot", None)]
    rows += [(None, float(v)) for v in [3, 1, 2, 2]] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    levels = [0.05, 0.25, 0.5, 0.75, 0.95]
    names = ["q5", "q25", "median", "q75", "q95"]
    got = {r["g"]: r for r in interpolated_quantiles(df, ["g"], "x").collect()}
    assert set(got) == {"hot", None, "one"}
    for g in got:
        vals = np.array([x for k, x in rows if k == g and x is not None and not math.isnan(x)])
        assert got[g]["n"] == len(vals)
        assert np.allclose([got[g][c] for c in names], np.quantile(vals, levels, method="linear"), rtol=0, atol=1e-9)


def test_number_rows_matches_a_sorted_enumeration(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, *range(40)]), f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "o int, k string").repartition(7)
    got = number_rows(df, [F.col("o").asc_nulls_last(), F.col("k").asc()], "n").collect()
    expect = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert sorted((r["n"], r["o"], r["k"]) for r in got) == [(i + 1, o, k) for i, (o, k) in enumerate(expect)]


def test_category_codes_and_preferred_order(spark):
    df = spark.createDataFrame(
        [("b", 3), ("a", 5), ("c", None), ("b", 1), ("d", 1), (None, 2)], "label string, t int"
    )
    codes = {r["label"]: (r["code"], r["first_seen"]) for r in category_codes(df, "label", F.col("t")).collect()}
    assert codes == {"b": (1, 1), "d": (2, 1), None: (3, 2), "a": (4, 5), "c": (5, None)}
    pos = {r["label"]: r["position"] for r in preferred_order(df.where("label IS NOT NULL"), "label", ["c", "a"]).collect()}
    assert pos == {"c": 1, "a": 2, "b": 3, "d": 4}


def test_exclude_records_matches_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1), ("c", 3)], "k string, v int")
    bad = spark.createDataFrame([("a", 2), ("c", 3), (None, 1)], "k string, v int")
    def key(r):
        return (r[0] or "", r[1])

    kept = exclude_records(df, bad, ["k", "v"]).collect()
    assert sorted(map(tuple, kept), key=key) == [("a", 1), ("b", 1)]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbers_and_quantiles_are_exact_without_exchange_reuse(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("v"), F.lit("wide").alias("extra"))
        numbered = number_rows(df, [F.col("v")]).agg(F.count_distinct("row_number"), F.max("row_number")).first()
        assert tuple(numbered) == (300_000, 300_000)
        values = sorted(i * 7919 % 300_007 for i in range(300_000))
        got = interpolated_quantiles(df, ["extra"], "v", [0.5], ["median"]).first()
        assert got["median"] == (values[149_999] + values[150_000]) / 2
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_left_join_with_many_rows_keeps_unmatched_once(spark):
    one = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, x int")
    many = spark.createDataFrame([("a", i) for i in range(50)] + [(None, 1)], "k string, y int")
    rows = join_left_many(one, many, "k").collect()
    assert len(rows) == 52
    assert sorted((r.x, r.y) for r in rows if r.k != "a") == [(2, None), (3, None)]


def test_repeat_rows_across_chunk_boundaries(spark):
    counts = [1, 2, EXPAND_CHUNK - 1, EXPAND_CHUNK, EXPAND_CHUNK + 1, 3 * EXPAND_CHUNK + 7]
    df = spark.createDataFrame([(f"r{i}", None if i == 2 else i, n) for i, n in enumerate(counts)], "k string, v int, n long")
    got = {(r["k"], r["v"]): r["c"] for r in repeat_rows(df, "n").groupBy("k", "v").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {(f"r{i}", None if i == 2 else i): n for i, n in enumerate(counts)}
    assert repeat_rows(df, "n").columns == ["k", "v"]


def test_summarise_across_matches_pandas(spark):
    rows = [(1.0, 10.0), (2.0, None), (None, 30.0), (4.0, 40.0), (4.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(3)
    fns = {"mean": F.avg, "sd": F.stddev_samp, "max": F.max}
    got = summarise_across(df, ["a", "b"], fns).collect()[0].asDict()
    assert list(got) == ["a_mean", "a_sd", "a_max", "b_mean", "b_sd", "b_max"]
    pdf = pd.DataFrame(rows, columns=["a", "b"])
    for c in ["a", "b"]:
        assert math.isclose(got[f"{c}_mean"], pdf[c].mean())
        assert math.isclose(got[f"{c}_sd"], pdf[c].std())
        assert got[f"{c}_max"] == pdf[c].max()


def test_attach_quantiles_keeps_groups_without_values(spark):
    rows = [("a", 1.0), ("a", 4.0), ("a", 2.0), ("empty", None), ("empty", None), (None, 5.0), (None, 7.0), ("nan", float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double")
    summary = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    got = {r["g"]: (r["n"], r["median"], r["max"]) for r in attach_quantiles(summary, df, ["g"], "x", [0.5, 1.0], ["median", "max"]).collect()}
    assert got == {"a": (3, 2.0, 4.0), "empty": (2, None, None), None: (2, 6.0, 7.0), "nan": (1, None, None)}


def test_interpolated_quantiles_without_groups(spark):
    rng = random.Random(3)
    vals = [rng.uniform(0, 100) for _ in range(2000)] + [50.0] * 40
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double").repartition(4)
    got = interpolated_quantiles(df, [], "x").collect()
    assert len(got) == 1 and got[0]["n"] == len(vals)
    names = ["q5", "q25", "median", "q75", "q95"]
    expect = np.quantile(np.array(vals), [0.05, 0.25, 0.5, 0.75, 0.95], method="linear")
    assert np.allclose([got[0][c] for c in names], expect, rtol=0, atol=1e-9)


def test_pairwise_correlation_with_pairwise_deletion(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (3.0, 5.0, 5.0), (None, 9.0, 5.0), (7.0, None, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    cells = {(r.var1, r.var2): r for r in pairwise_correlation(df, ["a", "b", "c"], full_matrix=True).collect()}
    assert len(cells) == 9
    assert cells[("a", "b")].n_pairs == 3
    assert abs(cells[("a", "b")].r - 0.720577) < 1e-6
    assert cells[("a", "b")].r == cells[("b", "a")].r
    assert cells[("a", "c")].r is None  # constant column: NULL, no error
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"])
    assert abs(pdf.corr().loc["a", "b"] - cells[("a", "b")].r) < 1e-12


def test_histogram_bins_reach_a_stray_value(spark):
    got = histogram_bins(spark.createDataFrame([(1.0,), (200_001.0,)], "x double"), "x", 1.0)
    summary = got.agg(F.count("*").alias("bins"), F.count_distinct("bin_center").alias("centres"), F.sum("n").alias("n")).first()
    assert tuple(summary) == (200_001, 200_001, 2)


def test_histogram_bins_right_closed_with_lowest_edge_rule(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 5.0, 6.0, 15.0, 36.0, None]], "x double")
    got = [(r.bin_center, r.n) for r in histogram_bins(df, "x", 10.0).orderBy("bin_center").collect()]
    assert got == [(0.0, 2), (10.0, 2), (20.0, 0), (30.0, 0), (40.0, 1)]
    edge = spark.createDataFrame([(v,) for v in [5.0, 5.0, 6.0, 15.0]], "x double")
    got = [(r.bin_center, r.n) for r in histogram_bins(edge, "x", 10.0).orderBy("bin_center").collect()]
    assert got == [(10.0, 4)]


def test_pivot_rejects_duplicate_cells_without_an_order(spark):
    df = spark.createDataFrame([("s", "e1", 1.0), ("s", "e1", 2.0), ("s", "e2", 3.0)], "id string, ev string, v double")
    with pytest.raises(ValueError):
        pivot_wide(df, ["id"], "ev", ["e1", "e2"], ["v"])
    wide = pivot_wide(df, ["id"], "ev", ["e1", "e2"], ["v"], order=[F.col("v").desc()]).collect()
    assert [tuple(r) for r in wide] == [("s", 2.0, 3.0)]


def test_stack_by_name_refuses_type_clash(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([("y", "1")], "k string, v string")
    with pytest.raises(TypeError):
        stack_by_name(a, b)


def _brute_asof(visits, entries, tol):
    out = []
    for sid, d in visits:
        best = None
        for esid, ed, avg in entries:
            if esid != sid or d is None or ed is None:
                continue
            gap = (d - ed).days
            if 0 < gap <= tol:
                key = (gap, avg is None, avg or "")
                if best is None or key < best[0]:
                    best = (key, ed, gap, avg)
        out.append((sid, d, best[1] if best else None, best[2] if best else None, best[3] if best else None))
    return sorted(out, key=repr)


def test_nearest_prior_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.date(2022, 1, 1)
    # A hot subject holds most rows; others are sparse; NULL dates and
    # repeated rows are included.
    subjects = ["hot"] * 6 + ["s1", "s2", "s3"]
    visits = [(rng.choice(subjects), None if rng.random() < 0.1 else base + dt.timedelta(days=rng.randint(0, 120))) for _ in range(150)]
    visits += visits[:10]
    entries = [
        (rng.choice(subjects), None if rng.random() < 0.1 else base + dt.timedelta(days=rng.randint(-30, 120)), rng.choice(["3", "7", None, "10"]))
        for _ in range(200)
    ]
    v = spark.createDataFrame(visits, "SubjectID string, d date")
    e = spark.createDataFrame(entries, "SubjectID string, bd date, avg string")
    got = nearest_prior(v, e, "SubjectID", "d", "bd", "avg", 30).select("SubjectID", "d", "bd", "gap_days", "avg").collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute_asof(visits, entries, 30)


@pytest.mark.parametrize("tolerance", [1, 7, 30])
def test_nearest_prior_on_every_day_of_a_year(spark, tolerance):
    """Whatever the place of a date in its bucket, and however dense the entries."""
    first = dt.date(1969, 9, 1)
    days = [first + dt.timedelta(days=i) for i in range(365)]
    visits = [(s, d) for s in ("daily", "sparse") for d in days]
    entries = [("daily", d, "1") for d in days] + [("sparse", d, None) for d in days[::43]]
    v = spark.createDataFrame(visits, "SubjectID string, d date")
    e = spark.createDataFrame(entries, "SubjectID string, bd date, avg string")
    got = nearest_prior(v, e, "SubjectID", "d", "bd", "avg", tolerance).select("SubjectID", "d", "bd", "gap_days", "avg").collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute_asof(visits, entries, tolerance)


def test_nearest_prior_joins_once_and_keeps_rows_without_a_key(spark):
    day = dt.date(2022, 3, 1)
    v = spark.createDataFrame([(None, day, "x"), (None, day, "x"), ("", day, "y"), ("a", None, "z")], "k string, d date, note string")
    e = spark.createDataFrame([(k, day - dt.timedelta(days=1), "5") for k in (None, "", "a")], "k string, bd date, avg string")
    matched = nearest_prior(v, e, "k", "d", "bd", "avg", 30)
    assert matched.columns == ["k", "d", "note", "bd", "gap_days", "avg"]
    got = Counter(tuple(r) for r in matched.collect())
    assert got == {
        (None, day, "x", None, None, None): 2,
        ("", day, "y", day - dt.timedelta(days=1), 1, "5"): 1,
        ("a", None, "z", None, None, None): 1,
    }
    assert matched._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_results_survive_repartitioning(spark):
    rows = [(f"k{i % 7}", i % 5 if i % 11 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o int")
    a = sorted(map(tuple, latest_with_ties(df, "k", "o").collect()), key=repr)
    b = sorted(map(tuple, latest_with_ties(df.repartition(13), "k", "o").collect()), key=repr)
    assert a == b
    assert list(itertools.islice(a, 1))
