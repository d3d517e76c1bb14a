"""Summaries that grow with each delivery, and CSV lists with line breaks.  All
rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortkit.plans.postcodes import POSTCODE_SCHEMA, read_postcode_csv, site_catchment
from cohortkit.plans.sketches import add_visit_scores, form_overlap_approx, site_score_quantiles
from cohortkit.sources.csv import spans_lines, write_csv, write_csv_checked
from cohortkit.streaming.pain_status import read_pain_status, start_pain_status


@pytest.mark.parametrize("broken", ["", "two\nlines", 'a "quoted"\r\nbreak, and more', "lone\rreturn"])
def test_csv_keeps_rows_with_and_without_line_breaks(spark, tmp_path, broken):
    rows = [("K01-1", "02134"), ('q "x", y', " 2134 "), ("K01-2", broken), ("", "NA?")]
    df = spark.createDataFrame(rows, POSTCODE_SCHEMA)
    write_csv(df, f"{tmp_path}/list")
    assert spans_lines(spark, f"{tmp_path}/list") == bool(broken)
    assert sorted(map(tuple, read_postcode_csv(spark, f"{tmp_path}/list").fillna("").collect())) == sorted(rows)
    assert write_csv_checked(spark, df, f"{tmp_path}/checked").count() == len(rows)


def test_site_catchment_by_hand(spark):
    zips = [("K01-1", "2134"), ("K01-2", " 02134-1234 "), ("K01-2", "02134"), ("K01-3", "213"), ("K01-3", "NA"), ("K02-1", ""), ("X-1", "02134"), ("K02-1", None)]
    day = dt.date(2022, 1, 1)
    subjects = spark.createDataFrame([("K01-1", day), ("K01-2", None), ("K01-3", day), ("K02-1", None)], "SubjectID string, P2InterventionDate date")
    got = {tuple(r) for r in site_catchment(spark.createDataFrame(zips, POSTCODE_SCHEMA), subjects).collect()}
    assert got == {("K01", "021", 2, 1), ("K01", "002", 1, 1), ("K01", None, 1, 1), ("K02", None, 1, 0)}


def test_quantiles_hold_after_many_deliveries(spark, tmp_path):
    r = random.Random(1)
    rows = [(f"K0{i % 2}-{i}", dt.date(2022, 1 + i % 12, 1), round(r.gauss(5, 2), 2)) for i in range(6000)]
    schema = "SubjectID string, PainImpactDate date, mBPI double"
    for part in range(4):
        add_visit_scores(spark.createDataFrame(rows[part::4] + [("K00-1", None, 1.0), ("K00-1", dt.date(2022, 1, 1), float("nan"))], schema), f"{tmp_path}/store")
    got = site_score_quantiles(spark, f"{tmp_path}/store").collect()
    assert {(g.site, g.year, g.n) for g in got} == {("K00", 2022, 3000), ("K01", 2022, 3000)}
    for g in got:
        scores = [x for s, _, x in rows if s.startswith(g.site)]
        for p, q in zip((0.05, 0.25, 0.5, 0.75, 0.95), g[3:]):
            assert sum(x < q for x in scores) <= (p + 0.02) * 3000 and sum(x <= q for x in scores) >= (p - 0.02) * 3000


def test_overlaps_of_small_groups_are_exact(spark, tmp_path):
    rows = [("a", "", f"s{i}") for i in range(10)] + [("a", "e", f"s{i}") for i in range(5, 12)] * 2 + [("b", "", "other")]
    spark.createDataFrame(rows, "FormName string, StudyEvent string, SubjectID string").write.parquet(f"{tmp_path}/form_entries.parquet")
    got = {tuple(r) for r in form_overlap_approx(spark, str(tmp_path)).collect()}
    assert got == {("a", "", "a", "e", 5, 5, 2), ("a", "", "b", "", 0, 10, 1), ("a", "e", "b", "", 0, 7, 1)}


@pytest.mark.parametrize("seed", [1, 2])
def test_pain_status_is_the_same_for_any_arrival(spark, tmp_path, seed):
    r = random.Random(seed)
    entries = [(f"s{r.randint(0, 5)}", f"2022-01-{r.randint(1, 9):02}", str(r.randint(0, 12))) for _ in range(80)] + [("s0", "UNK", "3"), ("s1", "2023-01-01", "")]
    best: dict = {}
    for s, d, a in entries:
        if a and int(a) <= 10 and d != "UNK":
            days = best.setdefault(s, {})
            days[d] = max(days.get(d, 0), int(a))
    r.shuffle(entries)
    for k in range(4):  # each delivery repeats some rows of the one before it
        spark.createDataFrame(entries[max(0, k * 21 - 5) : k * 21 + 21], "SubjectID string, _TDATE string, _AVERAGE string").write.mode("append").parquet(f"{tmp_path}/in")
        start_pain_status(spark, f"{tmp_path}/in", f"{tmp_path}/run").awaitTermination()
    got = {row.SubjectID: (str(row.latest_date), row.latest_average, row.change) for row in read_pain_status(spark, f"{tmp_path}/run").collect()}
    want = {}
    for s, days in best.items():
        (d, a), *rest = sorted(days.items(), reverse=True)
        want[s] = (d, a, a - rest[0][1] if rest else None)
    assert got == want


def test_pain_status_keeps_many_subjects_in_one_state(spark, tmp_path):
    schema = "SubjectID string, _TDATE string, _AVERAGE string"

    def deliver(entries):
        spark.createDataFrame(entries, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        query = start_pain_status(spark, f"{tmp_path}/in", f"{tmp_path}/run")
        query.awaitTermination()
        states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        return max(states), {row.SubjectID: tuple(row)[1:] for row in read_pain_status(spark, f"{tmp_path}/run").collect()}

    n, day = 4000, dt.date(2022, 1, 5)
    states, got = deliver([(f"s{i}", "2022-01-05", str(i % 11)) for i in range(n)])
    assert 0 < states < 0.6 * n
    assert got == {f"s{i}": (day, i % 11, None, None, None) for i in range(n)}
    # Again, lower on the same day, earlier, and later.
    _, now = deliver([("s1", "2022-01-05", "1"), ("s2", "2022-01-05", "0"), ("s3", "2022-01-04", "9"), ("s4", "2022-02-01", "1")])
    assert now == got | {"s3": (day, 3, dt.date(2022, 1, 4), 9, -6), "s4": (dt.date(2022, 2, 1), 1, day, 4, -3)}
    versions = spark.read.parquet(f"{tmp_path}/run/statuses").groupBy("SubjectID").count().where("count > 1")
    assert {row.SubjectID for row in versions.collect()} == {"s3", "s4"}
