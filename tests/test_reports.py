"""Reports on small tables worked out by hand, and on whole extracts against
pandas.  All IDs, dates and scores of the small tables are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from cohortkit.plans import features, reports
from cohortkit.plans.common import WEEK4, WEEK8, WEEK12

TREATED = dt.date(2022, 3, 1)


@pytest.fixture()
def trial(spark, tmp_path):
    """Four subjects, one untreated, one of unknown route, and a screen failure."""
    subjects = [("A", TREATED, 1.0), ("B", TREATED, 0.0), ("C", None, 1.0), ("D", TREATED, None)]
    rows = [(s, "K01", dt.date(2022, 1, 1), day, route) for s, day, route in subjects]
    days = [("A", WEEK4, 28), ("A", WEEK4, 60), ("B", WEEK4, 40), ("D", WEEK4, 15), ("C", WEEK4, 28), ("A", WEEK12, 84), ("X", WEEK8, 56)]
    tables = {
        "subjects": (rows, "SubjectID string, SiteIDchar string, P2RANDOMDATE date, P2InterventionDate date, P2Direct double"),
        "eligibility_links": ([("A", "P2"), ("X", "P1"), ("X", "P2")], "SubjectID string, Phase string"),
        "pain_visits": ([(s, e, TREATED + dt.timedelta(days=d), 5.0) for s, e, d in days], "SubjectID string, StudyEvent string, PainImpactDate date, mBPI double"),
        "protocol_windows": ([(WEEK4, 28, 7, 7), (WEEK8, 56, 7, 7), (WEEK12, 84, 7, 7)], "StudyEvent string, target_day long, days_before long, days_after long"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_participant_flow(spark, trial):
    got = [tuple(r) for r in reports.participant_flow(spark, trial).orderBy("step").collect()]
    assert got == [(1, "screened", 5, 2, 1), (2, "randomised", 4, 2, 1), (3, "treated", 3, 1, 1), (4, "week4", 3, 1, 1), (5, "week8", 0, 0, 0), (6, "week12", 1, 1, 0)]


def test_visit_windows(spark, trial):
    got = {r[0]: tuple(r)[1:] for r in reports.visit_window_compliance(spark, trial).collect()}
    # B came 5 days late, D 6 days early.
    assert got == {WEEK4: (3, 3, 1, 1 / 3, 5.5, 6), WEEK8: (3, 0, 0, 0.0, None, None), WEEK12: (3, 1, 1, 1 / 3, None, None)}


def test_score_statistics_match_pandas(spark, sf001):
    got = reports.visit_score_statistics(spark, sf001).toPandas().set_index(["StudyEvent", "variable", "statistic"])["value"]
    table = pd.read_parquet(f"{sf001}/pain_visits.parquet")
    assert len(got) == 90 * table["StudyEvent"].nunique()
    for event, rows in table.groupby("StudyEvent"):
        for score in features.VISIT_SCORES:
            x = rows[score].dropna()
            want = [x.mean(), x.std(), x.quantile(0.05), x.quantile(0.95), x.quantile(0.75) - x.quantile(0.25)]
            assert np.allclose([got[event, score, s] for s in ("mean", "sd", "q5", "q95", "IQR")], want, equal_nan=True)


def test_strongest_correlates_lists_every_feature(spark, sf001):
    rows = sorted(reports.strongest_correlates(spark, sf001).collect())
    assert [r.feature for r in rows] == reports.HEAT_MAP_ORDER and [r.position for r in rows] == list(range(1, 25))
    cells = features.correlation_cells(spark, sf001).where("var1 <> var2").toPandas().groupby("var1")["abs_r"].max()
    assert all(abs(r.abs_r - cells[r.feature]) < 1e-9 and r.partner != r.feature for r in rows)


def test_every_subject_is_reported_once(spark, sf001):
    ids = sorted(pd.read_parquet(f"{sf001}/subjects.parquet")["SubjectID"])
    ready = reports.analysis_readiness(spark, sf001).orderBy("position").toPandas()
    assert ready["position"].tolist() == list(range(1, len(ids) + 1)) and sorted(ready["SubjectID"]) == ids
    assert list(zip(-ready["n_gaps"], ready["SubjectID"])) == sorted(zip(-ready["n_gaps"], ready["SubjectID"]))
    evidence = reports.opioid_evidence(spark, sf001).toPandas()
    assert sorted(evidence["SubjectID"]) == ids
    assert (evidence["contradicted"] == ((evidence["chronic_code"] == 0) & (evidence["n_sources"] > 0))).all()


def test_baseline_table_matches_pandas(spark, sf001):
    got = features.baseline_table(spark, sf001).toPandas()
    assert not got.duplicated(["variable", "level"]).any() and got["level"].isna().sum() == 17
    table = pd.read_parquet(f"{sf001}/subjects.parquet")
    for row in got[got["variable"].isin(["BMI", "P2CDRISCScore", "Race"])].itertuples():
        x = table[row.variable] if pd.isna(row.level) else (table[row.variable] == row.level).astype(float).where(table[row.variable].notna())
        a, b = x[table["P2Direct"] == 1].dropna(), x[table["P2Direct"] == 0].dropna()
        want = [len(a), a.mean(), a.std(), len(b), b.mean(), b.std(), (a.mean() - b.mean()) / np.sqrt((a.var() + b.var()) / 2)]
        assert np.allclose(np.array(row[3:], float), want, equal_nan=True), row
