"""Approximate jobs checked against exact brute-force answers."""

from __future__ import annotations

import math

import duckdb
import numpy as np

from cohortkit.plans import features, forms


def test_profile_quantiles_are_column_values_with_bounded_rank_error(spark, sf001):
    got = {r["variable"]: r for r in features.numeric_profile_approx(spark, sf001).collect()}
    pv = duckdb.sql(f"SELECT * FROM read_parquet('{sf001}/pain_visits.parquet')").df()
    assert set(got) == set(features.VISIT_SCORES)
    for col in features.VISIT_SCORES:
        vals = np.sort(pv[col].dropna().to_numpy())
        vals = vals[~np.isnan(vals)]
        n = len(vals)
        row = got[col]
        assert row["n"] == n
        assert row["min"] == vals[0] and row["max"] == vals[-1]
        assert math.isclose(row["mean"], vals.mean(), rel_tol=1e-9)
        assert math.isclose(row["sd"], vals.std(ddof=1), rel_tol=1e-9)
        for name, p in zip(["q5", "q25", "median", "q75", "q95"], [0.05, 0.25, 0.5, 0.75, 0.95]):
            q = row[name]
            assert q in set(vals)
            lo, hi = np.searchsorted(vals, q, "left") + 1, np.searchsorted(vals, q, "right")
            target = math.ceil(p * n)
            # Some rank of the returned value lies within 0.01 n of ceil(p n).
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert math.isclose(row["IQR"], row["q75"] - row["q25"])


def test_distinct_subjects_per_form_within_five_percent(spark, sf001):
    got = {r["FormName"]: r for r in forms.form_subjects_approx(spark, sf001).collect()}
    exact = duckdb.sql(
        f"SELECT FormName, count(*) AS n, count(DISTINCT SubjectID) AS d FROM read_parquet('{sf001}/form_entries.parquet') GROUP BY 1"
    ).fetchall()
    assert set(got) == {f for f, _, _ in exact}
    for form, n, d in exact:
        assert got[form]["n_rows"] == n
        assert abs(got[form]["approx_subjects"] - d) <= 0.05 * d
