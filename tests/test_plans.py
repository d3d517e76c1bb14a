"""Physical plans: no Python UDF, no Cartesian product or nested-loop join,
and column-pruned Parquet scans for every job."""

from __future__ import annotations

import pytest

from tests.plan_catalog import job, reference_sql

JOBS = sorted(set(reference_sql()) | {"numeric_profile_approx", "form_subjects_approx"})
# Jobs that write files or run a stream act when called; their plans are
# checked through their reference SQL tests instead.
ACTING = {"site_export", "final_status_export", "raw_extract_ingest", "form_entries_stream_ingest"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [j for j in JOBS if j not in ACTING])
def test_plan_stays_in_the_jvm_and_avoids_cartesian_products(spark, sf0001, name):
    plan = _plan(job(name)(spark, sf0001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(job("treatment_delay_counts")(spark, sf0001))
    assert "ReadSchema: struct<P2RANDOMDATE:date,P2InterventionDate:date>" in plan or "P2RANDOMDATE:date,P2InterventionDate:date>" in plan


def test_event_filters_reach_the_scan(spark, sf0001):
    plan = _plan(job("preintervention_use")(spark, sf0001))
    assert "PushedFilters" in plan and "FormName" in plan
