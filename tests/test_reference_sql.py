"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables, on regular and on odd data (NULLs, repeated
rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.plan_catalog import job, reference_sql
from tests.sql_reference import compare

SQL = reference_sql()


def _odd():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    ok, msg = compare(job(name)(spark, sf001), SQL[name], sf001)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, name):
    odd = _odd()
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the scale folders")
    ok, msg = compare(job(name)(spark, odd), SQL[name], odd)
    assert ok, msg
