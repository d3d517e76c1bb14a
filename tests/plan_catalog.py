"""Find the job function of each reference SQL file by name."""

from __future__ import annotations

from pathlib import Path

from cohortkit.plans import audit, cohort, doses, features, forms, identity, outcomes, pain_inventory, postcodes, screening, visits
from cohortkit.streaming import form_ingest

MODULES = [cohort, features, visits, doses, forms, screening, identity, outcomes, pain_inventory, postcodes, audit, form_ingest]
SQL_DIR = Path(cohort.__file__).parent


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
