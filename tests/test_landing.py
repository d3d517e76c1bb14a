"""The landing job: every extract lands whole and typed, unreadable values go
to the quarantine table, and each run is a new complete version."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType

from cohortkit.plans.audit import INGEST_TABLES, checked_columns, ingest_report, land_extracts, latest_landing
from cohortkit.sources.tables import read_table


def test_landed_tables_match_source_and_report(spark, sf0001):
    root = tempfile.mkdtemp(prefix="cohortkit-landing-test-")
    first = land_extracts(spark, sf0001, root)
    second = land_extracts(spark, sf0001, root, concurrency=1)
    assert first != second
    assert latest_landing(spark, root) == second

    report = {(r["table_name"], r["column_name"]): r for r in ingest_report(spark, sf0001).collect()}
    # The report counted while landing equals the one read from raw text.
    from_landing = {(r["table_name"], r["column_name"]): r.asDict() for r in spark.read.parquet(f"{second}/_report").collect()}
    assert from_landing == {k: r.asDict() for k, r in report.items()}
    quarantined = {
        (r["table_name"], r["column_name"]): r["n"]
        for r in spark.read.parquet(f"{second}/_quarantine").groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    for t in INGEST_TABLES:
        src = read_table(spark, sf0001, t)
        for version in (first, second):
            landed = spark.read.parquet(f"{version}/{t}")
            assert landed.count() == src.count()
            assert landed.columns == src.columns
        types = {f.name: f.dataType for f in landed.schema.fields}
        for c, kind in checked_columns(src):
            assert isinstance(types[c], DateType if kind == "date" else DoubleType)
            row = report[(t, c)]
            assert row["n_rows"] == src.count()
            assert quarantined.get((t, c), 0) == row["n_invalid"]
            # A value is present after landing exactly when it was readable.
            assert landed.where(F.col(c).isNotNull()).count() == row["n_rows"] - row["n_missing"] - row["n_invalid"]
        blanks = [F.col(f"`{f.name}`") == "" for f in landed.schema.fields if isinstance(f.dataType, StringType)]
        if blanks:
            cond = blanks[0]
            for b in blanks[1:]:
                cond = cond | b
            assert landed.where(cond).count() == 0
