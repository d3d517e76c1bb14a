"""Audits of the raw extracts and the landing job that types and cleans them."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import blank_to_null_all, parse_number, parse_text_date
from cohortkit.operators.records import exclude
from cohortkit.session import lasting_dir
from cohortkit.sources.tables import read_table

SCORECARD_TABLES = [
    "subjects",
    "pain_visits",
    "bpi_entries",
    "form_entries",
    "insurance_forms",
    "medications",
    "status_final",
    "postcodes",
    "eligibility_links",
]
ORPHAN_TABLES = ["pain_visits", "bpi_entries", "form_entries", "medications", "eligibility_links"]


def subject_column(table: str) -> str:
    return "subjectid" if table == "postcodes" else "SubjectID"


# Rows of more columns than this take less room as a digest.
DIGEST_ABOVE_COLUMNS = 5


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row of plain columns: the same for rows whose columns are
    all equal, NULL being equal to NULL and -0.0 to 0.0.

    Each value's text follows its length, so that different rows never make the
    same text.
    """
    parts = []
    for name, kind in df.dtypes:
        c = F.col(f"`{name}`")
        text = (c + F.lit(0.0) if kind in ("double", "float") else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def key_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, __key, __rows, __distinct): rows and distinct rows of
    ``df`` per subject key.

    Rows are first collapsed to distinct rows with a copy count (a partial
    aggregation, so duplicates never travel).  Each task holds all distinct rows
    that it reads, so wide rows are told apart by a digest.  Identical rows share
    their key, so the distinct rows are then summed per key: one row per subject,
    however many rows a subject has.
    """
    k = F.col(f"`{subject_column(table)}`")
    row = [F.col(f"`{c}`") for c in df.columns]
    if len(row) > DIGEST_ABOVE_COLUMNS:
        row = [k, row_digest(df).alias("__digest")]
    copies = df.groupBy(*row).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.groupBy(k.alias("__key")).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct")
    ).select(F.lit(table).alias("table_name"), "__key", "__rows", "__distinct")


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, exact duplicate rows, rows with a blank subject key,
    rows whose subject is not in the roster, and distinct subjects.

    The per-key counts of all tables are stacked and matched to the roster in
    one join, then summed per table in one aggregation; a table without rows
    still gets its row of zeros.
    """
    per_key = key_counts(read_table(spark, data_dir, SCORECARD_TABLES[0]), SCORECARD_TABLES[0])
    for t in SCORECARD_TABLES[1:]:
        per_key = per_key.unionByName(key_counts(read_table(spark, data_dir, t), t))
    ids = read_table(spark, data_dir, "subjects").select(F.col("SubjectID").alias("__key")).distinct().withColumn("__known", F.lit(True))
    marked = per_key.join(ids, "__key", "left")
    k = F.col("__key")
    blank = k.isNull() | (F.trim(k) == "")
    # Every row of the roster itself counts as known.
    known = F.col("__known").isNotNull() | (F.col("table_name") == F.lit("subjects"))
    cards = marked.groupBy("table_name").agg(
        F.sum("__rows").alias("n_rows"),
        F.sum("__distinct").alias("__distinct"),
        F.sum(F.when(blank, F.col("__rows")).otherwise(0)).alias("n_blank_key"),
        F.sum(F.when(~known, F.col("__rows")).otherwise(0)).alias("n_orphan"),
        F.count(k).alias("n_subjects"),
    )
    tables = spark.createDataFrame([(t,) for t in SCORECARD_TABLES], "table_name string")
    zero = F.lit(0)
    return tables.join(cards, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("n_rows"), zero).cast("long").alias("n_rows"),
        (F.coalesce(F.col("n_rows"), zero) - F.coalesce(F.col("__distinct"), zero)).cast("long").alias("n_duplicate"),
        F.coalesce(F.col("n_blank_key"), zero).cast("long").alias("n_blank_key"),
        F.coalesce(F.col("n_orphan"), zero).cast("long").alias("n_orphan"),
        F.coalesce(F.col("n_subjects"), zero).cast("long").alias("n_subjects"),
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects found in form tables but not in the roster, rows per table.

    Rows are counted per (table, subject) first - a partial aggregation, so a
    subject with many rows reaches the roster match as one row - and the
    stacked counts of all tables are matched to the roster in one anti join.
    """
    roster = read_table(spark, data_dir, "subjects").select("SubjectID")
    counts = [
        read_table(spark, data_dir, t).groupBy("SubjectID").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "SubjectID", "n_rows"
        )
        for t in ORPHAN_TABLES
    ]
    stacked = counts[0]
    for c in counts[1:]:
        stacked = stacked.unionByName(c)
    return exclude(stacked, roster)


# Text columns that hold dates or numbers, checked and typed at landing.
DATE_TEXT_COLUMNS = [
    "_TDATE",
    "_TDATEP1BASELINE",
    "_INS_VERIFY_DATE",
    "_HEIGHT_WEIGHT_DATE",
    "_MEDSTARTDATE",
    "_FINALSTATUSDATE",
    "_DCINSURDENIALDATE",
]
NUMBER_TEXT_COLUMNS = [
    "_AVERAGE",
    "_TOTALOPIOIDCALC",
    "totalopioid_dailydose_calc",
    "_HEIGHT_LENGTH",
    "_WEIGHT",
    "age_text",
]
INGEST_TABLES = [
    "subjects",
    "pain_visits",
    "bpi_entries",
    "form_entries",
    "survey_responses",
    "eligibility_links",
    "insurance_forms",
    "medications",
    "status_final",
    "postcodes",
]


def checked_columns(df: DataFrame) -> list[tuple[str, str]]:
    """(column, kind) of the date and number text columns present in ``df``."""
    cols = set(df.columns)
    return [(c, "date") for c in DATE_TEXT_COLUMNS if c in cols] + [(c, "number") for c in NUMBER_TEXT_COLUMNS if c in cols]


def _parse(c: str, kind: str):
    return parse_text_date(c) if kind == "date" else parse_number(c)


def typed_extract(df: DataFrame) -> DataFrame:
    """Blank text and NaN as NULL; checked text columns replaced by typed values."""
    cleaned = blank_to_null_all(df)
    typed = {c: _parse(c, kind) for c, kind in checked_columns(df)}
    return cleaned.withColumns(typed) if typed else cleaned


def quarantine_rows(df: DataFrame, table: str) -> DataFrame | None:
    """Rows holding an unreadable value: one row per (row, column), with the
    raw value and the whole row as JSON."""
    checks = checked_columns(df)
    if not checks:
        return None
    bad = F.array(
        *[
            F.when(F.col(c).isNotNull() & (F.col(c) != "") & _parse(c, kind).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c, kind in checks
        ]
    )
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    return (
        df.select(F.explode(F.array_compact(bad)).alias("b"), row.alias("row_json"))
        .select(F.lit(table).alias("table_name"), "b.column_name", "b.raw_value", "row_json")
    )


def value_counts(checks: list[tuple[str, str]]) -> list[Column]:
    """Aggregates: all rows (n), and each column's missing (m|column) and
    unreadable (i|column) values."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c, kind in checks:
        missing = F.col(c).isNull() | (F.col(c) == "")
        aggs.append(F.count(F.when(missing, 1)).alias(f"m|{c}"))
        aggs.append(F.count(F.when(~missing & _parse(c, kind).isNull(), 1)).alias(f"i|{c}"))
    return aggs


REPORT_SCHEMA = "table_name string, column_name string, n_rows long, n_missing long, n_invalid long"


def extract_report(df: DataFrame, table: str) -> DataFrame | None:
    checks = checked_columns(df)
    if not checks:
        return None
    wide = df.agg(*value_counts(checks))
    long = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`m|{c}`").alias("n_missing"), F.col(f"`i|{c}`").alias("n_invalid")) for c, _ in checks])
    return wide.select(F.lit(table).alias("table_name"), F.col("n").alias("n_rows"), F.inline(long)).select(
        "table_name", "column_name", "n_rows", "n_missing", "n_invalid"
    )


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unreadable values per checked column of every extract."""
    parts = [extract_report(read_table(spark, data_dir, t), t) for t in INGEST_TABLES]
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run_all(writes: list[Callable[[], None]], concurrency: int) -> None:
    """Run independent writes as concurrent Spark jobs and re-raise the first
    failure once all have ended.

    Each write is already parallel across the cluster; submitting them
    together keeps executors busy while small tables plan, commit and
    finish, instead of idling between one table's last task and the next
    table's first.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()


def land_extracts(spark: SparkSession, data_dir: str, out_root: str | None = None, concurrency: int = 4) -> str:
    """Write one typed, cleaned Parquet table per extract and a quarantine
    table of unreadable values, as a new complete version under ``out_root``.

    Each run writes a fresh version folder (``version=<time>-<id>``) and never
    touches earlier ones, so a rerun replaces what readers see
    (:func:`latest_landing`) without appending to or deleting anything.  The
    ``_COMPLETE`` marker is written only after every table has committed, so
    a failed or interrupted run leaves a version that readers skip.  Up to
    ``concurrency`` tables are written at once.  Returns the version folder.
    """
    root = (out_root or lasting_dir(spark, "landing", data_dir)).rstrip("/")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    version = f"{root}/version={stamp}-{uuid.uuid4().hex[:8]}"
    writes: list[Callable[[], None]] = []
    seen: list[tuple[str, list, Observation]] = []
    quarantine = []
    for t in INGEST_TABLES:
        df = read_table(spark, data_dir, t)
        checks, counts = checked_columns(df), Observation()
        if checks:
            seen.append((t, checks, counts))
        typed = typed_extract(df.observe(counts, *value_counts(checks)) if checks else df)
        writes.append(lambda typed=typed, t=t: typed.write.mode("errorifexists").parquet(f"{version}/{t}"))
        q = quarantine_rows(df, t)
        if q is not None:
            quarantine.append(q)
    out = quarantine[0]
    for q in quarantine[1:]:
        out = out.unionByName(q)
    writes.append(lambda: out.write.mode("errorifexists").partitionBy("table_name").parquet(f"{version}/_quarantine"))
    _run_all(writes, concurrency)
    report = [(t, c, o.get["n"], o.get[f"m|{c}"], o.get[f"i|{c}"]) for t, checks, o in seen for c, _ in checks]
    spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{version}/_report")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("errorifexists").text(f"{version}/_COMPLETE")
    return version


def latest_landing(spark: SparkSession, out_root: str) -> str | None:
    """Newest complete version folder under ``out_root``, in the form
    :func:`land_extracts` returned it (version names sort by time)."""
    try:
        marks = spark.read.text(f"{out_root.rstrip('/')}/version=*/_COMPLETE")
        return marks.agg(F.max("value")).first()[0]
    except AnalysisException:
        return None


def raw_extract_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Land every extract typed and cleaned, quarantine unreadable values, and
    return the per-column report of missing and unreadable values, counted
    while the tables are written.

    A run over the same folder, in any session, replaces what readers see."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{land_extracts(spark, data_dir, out_root)}/_report")
