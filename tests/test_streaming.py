"""The form-entry stream survives stops and restarts without losing or
repeating rows, repeated input rows included."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortkit.streaming.form_ingest import form_entries_stream_ingest, read_ingested, start_form_ingest


def _expected(spark, source):
    df = spark.read.parquet(source)
    return df.select("SubjectID", "FormName", "StudyEvent", "_TDATE")


def _land(df, path):
    """Land one chunk as a single Parquet file, as an exporter would."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    df.toPandas().to_parquet(path, index=False)


def _blank(c):
    return F.nullif(F.col(c), F.lit("")).alias(c)


def test_restart_resumes_exactly_once(spark, sf0001, tmp_path):
    src = str(tmp_path / "incoming")
    table = str(tmp_path / "table")
    ckpt = str(tmp_path / "checkpoint")
    forms = spark.read.parquet(os.path.join(sf0001, "form_entries.parquet"))
    parts = forms.withColumn("__part", (F.abs(F.hash("SubjectID", "_TDATE")) % 3)).cache()
    # Chunk 0 lands and is ingested; the query stops.
    _land(parts.where("__part = 0").drop("__part"), os.path.join(src, "chunk-0.parquet"))
    start_form_ingest(spark, src, table, ckpt, file_glob="chunk-*").awaitTermination()
    first = read_ingested(spark, table).count()
    assert first == parts.where("__part = 0").count()
    # Restarting with nothing new changes nothing.
    start_form_ingest(spark, src, table, ckpt, file_glob="chunk-*").awaitTermination()
    assert read_ingested(spark, table).count() == first
    # Two more chunks land, one with every row twice; a restart picks them up.
    _land(parts.where("__part = 1").drop("__part"), os.path.join(src, "chunk-1.parquet"))
    twice = parts.where("__part = 2").drop("__part")
    _land(twice.unionByName(twice), os.path.join(src, "chunk-2.parquet"))
    start_form_ingest(spark, src, table, ckpt, file_glob="chunk-*").awaitTermination()
    got = read_ingested(spark, table)
    expect = _expected(spark, os.path.join(src, "chunk-*.parquet"))
    assert got.count() == forms.count() + parts.where("__part = 2").count()
    cols = ["SubjectID", "FormName", "StudyEvent", "_TDATE"]
    a = got.select(*cols).groupBy(*cols).count()
    b = expect.select(*[_blank(c) if c != "_TDATE" else F.col(c) for c in cols]).groupBy(*cols).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_job_reads_every_part_file_once_across_calls(spark, sf0001, tmp_path):
    forms = spark.read.parquet(os.path.join(sf0001, "form_entries.parquet"))
    forms.repartition(3).write.parquet(str(tmp_path / "form_entries.parquet"))
    assert form_entries_stream_ingest(spark, str(tmp_path)).count() == forms.count()
    assert form_entries_stream_ingest(spark, str(tmp_path)).count() == forms.count()
    forms.limit(10).write.mode("append").parquet(str(tmp_path / "form_entries.parquet"))
    assert form_entries_stream_ingest(spark, str(tmp_path)).count() == forms.count() + 10
