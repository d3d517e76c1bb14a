"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.functions import (
    blank_to_null,
    days_between,
    format_decimal,
    if_else,
    in_list,
    parse_int32,
    parse_number,
    parse_text_date,
    round_half_even,
    validity_flag,
    years_between,
)


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_blank_to_null_keeps_spaces(spark):
    assert _one(spark, ["", " ", None, "x"], "s string", blank_to_null) == [None, " ", None, "x"]


def test_text_dates(spark):
    got = _one(spark, ["2024/1/5", "2024-01-05 10:00", "2024", "2024-02-30", "UNK", "", " 2024-01-05", "2024-1-5x", None],
               "s string", parse_text_date)
    d = dt.date(2024, 1, 5)
    assert got == [d, d, None, None, None, None, None, None, None]


def test_numbers_and_integers(spark):
    vals = ["1.9", "", "3e10", " 2 ", "NA", "n/a", "ten", "-1", ".5", "1.", "NaN", None]
    assert _one(spark, vals, "s string", parse_number) == [1.9, None, 3e10, 2.0, None, None, None, -1.0, 0.5, 1.0, None, None]
    assert _one(spark, vals, "s string", parse_int32) == [1, None, None, 2, None, None, None, -1, 0, 1, None, None]


def test_age_in_calendar_years(spark):
    df = spark.createDataFrame(
        [(dt.date(1960, 7, 1), dt.date(2021, 1, 1)), (dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 1, 31), dt.date(2001, 1, 30))],
        "a date, b date",
    )
    got = [r[0] for r in df.select(years_between("a", "b")).collect()]
    assert abs(got[0] - (60 + 184 / 365)) < 1e-12
    assert got[1] == 1.0
    assert 0.99 < got[2] < 1.0


def test_signed_day_gap(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 10), dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 1))], "a date, b date")
    assert [r[0] for r in df.select(days_between("a", "b")).collect()] == [9, None]


def test_validity_flag_is_three_valued(spark):
    rows = [(1.0, -1), (1.0, 0), (1.0, 30), (1.0, 31), (1.0, None), (None, None), (None, 5)]
    df = spark.createDataFrame(rows, "v double, gap int")
    got = [r[0] for r in df.select(validity_flag("v", "gap", 0, 30)).collect()]
    assert got == [False, True, True, False, None, False, False]


def test_if_else_and_membership(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "c boolean")
    assert [r[0] for r in df.select(if_else(F.col("c"), 1, 2)).collect()] == [1, 2, None]
    s = spark.createDataFrame([("a",), ("z",), (None,)], "s string")
    assert [r[0] for r in s.select(in_list("s", ["a", "b"])).collect()] == [True, False, False]


def test_half_even_rounding_and_labels(spark):
    vals = [0.125, 0.135, 2.0949999999999998, 1.0, None]
    assert _one(spark, vals, "x double", round_half_even) == [0.12, 0.14, 2.1, 1.0, None]
    assert _one(spark, vals, "x double", format_decimal) == ["0.12", "0.14", "2.10", "1.00", None]
