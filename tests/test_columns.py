"""Column selectors and bulk transforms resolve against the schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.operators.columns import (
    columns_at,
    columns_matching,
    drop_positions,
    numeric_columns,
    relocate,
    select_alias,
    string_columns,
    transform_across,
)


def _df(spark):
    return spark.createDataFrame(
        [("a", 1.0, 2, dt.date(2024, 1, 1), True, "x")],
        "id string, Score_Baseline double, n_Baseline int, d date, flag boolean, `odd name-1` string",
    )


def test_selectors(spark):
    df = _df(spark)
    assert numeric_columns(df) == ["Score_Baseline", "n_Baseline"]
    assert string_columns(df) == ["id", "odd name-1"]
    assert columns_matching(df, suffix="_baseline") == ["Score_Baseline", "n_Baseline"]
    assert columns_matching(df, pattern="^(score|flag)") == ["Score_Baseline", "flag"]
    assert columns_at(df, 2, 3) == ["Score_Baseline", "n_Baseline"]
    assert drop_positions(df, (2, 3), (6, 6)).columns == ["id", "d", "flag"]


def test_relocate_and_alias(spark):
    df = _df(spark)
    assert relocate(df, ["flag"]).columns[0] == "flag"
    assert relocate(df, ["flag"], before="d").columns == ["id", "Score_Baseline", "n_Baseline", "flag", "d", "odd name-1"]
    assert select_alias(df, [("Name", "odd name-1"), ("ID", "id")]).collect()[0] == ("x", "a")


def test_transform_across(spark):
    df = _df(spark)
    flagged = transform_across(df, ["Score_Baseline", "d"], lambda c: c.isNotNull(), names="{col}_Present")
    assert flagged.select("Score_Baseline_Present", "d_Present").collect()[0] == (True, True)
    many = transform_across(df, ["Score_Baseline"], {"double": lambda c: c * 2, "neg": lambda c: -c})
    assert many.select("Score_Baseline_double", "Score_Baseline_neg").collect()[0] == (2.0, -1.0)
    in_place = transform_across(df, ["n_Baseline"], lambda c: c + F.lit(1))
    assert in_place.select("n_Baseline").collect()[0][0] == 3
