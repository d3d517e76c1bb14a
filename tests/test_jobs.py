"""Analyses on small tables built by the test, with the odd rows that decide
their semantics.  All IDs, dates and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest

from cohortkit.operators.records import EXPAND_CHUNK
from cohortkit.plans import doses, forms, pain_inventory, postcodes, screening
from cohortkit.sources.csv import read_csv_text, write_csv

D = dt.date


@pytest.fixture()
def tables(spark, tmp_path):
    """Write hand-built tables as Parquet extracts and return the folder."""

    def write(**frames):
        folder = tmp_path / f"extract-{uuid.uuid4().hex[:6]}"
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return write


SUBJECTS = "SubjectID string, SiteIDchar string, P2RANDOMDATE date, P2InterventionDate date, P2Direct double"
LINKS = "SubjectID string, Phase string, RedcapID string"
SURVEY = "record_id string, redcap_repeat_instance double, screening_timestamp timestamp_ntz, totalopioid_dailydose_calc string"


def test_survey_dose_takes_latest_repeat_before_dropping_zero(spark, tables):
    folder = tables(
        subjects=([("K01-1", "K01", D(2022, 1, 1), None, 1.0), ("K01-2", "K01", D(2022, 1, 1), None, 1.0)], SUBJECTS),
        eligibility_links=([("K01-1", "P2", "100"), ("K01-2", "P2", "200"), ("K01-2", "P2", "")], LINKS),
        survey_responses=(
            [("100", 1.0, None, "10"), ("100", 2.0, None, "0"), ("200", None, None, "5"), ("200", None, None, " 7 "), ("", 1.0, None, "9")],
            SURVEY,
        ),
    )
    got = sorted(tuple(r) for r in doses.survey_dose(spark, folder).collect())
    assert got == [("K01-2", 5.0), ("K01-2", 7.0)]


def test_latest_insurance_has_no_lower_bound(spark, tables):
    fields = "_MEDINSURANCEYN string, _PARTICIPIANTPAY string, _INSURANCETYPE string, _MEDICARENAME string, _MEDICAIDNAME string, _PPONAME string, _HMONAME string, _OTHRINSNAME string"
    ins_schema = f"SubjectID string, _INS_VERIFY_DATE string, {fields}, _HEIGHT_WEIGHT_DATE string, _HEIGHT_LENGTH string, _WEIGHT string"
    blank = [""] * 8
    folder = tables(
        subjects=([("A", "K01", D(2022, 1, 1), None, 1.0), ("B", "K01", D(2022, 1, 1), None, 1.0), ("C", "K01", D(2022, 1, 1), None, 1.0)], SUBJECTS),
        insurance_forms=(
            [
                ("A", "2020-11-27", *blank, "", "", ""),
                ("B", "2022/6/30", *blank, "", "", ""),
                ("B", "2022/6/30", *blank, "", "", ""),
                ("C", "2022-07-01 09:00", *blank, "", "", ""),
                ("C", "2023-02-30", *blank, "", "", ""),
            ],
            ins_schema,
        ),
    )
    got = sorted((r.SubjectID, r.verify_date, r.Valid_for_Randomisation) for r in forms.latest_insurance(spark, folder).collect())
    assert got == [("A", D(2020, 11, 27), True), ("B", D(2022, 6, 30), True), ("C", D(2022, 7, 1), False)]


def test_medication_classes_count_classes_not_medicines(spark, tables):
    folder = tables(
        subjects=([("A", "K01", D(2022, 1, 1), None, 1.0)], SUBJECTS),
        medications=(
            [("A", "FISH oil", ""), ("A", "Omega-3", ""), ("A", "glucosamine + omega", ""), ("A", "aspirin", ""), ("A", "Oméga", ""), ("Z", "fish", "")],
            "SubjectID string, _MEDNAME string, _MEDSTARTDATE string",
        ),
    )
    got = [tuple(r) for r in forms.medication_classes(spark, folder).collect()]
    assert got == [("A", 2, "Both, Fish Oil")]


def test_blank_ids_never_link_screening_rows(spark, tables):
    survey_schema = "record_id string, redcap_repeat_instance double, screening_timestamp timestamp_ntz, ins_has_coverage string"
    folder = tables(
        subjects=([("A", "K01", D(2022, 1, 1), None, 0.0), ("B", "K01", D(2022, 1, 1), None, None)], SUBJECTS),
        eligibility_links=([("A", "P1", ""), ("B", "P1", "")], LINKS),
        survey_responses=([("", 1.0, dt.datetime(2021, 5, 1), "Yes")], survey_schema),
    )
    got = [tuple(r) for r in screening.latest_linked_survey(spark, folder, ["ins_has_coverage"]).collect()]
    assert got == [("sequential", "A", None)]


def test_nearest_prior_score_hides_earlier_scored_row(spark, tables):
    bpi_schema = "SubjectID string, StudyEvent string, _REPEATNUM double, _TDATE string, _AVERAGE string"
    ev = "P2 BPI Online Assessment (ALL)"
    inter = D(2022, 3, 1)
    subjects = [(s, "K01", D(2022, 1, 1), inter, 1.0) for s in ["A", "G0", "G29", "G30", "N"]]
    bpi = [
        ("A", ev, 1.0, str(inter - dt.timedelta(days=3)), ""),
        ("A", ev, 2.0, str(inter - dt.timedelta(days=10)), "4"),
        ("G0", ev, 1.0, str(inter), "5"),
        ("G29", ev, 1.0, str(inter - dt.timedelta(days=29)), "6"),
        ("G30", ev, 1.0, str(inter - dt.timedelta(days=30)), "7"),
        ("N", ev, 1.0, "UNK", "8"),
    ]
    folder = tables(subjects=(subjects, SUBJECTS), bpi_entries=(bpi, bpi_schema))
    got = sorted((r.SubjectID, r.Interval_YOURKtoInter) for r in pain_inventory.nearest_prior_score(spark, folder).collect())
    assert got == [("G29", 29), ("N", None)]


def _timeline_tables(tables, forms):
    row = "SubjectID string, StudyEvent string"
    return tables(
        pain_visits=([("A", "E1", D(2022, 1, 5)), (None, "E1", D(2022, 1, 3)), ("", "E1", D(2022, 1, 4))], f"{row}, PainImpactDate date"),
        bpi_entries=([("A", "", "2022-01-01"), ("A", "", "UNK"), (None, "E1", None)], f"{row}, _TDATE string"),
        form_entries=(forms, f"{row}, FormName string, _TDATE string"),
    )


def test_timeline_ranks_days_with_very_many_records(spark, tables):
    many = 2 * EXPAND_CHUNK + 5
    # One record repeated very often, a day of many different ones, and undated ones.
    forms = [("A", "E1", "f", "2022/1/3")] * many
    forms += [("A", f"E{i}", "g", "2022-01-04") for i in range(many)]
    forms += [("A", "E1", "f", "2022-02-30")] * many
    rows = pain_inventory.subject_timeline(spark, _timeline_tables(tables, forms)).collect()
    got = Counter((r.SubjectID, r.source, r.event_date, r.seq, r.days_since_first) for r in rows)
    assert got == {
        ("A", "bpi", D(2022, 1, 1), 1, 0): 1,
        ("A", "f", D(2022, 1, 3), 2, 2): many,
        ("A", "g", D(2022, 1, 4), 2 + many, 3): many,
        ("A", "visit", D(2022, 1, 5), 2 + 2 * many, 4): 1,
        ("A", "f", None, 3 + 2 * many, None): many,
        ("A", "bpi", None, 3 + 2 * many, None): 1,
        (None, "visit", D(2022, 1, 3), 1, 0): 1,
        (None, "bpi", None, 2, None): 1,
        ("", "visit", D(2022, 1, 4), 1, 0): 1,
    }


def test_timeline_moves_its_records_twice_only(spark, tables):
    """Once to collapse them and once to meet their ranks."""
    timeline = pain_inventory.subject_timeline(spark, _timeline_tables(tables, [("A", "E1", "f", "2022-01-03")]))
    plan = timeline._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION" not in plan and "RepartitionByExpression" not in plan


def test_zip_codes_stay_text(spark, tmp_path):
    # Made-up zip-code list written as CSV, then read back with a declared schema.
    rows = [("K01-1", "02134"), ("K01-2", ""), ("K01-3", "NA"), ("K01-4", "02134-1234"), ("K01-5", " 2134 ")]
    path = str(tmp_path / "zips")
    write_csv(spark.createDataFrame(rows, postcodes.POSTCODE_SCHEMA), path)
    back = read_csv_text(spark, path, postcodes.POSTCODE_SCHEMA)
    from pyspark.sql import functions as F

    got = dict((r[0], r[1]) for r in back.select("subjectid", postcodes.clean_zip(F.col("zipcode"))).collect())
    assert got == {"K01-1": "02134", "K01-2": None, "K01-3": None, "K01-4": "02134-1234", "K01-5": "2134"}
    raw = dict((r[0], r[1]) for r in back.collect())
    assert raw["K01-5"] == " 2134 " and raw["K01-3"] is None
