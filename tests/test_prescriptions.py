"""Prescription reports on a small hand-built example (made-up patients and fills)."""

from __future__ import annotations

from tests.compare import nulls_first

import datetime as dt

import pytest

from chronicle.plans import prescriptions as rx

# patient, drug, date text, mg, quantity, dosage. r2 repeats r1; r4 and r5 fall 29 and
# 30 days after the first fill; r7 is followed only by another patient's fill.
FILLS = [
    ("p1", "A", "15/01/2021", 10, 2, 1),
    ("p1", "A", "15/01/2021", 10, 2, 1),
    ("p1", "B", "15/01/2021", 5, 1, 2),
    ("p1", "A", "13/02/2021", 10, 3, 1),
    ("p1", "B", "14/02/2021", 5, 4, 2),
    ("p1", "A", "16/03/2021", 10, 1, 3),
    ("p1", "A", "16/04/2021", 10, 1, 1),
    ("p2", "A", "01/05/2021", 20, 1, 1),
    ("p2", "A", "junk", 20, 2, 1),
]
D = dt.date


@pytest.fixture()
def parsed(spark):
    df = spark.createDataFrame(
        FILLS,
        "patient_uuid string, drug string, prescriptiondate string, mg int, quantity int, dosage int",
    )
    return rx.parse_dates(df)


def _by_key(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_running_usage_across_drugs_counts_repeats_once(parsed):
    got = _by_key(rx.running_usage(parsed, [rx.P]), "patient_uuid", "drug", "prescriptiondate",
                  "cumulative_total_usage")
    assert got[("p1", "A", D(2021, 1, 15))] == 25
    assert got[("p1", "B", D(2021, 2, 14))] == 75
    assert got[("p1", "A", D(2021, 4, 16))] == 95
    assert got[("p2", "A", None)] == 40
    assert got[("p2", "A", D(2021, 5, 1))] == 60


def test_first_30_days_and_days_to_next(parsed):
    got = _by_key(rx.first_30_days_usage(parsed), "drug", "prescriptiondate", "cumulative_total_usage")
    assert got[("A", D(2021, 2, 13))] == 50
    assert got[("B", D(2021, 2, 14))] == 5
    assert got[("A", D(2021, 4, 16))] == 50
    gaps = _by_key(rx.days_to_next(parsed), "patient_uuid", "drug", "prescriptiondate", "daysdiff")
    assert gaps[("p1", "A", D(2021, 1, 15))] == 29
    assert gaps[("p1", "B", D(2021, 2, 14))] == 0
    assert gaps[("p2", "A", None)] == 0


def test_follow_up_rules(parsed):
    keyed = _by_key(rx.followed_dose(parsed, [rx.P]), "patient_uuid", "prescriptiondate", "drug",
                    "total_dose")
    assert keyed == {
        ("p1", D(2021, 1, 15), "A"): 20,
        ("p1", D(2021, 1, 15), "B"): 10,
        ("p1", D(2021, 2, 13), "A"): 10,
        ("p1", D(2021, 2, 14), "B"): 10,
    }
    assert rx.any_followed_total(parsed).first().total_dosage == 60
    attached = rx.with_followed_total(parsed).collect()
    assert len(attached) == len(FILLS) and {r.total_dosage for r in attached} == {60}


def test_any_followed_total_is_null_on_empty_input(spark):
    empty = spark.createDataFrame(
        [], "patient_uuid string, drug string, prescriptiondate string, mg int, quantity int, dosage int"
    )
    rows = rx.any_followed_total(rx.parse_dates(empty)).collect()
    assert len(rows) == 1 and rows[0].total_dosage is None


def test_episodes_and_anchored_windows(parsed):
    eps = rx.treatment_episodes(parsed).where("patient_uuid = 'p1' AND drug = 'A'").collect()
    assert nulls_first((r.episode, r.start_date, r.end_date, r.fills) for r in eps) == [
        (1, D(2021, 1, 15), D(2021, 2, 13), 3),
        (2, D(2021, 3, 16), D(2021, 3, 16), 1),
        (3, D(2021, 4, 16), D(2021, 4, 16), 1),
    ]
    wins = rx.anchored_30_day_windows(parsed).where("patient_uuid = 'p1'").collect()
    assert nulls_first((r.window_number, r.window_start, r.fills, r.total_usage) for r in wins) == [
        (1, D(2021, 1, 15), 4, 75),
        (2, D(2021, 2, 14), 1, 20),
        (3, D(2021, 3, 16), 1, 10),
        (4, D(2021, 4, 16), 1, 10),
    ]


def test_first_fill_flags_by_text_and_by_date(spark):
    df = spark.createDataFrame(
        [("p", "A", "15/01/2021"), ("p", "A", "13/02/2021"), ("p", "A", None)],
        "patient_uuid string, drug string, prescriptiondate string",
    )
    by_text = _by_key(rx.first_fill_flags(df, rx.DATE, False), "prescriptiondate", "flag")
    assert by_text == {("13/02/2021",): 1, ("15/01/2021",): 0, (None,): 0}
    by_rank = _by_key(rx.first_fill_flags(df, rx.DATE, True), "prescriptiondate", "flag")
    assert by_rank == {("13/02/2021",): 0, ("15/01/2021",): 0, (None,): 1}
    by_date = _by_key(rx.first_fill_flags(rx.parse_dates(df), rx.DATE, False), "prescriptiondate", "flag")
    assert by_date == {(D(2021, 1, 15),): 1, (D(2021, 2, 13),): 0, (None,): 0}
