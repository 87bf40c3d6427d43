"""Refill survival, drug sequences and unusual months on hand-worked rows (made-up fills and counts)."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from chronicle.plans.daily_counts import unusual_months
from chronicle.plans.prescriptions import parse_dates
from chronicle.plans.treatment_courses import drug_sequences, refill_survival, rx_drug_sequences
from chronicle.sources.tables import read_table
from tests.compare import data_dir


def _fills(spark, rows):
    return parse_dates(spark.createDataFrame(rows, "patient_uuid string, drug string, prescriptiondate string"))


def test_patients_without_a_refill_leave_unfinished(spark):
    rows = [
        ("a", "X", "01/01/2021"), ("a", " x", "01/01/2021"), ("a", "x ", "11/01/2021"), ("a", "x", "01/05/2021"),
        ("b", "x", "01/01/2021"), ("b", "x", "21/01/2021"),
        ("c", "x", "17/04/2021"),  # watched for 14 days
        ("d", "x", "01/01/2021"),  # watched for 120 days
        (None, "x", "01/01/2021"), ("e", None, "01/01/2021"), ("f", "x", "1/1/2021"),
    ]
    found = sorted(map(tuple, refill_survival(_fills(spark, rows)).collect()))
    assert [r[:4] for r in found] == [("x", 10, 4, 1), ("x", 20, 2, 1)]
    assert [r[4] for r in found] == pytest.approx([0.75, 0.375])
    assert refill_survival(_fills(spark, rows).where("false")).collect() == []


def test_share_reaches_zero_when_all_refill(spark):
    rows = [("a", "x", "01/01/2021"), ("a", "x", "02/01/2021")]
    assert [tuple(r) for r in refill_survival(_fills(spark, rows)).collect()] == [("x", 1, 1, 1, 0.0)]


def test_drugs_taken_up_on_one_day_have_no_order(spark):
    rows = [
        ("a", "X", "01/01/2021"), ("a", "y", "02/01/2021"), ("a", "z", "02/01/2021"), ("a", "x", "09/01/2021"),
        ("b", "x", "01/01/2021"), ("b", "y ", "03/01/2021"), ("b", "z", "04/01/2021"),
        ("c", "y", "01/01/2021"), ("c", "x", "02/01/2021"), (None, "y", "05/01/2021"),
    ]
    found = {tuple(r.drugs): r.patients for r in drug_sequences(_fills(spark, rows)).collect()}
    assert found == {("x", "y"): 2, ("x", "z"): 2}
    assert drug_sequences(_fills(spark, rows).where("false")).collect() == []


def test_pairs_of_drugs_match_a_plain_count(spark):
    folder = data_dir("odd")
    firsts: dict[str, dict[str, dt.date]] = {}
    for r in parse_dates(read_table(spark, folder, "prescriptions")).dropna(subset=["patient_uuid", "drug", "prescriptiondate"]).collect():
        own, drug = firsts.setdefault(r.patient_uuid, {}), r.drug.strip(" ").lower()
        own[drug] = min(own.get(drug, r.prescriptiondate), r.prescriptiondate)
    counts: dict[tuple[str, str], int] = {}
    for own in firsts.values():
        for a, b in permutations(own, 2):
            if own[a] < own[b]:
                counts[a, b] = counts.get((a, b), 0) + 1
    wanted = {pair: n for pair, n in counts.items() if n >= max(2, 0.002 * len(firsts))}
    found = rx_drug_sequences(spark, folder).where(F.size("drugs") == 2).collect()
    assert {tuple(r.drugs): r.patients for r in found} == wanted


def test_only_the_month_that_differs_is_unusual(spark):
    rows = [(1, dt.date(2021, m, 3), 10) for m in range(1, 5)] + [(2, dt.date(2021, m, 3), 10) for m in range(1, 5)]
    rows += [(2, dt.date(2021, 4, 4), 1), (2, dt.date(2021, 4, 4), 1), (2, dt.date(2021, 5, 4), None)]
    counts = spark.createDataFrame(rows, "station_id long, day date, cars int")
    assert [tuple(r) for r in unusual_months(counts).collect()] == [(2, dt.date(2021, 4, 1), 11, 10.0)]
    assert unusual_months(counts.where("false")).collect() == []
