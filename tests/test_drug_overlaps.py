"""Drugs held at the same time, on hand-worked rows (made-up patients)."""

from __future__ import annotations

import datetime as dt

from chronicle.plans.drug_overlaps import overlapping_drugs, supply_periods

KIND = "patient_uuid string, drug string, prescriptiondate date, mg int, quantity int, dosage int"


def _fill(patient, drug, day, quantity, dosage=1):
    return patient, drug, day and dt.date(2021, 1, 1) + dt.timedelta(day - 1), 5, quantity, dosage


FILLS = [
    # Days 1-10 and 5-14 merge, 15-16 is adjacent, 30-31 is apart.
    _fill("p", "Alpha", 1, 10), _fill("p", " alpha ", 5, 21, 2), _fill("p", "ALPHA", 15, 2), _fill("p", "alpha", 30, 2),
    # Days 14-30: three shared days, then one.
    _fill("p", "beta", 14, 17), _fill("p", "beta", 14, 17), _fill("p", "beta", 14, 3),
    _fill("q", "alpha", 1, 400), _fill("q", "beta", 350, 400),
    # None of these covers a day.
    _fill("p", "gamma", 1, 1, 2), _fill("p", "gamma", 1, None), _fill("p", "gamma", None, 9), _fill(None, "gamma", 1, 9),
    _fill("p", None, 1, 9), _fill("p", "gamma", 1, 9, 0), _fill("p", "gamma", 1, -9),
    # Another patient, though written alike.
    _fill("P", "gamma", 1, 400),
]


def test_supplies_of_a_drug_merge(spark):
    first = dt.date(2021, 1, 1).toordinal() - dt.date(1970, 1, 1).toordinal()
    rows = supply_periods(spark.createDataFrame(FILLS, KIND)).where("patient_uuid = 'p'").collect()
    assert sorted((r.drug, r.first_day - first + 1, r.last_day - first + 1) for r in rows) == [
        ("alpha", 1, 16), ("alpha", 30, 31), ("beta", 14, 30),
    ]


def test_shared_days_are_counted_once(spark):
    fills = spark.createDataFrame(FILLS, KIND)
    assert [tuple(r) for r in overlapping_drugs(fills).collect()] == [("alpha", "beta", 2, 4 + 51)]
    assert [tuple(r) for r in overlapping_drugs(fills.union(fills)).collect()] == [("alpha", "beta", 2, 4 + 51)]
    assert overlapping_drugs(fills.where("false")).collect() == []


def test_a_supply_of_very_many_days(spark):
    fills = spark.createDataFrame([_fill("p", "a", 1, 100_000), _fill("p", "b", 3, 100_000)], KIND)
    assert [tuple(r) for r in overlapping_drugs(fills).collect()] == [("a", "b", 1, 99_998)]
