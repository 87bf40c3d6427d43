"""Approximate reports stay inside their stated error, checked against brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from chronicle.plans import parking, prescriptions
from chronicle.sources.tables import read_table
from tests.compare import data_dir


def _rank_ok(values: list[float], answer: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    tol = 0.01 * n
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(abs(r - target) <= tol + 1 for r in ranks)


def test_occupancy_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    e = parking.enrich(read_table(spark, folder, "station"), read_table(spark, folder, "parking_info"))
    result = {r.station_name: r for r in parking.percent_filled_quantiles(e).collect()}
    exact = e.groupBy("station_name").agg(F.collect_list("percent_filled").alias("v")).collect()
    for row in exact:
        got = result[row.station_name]
        assert got.readings == len(row.v)
        assert _rank_ok(row.v, got.p50, 0.5) and _rank_ok(row.v, got.p90, 0.9)


def test_refill_gap_quantiles_within_rank_error(spark):
    parsed = prescriptions.parse_dates(read_table(spark, data_dir("sf0.01"), "prescriptions"))
    result = {r.drug: r for r in prescriptions.refill_gap_quantiles(parsed).collect()}
    gaps = prescriptions.refill_gaps(parsed).where("gap_days IS NOT NULL")
    for row in gaps.groupBy("drug").agg(F.collect_list("gap_days").alias("v")).collect():
        got = result[row.drug]
        assert got.gaps == len(row.v)
        assert _rank_ok(row.v, got.p50, 0.5) and _rank_ok(row.v, got.p90, 0.9)


def test_distinct_patients_exact_when_small_and_close_when_large(spark):
    parsed = prescriptions.parse_dates(read_table(spark, data_dir("sf0.1"), "prescriptions"))
    approx = {(r.drug, r.month_start): r.patients
              for r in prescriptions.distinct_patients_per_drug_month(parsed, exact_below=150).collect()}
    exact = (
        parsed.where("patient_uuid IS NOT NULL AND drug IS NOT NULL AND prescriptiondate IS NOT NULL")
        .groupBy("drug", F.trunc("prescriptiondate", "month").alias("m"))
        .agg(F.countDistinct("patient_uuid").alias("n"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[(r.drug, r.m)]
        if r.n <= 100:
            assert got == r.n
        else:
            assert math.fabs(got - r.n) <= 0.05 * r.n


def test_sketch_alone_stays_within_five_percent(spark):
    parsed = prescriptions.parse_dates(read_table(spark, data_dir("sf0.1"), "prescriptions"))
    sketch = {(r.drug, r.month_start): r.patients
              for r in prescriptions.distinct_patients_per_drug_month(parsed, exact_below=0).collect()}
    exact = (
        parsed.where("patient_uuid IS NOT NULL AND drug IS NOT NULL AND prescriptiondate IS NOT NULL")
        .groupBy("drug", F.trunc("prescriptiondate", "month").alias("m"))
        .agg(F.countDistinct("patient_uuid").alias("n"))
        .collect()
    )
    for r in exact:
        assert math.fabs(sketch[(r.drug, r.m)] - r.n) <= max(0.05 * r.n, 1)
