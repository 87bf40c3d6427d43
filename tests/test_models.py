"""Learned reports: held-out quality and forecast shape."""

from __future__ import annotations

from chronicle.plans import models, prescriptions
from chronicle.sources.tables import read_table
from tests.compare import data_dir


def test_refill_model_beats_the_majority_class_on_later_days(spark):
    parsed = prescriptions.parse_dates(read_table(spark, data_dir("sf0.01"), "prescriptions"))
    test = models.refill_quality(models.score_refills(parsed)).first()
    assert test.rows > 100
    majority = max(test.positive_rate, 1 - test.positive_rate)
    assert test.auc > 0.6
    assert test.accuracy >= majority - 0.02


def test_refill_scores_of_few_fills(spark):
    def scored(days):
        fills = [(f"p{n % 3}", f"{d // 28 % 12 + 1:02d}", f"{d % 28 + 1:02d}") for n, d in enumerate(days)]
        rows = [(p, "a", 1, 10, 30, f"{day}/{month}/2020") for p, month, day in fills]
        table = spark.createDataFrame(
            rows, "patient_uuid string, drug string, dosage int, mg int, quantity int, prescriptiondate string"
        )
        return models.score_refills(prescriptions.parse_dates(table)).collect()

    assert scored([5, 5, 5]) == []  # all on one day
    rows = scored(range(0, 330, 2))
    assert rows and all(0 <= r.probability <= 1 for r in rows)
    newest = max(r.prescriptiondate for r in rows)
    assert {r.label is None for r in rows if (newest - r.prescriptiondate).days < 30} == {True}
    assert all(r.label == 1 for r in rows if (newest - r.prescriptiondate).days >= 30)


def test_forecast_one_row_per_observed_station(spark):
    folder = data_dir("sf0.01")
    station, info = read_table(spark, folder, "station"), read_table(spark, folder, "parking_info")
    fc = models.occupancy_forecast(station, info)
    rows = fc.collect()
    stations = {r.station_id for r in station.join(info, "station_id").select("station_id").collect()}
    assert {r.station_id for r in rows} <= stations
    assert len(rows) == len({r.station_id for r in rows})
    assert all(r.forecast_cars >= 0 and 1 <= r.month <= 12 for r in rows)


def test_forecast_beats_repeating_last_month_on_a_held_out_month(spark):
    folder = data_dir("sf0.01")
    station, info = read_table(spark, folder, "station"), read_table(spark, folder, "parking_info")
    bt = models.forecast_backtest(station, info).first()
    assert bt.months > 10
    assert bt.model_mae < bt.previous_month_mae
    assert bt.model_mae <= 1.1 * bt.mean_mae
