"""Physical plans keep the shapes that matter at scale."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronicle.plans import claims, parking, prescriptions
from chronicle.sources.tables import read_tables
from chronicle.streaming.common import stored_totals
from tests.compare import data_dir

# Plans as they are made without sizes seen at run time and without broadcasts by guess.
PLAIN = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_push_filters_and_prune_columns(spark):
    folder = data_dir("sf0.01")
    plan = _plan(prescriptions.rx_late_refills(spark, folder))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(patient_uuid)" in pushed and "IsNotNull(drug)" in pushed
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "dosage" not in read_schema and "mg" not in read_schema


def test_no_python_or_nested_loops_in_reports(spark):
    folder = data_dir("sf0.01")
    for report in [
        parking.parking_global_running,
        prescriptions.rx_running_usage,
        prescriptions.rx_followed_dose,
        prescriptions.rx_any_followed_total,
        claims.claims_versions,
        claims.claims_overlay,
    ]:
        plan = _plan(report(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "NestedLoopJoin" not in plan, report.__name__


def test_global_running_windows_over_periods_not_readings(spark):
    plan = _plan(parking.period_running_totals(*read_tables(spark, data_dir("sf0.01"), "station", "parking_info")))
    # The only single-partition exchange feeds the window over period totals,
    # which sits above an aggregate, never directly above the readings scan.
    assert "SinglePartition" in plan
    window_part = plan.split("Window [")[1]
    assert "HashAggregate" in window_part.split("Exchange SinglePartition")[1].split("Exchange")[0] \
        or "HashAggregate" in window_part


def test_global_running_shuffles_no_readings(spark):
    """Also with a limit for broadcasts that only the stations and the periods keep."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)
    try:
        station, readings = read_tables(spark, data_dir("sf0.01"), "station", "parking_info")
        for report in (parking.global_running_from_feeds(station, readings),
                       parking.global_running(parking.enrich(station, readings))):
            plan = _plan(report)
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_current_state_is_an_aggregate_not_a_window(spark):
    plan = _plan(claims.claims_current_totals(spark, data_dir("sf0.01")))
    assert "Window" not in plan
    assert "partial_max" in plan


def _shuffles(spark, report) -> int:
    """Shuffles by key of a report whose tables are too large to broadcast; a reused one counts once."""
    for name, value in PLAIN.items():
        spark.conf.set(name, value)
    try:
        lines = _plan(report()).splitlines()
        return sum("Exchange hashpartitioning" in line and "ReusedExchange" not in line for line in lines)
    finally:
        for name in PLAIN:
            spark.conf.unset(name)


def test_running_usage_shuffles_fills_once(spark):
    # The fills, and the daily totals to their window and back.
    assert _shuffles(spark, lambda: prescriptions.rx_running_usage(spark, data_dir("sf0.01"))) == 3


def test_followed_running_dose_shuffles_no_fills_to_their_dates(spark):
    # The dose groups, and the daily totals to be summed, to their window and back.
    assert _shuffles(spark, lambda: prescriptions.rx_followed_running_dose(spark, data_dir("sf0.01"))) == 4


def test_stored_totals_are_shuffled_once(spark, tmp_path):
    schema = StructType.fromDDL("patient string, day date, drug string, dose long")
    spark.sql("SELECT 'p' patient, DATE '2021-01-01' day, 'A' drug, 5L dose, 's' stream, 0L batch").write.parquet(f"{tmp_path}/t")

    def report():
        keys = ["patient", "day", "drug"]
        totals = stored_totals(spark, f"{tmp_path}/t", schema, keys, ["patient", "day"])
        return totals.groupBy(*keys).agg(F.sum("dose").alias("dose")).groupBy("patient", "day").agg(F.sum("dose"))

    assert _shuffles(spark, report) == 1
    assert [r[2] for r in report().collect()] == [5]
