"""Whole batch jobs: ingest text feeds, write intermediate tables, write results.

Each job reads its comma-separated feeds with declared schemas and checked
headers, writes the cleaned input as a Parquet table, computes its report
from that written table (which also cuts the lineage back to the text scan)
and writes the result to ``output_dir``. The returned DataFrame reads the
written result. ``output_dir`` must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronicle.plans import claims as claims_plans
from chronicle.plans import parking, prescriptions
from chronicle.operators.versioning import stack_revisions
from chronicle.sources.csv import read_claims_revision_csv, read_csv_checked


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_parking_job(
    spark: SparkSession, station_path: str, parking_path: str, output_dir: str
) -> DataFrame:
    """Stations and readings -> enriched table -> every reading with the all-station running total."""
    station = read_csv_checked(spark, station_path, "station")
    readings = read_csv_checked(spark, parking_path, "parking_info")
    enriched = _write_and_read(
        spark, parking.enrich(station, readings), f"{output_dir}/enriched"
    )
    return _write_and_read(spark, parking.global_running(enriched), f"{output_dir}/result")


def run_prescription_job(spark: SparkSession, fills_path: str, output_dir: str) -> DataFrame:
    """Fills -> table with parsed dates -> distinct fills with each patient's running usage."""
    fills = read_csv_checked(spark, fills_path, "prescriptions")
    parsed = _write_and_read(spark, prescriptions.parse_dates(fills), f"{output_dir}/fills")
    result = prescriptions.running_usage(parsed, [prescriptions.P])
    return _write_and_read(spark, result, f"{output_dir}/result")


def run_claims_job(
    spark: SparkSession, claims_path: str, revisions_path: str, output_dir: str
) -> DataFrame:
    """Base lines and revisions -> stacked history table -> versions with the current-version flag."""
    claims = read_csv_checked(spark, claims_path, "claims")
    revisions = read_claims_revision_csv(spark, revisions_path)
    stacked = _write_and_read(
        spark, stack_revisions(claims, revisions), f"{output_dir}/history"
    )
    result = claims_plans.versions_of_stacked(stacked, latest_only=False)
    return _write_and_read(spark, result, f"{output_dir}/result")
