"""Validation outputs: rows set aside for review, written to a quarantine folder.

Each check is a filter or an anti-join over one feed; its rows are written
as Parquet below the shared folder and the returned DataFrame reads them
back, so later steps see exactly what was quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronicle.plans import claims, parking, prescriptions
from chronicle.sources.tables import read_table
from chronicle.storage import fresh_folder


def write_quarantine(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to ``folder`` (which must not exist) and read them back."""
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def parking_invalid_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose year or month cannot name a calendar month."""
    rows = parking.invalid_periods(read_table(spark, folder, "parking_info"))
    return write_quarantine(spark, rows, fresh_folder(spark, "quarantine", "invalid_periods"))


def parking_orphan_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a NULL or unknown station."""
    rows = parking.orphan_observations(
        read_table(spark, folder, "station"), read_table(spark, folder, "parking_info")
    )
    return write_quarantine(spark, rows, fresh_folder(spark, "quarantine", "orphan_observations"))


def rx_unparsable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Fills whose date text is present but invalid."""
    rows = prescriptions.unparsable_dates(read_table(spark, folder, "prescriptions"))
    return write_quarantine(spark, rows, fresh_folder(spark, "quarantine", "unparsable_dates"))


def claims_orphan_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions that match no base claim line."""
    rows = claims.orphan_revisions(
        read_table(spark, folder, "claims"), read_table(spark, folder, "claims_revision")
    )
    return write_quarantine(spark, rows, fresh_folder(spark, "quarantine", "orphan_revisions"))
