"""Streaming parking jobs: per-station monthly totals and the all-station running total.

Readings stream in; stations are a static table joined to every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from chronicle.plans import parking
from chronicle.streaming.common import (
    feed_stream,
    store_result,
    store_rows,
    store_totals,
    stored_result,
    stored_rows,
    stored_totals,
)

MONTH_KEYS = ["station_id", "year", "month"]
MONTHLY_SCHEMA = StructType(
    [
        StructField("station_id", LongType(), True),
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("readings", LongType(), True),
        StructField("total_cars", LongType(), True),
    ]
)
OBSERVATION_SCHEMA = StructType(
    [
        StructField("station_name", StringType(), True),
        StructField(parking.CARS, IntegerType(), True),
        StructField("year", IntegerType(), True),
        StructField("month", IntegerType(), True),
    ]
)


def run_monthly_totals(
    spark: SparkSession,
    station: DataFrame,
    readings_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    text: bool = False,
) -> StreamingQuery:
    """Keep readings and cars per (station_id, year, month) up to date at ``output``."""
    readings = feed_stream(spark, readings_folder, "parking_info", files_per_batch, text)
    totals = parking.enrich(station, readings).groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(parking.CARS).cast("bigint").alias("total_cars")
    )
    query = store_totals(totals, output, checkpoint, "parking_monthly_totals")
    query.awaitTermination()
    return query


def read_monthly_totals(spark: SparkSession, output: str) -> DataFrame:
    """Readings and cars per (station_id, year, month) as stored by ``run_monthly_totals``."""
    totals = stored_totals(spark, output, MONTHLY_SCHEMA, MONTH_KEYS)
    return totals.groupBy(*MONTH_KEYS).agg(*[F.sum(c).alias(c) for c in ("readings", "total_cars")])


def run_running_total(
    spark: SparkSession,
    station: DataFrame,
    readings_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    text: bool = False,
) -> StreamingQuery:
    """Store enriched readings and write every reading's running total after the run.

    A late reading for an old month changes the running total of every later
    month, so the totals are written anew once the run has taken in all files.
    """
    readings = feed_stream(spark, readings_folder, "parking_info", files_per_batch, text)
    enriched = parking.enrich(station, readings).select(*OBSERVATION_SCHEMA.fieldNames())
    query = store_rows(enriched, f"{output}/observations", checkpoint, "parking_running_total")
    query.awaitTermination()
    stored = stored_rows(spark, f"{output}/observations", OBSERVATION_SCHEMA)
    store_result(parking.global_running(stored), f"{output}/result")
    return query


def read_running_total(spark: SparkSession, output: str) -> DataFrame:
    """Every stored reading with the all-station running total through its month."""
    return stored_result(spark, f"{output}/result")
