"""Reports over the daily car counts of parking stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronicle.sources.tables import read_table


def unusual_months(counts: DataFrame, spreads: float = 5) -> DataFrame:
    """``(station_id, month, cars, usual_cars)`` for months far from the station's usual total.

    ``usual_cars`` is the median of the station's monthly totals, and the spread
    the median distance from it. A month is reported if it is more than
    ``spreads`` times the spread away. Both medians hardly move with the unusual months
    themselves. Repeated rows count once, and days without a count are left out.

    Days are summed before the windows, which hold one row per month of a station.
    """
    monthly = (
        counts.where("cars is not null")
        .groupBy("station_id", "day").agg(F.max("cars").alias("cars"))
        .groupBy("station_id", F.trunc("day", "month").alias("month")).agg(F.sum("cars").alias("cars"))
    )
    station = Window.partitionBy("station_id")
    distance = F.abs(F.col("cars") - F.col("usual_cars"))
    return (
        monthly.withColumn("usual_cars", F.median("cars").over(station))
        .withColumn("spread", F.median(distance).over(station))
        .where(distance > spreads * F.col("spread"))
        .select("station_id", "month", "cars", "usual_cars")
    )


UNUSUAL_MONTHS_SQL = """
WITH monthly AS (
  SELECT station_id, date_trunc('month', day)::DATE AS month, sum(cars)::BIGINT AS cars
  FROM (SELECT DISTINCT station_id, day, cars FROM parking_daily WHERE cars IS NOT NULL) GROUP BY ALL
), usual AS (
  SELECT station_id, median(cars)::DOUBLE AS usual_cars FROM monthly GROUP BY ALL
), spreads AS (
  SELECT station_id, median(abs(cars - usual_cars)) AS spread FROM monthly JOIN usual USING (station_id) GROUP BY ALL
)
SELECT station_id, month, cars, usual_cars
FROM monthly JOIN usual USING (station_id) JOIN spreads USING (station_id)
WHERE abs(cars - usual_cars) > 5 * spread
"""


def parking_unusual_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a station had far more or fewer cars than usual."""
    return unusual_months(read_table(spark, folder, "parking_daily"))
