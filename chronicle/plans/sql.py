"""SQL access: the feeds as named views and the month label as a SQL function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronicle.functions.months import register_month_name_function
from chronicle.sources.tables import read_table
from chronicle.sources.views import register_views

# The station-reading join written the way SQL users write it, with mixed-case
# table and column names; Spark resolves names case-insensitively.
ENRICHED_SQL = """
SELECT s.Station_Id AS station_id,
       s.STATION_NAME AS station_name,
       s.Number_Of_Spaces AS number_of_spaces,
       p.MONTH AS month,
       p.Year AS year,
       COALESCE(p.Number_Of_Cars_Parked, 0) AS number_of_cars_parked,
       COALESCE(p.PERCENT_FILLED, 0.0) AS percent_filled
FROM Station s
JOIN PARKING_INFO p ON s.STATION_ID = p.station_id
"""


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register stations and readings as views and run the enrichment as SQL text."""
    register_views(
        {
            "station": read_table(spark, folder, "station"),
            "parking_info": read_table(spark, folder, "parking_info"),
        }
    )
    return spark.sql(ENRICHED_SQL)


def month_name_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Register the month-label SQL function and label every reading's month from SQL."""
    register_views({"parking_info": read_table(spark, folder, "parking_info")})
    fn = register_month_name_function(spark)
    return spark.sql(f"SELECT month, {fn}(month) AS month_name FROM parking_info")
