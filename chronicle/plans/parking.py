"""Parking occupancy reports: stations (dimension) joined with monthly readings (fact).

The enrichment is an inner equi-join on ``station_id``: NULL and unknown
stations drop out, and repeated rows on either side repeat the pair. The
station table is small next to the readings, so the adaptive planner
broadcasts it when its measured size allows and falls back to a sort-merge
join otherwise; three very busy stations are split by the adaptive skew-join
handling. Reports group first and window afterwards, so window partitions
hold one row per period, never one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronicle.functions.months import month_name
from chronicle.operators.joins import anti_join_nullsafe
from chronicle.operators.running import running_sum, step_totals
from chronicle.sources.tables import read_table
from chronicle.storage import stored

CARS = "number_of_cars_parked"
PERIOD = ["year", "month"]


def _period_order() -> list:
    return [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()]


def enrich(station: DataFrame, parking_info: DataFrame) -> DataFrame:
    """Every reading paired with its station row; NULL cars and percent read as 0."""
    return station.join(parking_info, "station_id", "inner").select(
        "station_id",
        "station_name",
        "number_of_spaces",
        "month",
        "year",
        F.coalesce(F.col(CARS), F.lit(0)).cast("int").alias(CARS),
        F.coalesce(F.col("percent_filled"), F.lit(0.0)).cast("double").alias("percent_filled"),
    )


def period_totals(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Total cars per ``keys`` and (year, month)."""
    return enriched.groupBy(*keys, *PERIOD).agg(F.sum(CARS).cast("bigint").alias("total_cars"))


def global_running(enriched: DataFrame) -> DataFrame:
    """Every reading with the all-station running total of cars through the end of its month.

    Periods are totalled first; only the distinct periods meet in the
    table-wide ordered window, and the totals are joined back to readings.
    """
    out = running_sum(enriched, CARS, "cumulative_sum", [], PERIOD)
    return out.select(
        "station_name", CARS, "year", "month", F.col("cumulative_sum").cast("bigint")
    )


def period_running_totals(station: DataFrame, parking_info: DataFrame) -> DataFrame:
    """The running total of all stations' cars by ``_period``, a struct of year and month.

    Readings are totalled per (station, year, month) map-side, times the number
    of rows each station id has (a repeated station row repeats its
    readings), so no raw reading is joined.
    """
    per_station = (
        parking_info.where(F.col("station_id").isNotNull())
        .groupBy("station_id", *PERIOD)
        .agg(F.sum(F.coalesce(F.col(CARS), F.lit(0))).cast("bigint").alias("_cars"))
    )
    copies = station.groupBy("station_id").agg(F.count(F.lit(1)).alias("_copies"))
    steps = (
        per_station.join(copies, "station_id")
        .groupBy(*PERIOD)
        .agg(F.sum(F.col("_cars") * F.col("_copies")).alias("_step"))
    )
    w = Window.orderBy(*_period_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        F.struct(*PERIOD).alias("_period"), F.sum("_step").over(w).cast("bigint").alias("cumulative_sum")
    )


def global_running_from_feeds(station: DataFrame, parking_info: DataFrame) -> DataFrame:
    """``global_running`` computed from the two feeds without joining the readings twice.

    The running totals of the periods are written first. Seen to be small, they are
    broadcast to the readings, which are then not shuffled by month.
    """
    running = stored(period_running_totals(station, parking_info).coalesce(1), "running_totals")
    return (
        enrich(station, parking_info).withColumn("_period", F.struct(*PERIOD))
        .join(running, "_period")
        .select("station_name", CARS, "year", "month", "cumulative_sum")
    )


def running_by_period(enriched: DataFrame) -> DataFrame:
    """Cars per (year, month) across all stations with the running total through each month."""
    steps = step_totals(enriched, CARS, [], PERIOD)
    return steps.select(
        "year",
        "month",
        F.col("_step").cast("bigint").alias("total_cars"),
        F.col("_running").cast("bigint").alias("cumulative_sum"),
    )


def by_month_name(enriched: DataFrame) -> DataFrame:
    """Cars per station name and calendar month, years merged, with the month's English name."""
    g = enriched.groupBy("station_name", "month").agg(F.sum(CARS).cast("bigint").alias("total_cars"))
    return g.orderBy(F.col("month").asc_nulls_first()).select(
        "station_name", "total_cars", month_name("month").alias("month_name")
    )


def _busiest_order() -> list:
    return [
        F.col("total_cars").desc(),
        F.col("station_name").asc_nulls_first(),
        *_period_order(),
    ]


def busiest(enriched: DataFrame) -> DataFrame:
    """Cars per station name, year and month, largest total first."""
    return (
        period_totals(enriched, ["station_name"])
        .orderBy(*_busiest_order())
        .select("station_name", "total_cars", "year", "month")
    )


def busiest_top(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` station-name months with most cars, ranked 1..k.

    Sort plus limit plans as a distributed top-k (each task keeps its own k
    best); only k rows reach the final ranking.
    """
    top = period_totals(enriched, ["station_name"]).orderBy(*_busiest_order()).limit(k)
    w = Window.orderBy(*_busiest_order())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "station_name",
        "total_cars",
        "year",
        "month",
    )


def busiest_month_per_station(enriched: DataFrame) -> DataFrame:
    """For each station name, every (year, month) whose total equals the name's largest total."""
    g = period_totals(enriched, ["station_name"])
    best = g.withColumn("_best", F.max("total_cars").over(Window.partitionBy("station_name")))
    return best.where(F.col("total_cars") == F.col("_best")).select(
        "station_name", "year", "month", "total_cars"
    )


def station_running(enriched: DataFrame, key: str = "station_name") -> DataFrame:
    """Monthly totals per ``key`` with a running sum over that key's months, never reset."""
    g = period_totals(enriched, [key])
    w = Window.partitionBy(key).orderBy(*_period_order()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return g.withColumn("cumulative_sum", F.sum("total_cars").over(w).cast("bigint"))


def station_running_yearly(enriched: DataFrame) -> DataFrame:
    """Monthly totals per station name with a running sum restarting each year."""
    g = period_totals(enriched, ["station_name"])
    w = Window.partitionBy("station_name", "year").orderBy(
        F.col("month").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.select(
        "station_name",
        "year",
        "month",
        "total_cars",
        F.sum("total_cars").over(w).cast("bigint").alias("year_to_date"),
    )


def occupancy_summary(enriched: DataFrame) -> DataFrame:
    """Per station and month: readings, cars and mean occupancy percent."""
    return enriched.groupBy(
        "station_id", "year", "month", "station_name", "number_of_spaces"
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(CARS).cast("bigint").alias("total_cars"),
        F.avg("percent_filled").alias("avg_percent_filled"),
    ).select(
        "station_id",
        "year",
        "month",
        "station_name",
        "number_of_spaces",
        "readings",
        "total_cars",
        "avg_percent_filled",
    )


def percent_filled_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of occupancy per station name.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    combined map-side; its rank error is at most readings / ``accuracy``.
    """
    return enriched.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("percent_filled", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "station_name",
        "readings",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


def like_for_like(enriched: DataFrame) -> DataFrame:
    """Cars of each month and of the same month a year before, over stations with readings in both.

    Returns ``(year, month, stations, total_cars, previous_cars, change_percent)``.
    The year before is the row before in a window over the years of one
    station and calendar month, so the totals are not joined with themselves.
    """
    totals = period_totals(enriched.where(F.col("year").isNotNull() & F.col("month").between(1, 12)), ["station_id"])
    years = Window.partitionBy("station_id", "month").orderBy("year")
    compared = totals.select(
        "*",
        F.lag("total_cars").over(years).alias("previous_cars"),
        F.lag("year").over(years).alias("previous_year"),
    ).where(F.col("previous_year") == F.col("year") - 1)
    change = 100 * (F.col("total_cars") - F.col("previous_cars")) / F.nullif("previous_cars", F.lit(0))
    return compared.groupBy(*PERIOD).agg(
        F.count("*").alias("stations"),
        F.sum("total_cars").alias("total_cars"),
        F.sum("previous_cars").alias("previous_cars"),
    ).withColumn("change_percent", change)


def invalid_periods(parking_info: DataFrame) -> DataFrame:
    """Readings whose year is NULL or whose month is NULL or outside 1..12, with a reason."""
    reason = (
        F.when(F.col("year").isNull(), "null_year")
        .when(F.col("month").isNull(), "null_month")
        .when((F.col("month") < 1) | (F.col("month") > 12), "invalid_month")
    )
    return parking_info.withColumn("reason", reason).where(F.col("reason").isNotNull())


def orphan_observations(station: DataFrame, parking_info: DataFrame) -> DataFrame:
    """Readings whose station is NULL or unknown, with a reason."""
    ids = station.select("station_id").distinct()
    orphans = anti_join_nullsafe(parking_info, ids, ["station_id"])
    return orphans.withColumn(
        "reason",
        F.when(F.col("station_id").isNull(), "null_station").otherwise("unknown_station"),
    )


def stations_without_observations(station: DataFrame, parking_info: DataFrame) -> DataFrame:
    """Distinct station rows whose id has no reading at all."""
    seen = parking_info.select("station_id").where(F.col("station_id").isNotNull()).distinct()
    return station.distinct().join(seen, "station_id", "left_anti").select(
        "station_id", "station_name", "number_of_spaces"
    )


# ---------------------------------------------------------------------------
# Reports over a folder of tables.


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(read_table(spark, folder, "station"), read_table(spark, folder, "parking_info"))


def parking_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Stations joined with their readings."""
    return _enriched(spark, folder)


def parking_global_running(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the all-station running total through its month."""
    return global_running_from_feeds(
        read_table(spark, folder, "station"), read_table(spark, folder, "parking_info")
    )


def parking_global_running_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per (year, month) across stations with the running total."""
    return running_by_period(_enriched(spark, folder))


def parking_by_month_name(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per station name and calendar month with month labels."""
    return by_month_name(_enriched(spark, folder))


def parking_busiest(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per station name, year and month, largest first."""
    return busiest(_enriched(spark, folder))


def parking_busiest_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest station-name months."""
    return busiest_top(_enriched(spark, folder), 20)


def parking_busiest_month_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Each station name's busiest year and month (ties kept)."""
    return busiest_month_per_station(_enriched(spark, folder))


def parking_station_running(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals per station name with a never-reset running sum."""
    return station_running(_enriched(spark, folder), "station_name").select(
        "station_name", "total_cars", "year", "month", "cumulative_sum"
    )


def parking_station_id_running(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals per station id with a never-reset running sum."""
    return station_running(_enriched(spark, folder), "station_id").select(
        "station_id", "year", "month", "total_cars", "cumulative_sum"
    )


def parking_station_running_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals per station name with a year-to-date sum."""
    return station_running_yearly(_enriched(spark, folder))


def parking_occupancy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, cars and mean occupancy per station and month."""
    return occupancy_summary(_enriched(spark, folder))


def parking_percent_filled_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate occupancy median and 90th percentile per station name."""
    return percent_filled_quantiles(_enriched(spark, folder))


def parking_stations_without_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations that never appear in the readings."""
    return stations_without_observations(
        read_table(spark, folder, "station"), read_table(spark, folder, "parking_info")
    )


def parking_like_for_like(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's cars against the same month a year before, over the same stations."""
    return like_for_like(_enriched(spark, folder))
