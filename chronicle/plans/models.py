"""Learned reports: a monthly parking forecast and a refill-within-30-days classifier.

Features are built with windows over per-month or per-day totals (bounded
per key by the calendar) and the models are Spark ML estimators, whose
fitting is a distributed aggregation over partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronicle.plans import parking, prescriptions
from chronicle.sources.tables import read_table

LAGS = [1, 2, 3, 12]
# Features are deviations from the station's mean over all earlier months, and
# the model predicts the deviation of the month ahead: stations of very
# different size then share one set of coefficients.
FEATURES = [f"dev{k}" for k in LAGS] + ["dev_mean12", "season_sin", "season_cos"]
# L2 penalty: shrinks the adjustments towards the station mean when months
# carry little signal beyond it.
REG_PARAM = 1.0
FORECAST_SCHEMA = (
    "station_id bigint, station_name string, year int, month int, "
    "last_month_cars double, forecast_cars double"
)
SCORES = {"probability": "double", "predicted": "int", "label": "int"}


def monthly_station_totals(enriched: DataFrame) -> DataFrame:
    """Cars per station and valid calendar month, with a month index (year * 12 + month - 1)."""
    valid = enriched.where(
        F.col("year").isNotNull() & F.col("month").between(1, 12)
    )
    return valid.groupBy("station_id", "year", "month").agg(
        F.sum(parking.CARS).cast("double").alias("cars")
    ).withColumn("idx", F.col("year") * 12 + F.col("month") - 1)


def _lag_features(monthly: DataFrame) -> DataFrame:
    # A RANGE frame of exactly one index value picks the total of that earlier
    # month, or NULL when the station has no reading then.
    out = monthly
    for k in LAGS:
        w = Window.partitionBy("station_id").orderBy("idx").rangeBetween(-k, -k)
        out = out.withColumn(f"lag{k}", F.coalesce(F.sum("cars").over(w), F.lit(0.0)))
    trailing = Window.partitionBy("station_id").orderBy("idx").rangeBetween(-12, -1)
    out = out.withColumn("mean12", F.coalesce(F.avg("cars").over(trailing), F.lit(0.0)))
    history = Window.partitionBy("station_id").orderBy("idx").rangeBetween(
        Window.unboundedPreceding, -1
    )
    out = out.withColumn("mean_all", F.coalesce(F.avg("cars").over(history), F.lit(0.0)))
    previous = Window.partitionBy("station_id").orderBy("idx").rangeBetween(-1, -1)
    out = out.withColumn("has_previous", F.count(F.lit(1)).over(previous) > 0)
    for k in LAGS:
        w = Window.partitionBy("station_id").orderBy("idx").rangeBetween(-k, -k)
        seen = F.count("cars").over(w) > 0
        out = out.withColumn(
            f"dev{k}", F.when(seen, F.col(f"lag{k}") - F.col("mean_all")).otherwise(F.lit(0.0))
        )
    out = out.withColumn("dev_mean12", F.col("mean12") - F.col("mean_all"))
    out = out.withColumn("target", F.col("cars") - F.col("mean_all"))
    return out.withColumn(
        "season_sin", F.sin(F.col("month") * F.lit(2 * 3.141592653589793 / 12))
    ).withColumn("season_cos", F.cos(F.col("month") * F.lit(2 * 3.141592653589793 / 12)))


def occupancy_forecast(station: DataFrame, parking_info: DataFrame) -> DataFrame:
    """Forecast each station's cars for the month after its last reading.

    A linear model of the deviation from the station's historical mean, on
    the deviations of the previous three months, of the same month a year
    earlier and of the last twelve months' mean, and on the season, is
    fitted on every station-month that has a previous month; the forecast
    row for each station is built from its latest months.
    """
    monthly = monthly_station_totals(parking.enrich(station, parking_info))
    feats = FEATURES
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    train = (
        assembler.transform(_lag_features(monthly).where("has_previous"))
        .select("features", "target")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        if not train.limit(1).collect():
            # No station has two consecutive months: nothing to learn from.
            return parking_info.sparkSession.createDataFrame([], FORECAST_SCHEMA)
        model = LinearRegression(
            featuresCol="features", labelCol="target", regParam=REG_PARAM, fitIntercept=False
        ).fit(train)
    finally:
        train.unpersist()
    last = monthly.groupBy("station_id").agg(F.max("idx").alias("last_idx"))
    nxt = last.select(
        "station_id",
        (F.col("last_idx") + 1).alias("idx"),
    ).withColumn("year", (F.col("idx") / 12).cast("int")).withColumn(
        "month", (F.col("idx") % 12 + 1).cast("int")
    ).withColumn("cars", F.lit(None).cast("double"))
    with_next = monthly.select("station_id", "year", "month", "cars", "idx").unionByName(nxt)
    target = _lag_features(with_next).join(nxt.select("station_id", "idx"), ["station_id", "idx"])
    pred = model.transform(assembler.transform(target))
    names = station.select("station_id", "station_name").distinct()
    return pred.join(names, "station_id", "left").select(
        "station_id",
        "station_name",
        "year",
        "month",
        F.col("lag1").alias("last_month_cars"),
        F.greatest(F.col("mean_all") + F.col("prediction"), F.lit(0.0)).alias("forecast_cars"),
    )


def forecast_backtest(station: DataFrame, parking_info: DataFrame) -> DataFrame:
    """Hold out the latest month, fit on the months before it, and compare errors.

    Returns one row: the number of held-out station-months and the mean
    absolute error of the model, of repeating the previous month, and of the
    station's mean over the training months.
    """
    monthly = monthly_station_totals(parking.enrich(station, parking_info))
    last = monthly.agg(F.max("idx").alias("_last"))
    feats = _lag_features(monthly).crossJoin(F.broadcast(last))
    names = FEATURES
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    train = (
        assembler.transform(feats.where((F.col("idx") < F.col("_last")) & F.col("has_previous")))
        .select("features", "target")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        model = LinearRegression(
            featuresCol="features", labelCol="target", regParam=REG_PARAM, fitIntercept=False
        ).fit(train)
    finally:
        train.unpersist()
    means = (
        feats.where(F.col("idx") < F.col("_last"))
        .groupBy("station_id")
        .agg(F.avg("cars").alias("_mean"))
    )
    held = assembler.transform(feats.where(F.col("idx") == F.col("_last")))
    pred = model.transform(held).join(means, "station_id", "left")
    return pred.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(
            F.abs(F.greatest(F.col("mean_all") + F.col("prediction"), F.lit(0.0)) - F.col("cars"))
        ).alias("model_mae"),
        F.avg(F.abs(F.col("lag1") - F.col("cars"))).alias("previous_month_mae"),
        F.avg(F.abs(F.coalesce(F.col("_mean"), F.lit(0.0)) - F.col("cars"))).alias("mean_mae"),
    )


def refill_features(parsed: DataFrame, days: int = prescriptions.FOLLOW_UP_DAYS) -> DataFrame:
    """One row per patient and fill day with features and the label "refilled 1..days days later".

    The label is NULL on the last ``days`` days of the data, where it is not yet known.
    """
    P, D = prescriptions.P, prescriptions.DATE
    daily = (
        parsed.where(F.col(P).isNotNull() & F.col(D).isNotNull())
        .groupBy(P, D)
        .agg(
            F.count(F.lit(1)).cast("double").alias("fills"),
            F.countDistinct("drug").cast("double").alias("drugs"),
            F.max(F.col("quantity") / F.greatest(F.col("dosage"), F.lit(1))).alias("supply_days"),
            F.avg("mg").alias("mean_mg"),
        )
    )
    w = Window.partitionBy(P).orderBy(D)
    feats = (
        daily.withColumn("prev_gap", F.datediff(F.col(D), F.lag(D).over(w)).cast("double"))
        .withColumn("next_gap", F.datediff(F.lead(D).over(w), F.col(D)))
        .withColumn("prior_days", (F.row_number().over(w) - 1).cast("double"))
    )
    horizon = parsed.agg(F.max(D).alias("_end"))
    feats = feats.crossJoin(F.broadcast(horizon))
    known = F.datediff(F.col("_end"), F.col(D)) >= days
    return feats.select(
        P,
        D,
        F.coalesce("fills", F.lit(0.0)).alias("fills"),
        F.coalesce("drugs", F.lit(0.0)).alias("drugs"),
        F.coalesce("supply_days", F.lit(0.0)).alias("supply_days"),
        F.coalesce("mean_mg", F.lit(0.0)).alias("mean_mg"),
        F.coalesce("prev_gap", F.lit(-1.0)).alias("prev_gap"),
        F.col("prev_gap").isNull().cast("double").alias("first_day"),
        F.log1p("prior_days").alias("log_prior_days"),
        F.when(known, F.when(F.col("next_gap") <= days, 1.0).otherwise(0.0)).alias("label"),
    )


def score_refills(parsed: DataFrame, days: int = prescriptions.FOLLOW_UP_DAYS) -> DataFrame:
    """Recent fill days with the probability that the patient fills again within ``days`` days.

    Scored are the fill days from the 80th percentile of those with a known
    label onwards, up to the newest ones, whose ``label`` is still NULL. The
    logistic model learns from fill days more than ``days`` days earlier, so
    no training label looks into the scored period. Without such days there is
    nothing to learn from, and the result is empty.
    """
    P, D = prescriptions.P, prescriptions.DATE
    data = refill_features(parsed, days).withColumn("_day", F.unix_date(D))
    cut = data.where("label is not null").approxQuantile("_day", [0.8], 0.001)
    start = cut[0] if cut else float("inf")
    cols = ["fills", "drugs", "supply_days", "mean_mg", "prev_gap", "first_day", "log_prior_days"]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
    # The optimizer passes over the training rows once per iteration; keep the
    # features materialised (memory, spilling to disk) instead of re-deriving them.
    train = assembled.where(F.col("_day") < start - days).select("features", "label")
    train = train.where("label is not null").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not cut or train.isEmpty():
            return parsed.sparkSession.createDataFrame([], parsed.select(P, D).schema).select(
                P, D, *[F.lit(None).cast(kind).alias(c) for c, kind in SCORES.items()]
            )
        model = LogisticRegression(maxIter=25, regParam=0.01).fit(train)
    finally:
        train.unpersist()
    return model.transform(assembled.where(F.col("_day") >= start)).select(
        P,
        D,
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
        F.col("label").cast("int").alias("label"),
    )


def refill_quality(scored: DataFrame) -> DataFrame:
    """One row: the share of refills, accuracy and area under the ROC curve over scored days with a label."""
    known = scored.where("label is not null").withColumn("label", F.col("label").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC")
    return known.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("label").alias("positive_rate"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.lit(evaluator.evaluate(known)).alias("auc"),
    )


def parking_occupancy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-month car forecast per station."""
    return occupancy_forecast(read_table(spark, folder, "station"), read_table(spark, folder, "parking_info"))


def rx_refill_within_30_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Recent fill days with the predicted probability of another fill within 30 days."""
    return score_refills(prescriptions.parse_dates(read_table(spark, folder, "prescriptions")))
