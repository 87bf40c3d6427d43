"""How long patients stay on a drug without a refill, and in which order they take up drugs."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronicle.plans.prescriptions import DATE, DRUG, P, parse_dates
from chronicle.sources.tables import read_table


def _used(parsed: DataFrame) -> DataFrame:
    """Fills with a patient, a drug and a date; drug names without outer blanks and in lower case."""
    return parsed.select(P, F.lower(F.trim(DRUG)).alias(DRUG), DATE).dropna()


def refill_survival(parsed: DataFrame) -> DataFrame:
    """``(drug, days, at_risk, refilled, share_without_refill)``: the product-limit estimate per drug.

    Each patient counts once per drug, from the first date to the next later
    one. Without a next date, the patient is watched until the last date of all
    fills and then leaves the count unfinished. There is a row for each number
    of days after which someone refilled.

    A patient's dates of a drug are combined before the shuffle, so an account
    with very many fills sends each day once. Windows run over one row per drug and
    number of days.
    """
    used = _used(parsed)
    last = used.agg(F.max(DATE)).scalar()
    dates = used.groupBy(P, DRUG).agg(F.array_sort(F.collect_set(DATE)).alias("dates"))
    refill = F.get("dates", F.lit(1))
    watched = dates.select(
        DRUG, F.datediff(F.coalesce(refill, last), F.get("dates", F.lit(0))).alias("days"), refill.isNotNull().alias("refilled")
    )
    ended = watched.groupBy(DRUG, "days").agg(F.count("*").alias("ended"), F.count_if("refilled").alias("refilled"))
    later = Window.partitionBy(DRUG).orderBy(F.desc("days"))
    earlier = Window.partitionBy(DRUG).orderBy("days")
    return (
        ended.withColumn("at_risk", F.sum("ended").over(later))
        .where("refilled > 0")
        .withColumn("share_without_refill", F.product(1 - F.col("refilled") / F.col("at_risk")).over(earlier))
        .select(DRUG, "days", "at_risk", "refilled", "share_without_refill")
    )


def drug_sequences(parsed: DataFrame, share: float = 0.002, least: int = 2) -> DataFrame:
    """``(drugs, patients)``: lists of drugs that patients take up one after the other.

    A patient takes up a drug on the first date of it. Each drug of a list is taken
    up on a later day than the one before it; others may come between. Lists
    count that at least ``least`` patients follow, and at least ``share`` of
    all patients.

    The drugs of one day form one step, and Spark's PrefixSpan finds the
    frequent orders of steps.
    """
    spark = parsed.sparkSession
    taken = _used(parsed).groupBy(P, DRUG).agg(F.min(DATE).alias(DATE))
    steps = taken.groupBy(P, DATE).agg(F.collect_list(DRUG).alias("drugs"))
    courses = steps.groupBy(P).agg(F.array_sort(F.collect_list(F.struct(DATE, "drugs"))).alias("steps"))
    courses = courses.select(F.col("steps.drugs").alias("sequence"))
    # No list is longer than the largest number of drugs that a patient takes up.
    patients, longest = courses.agg(F.count("*"), F.max(F.size(F.flatten("sequence")))).first()
    if not patients:
        return spark.createDataFrame([], "drugs array<string>, patients long")
    needed = max(least, math.ceil(share * patients))
    # Half a patient less, so that rounding never asks for one more.
    found = PrefixSpan(
        minSupport=min(1.0, (needed - 0.5) / patients), maxPatternLength=longest
    ).findFrequentSequentialPatterns(courses)
    single = F.forall("sequence", lambda step: F.size(step) == 1)
    return found.where((F.size("sequence") > 1) & single & (F.col("freq") >= needed)).select(
        F.flatten("sequence").alias("drugs"), F.col("freq").alias("patients")
    )


REFILL_SURVIVAL_SQL = """
WITH used AS (
  SELECT DISTINCT patient_uuid AS p, lower(trim(drug)) AS drug, d FROM (
    SELECT *, CASE WHEN regexp_full_match(prescriptiondate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   THEN try_strptime(prescriptiondate, '%d/%m/%Y')::DATE END AS d
    FROM prescriptions)
  WHERE p IS NOT NULL AND drug IS NOT NULL AND d IS NOT NULL
), ordered AS (
  SELECT *, lead(d) OVER follows AS refill, row_number() OVER follows AS place
  FROM used WINDOW follows AS (PARTITION BY p, drug ORDER BY d)
), spans AS (
  SELECT drug, refill, coalesce(refill, (SELECT max(d) FROM used)) - d AS days FROM ordered WHERE place = 1
), events AS (
  SELECT drug, days, count(*) AS refilled FROM spans WHERE refill IS NOT NULL GROUP BY ALL
), risks AS (
  SELECT e.*, (SELECT count(*) FROM spans s WHERE s.drug = e.drug AND s.days >= e.days) AS at_risk FROM events e
)
SELECT drug, days::INT AS days, at_risk, refilled,
       product(1 - refilled / at_risk) OVER (PARTITION BY drug ORDER BY days) AS share_without_refill
FROM risks
"""


def rx_refill_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per drug, the share of patients still without a refill after each number of days."""
    return refill_survival(parse_dates(read_table(spark, folder, "prescriptions")))


def rx_drug_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Common orders in which patients take up drugs."""
    return drug_sequences(parse_dates(read_table(spark, folder, "prescriptions")))
