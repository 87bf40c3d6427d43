"""Drugs that a patient holds at the same time, for interaction review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronicle.plans.prescriptions import DATE, DRUG, P, parse_dates
from chronicle.sources.tables import read_table

# Supplies are cut at multiples of this many days, so that those of one patient meet in many small groups.
STRETCH_DAYS = 100


def supply_periods(parsed: DataFrame) -> DataFrame:
    """``(patient, drug, first_day, last_day)``: the merged days on which a patient is supplied with a drug.

    Days are numbers since 1970. A fill covers ``quantity / dosage`` whole days
    from its date on. Drug names are compared without outer blanks and in lower case.
    Fills without patient, drug or date, and those that cover no day, are left out.

    Of fills on one day only the longest counts, which combines before the
    shuffle: an account with very many fills has at most one row for each drug and day
    in the window that merges them.
    """
    days = F.expr("quantity div dosage")
    longest = (
        parsed.where("quantity >= 1 and dosage >= 1 and quantity >= dosage")
        .where(F.col(P).isNotNull() & F.col(DRUG).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(P, F.lower(F.trim(DRUG)).alias(DRUG), F.unix_date(DATE).cast("long").alias("first_day"))
        .agg(F.max(days).alias("days"))
        .withColumn("last_day", F.col("first_day") + F.col("days") - 1)
    )
    order = Window.partitionBy(P, DRUG).orderBy("first_day")
    reached = F.max("last_day").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = longest.withColumn("gap", F.coalesce(F.col("first_day") > reached + 1, F.lit(True)).cast("int"))
    return (
        starts.withColumn("period", F.sum("gap").over(order))
        .groupBy(P, DRUG, "period")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("period")
    )


def overlapping_drugs(parsed: DataFrame) -> DataFrame:
    """``(drug_a, drug_b, patients, shared_days)`` for every two drugs that a patient holds on the same day.

    ``patients`` counts them and ``shared_days`` the pairs of patient and day.
    Periods are cut into stretches of fixed days and joined on patient and
    stretch, so that no patient's whole history is paired in one task.
    """
    stretch = F.expr(f"explode(sequence(floor(first_day / {STRETCH_DAYS}), floor(last_day / {STRETCH_DAYS})))")
    pieces = supply_periods(parsed).select("*", stretch.alias("stretch")).select(
        P, DRUG, "stretch",
        F.greatest("first_day", F.col("stretch") * STRETCH_DAYS).alias("first_day"),
        F.least("last_day", F.col("stretch") * STRETCH_DAYS + STRETCH_DAYS - 1).alias("last_day"),
    )
    other = pieces.select(
        P, "stretch", F.col(DRUG).alias("drug_b"), F.col("first_day").alias("from_b"), F.col("last_day").alias("to_b")
    )
    shared = F.least("last_day", "to_b") - F.greatest("first_day", "from_b") + 1
    return (
        pieces.withColumnRenamed(DRUG, "drug_a").join(other, [P, "stretch"])
        .where((F.col("drug_a") < F.col("drug_b")) & (shared > 0))
        .groupBy("drug_a", "drug_b", P).agg(F.sum(shared).alias("days"))
        .groupBy("drug_a", "drug_b").agg(F.count("*").alias("patients"), F.sum("days").alias("shared_days"))
    )


def rx_overlapping_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of drugs held at the same time, with their patients and days."""
    return overlapping_drugs(parse_dates(read_table(spark, folder, "prescriptions")))


OVERLAPPING_DRUGS_SQL = """
WITH fills AS (
  SELECT patient_uuid, lower(trim(drug, ' ')) AS drug, quantity // dosage AS days,
         CASE WHEN regexp_full_match(prescriptiondate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(prescriptiondate, '%d/%m/%Y') AS DATE) END AS day
  FROM prescriptions WHERE quantity >= 1 AND dosage >= 1
),
covered AS (
  SELECT DISTINCT patient_uuid, drug, unnest(range(date_diff('day', DATE '1970-01-01', day),
                                                   date_diff('day', DATE '1970-01-01', day) + days)) AS day
  FROM fills WHERE patient_uuid IS NOT NULL AND drug IS NOT NULL AND day IS NOT NULL
)
SELECT a.drug AS drug_a, b.drug AS drug_b, COUNT(DISTINCT a.patient_uuid) AS patients, COUNT(*) AS shared_days
FROM covered a JOIN covered b ON a.patient_uuid = b.patient_uuid AND a.day = b.day AND a.drug < b.drug
GROUP BY ALL"""
