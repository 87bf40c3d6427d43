"""Claim development: how the total of each service month's lines changed as revisions came in.

Reserves are set from these totals: the lines of a month start with what was
billed first and grow or shrink for months afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronicle.operators.versioning import IS_REVISION, KEYS, ORDER, stack_revisions
from chronicle.sources.tables import read_table

# Amounts are summed as exact decimals, so that changes up and down leave no rounding behind.
MONEY = "decimal(38,6)"


def development(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """``(origin_month, as_of_month, lines, total_amt)``: each service month's total at later month ends.

    A claim line belongs to the month of its earliest version. At the end of a
    month it has the amount of its newest version so far (highest order, then
    revision before base, later date, larger amount; versions without an amount don't
    count). There is a row for every month in which one of the lines has a
    version; ``lines`` counts all lines of the origin month and ``total_amt`` is
    NULL while none has an amount. Versions without claim, line or date are left out.

    Versions are reduced to one row for each line and month before any window, which combines
    before the shuffle, so a line with very many versions is no burden to
    one task. The windows then run over months, and totals are sums of changes.
    """
    newest = F.struct(ORDER, IS_REVISION, "date", "line_amt")
    per_month = (
        stack_revisions(claims, revisions)
        .where(F.col("claim").isNotNull() & F.col("line").isNotNull() & F.col("date").isNotNull())
        .groupBy(*KEYS, F.trunc("date", "month").alias("as_of_month"))
        .agg(F.max(F.when(F.col("line_amt").isNotNull(), newest)).alias("newest"))
    )
    line = Window.partitionBy(*KEYS).orderBy("as_of_month")
    so_far = F.max("newest").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.max("newest").over(line.rowsBetween(Window.unboundedPreceding, -1))
    states = per_month.select(
        "as_of_month",
        F.first("as_of_month").over(line).alias("origin_month"),
        so_far["line_amt"].cast(MONEY).alias("now"),
        before["line_amt"].cast(MONEY).alias("earlier"),
    )
    changes = states.groupBy("origin_month", "as_of_month").agg(
        F.count_if(F.col("as_of_month") == F.col("origin_month")).alias("new_lines"),
        F.count_if(F.col("now").isNotNull() & F.col("earlier").isNull()).alias("first_amounts"),
        F.sum(F.coalesce("now", F.lit(0)) - F.coalesce("earlier", F.lit(0))).alias("change"),
    )
    origin = Window.partitionBy("origin_month")
    until = origin.orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "origin_month",
        "as_of_month",
        F.sum("new_lines").over(origin).alias("lines"),
        F.when(F.sum("first_amounts").over(until) > 0, F.sum("change").over(until).cast("double")).alias("total_amt"),
    )


def claims_development(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of each service month's claim lines at the end of every month with a version."""
    return development(read_table(spark, folder, "claims"), read_table(spark, folder, "claims_revision"))


DEVELOPMENT_SQL = """
WITH versions AS (
  SELECT claim, line, date, line_amt, 1 AS revision_order, 0 AS is_revision FROM claims
  UNION ALL
  SELECT claim, line, date, line_amt, revision_order, 1 FROM claims_revision
),
dated AS (
  SELECT *, date_trunc('month', MIN(date) OVER (PARTITION BY claim, line)) AS origin_month
  FROM versions WHERE claim IS NOT NULL AND line IS NOT NULL AND date IS NOT NULL
),
months AS (SELECT DISTINCT origin_month, date_trunc('month', date) AS as_of_month FROM dated),
amounts AS (
  SELECT m.origin_month, m.as_of_month, d.line_amt,
         ROW_NUMBER() OVER (PARTITION BY m.as_of_month, d.claim, d.line
                            ORDER BY d.revision_order DESC NULLS LAST, d.is_revision DESC, d.date DESC,
                                     d.line_amt DESC) AS place
  FROM months m JOIN dated d ON d.origin_month = m.origin_month
                            AND d.date < m.as_of_month + INTERVAL 1 MONTH AND d.line_amt IS NOT NULL
),
totals AS (
  SELECT origin_month, as_of_month, SUM(line_amt) AS total_amt FROM amounts WHERE place = 1 GROUP BY ALL
),
lines AS (SELECT origin_month, COUNT(DISTINCT (claim, line)) AS lines FROM dated GROUP BY ALL)
SELECT CAST(m.origin_month AS DATE) AS origin_month, CAST(m.as_of_month AS DATE) AS as_of_month,
       l.lines, t.total_amt
FROM months m JOIN lines l ON l.origin_month = m.origin_month
LEFT JOIN totals t ON t.origin_month = m.origin_month AND t.as_of_month = m.as_of_month"""
