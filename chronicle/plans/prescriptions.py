"""Prescription fill reports: running usage, first fills, refill gaps, follow-up rules.

Fill dates arrive as ``dd/MM/yyyy`` text; reports parse them strictly and
treat anything else as a NULL date. Usage is ``mg * quantity`` and dose is
``mg * dosage``, both in 64-bit integers.

Patients are skewed: one account can hold a large share of all fills. No
report windows over raw fills of a patient. Fills are first reduced to
distinct (patient, ..., date) tuples or per-day totals with map-side
combining, so a window partition holds at most one row per day of a
patient and a join back restores row detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronicle.functions.dates import parse_day_month_year
from chronicle.functions.keys import null_safe_key
from chronicle.functions.measures import product64
from chronicle.operators.running import running_sum
from chronicle.operators.sequences import (
    anchored_windows,
    flag_first,
    follow_up_keys,
    gaps_to_next,
    next_in_sequence,
    split_episodes,
)
from chronicle.sources.tables import read_table
from chronicle.storage import stored

P, DRUG, DATE = "patient_uuid", "drug", "prescriptiondate"
FOLLOW_UP_DAYS = 30


def parse_dates(fills: DataFrame) -> DataFrame:
    """Replace the date text with the strictly parsed date (NULL when not a valid dd/MM/yyyy date)."""
    return fills.withColumn(DATE, parse_day_month_year(DATE))


def with_usage(fills: DataFrame) -> DataFrame:
    """Add ``usage`` = mg * quantity (64-bit; NULL when a factor is NULL)."""
    return fills.withColumn("usage", product64("mg", "quantity"))


def with_dose(fills: DataFrame) -> DataFrame:
    """Add ``dose`` = mg * dosage (64-bit; NULL when a factor is NULL)."""
    return fills.withColumn("dose", product64("mg", "dosage"))


# A fill as the usage reports count it: repeats of these five columns count once.
TUPLE = [P, DRUG, DATE, "mg", "quantity"]


def running_usage(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (patient, drug, date, mg, quantity) fills with the running usage over ``keys`` by date."""
    out = running_sum(
        with_usage(parsed.select(*TUPLE)), "usage", "cumulative_total_usage", keys, [DATE],
        distinct_on=TUPLE,
    )
    return out.select(*TUPLE, "cumulative_total_usage")


def first_30_days_usage(parsed: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Running usage per patient and drug counting only fills in the patient's first ``days`` days.

    Whether a fill counts depends only on its patient and date, so the rule
    is applied to the per-(patient, drug, date) step totals: each patient's
    start date comes from those steps, never from a join over raw fills.
    """

    def count_early(steps: DataFrame) -> DataFrame:
        start = steps.groupBy(P).agg(F.min(DATE).alias("_start"))
        start = start.select(null_safe_key(P).alias("_pk"), "_start")
        since = F.datediff(F.col(DATE), F.col("_start"))
        early = since.isNotNull() & (since >= 0) & (since < days)
        return (
            steps.withColumn("_pk", null_safe_key(P))
            .join(start, "_pk", "left")
            .withColumn("_step", F.when(early, F.col("_step")).otherwise(F.lit(0).cast("bigint")))
            .drop("_pk", "_start")
        )

    out = running_sum(
        with_usage(parsed.select(*TUPLE)), "usage", "cumulative_total_usage", [P, DRUG], [DATE],
        distinct_on=TUPLE, adjust_steps=count_early,
    )
    return out.select(*TUPLE, "cumulative_total_usage")


def first_fill_flags(fills: DataFrame, date_col: str, nulls_first: bool) -> DataFrame:
    """Distinct (patient, drug, date) with a flag on each pair's first date."""
    triples = fills.select(P, DRUG, date_col).distinct()
    return flag_first(triples, [P, DRUG], date_col, "flag", nulls_first=nulls_first)


def days_to_next(parsed: DataFrame) -> DataFrame:
    """Distinct (patient, drug, date) with days to the next fill of that drug (0 for last or NULL)."""
    triples = parsed.select(P, DRUG, DATE).distinct()
    return gaps_to_next(triples, [P, DRUG], DATE, "daysdiff")


def daily_usage(parsed: DataFrame) -> DataFrame:
    """Usage per patient, drug and date, every row counted."""
    return with_usage(parsed).groupBy(P, DRUG, DATE).agg(F.sum("usage").alias("total_usage"))


def daily_usage_running_dose(parsed: DataFrame) -> DataFrame:
    """Usage per patient, drug and date, with the patient's running dose across drugs."""
    g = with_dose(with_usage(parsed)).groupBy(P, DRUG, DATE).agg(
        F.sum("usage").alias("total_usage"), F.sum("dose").alias("_dose")
    )
    out = running_sum(g, "_dose", "cumulative_total", [P], [DATE])
    return out.select(P, DRUG, DATE, "total_usage", "cumulative_total")


def period_dose(parsed: DataFrame, month: bool) -> DataFrame:
    """Dose per patient, drug, dosage, mg and day (or calendar month); NULL for the undated group."""
    bucket = F.trunc(F.col(DATE), "month") if month else F.col(DATE)
    rows = with_dose(parsed).withColumn("month_start", bucket)
    dated_dose = F.when(F.col("month_start").isNotNull(), F.col("dose"))
    return rows.groupBy(P, DRUG, "dosage", "mg", "month_start").agg(
        F.sum(dated_dose).alias("total_dosage")
    )


def patient_daily_dose(parsed: DataFrame) -> DataFrame:
    """Dose per patient and date across drugs."""
    return with_dose(parsed).groupBy(P, DATE).agg(F.sum("dose").alias("total_dose"))


def followed_dose(parsed: DataFrame, keys: list[str], days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Dose of fills followed 1..``days`` days later by another fill of the same ``keys``.

    Doses are totalled per (patient, date, drug, dosage, mg) before anything is
    shuffled by another key; the dates that decide the follow-up come from those
    totals.
    """
    dated = with_dose(parsed)
    for k in [*keys, DATE]:
        dated = dated.where(F.col(k).isNotNull())
    groups = dated.groupBy(P, DATE, DRUG, "dosage", "mg").agg(F.sum("dose").alias("total_dose"))
    followed = follow_up_keys(groups, keys, DATE, days)
    return groups.join(followed, [*keys, DATE], "left_semi").select(
        P, DATE, "total_dose", DRUG, "dosage", "mg"
    )


def followed_dates(parsed: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Dates that some fill of any patient follows 1..``days`` days later (table-wide rule)."""
    return follow_up_keys(parsed, [], DATE, days)


def _daily_dose(parsed: DataFrame) -> DataFrame:
    return with_dose(parsed).where(F.col(DATE).isNotNull()).groupBy(DATE).agg(
        F.sum("dose").alias("_dose")
    )


def any_followed_total(parsed: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """One row: total dose of fills followed 1..``days`` days later by any fill.

    One pass over the fills totals the dose per date; the follow-up rule and the
    final sum run over those dates only.
    """
    following = F.lead(DATE).over(Window.orderBy(DATE))
    gaps = _daily_dose(parsed).withColumn("_gap", F.datediff(following, DATE))
    kept = gaps.where(F.col("_gap") <= days)
    return kept.agg(F.sum("_dose").cast("bigint").alias("total_dosage"))


def with_followed_total(parsed: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Every fill with the table-wide followed-dose total attached.

    The total is exactly one row, so broadcasting it is bounded by
    construction.
    """
    total = any_followed_total(parsed, days)
    return parsed.select(P, DRUG, "dosage", "mg", DATE).crossJoin(F.broadcast(total))


def followed_running_dose(parsed: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Running dose per patient over fills that any fill follows 1..``days`` days later.

    The followed dates are as few as the calendar's. Written first, they are seen to be
    small, and no fill is shuffled to find its date among them. The dose groups are
    written too, as their running total reads them twice.
    """
    followed = stored(followed_dates(parsed, days).coalesce(1), "followed_dates")
    dated = with_dose(parsed).join(followed, DATE, "left_semi")
    kept = stored(dated.groupBy(P, DRUG, "mg", "dosage", DATE).agg(F.sum("dose").alias("_dose")), "dose_groups")
    out = running_sum(kept, "_dose", "cumulative_total", [P], [DATE])
    return out.select(P, DRUG, "mg", "dosage", DATE, "cumulative_total")


def _dated_triples(parsed: DataFrame) -> DataFrame:
    return (
        parsed.where(F.col(P).isNotNull() & F.col(DATE).isNotNull())
        .select(P, DRUG, DATE)
        .distinct()
    )


def refill_gaps(parsed: DataFrame) -> DataFrame:
    """Distinct dated (patient, drug, date) with the next date and the gap in days (NULL for last)."""
    t = next_in_sequence(_dated_triples(parsed), [P, DRUG], DATE, "next_date")
    return t.withColumn("gap_days", F.datediff(F.col("next_date"), F.col(DATE)).cast("int"))


def late_refills(parsed: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Fills whose next fill of the same drug comes more than ``days`` days later."""
    g = refill_gaps(parsed.where(F.col(DRUG).isNotNull()))
    return g.where(F.col("gap_days") > days).select(P, DRUG, DATE, "next_date", "gap_days")


def refill_gap_stats(parsed: DataFrame) -> DataFrame:
    """Per drug: number, mean and maximum of refill gaps."""
    g = refill_gaps(parsed).where(F.col("gap_days").isNotNull())
    return g.groupBy(DRUG).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap_days").alias("mean_gap"),
        F.max("gap_days").cast("int").alias("max_gap"),
    )


def refill_gap_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per drug: number of gaps and approximate median and 90th percentile."""
    g = refill_gaps(parsed).where(F.col("gap_days").isNotNull())
    return g.groupBy(DRUG).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap_days", [0.5, 0.9], accuracy).alias("_q"),
    ).select(DRUG, "gaps", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def _daily_fill_totals(parsed: DataFrame, keys: list[str]) -> DataFrame:
    dated = with_usage(parsed)
    for k in [*keys, DATE]:
        dated = dated.where(F.col(k).isNotNull())
    return dated.groupBy(*keys, DATE).agg(
        F.count(F.lit(1)).alias("fills"),
        F.sum("usage").alias("usage"),
        F.count("usage").alias("usage_present"),
    )


def treatment_episodes(parsed: DataFrame, gap_days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per patient and drug, episodes separated by gaps of more than ``gap_days``."""
    daily = _daily_fill_totals(parsed, [P, DRUG])
    ep = split_episodes(daily, [P, DRUG], DATE, gap_days, "episode")
    return ep.groupBy(P, DRUG, "episode").agg(
        F.min(DATE).alias("start_date"),
        F.max(DATE).alias("end_date"),
        F.sum("fills").cast("bigint").alias("fills"),
        F.sum("usage").cast("bigint").alias("total_usage"),
    )


def anchored_30_day_windows(parsed: DataFrame, span_days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Per patient, consecutive ``span_days``-day windows anchored at the first fill after the last window."""
    daily = _daily_fill_totals(parsed, [P])
    return anchored_windows(daily, [P], DATE, span_days, "fills", "usage", "usage_present")


def days_covered(parsed: DataFrame) -> DataFrame:
    """Proportion of days covered per patient and drug, a measure of adherence.

    A fill with a date, ``quantity`` > 0 and ``dosage`` > 0 supplies
    ``max(1, quantity // dosage)`` days starting on its date. Per (patient,
    drug), ``covered_days`` counts the distinct days inside any supply,
    ``period_days`` runs from the first fill to the end of the last supply,
    and ``pdc`` is their ratio. Overlapping supplies are merged, not shifted.

    Supplies are reduced to the longest one per (patient, drug, date) and
    swept in date order: each supply adds the days after the furthest end
    seen so far, so a window partition holds one row per fill day.
    """
    supplied = parsed.where(
        F.col(P).isNotNull() & F.col(DRUG).isNotNull() & F.col(DATE).isNotNull()
        & (F.col("quantity") > 0) & (F.col("dosage") > 0)
    )
    supply = F.greatest(F.floor(F.col("quantity") / F.col("dosage")), F.lit(1)).cast("int")
    daily = supplied.groupBy(P, DRUG, DATE).agg(
        F.count(F.lit(1)).alias("_fills"), F.max(supply).alias("_supply")
    ).withColumn("_end", F.date_add(F.col(DATE), F.col("_supply") - 1))
    w = Window.partitionBy(P, DRUG).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("_end").over(w)
    new_from = F.when(prev_end.isNull(), F.col(DATE)).otherwise(
        F.greatest(F.col(DATE), F.date_add(prev_end, 1))
    )
    swept = daily.withColumn(
        "_new_days", F.greatest(F.datediff(F.col("_end"), new_from) + 1, F.lit(0))
    )
    out = swept.groupBy(P, DRUG).agg(
        F.sum("_fills").cast("bigint").alias("fills"),
        F.sum("_new_days").cast("bigint").alias("covered_days"),
        (F.datediff(F.max("_end"), F.min(DATE)) + 1).cast("bigint").alias("period_days"),
    )
    return out.withColumn("pdc", F.col("covered_days") / F.col("period_days"))


def unparsable_dates(fills: DataFrame) -> DataFrame:
    """Fills whose date text is present but not a valid dd/MM/yyyy date."""
    return fills.where(F.col(DATE).isNotNull() & parse_day_month_year(DATE).isNull())


def duplicate_fills(fills: DataFrame) -> DataFrame:
    """Fills repeated with identical values, with their number of copies."""
    cols = [P, DRUG, DATE, "mg", "quantity", "dosage"]
    return fills.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def patient_drug_summary(parsed: DataFrame) -> DataFrame:
    """Per patient and drug: first and last dates, fills and total usage."""
    return with_usage(parsed).groupBy(P, DRUG).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).alias("fills"),
        F.sum("usage").alias("total_usage"),
    )


def drug_daily_usage(parsed: DataFrame) -> DataFrame:
    """Per drug and date: fills, distinct patients and usage.

    Two aggregates instead of a distinct count: totals per (drug, date,
    patient) combine map-side, and the per-(drug, date) step counts the
    non-NULL patients among them. This avoids the row expansion Spark uses
    for a distinct count next to plain aggregates.
    """
    per_patient = with_usage(parsed).groupBy(DRUG, DATE, P).agg(
        F.count(F.lit(1)).alias("_fills"), F.sum("usage").alias("_usage")
    )
    return per_patient.groupBy(DRUG, DATE).agg(
        F.sum("_fills").cast("bigint").alias("fills"),
        F.count(P).alias("patients"),
        F.sum("_usage").alias("total_usage"),
    )


def distinct_patients_per_drug_month(
    parsed: DataFrame, lg_k: int = 14, exact_below: int = 200
) -> DataFrame:
    """Approximate distinct patients per drug and month, exact for small groups.

    Every group gets an estimate from a mergeable HyperLogLog sketch
    (``hll_sketch_agg`` with 2^``lg_k`` buckets: about 0.8% relative error at
    ``lg_k`` 14; sketches of small groups stay small). Groups estimated under
    ``exact_below`` patients -- far above the error band of counts near 100
    -- are recounted exactly from their distinct (drug, month, patient)
    triples, so only small groups pay for an exact count.
    """
    rows = parsed.where(
        F.col(P).isNotNull() & F.col(DRUG).isNotNull() & F.col(DATE).isNotNull()
    ).select(DRUG, F.trunc(F.col(DATE), "month").alias("month_start"), P)
    est = rows.groupBy(DRUG, "month_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(P, lg_k)).alias("patients")
    )
    small = est.where(F.col("patients") < exact_below).select(DRUG, "month_start")
    exact = (
        rows.join(small, [DRUG, "month_start"], "left_semi")
        .distinct()
        .groupBy(DRUG, "month_start")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return (
        est.join(exact, [DRUG, "month_start"], "left")
        .select(DRUG, "month_start", F.coalesce("_exact", "patients").cast("bigint").alias("patients"))
    )


# ---------------------------------------------------------------------------
# Reports over a folder of tables.


def _fills(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prescriptions")


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_dates(_fills(spark, folder))


def rx_parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Fills with their date text parsed."""
    return _parsed(spark, folder)


def rx_running_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fills with each patient's lifetime running usage across drugs."""
    return running_usage(_parsed(spark, folder), [P])


def rx_running_usage_per_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fills with the running usage per patient and drug."""
    return running_usage(_parsed(spark, folder), [P, DRUG])


def rx_first_30_days_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Running usage per patient and drug over the patient's first 30 days."""
    return first_30_days_usage(_parsed(spark, folder))


def rx_first_fill_min(spark: SparkSession, folder: str) -> DataFrame:
    """First fill per patient and drug by smallest date text."""
    return first_fill_flags(_fills(spark, folder), DATE, nulls_first=False)


def rx_first_fill_rank(spark: SparkSession, folder: str) -> DataFrame:
    """First row per patient and drug in date-text order, NULL first."""
    return first_fill_flags(_fills(spark, folder), DATE, nulls_first=True)


def rx_first_fill_chronological(spark: SparkSession, folder: str) -> DataFrame:
    """First fill per patient and drug by calendar date."""
    return first_fill_flags(_parsed(spark, folder), DATE, nulls_first=False)


def rx_days_to_next(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each fill date to the next fill of the same drug."""
    return days_to_next(_parsed(spark, folder))


def rx_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage per patient, drug and date."""
    return daily_usage(_parsed(spark, folder))


def rx_daily_usage_running_dose(spark: SparkSession, folder: str) -> DataFrame:
    """Daily usage with each patient's running dose."""
    return daily_usage_running_dose(_parsed(spark, folder))


def rx_period_dose(spark: SparkSession, folder: str) -> DataFrame:
    """Dose per patient, drug, dosage, mg and day."""
    return period_dose(_parsed(spark, folder), month=False)


def rx_monthly_dose(spark: SparkSession, folder: str) -> DataFrame:
    """Dose per patient, drug, dosage, mg and calendar month."""
    return period_dose(_parsed(spark, folder), month=True)


def rx_patient_daily_dose(spark: SparkSession, folder: str) -> DataFrame:
    """Dose per patient and date."""
    return patient_daily_dose(_parsed(spark, folder))


def rx_followed_dose(spark: SparkSession, folder: str) -> DataFrame:
    """Dose of fills the same patient follows within 1-30 days."""
    return followed_dose(_parsed(spark, folder), [P])


def rx_followed_dose_same_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Dose of fills the same patient follows with the same drug within 1-30 days."""
    return followed_dose(_parsed(spark, folder), [P, DRUG])


def rx_any_followed_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total dose of fills any fill follows within 1-30 days."""
    return any_followed_total(_parsed(spark, folder))


def rx_with_followed_total(spark: SparkSession, folder: str) -> DataFrame:
    """Every fill with the table-wide followed-dose total."""
    return with_followed_total(_parsed(spark, folder))


def rx_followed_running_dose(spark: SparkSession, folder: str) -> DataFrame:
    """Running dose per patient over followed fills."""
    return followed_running_dose(_parsed(spark, folder))


def rx_late_refills(spark: SparkSession, folder: str) -> DataFrame:
    """Fills refilled more than 30 days later."""
    return late_refills(_parsed(spark, folder))


def rx_refill_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Refill gap count, mean and maximum per drug."""
    return refill_gap_stats(_parsed(spark, folder))


def rx_refill_gap_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate refill gap median and 90th percentile per drug."""
    return refill_gap_quantiles(_parsed(spark, folder))


def rx_treatment_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Treatment episodes per patient and drug."""
    return treatment_episodes(_parsed(spark, folder))


def rx_anchored_30_day_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Anchored 30-day windows per patient."""
    return anchored_30_day_windows(_parsed(spark, folder))


def rx_duplicate_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Fills that occur more than once."""
    return duplicate_fills(_fills(spark, folder))


def rx_patient_drug_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First and last dates, fills and usage per patient and drug."""
    return patient_drug_summary(_parsed(spark, folder))


def rx_drug_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Fills, distinct patients and usage per drug and date."""
    return drug_daily_usage(_parsed(spark, folder))


def rx_distinct_patients_per_drug_month_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct patients per drug and month."""
    return distinct_patients_per_drug_month(_parsed(spark, folder))


def rx_proportion_of_days_covered(spark: SparkSession, folder: str) -> DataFrame:
    """Adherence per patient and drug: covered days over the supplied period."""
    return days_covered(_parsed(spark, folder))
