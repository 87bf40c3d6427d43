"""Claim line reports: base lines stacked with revisions, versions, overlays, current state.

A claim line is keyed by (claim, line). Stacking gives base rows order 1 and
keeps every revision. Versions are numbered in pieces, so that neither a claim with
very many lines nor a line with very many versions lies in one task. Current state
and per-claim facts are aggregates (``max`` of ranking structs, counts),
which combine map-side and so do not concentrate a large claim in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.operators.joins import anti_join_nullsafe, left_join_split_nulls
from chronicle.operators.ranking import number_rows
from chronicle.operators.versioning import (
    KEYS,
    ORDER,
    current_state,
    newest_first,
    number_versions,
    stack_revisions,
)
from chronicle.sources.tables import read_table

BASE = ["claim", "line", "date", "line_amt", "fnd_cd"]


def _yes_no(cond) -> F.Column:
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def history(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Base rows with order 1 stacked with all revisions."""
    return stack_revisions(claims, revisions).select(*BASE, ORDER)


def versions(claims: DataFrame, revisions: DataFrame, latest_only: bool) -> DataFrame:
    """Stacked rows numbered newest first per claim line, with a current-version flag.

    ``latest_only=False`` applies the count rule -- 'Y' on every version
    below the line's count, so the oldest row is 'N' -- and ``True`` flags
    version 1 only.
    """
    return versions_of_stacked(stack_revisions(claims, revisions), latest_only)


def versions_of_stacked(stacked: DataFrame, latest_only: bool) -> DataFrame:
    """Versions and flags of already stacked rows (with ``revision_order`` and ``is_revision``)."""
    v = number_versions(stacked, KEYS, newest_first(), "version", None if latest_only else "_n", F.lit(True))
    flag = _yes_no(F.col("version") == 1) if latest_only else _yes_no(F.col("version") < F.col("_n"))
    return v.select(*BASE, "version", flag.alias("current_version_flag"))


def versions_by_date(claims: DataFrame) -> DataFrame:
    """Base lines only, numbered by date newest first; 'Y' on version 1."""
    order = [F.col(c).desc_nulls_last() for c in ["date", "line_amt", "fnd_cd"]]
    v = number_versions(claims.select(*BASE), KEYS, order, "version", split=F.lit(True))
    return v.select(*BASE, "version", _yes_no(F.col("version") == 1).alias("current_version_flag"))


def overlay(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each base line paired with each of its revisions (or alone); revised amounts win."""
    rev = revisions.select(
        *KEYS, F.col("line_amt").alias("_rev_amt"), F.col(ORDER).cast("int").alias(ORDER)
    )
    joined = left_join_split_nulls(claims.select(*BASE), rev, KEYS)
    return joined.select(
        "claim",
        "line",
        "date",
        F.coalesce(F.col("_rev_amt"), F.col("line_amt")).alias("line_amt"),
        "fnd_cd",
        ORDER,
        _yes_no(F.col(ORDER) == 1).alias("version_flag"),
    )


def latest_revision(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Overlay rows of revised claims flagged where the order is the claim's highest, numbered per claim."""
    top = (
        revisions.where(F.col("claim").isNotNull())
        .groupBy("claim")
        .agg(F.max(ORDER).alias("_max_order"))
    )
    rows = overlay(claims, revisions).drop("version_flag").join(top, "claim", "inner")
    order = [
        F.col(ORDER).asc_nulls_first(),
        F.col("line").desc_nulls_last(),
        F.col("date").desc_nulls_last(),
        F.col("line_amt").desc_nulls_last(),
        F.col("fnd_cd").desc_nulls_last(),
    ]
    # A bulk claim can hold a large share of all lines, so claims are numbered in pieces.
    numbered = number_rows(rows, ["claim"], order, "_n", split=F.lit(True))
    return numbered.select(
        *BASE,
        ORDER,
        _yes_no(F.col(ORDER) == F.col("_max_order")).alias("version_flag"),
        F.when(F.col(ORDER).isNotNull(), F.col("_n")).cast("int").alias("version"),
    )


def next_version(claims: DataFrame) -> DataFrame:
    """Each base line with its claim's highest version plus one, 'Y' when the claim has no current row.

    Versions number the rows of a claim line from 1, so the highest one is the
    row count of the claim's largest line, and every claim has a current row.
    Rows without a claim match none. Two counts, combined before they are
    shuffled, replace the numbering.
    """
    per_claim = (
        claims.where(F.col("claim").isNotNull())
        .groupBy(*KEYS)
        .count()
        .groupBy("claim")
        .agg(F.max("count").alias("_max_version"))
    )
    joined = left_join_split_nulls(claims.select(*BASE), per_claim, ["claim"])
    return joined.select(
        *BASE,
        (F.coalesce(F.col("_max_version"), F.lit(0)) + 1).cast("int").alias("version"),
        _yes_no(F.col("_max_version").isNull()).alias("current_version_flag"),
    )


def _keyed_versions(claims: DataFrame, revisions: DataFrame, count_out: str | None = None, **more) -> DataFrame:
    stacked = stack_revisions(claims, revisions).where(
        F.col("claim").isNotNull() & F.col("line").isNotNull()
    )
    return number_versions(stacked, KEYS, newest_first(), "version", count_out, F.lit(True), **more)


def amount_changes(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """For each version but the oldest, the change in amount from the version before it."""
    v = _keyed_versions(claims, revisions, "_n", neighbours={"previous_amt": ("line_amt", 1)})
    return v.where(F.col("version") < F.col("_n")).select(
        "claim",
        "line",
        "version",
        "line_amt",
        "previous_amt",
        (F.col("line_amt") - F.col("previous_amt")).alias("amount_change"),
    )


def versions_validity(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per version with the dates it was valid from and to."""
    v = _keyed_versions(claims, revisions, neighbours={"valid_to": ("date", -1)})
    return v.select(
        "claim",
        "line",
        "version",
        "line_amt",
        "fnd_cd",
        F.col("date").alias("valid_from"),
        "valid_to",
        (F.col("version") == 1).alias("is_current"),
    )


def amount_history(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of every claim line with its effective amount.

    A NULL revised amount means the amount did not change: the effective
    amount of a version is its own amount, else that of the nearest older
    version with an amount (NULL when none has one). Versions are numbered
    newest first as in ``claims_versions``; rows with a NULL claim or line
    are left out.
    """
    v = _keyed_versions(claims, revisions, filled={"effective_amt": "line_amt"})
    return v.select("claim", "line", "version", ORDER, "date", "line_amt", "effective_amt")


def current_lines(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Current state of every claim line after all revisions."""
    return current_state(stack_revisions(claims, revisions))


def current_totals(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per claim: current lines, their total amount and latest date."""
    return current_lines(claims, revisions).groupBy("claim").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_amt").alias("total_amt"),
        F.max("date").alias("latest_date"),
    )


def monthly_amounts(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Current line amounts per service month and funding code."""
    cur = current_lines(claims, revisions)
    return cur.groupBy(F.trunc(F.col("date"), "month").alias("month_start"), "fnd_cd").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_amt").alias("total_amt")
    )


def duplicate_base_lines(claims: DataFrame) -> DataFrame:
    """Claim lines with more than one base row: row count and distinct-row count."""
    keyed = claims.where(F.col("claim").isNotNull() & F.col("line").isNotNull())
    per_row = keyed.groupBy(*BASE).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*KEYS)
        .agg(
            F.sum("_copies").cast("bigint").alias("base_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("base_rows") >= 2)
    )


def orphan_revisions(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """Revision rows matching no base line; NULL claim or line always counts as unmatched."""
    lines = claims.select(*KEYS).distinct()
    return anti_join_nullsafe(revisions, lines, KEYS)


# ---------------------------------------------------------------------------
# Reports over a folder of tables.


def _both(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "claims"), read_table(spark, folder, "claims_revision")


def claims_history(spark: SparkSession, folder: str) -> DataFrame:
    """Base lines and revisions stacked."""
    return history(*_both(spark, folder))


def claims_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions per claim line, current while a line has an older version."""
    return versions(*_both(spark, folder), latest_only=False)


def claims_versions_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Versions per claim line, only the newest flagged current."""
    return versions(*_both(spark, folder), latest_only=True)


def claims_versions_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Base lines versioned by service date."""
    return versions_by_date(read_table(spark, folder, "claims"))


def claims_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions laid over their base lines."""
    return overlay(*_both(spark, folder))


def claims_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Overlay rows of revised claims with the highest-order flag and numbering."""
    return latest_revision(*_both(spark, folder))


def claims_next_version(spark: SparkSession, folder: str) -> DataFrame:
    """Next version number per claim over the date-versioned base lines."""
    return next_version(read_table(spark, folder, "claims"))


def claims_amount_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Amount change from each version to the next newer one."""
    return amount_changes(*_both(spark, folder))


def claims_versions_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Versions with validity dates."""
    return versions_validity(*_both(spark, folder))


def claims_current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-claim totals of current lines."""
    return current_totals(*_both(spark, folder))


def claims_monthly_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Current amounts per month and funding code."""
    return monthly_amounts(*_both(spark, folder))


def claims_amount_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each claim line with the effective amount after each revision."""
    return amount_history(*_both(spark, folder))


def claims_duplicate_base_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines with repeated base rows."""
    return duplicate_base_lines(read_table(spark, folder, "claims"))
