"""Record versioning: stacking base rows with revisions, numbering versions, current state.

A revision log is a base table plus later revisions of the same keyed rows.
Stacking gives base rows order 1 and keeps every revision, including those
without a base row. Versions are numbered newest first within each key; the
current state keeps one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronicle.operators.ranking import number_rows

ORDER = "revision_order"
IS_REVISION = "is_revision"
KEYS = ["claim", "line"]
VALUES = ["date", "line_amt", "fnd_cd"]


def stack_revisions(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """All base rows with order 1 and flag 0, then all revisions with flag 1; repeats kept."""
    cols = [*KEYS, *VALUES]
    b = base.select(*cols, F.lit(1).cast("int").alias(ORDER), F.lit(0).alias(IS_REVISION))
    r = revisions.select(*cols, F.col(ORDER).cast("int"), F.lit(1).alias(IS_REVISION))
    return b.unionByName(r)


def newest_first() -> list[Column]:
    """Newest-first ordering: order descending (NULL last), revision before base, then values descending."""
    return [
        F.col(ORDER).desc_nulls_last(),
        F.col(IS_REVISION).desc(),
        *[F.col(c).desc_nulls_last() for c in VALUES],
    ]


def number_versions(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    out: str = "version",
    count_out: str | None = None,
    split: Column | None = None,
    neighbours: dict[str, tuple[str, int]] | None = None,
    filled: dict[str, str] | None = None,
) -> DataFrame:
    """Number each key's rows 1..n in ``order``; optionally add n as ``count_out``.

    One window specification serves both columns, with one shuffle and one
    sort. NULL key parts form their own groups. Those, and others that any number
    of rows may share, are named by ``split`` and numbered in range-partitioned
    pieces.
    ``neighbours`` adds values of adjacent versions, and ``filled`` values that
    older versions fill in (see ``number_rows``).
    """
    return number_rows(
        df, keys, order, out, split=split, count_out=count_out, neighbours=neighbours, filled=filled
    )


def _rank_struct(amount: Column) -> Column:
    # Field order is the ranking: max() of the struct picks the newest row,
    # because NULL fields compare lowest.
    return F.struct(
        F.col(ORDER).alias("o"),
        F.col(IS_REVISION).alias("r"),
        F.col("date").alias("d"),
        amount.alias("a"),
        F.col("fnd_cd").alias("f"),
    )


def current_state_parts(stacked: DataFrame) -> DataFrame:
    """Per non-NULL (claim, line): the newest row and the newest row with an amount, as structs.

    Both are ``max`` aggregates, which combine map-side, are associative and
    idempotent: merging a batch twice, or in any order, gives the same state.
    """
    keyed = stacked.where(F.col("claim").isNotNull() & F.col("line").isNotNull())
    amount_rank = F.when(F.col("line_amt").isNotNull(), _rank_struct(F.col("line_amt")))
    return keyed.groupBy(*KEYS).agg(
        F.max(_rank_struct(F.col("line_amt"))).alias("newest"),
        F.max(amount_rank).alias("newest_amount"),
    )


def merge_state_parts(parts: DataFrame) -> DataFrame:
    """Combine several state-part rows of the same key into one (max of each struct)."""
    return parts.groupBy(*KEYS).agg(
        F.max("newest").alias("newest"), F.max("newest_amount").alias("newest_amount")
    )


def state_rows(parts: DataFrame) -> DataFrame:
    """Flatten state parts into claim, line, date, line_amt, fnd_cd, revision_order."""
    return parts.select(
        "claim",
        "line",
        F.col("newest.d").alias("date"),
        F.col("newest_amount.a").alias("line_amt"),
        F.col("newest.f").alias("fnd_cd"),
        F.col("newest.o").alias(ORDER),
    )


def current_state(stacked: DataFrame) -> DataFrame:
    """One row per non-NULL (claim, line): the newest row's date, code and order, and the newest non-NULL amount."""
    return state_rows(current_state_parts(stacked))
