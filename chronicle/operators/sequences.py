"""Operators over dated event sequences: first events, gaps, follow-ups, episodes.

All of them work on *distinct* (key, date) rows or on per-(key, date)
totals, so a window partition holds at most one row per calendar day of a
key, however many raw rows that key has. Callers pre-aggregate before
calling them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _not_null(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def flag_first(
    df: DataFrame, keys: list[str], order: str, out: str = "flag", nulls_first: bool = False
) -> DataFrame:
    """Add a 0/1 column marking each key's first ``order`` value.

    With ``nulls_first=False`` the flag marks rows equal to the smallest
    non-NULL value, so a NULL is never flagged and ties are all flagged. With
    ``nulls_first=True`` it marks the first row in ascending order with NULL
    first -- exactly one row per key on distinct input.
    """
    if nulls_first:
        w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
        first = F.row_number().over(w) == 1
    else:
        first = F.col(order) == F.min(order).over(Window.partitionBy(*keys))
    return df.withColumn(out, F.when(first, 1).otherwise(0).cast("int"))


def next_in_sequence(df: DataFrame, keys: list[str], date: str, out: str = "next_date") -> DataFrame:
    """Add the next later ``date`` of the same key (NULL for the last); input has distinct (keys, date)."""
    w = Window.partitionBy(*keys).orderBy(F.col(date).asc_nulls_first())
    return df.withColumn(out, F.lead(date).over(w))


def gaps_to_next(df: DataFrame, keys: list[str], date: str, out: str) -> DataFrame:
    """Add the days from ``date`` to the next later date of the same key, 0 when there is none."""
    nxt = "_next_date"
    return (
        next_in_sequence(df, keys, date, nxt)
        .withColumn(out, F.coalesce(F.datediff(F.col(nxt), F.col(date)), F.lit(0)).cast("int"))
        .drop(nxt)
    )


def follow_up_keys(df: DataFrame, keys: list[str], date: str, days: int) -> DataFrame:
    """Distinct (keys, date) with all parts non-NULL that another date of the same keys follows 1..``days`` days later.

    With empty ``keys`` the rule is table-wide: a date qualifies when any row
    of the table has a date 1..``days`` days later; only distinct dates, not
    rows, meet in the single ordered partition.
    """
    cols = [*keys, date]
    distinct = df.where(_not_null(cols)).select(*cols).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(date))
    nxt = F.lead(date).over(w)
    return (
        distinct.withColumn("_gap", F.datediff(nxt, F.col(date)))
        .where(F.col("_gap") <= days)
        .drop("_gap")
    )


def split_episodes(
    daily: DataFrame, keys: list[str], date: str, gap_days: int, out: str = "episode"
) -> DataFrame:
    """Number episodes 1, 2, ... within each key: a new one starts after a gap of more than ``gap_days``.

    ``daily`` has one row per (keys, date).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date))
    prev = F.lag(date).over(w)
    starts = F.when(prev.isNull() | (F.datediff(F.col(date), prev) > gap_days), 1).otherwise(0)
    running = Window.partitionBy(*keys).orderBy(F.col(date)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("_start", starts).withColumn(
        out, F.sum("_start").over(running).cast("int")
    ).drop("_start")


def anchored_windows(
    daily: DataFrame,
    keys: list[str],
    date: str,
    span_days: int,
    count_col: str,
    sum_col: str,
    sum_present_col: str,
) -> DataFrame:
    """Cut each key's dates into consecutive windows of ``span_days`` days, anchored greedily.

    Window 1 starts at the key's earliest date and covers it and the next
    ``span_days - 1`` days; each later window starts at the first date after
    the previous window ends. The rule is sequential, so each key's days are
    gathered in order and folded into windows. A key has at most one row per
    calendar day, which bounds the gathered array however many raw rows it has.

    ``daily`` carries, per (keys, date), a row count ``count_col``, a sum
    ``sum_col`` and ``sum_present_col``, the number of non-NULL summands.
    Returns keys, window_number, window_start, fills, total_usage.
    """
    day = F.struct(
        F.unix_date(F.col(date)).alias("start"),
        F.col(count_col).cast("long").alias("n"),
        F.coalesce(F.col(sum_col).cast("long"), F.lit(0)).alias("total"),
        F.col(sum_present_col).cast("long").alias("present"),
    )
    window = "struct<start:int,n:bigint,total:bigint,present:bigint>"

    def state(closed, current):
        return F.struct(closed.alias("closed"), current.alias("current")).cast(
            f"struct<closed:array<{window}>,current:{window}>"
        )

    def add(windows, day):
        current = windows["current"]
        grown = F.struct(
            current["start"].alias("start"),
            *[(current[c] + day[c]).alias(c) for c in ("n", "total", "present")],
        )
        closed = F.concat(windows["closed"], F.array(current))
        return F.when(day["start"] < current["start"] + span_days, state(windows["closed"], grown)).otherwise(
            state(closed, day)
        )

    cut = F.aggregate(
        F.slice("_days", 2, F.greatest(F.size("_days") - 1, F.lit(0))),
        state(F.array().cast(f"array<{window}>"), F.get("_days", 0)),
        add,
        lambda windows: F.concat(windows["closed"], F.array(windows["current"])),
    )
    return (
        daily.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(day)).alias("_days"))
        .select(*keys, F.posexplode(cut).alias("_at", "_w"))
        .select(
            *keys,
            (F.col("_at") + 1).alias("window_number"),
            F.date_from_unix_date("_w.start").alias("window_start"),
            F.col("_w.n").alias("fills"),
            F.when(F.col("_w.present") > 0, F.col("_w.total")).alias("total_usage"),
        )
    )
