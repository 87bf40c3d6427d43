"""Running totals that survive hot keys.

A running total per key is a window ordered within the key. Written
directly, every row of a key lands in one task, so a key holding a third of
the data puts a third of the data in one task. Here rows are totalled per
(key, order value) first; the window runs over those step totals, whose
size per key is bounded by the number of distinct order values (days or
months, not rows); and the totals are joined back to the rows on a
null-safe key.

Shuffles: step totals are summed before any row crosses the network, as far as
one task sees them. The join back then shuffles the rows once, unless the
adaptive planner finds the step table small enough to broadcast; it may split
the rows of a large step over many tasks. Where repeats are to be removed, a single
shuffle by key and order value serves that, the step totals and the join back.

Rows tied on the order value share one value (a RANGE frame), and NULL order
values sort first, so they enter every later total.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronicle.functions.keys import null_safe_key
from chronicle.storage import stored

_KEY = "_running_key"


def step_totals(df: DataFrame, value: str, keys: list[str], order: list[str]) -> DataFrame:
    """Sum of ``value`` per (keys, order) combination, with its running sum as ``_running``."""
    steps = df.groupBy(*keys, *order).agg(F.sum(value).alias("_step"))
    return _run_steps(steps, keys, order)


def _run_steps(steps: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    w = (
        Window.partitionBy(*keys)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return steps.withColumn("_running", F.sum("_step").over(w))


def running_sum(
    df: DataFrame,
    value: str,
    out: str,
    keys: list[str],
    order: list[str],
    distinct_on: list[str] | None = None,
    adjust_steps: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` whose ``order`` is not after this row's.

    ``keys`` may be empty for a table-wide running total. NULL keys form
    their own group. The sum is NULL when every summed value is NULL.

    ``distinct_on``: de-duplicate the rows on these columns first (``value``
    must be a function of them). ``adjust_steps``: a function applied to the
    step table (columns ``keys``, ``order``, ``_step``) before the window,
    for rules decided per (key, order value) such as counting only early
    dates.
    """
    parts = [*keys, *order]
    columns = df.columns if distinct_on is None else [*distinct_on, value]
    # The key holds its parts already: rows and steps carry them once.
    keyed = df.select(null_safe_key(*parts).alias(_KEY), *[c for c in columns if c not in parts])
    if distinct_on is not None:
        # Dealt by their key once, the rows are in place for removing repeats, totals and the join.
        keyed = keyed.repartition(_KEY).distinct()
    named = [F.col(f"{_KEY}.{c}").alias(c) for c in parts]
    steps = keyed.groupBy(_KEY).agg(F.sum(value).alias("_step")).select(*named, "_step")
    if adjust_steps is not None:
        steps = adjust_steps(steps)
    running = _run_steps(steps, keys, order).select(null_safe_key(*parts).alias(_KEY), F.col("_running").alias(out))
    if not keys:
        # A table-wide total has few steps, but the planner takes them for as large as
        # the rows and would shuffle those. Written first, they are seen to be small.
        running = stored(running.coalesce(1), "running_totals")
    return keyed.join(running, _KEY).select(*named, *keyed.columns[1:], out).select(*columns, out)
