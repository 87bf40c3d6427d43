"""Joins that keep NULL join keys off the shuffle.

In an outer or anti join Spark sends every row whose key is NULL to the same
reduce task, although such a row can never match. When NULL keys are common
this makes one task as large as all of them. These helpers route NULL-key
rows around the join and add them back with a union, so the shuffle only
carries rows that can match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _any_null(keys: list[str]):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def left_join_split_nulls(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING ``keys`` with NULL-key left rows kept unmatched."""
    right_cols = [c for c in right.columns if c not in keys]
    has_null = _any_null(keys)
    matched = left.where(~has_null).join(right, keys, "left")
    unmatched = left.where(has_null).select(
        *left.columns,
        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols],
    )
    return matched.unionByName(unmatched)


def anti_join_nullsafe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` with no equal non-NULL key in ``right``; NULL-key rows always kept."""
    has_null = _any_null(keys)
    probe = right.select(*keys).where(~_any_null(keys))
    return left.where(~has_null).join(probe, keys, "left_anti").unionByName(left.where(has_null))
