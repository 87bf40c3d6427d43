"""Arithmetic on measures that must not overflow 32-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def product64(a: str, b: str) -> Column:
    """``a * b`` computed in 64-bit integers; NULL when either factor is NULL."""
    return F.col(a).cast("bigint") * F.col(b).cast("bigint")
