"""Null-safe composite keys.

A struct of the key columns is never NULL itself, and Spark compares and
hashes structs field by field with NULL equal to NULL. Joining or
partitioning on such a struct therefore treats NULL key parts as ordinary
values -- the semantics of ``GROUP BY`` -- while remaining an equi-join that
keeps the hash partitioning of its inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_key(*cols: str) -> Column:
    """A single never-NULL column that compares equal exactly when all parts are equal or both NULL."""
    return F.struct(*[F.col(c) for c in cols])
