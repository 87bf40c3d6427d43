"""Named relations for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a session temporary view under its key.

    Spark resolves view and column names case-insensitively by default, so SQL
    text may write ``Station`` or ``PARKING_INFO``.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
