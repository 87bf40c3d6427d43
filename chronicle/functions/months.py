"""Month labels for integer month numbers, as a column and as a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Full English month names, January to December, in calendar order.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
# Label given to any integer that is not a calendar month number.
INVALID_MONTH = "Invalid month number"


def month_name(col: str | Column) -> Column:
    """Full English name for months 1-12, the invalid label for other integers, NULL for NULL."""
    m = F.col(col) if isinstance(col, str) else col
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when((m >= 1) & (m <= 12), F.element_at(names, m.cast("int")))
        .otherwise(F.lit(INVALID_MONTH))
    )


def _month_name_sql_body() -> str:
    names = ", ".join(f"'{n}'" for n in MONTH_NAMES)
    return (
        "CASE WHEN m IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN m BETWEEN 1 AND 12 THEN element_at(array({names}), m) "
        f"ELSE '{INVALID_MONTH}' END"
    )


def register_month_name_function(spark: SparkSession, name: str = "get_month_name_udf") -> str:
    """Register the month label as a temporary SQL function and return its name.

    The function is a SQL expression, not a Python UDF, so calls from SQL text
    compile into the JVM plan like any built-in.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(m INT) RETURNS STRING "
        f"RETURN {_month_name_sql_body()}"
    )
    return name
