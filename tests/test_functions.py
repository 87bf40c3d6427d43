"""Column functions: strict dates, month labels, 64-bit products, null-safe keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chronicle.functions import (
    INVALID_MONTH,
    month_name,
    null_safe_key,
    parse_day_month_year,
    product64,
    register_month_name_function,
)


def test_strict_day_month_year(spark):
    texts = [
        ("15/01/2021", dt.date(2021, 1, 15)),
        ("29/02/2020", dt.date(2020, 2, 29)),
        ("29/02/2021", None),
        ("31/02/2021", None),
        ("1/2/2021", None),
        ("01-02-2021", None),
        ("2021-02-01", None),
        (" 01/02/2021", None),
        ("01/02/2021 ", None),
        ("", None),
        ("unknown", None),
        ("N/A", None),
        ("00/00/0000", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "d string")
    got = [r[0] for r in df.select(parse_day_month_year("d")).collect()]
    assert got == [want for _, want in texts]


def test_month_labels(spark):
    df = spark.createDataFrame([(m,) for m in [1, 6, 12, 0, -1, 13, 99, None]], "m int")
    got = [r[0] for r in df.select(month_name("m")).collect()]
    assert got == ["January", "June", "December"] + [INVALID_MONTH] * 4 + [None]


def test_month_label_sql_function(spark):
    name = register_month_name_function(spark, "month_label_test")
    got = spark.sql(f"SELECT {name}(2), {name}(13), {name}(CAST(NULL AS INT))").first()
    assert tuple(got) == ("February", INVALID_MONTH, None)


def test_product_does_not_overflow(spark):
    df = spark.createDataFrame([(100000, 100000), (None, 3)], "a int, b int")
    assert [r[0] for r in df.select(product64("a", "b")).collect()] == [10_000_000_000, None]


def test_null_safe_key_joins_nulls(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, v int")
    b = spark.createDataFrame([(None, 10), ("x", 20), ("y", 30)], "k string, w int")
    j = a.withColumn("_k", null_safe_key("k")).join(
        b.withColumn("_k", null_safe_key("k")).drop("k"), "_k"
    )
    assert sorted((r.v, r.w) for r in j.collect()) == [(1, 10), (2, 20)]
    assert j.where(F.col("k").isNull()).count() == 1
