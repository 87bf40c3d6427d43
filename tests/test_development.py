"""Claim development on hand-worked rows (made-up claims and revisions)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chronicle.plans.claims import current_lines
from chronicle.plans.development import claims_development, development
from chronicle.sources.tables import read_tables
from tests.compare import data_dir

BASE = "claim bigint, line int, date date, line_amt double, fnd_cd string"


def _day(month: int, day: int = 1) -> dt.date:
    return dt.date(2021, month, day)


def test_totals_follow_the_newest_amounts(spark):
    base = [
        (1, 1, _day(1, 5), 100.1, "A"),
        (1, 2, _day(1, 9), 50.2, "A"),
        (1, 2, _day(1, 9), 50.2, "A"),
        (2, 1, _day(1, 31), None, "A"),
        (9, 1, _day(2), None, "A"),
        (None, 1, _day(1), 7.0, "A"),
        (3, 1, None, 7.0, "A"),
    ]
    revisions = [
        (1, 1, _day(3, 2), 90.0, "A", 2),
        # An older order that comes later changes nothing, but the month has a version.
        (1, 1, _day(4, 2), 999.0, "A", None),
        # No amount: it did not change.
        (1, 2, _day(5, 2), None, "A", 2),
        (2, 1, _day(5, 3), 10.0, "A", 1),
        # A revision without a base line, dated before another line's base row.
        (4, 1, _day(2, 3), 8.0, "A", 3),
    ]
    rows = development(
        spark.createDataFrame(base, BASE), spark.createDataFrame(revisions + revisions[:1], BASE + ", revision_order int")
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (_day(1), _day(1), 3, 150.3),
        (_day(1), _day(3), 3, 140.2),
        (_day(1), _day(4), 3, 140.2),
        (_day(1), _day(5), 3, 150.2),
        (_day(2), _day(2), 2, 8.0),
    ]


def test_no_amount_at_all_gives_null(spark):
    base = spark.createDataFrame([(1, 1, _day(1), None, "A")], BASE)
    revisions = spark.createDataFrame([(1, 1, _day(2), 0.0, "A", 2)], BASE + ", revision_order int")
    assert sorted(map(tuple, development(base, revisions).collect())) == [
        (_day(1), _day(1), 1, None), (_day(1), _day(2), 1, 0.0),
    ]
    assert development(base.where("false"), revisions.where("false")).collect() == []


def test_last_totals_equal_the_current_state(spark):
    claims, revisions = (
        t.where("date is not null") for t in read_tables(spark, data_dir("odd"), "claims", "claims_revision")
    )
    last = development(claims, revisions).groupBy("origin_month").agg(F.max_by("total_amt", "as_of_month")).collect()
    both = claims.select("claim", "line", "date").union(revisions.select("claim", "line", "date"))
    origin = both.groupBy("claim", "line").agg(F.trunc(F.min("date"), "month").alias("origin_month"))
    current = current_lines(claims, revisions).join(origin, ["claim", "line"])
    expected = {r[0]: r[1] for r in current.groupBy("origin_month").agg(F.sum("line_amt")).collect()}
    assert {r[0]: r[1] and round(r[1], 4) for r in last} == {m: v and round(v, 4) for m, v in expected.items()}


def test_windows_run_over_months_only(spark):
    """A line with very many versions is reduced before any window."""
    plan = claims_development(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Window") < plan.index("partial_max")
