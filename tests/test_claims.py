"""Claim reports on a small hand-built example (made-up claims and revisions)."""

from __future__ import annotations

from tests.compare import nulls_first

import datetime as dt

import pytest

from pyspark.sql import functions as F

from chronicle.plans import claims as cl

D = dt.date
BASE = [
    (1, 1, D(2021, 1, 1), 100.0, "A"),
    (1, 2, D(2021, 1, 1), 200.0, "A"),
    (1, 3, D(2021, 1, 1), 300.0, "B"),
    (2, 1, D(2021, 1, 5), 50.0, "A"),
    (2, 1, D(2021, 1, 9), 55.0, "A"),
    (None, 1, D(2021, 1, 9), 5.0, "Z"),
]
REVISIONS = [
    (1, 1, D(2021, 2, 1), 110.0, "A", 2),
    (1, 1, D(2021, 3, 1), 120.0, "B", 3),
    (1, 2, D(2021, 2, 1), None, "A", 1),
    (3, 1, D(2021, 2, 1), 70.0, "C", 2),
]


@pytest.fixture()
def tables(spark):
    c = spark.createDataFrame(BASE, "claim bigint, line int, date date, line_amt double, fnd_cd string")
    r = spark.createDataFrame(
        REVISIONS,
        "claim bigint, line int, date date, line_amt double, fnd_cd string, revision_order int",
    )
    return c, r


def test_versions_flag_all_but_the_oldest(tables):
    rows = cl.versions(*tables, latest_only=False).collect()
    got = {(r.claim, r.line, r.line_amt): (r.version, r.current_version_flag) for r in rows}
    assert got[(1, 1, 120.0)] == (1, "Y")
    assert got[(1, 1, 110.0)] == (2, "Y")
    assert got[(1, 1, 100.0)] == (3, "N")
    assert got[(1, 2, None)] == (1, "Y")
    assert got[(1, 2, 200.0)] == (2, "N")
    assert got[(3, 1, 70.0)] == (1, "N")
    latest = cl.versions(*tables, latest_only=True).collect()
    per_line = {}
    for r in latest:
        per_line.setdefault((r.claim, r.line), []).append(r.current_version_flag)
    assert all(flags.count("Y") == 1 for flags in per_line.values())


def test_overlay_and_latest_revision(tables):
    ov = cl.overlay(*tables).collect()
    assert len(ov) == 7
    amounts = nulls_first((r.claim, r.line, r.line_amt, r.version_flag) for r in ov if r.claim == 1)
    assert amounts == [
        (1, 1, 110.0, "N"),
        (1, 1, 120.0, "N"),
        (1, 2, 200.0, "Y"),
        (1, 3, 300.0, "N"),
    ]
    lr = cl.latest_revision(*tables).collect()
    got = nulls_first((r.line, r.revision_order, r.version_flag, r.version) for r in lr)
    assert got == [(1, 2, "N", 3), (1, 3, "Y", 4), (2, 1, "N", 2), (3, None, "N", None)]


def test_next_version_and_current_state(tables):
    claims, revisions = tables
    nv = cl.next_version(claims).collect()
    got = {(r.claim, r.line_amt): (r.version, r.current_version_flag) for r in nv}
    assert got[(1, 100.0)] == (2, "N")
    assert got[(2, 50.0)] == (3, "N")
    assert got[(None, 5.0)] == (1, "Y")
    cur = {(r.claim, r.line): (r.line_amt, r.fnd_cd, r.revision_order)
           for r in cl.current_lines(claims, revisions).collect()}
    assert cur[(1, 1)] == (120.0, "B", 3)
    assert cur[(1, 2)] == (200.0, "A", 1)
    assert cur[(3, 1)] == (70.0, "C", 2)
    assert (None, 1) not in cur


def test_changes_and_validity(tables):
    ch = {(r.claim, r.line, r.version): (r.previous_amt, r.amount_change)
          for r in cl.amount_changes(*tables).collect()}
    assert ch[(1, 1, 1)] == (110.0, 10.0)
    assert ch[(1, 1, 2)] == (100.0, 10.0)
    assert (1, 1, 3) not in ch
    va = {(r.claim, r.line, r.version): (r.valid_from, r.valid_to, r.is_current)
          for r in cl.versions_validity(*tables).collect()}
    assert va[(1, 1, 1)] == (D(2021, 3, 1), None, True)
    assert va[(1, 1, 2)] == (D(2021, 2, 1), D(2021, 3, 1), False)


def test_number_rows_hot_path_gives_one_to_n(spark):
    from pyspark.sql import functions as F

    from chronicle.operators.ranking import number_rows

    # Made-up rows: key "a" is hot, NULL and "b" are ordinary.
    rows = [("a", i % 7, i) for i in range(500)] + [(None, 1, 1), (None, 2, 2), ("b", 5, 5)]
    df = spark.createDataFrame(rows, "k string, x int, y int")
    got = number_rows(df, ["k"], [F.col("x").desc(), F.col("y").asc()], "n", split=F.col("k").isNotNull(), pieces=7)
    a = sorted((r.x, r.y, r.n) for r in got.where("k = 'a'").collect())
    assert sorted(r[2] for r in a) == list(range(1, 501))
    by_n = {n: (x, y) for x, y, n in a}
    expected = sorted(((x, y) for x, y, _ in a), key=lambda t: (-t[0], t[1]))
    assert [by_n[i + 1] for i in range(500)] == expected
    assert sorted(r.n for r in got.where("k IS NULL").collect()) == [1, 2]


def test_versions_with_hot_lines_match_the_plain_window(spark):
    from chronicle.operators.versioning import newest_first, number_versions, stack_revisions
    from chronicle.sources.tables import read_table
    from tests.compare import bag, data_dir

    folder = data_dir("odd")
    stacked = stack_revisions(read_table(spark, folder, "claims"), read_table(spark, folder, "claims_revision"))
    plain = number_versions(stacked, ["claim", "line"], newest_first(), "version", "n")
    split = number_versions(stacked, ["claim", "line"], newest_first(), "version", "n", split=F.lit(True))
    cols = ["claim", "line", "revision_order", "is_revision", "date", "line_amt", "fnd_cd", "version", "n"]
    assert bag(tuple(r) for r in plain.select(*cols).collect()) == bag(
        tuple(r) for r in split.select(*cols).collect()
    )


def test_neighbouring_versions_in_pieces_match_the_plain_window(spark):
    from chronicle.operators.versioning import newest_first, number_versions, stack_revisions
    from chronicle.sources.tables import read_table
    from tests.compare import bag, data_dir

    folder = data_dir("odd")
    stacked = stack_revisions(read_table(spark, folder, "claims"), read_table(spark, folder, "claims_revision"))
    near = {"older_amt": ("line_amt", 1), "newer_date": ("date", -1)}
    plain, split = (
        number_versions(stacked, ["claim", "line"], newest_first(), "version", split=rule, neighbours=near)
        for rule in (None, F.lit(True))
    )
    assert bag(tuple(r) for r in plain.select(*sorted(plain.columns)).collect()) == bag(
        tuple(r) for r in split.select(*sorted(plain.columns)).collect()
    )


def test_one_line_with_a_third_of_all_rows_is_numbered_by_many_tasks(spark):
    from chronicle.operators.ranking import number_rows

    rows = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 7L, id) k", "id x", "if(id % 500 = 3, id, null) a"
    ).repartition(5)
    # Tasks over rows as few as these would be joined.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = number_rows(
            rows, ["k"], [F.col("x").desc()], "n", split=F.lit(True), pieces=9, count_out="c",
            neighbours={"next": ("x", 1), "before": ("x", -1)}, filled={"f": "a"},
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    plain = number_rows(
        rows, ["k"], [F.col("x").desc()], "n", count_out="c",
        neighbours={"next": ("x", 1), "before": ("x", -1)}, filled={"f": "a"},
    )
    assert sorted(map(str, out.collect())) == sorted(map(str, plain.select(*out.columns).collect()))
    # Each task that numbered rows wrote a file of its own; here each is read by a task of its own, too.
    spark.conf.set("spark.sql.files.minPartitionNum", "9")
    try:
        tasks = out.where("k = 7").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert tasks >= 3
