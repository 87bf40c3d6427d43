"""Checked CSV ingest and the keyed table's idempotent merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chronicle.plans import claim_state
from chronicle.sources.csv import read_claims_revision_csv, read_csv_checked
from chronicle.storage import fresh_folder


def _write(path: str, text: str) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_header_is_checked_ignoring_case(spark):
    ok = _write(
        fresh_folder(spark, "csv"),
        "STATION_ID,Year,month,number_of_cars_parked,percent_filled\n1,2021,1,,5.5\n2,2021,x,3,\n",
    )
    rows = read_csv_checked(spark, ok, "parking_info").collect()
    assert [tuple(r) for r in rows] == [(1, 2021, 1, None, 5.5), (2, 2021, None, 3, None)]
    swapped = _write(
        fresh_folder(spark, "csv"),
        "year,station_id,month,number_of_cars_parked,percent_filled\n2021,1,1,2,5.5\n",
    )
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_csv_checked(spark, swapped, "parking_info").collect()


def test_text_is_kept_exactly(spark):
    # Made-up fills with blanks, quotes, commas and an empty date text.
    path = _write(
        fresh_folder(spark, "csv"),
        'patient_uuid,drug,prescriptiondate,mg,quantity,dosage\n'
        'p1,"Drug, extended "," 01/02/2021",5,1,1\n'
        'p2,Acéto,"",5,1,1\n'
        'p3,,,,,\n',
    )
    rows = read_csv_checked(spark, path, "prescriptions").collect()
    assert [tuple(r) for r in rows] == [
        ("p1", "Drug, extended ", " 01/02/2021", 5, 1, 1),
        ("p2", "Acéto", "", 5, 1, 1),
        ("p3", None, None, None, None, None),
    ]


@pytest.mark.parametrize("order_name", ["Revion_Order", "revision_order"])
def test_revision_order_spellings(spark, order_name):
    path = _write(
        fresh_folder(spark, "csv"),
        f"Claim,Line,Date,Line_amt,FND_CD,{order_name}\n7,1,2021-02-01,,MED,2\n",
    )
    df = read_claims_revision_csv(spark, path)
    assert df.columns == ["claim", "line", "date", "line_amt", "fnd_cd", "revision_order"]
    assert df.first().revision_order == 2


BASE = [(1, 1, "2021-01-01", 100.0, "A"), (1, 2, "2021-01-01", 200.0, "A"), (2, 1, "2021-01-05", 50.0, "B")]
REVS = [
    (1, 1, "2021-02-01", 110.0, "A", 2),
    (1, 1, "2021-03-01", None, "B", 3),
    (1, 2, "2021-02-01", 210.0, "A", 1),
    (3, 1, "2021-02-01", 70.0, "C", 2),
]


def _frames(spark):
    base = spark.createDataFrame(BASE, "claim bigint, line int, d string, line_amt double, fnd_cd string")
    rev = spark.createDataFrame(
        REVS, "claim bigint, line int, d string, line_amt double, fnd_cd string, revision_order int"
    )
    return base.withColumn("date", F.to_date("d")), rev.withColumn("date", F.to_date("d"))


def _state(spark, batches):
    table = fresh_folder(spark, "state")
    for batch_id, rows in batches:
        claim_state.upsert_batch(table, batch_id, rows)
    return table, {tuple(r) for r in claim_state.read_state(spark, table).collect()}


def test_upsert_ignores_order_batching_and_reruns(spark):
    base, rev = _frames(spark)
    whole = claim_state.as_batch(base=base, revisions=rev)
    _, one = _state(spark, [("all", whole)])
    r1 = rev.where("revision_order = 3")
    r2 = rev.where("revision_order <> 3")
    table, split = _state(
        spark,
        [
            ("late", claim_state.as_batch(revisions=r1)),
            ("base", claim_state.as_batch(base=base)),
            ("rest", claim_state.as_batch(revisions=r2)),
            ("late", claim_state.as_batch(revisions=r1)),
        ],
    )
    assert one == split
    assert claim_state.applied_batches(spark, table) == ["late", "base", "rest"]
    current = {(c, l): (amt, code, order) for c, l, _, amt, code, order in one}
    assert current[(1, 1)] == (110.0, "B", 3)
    assert current[(1, 2)] == (210.0, "A", 1)
    assert current[(3, 1)] == (70.0, "C", 2)


def test_quotes_inside_quoted_fields_are_doubled(spark, tmp_path):
    # Made-up fills, written by hand.
    (tmp_path / "fills.csv").write_text(
        "patient_uuid,drug,prescriptiondate,mg,quantity,dosage\n"
        'p1,"Drug ""XR"", tab",01/02/2021,5,10,1\n'
    )
    row = read_csv_checked(spark, str(tmp_path), "prescriptions").first()
    assert tuple(row) == ("p1", 'Drug "XR", tab', "01/02/2021", 5, 10, 1)


def test_revision_files_may_spell_the_order_column_either_way(spark, tmp_path):
    folder = tmp_path / "two spellings"
    folder.mkdir()
    for name, order in (("a", "Revion_Order"), ("b", "revision_order")):
        (folder / f"{name}.csv").write_text(f"claim,line,date,line_amt,fnd_cd,{order}\n1,2,2021-01-01,5.5,{name},3\n")
    rows = read_claims_revision_csv(spark, str(folder)).select("fnd_cd", "revision_order").collect()
    assert sorted(map(tuple, rows)) == [("a", 3), ("b", 3)]
