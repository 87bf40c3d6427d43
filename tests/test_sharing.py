"""The extract of fills to share. Patients and secrets are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chronicle.plans.prescriptions import parse_dates
from chronicle.plans.sharing import deidentified, rx_deidentified_extract
from chronicle.sources.tables import read_table
from tests.compare import bag, data_dir

SECRET = "made up for this test only"
KIND = "patient_uuid string, drug string, prescriptiondate string, mg int, quantity int, dosage int"
FILLS = [
    ("ann", "x", "01/02/2021", 1, 2, 3), ("ann", "y", "11/02/2021", 1, 2, 3), ("Ann", "x", "01/02/2021", 1, 2, 3),
    ("ann ", "x", "01/02/2021", None, 2, 3), (None, "n", "01/02/2021", 1, 2, 3), (None, "n", "05/02/2021", 1, 2, 3),
    ("ann", "z", "1/2/2021", 1, 2, 3), ("", None, None, 1, 2, 3),
]


def test_keys_and_dates(spark):
    fills = spark.createDataFrame(FILLS, KIND)
    rows = deidentified(fills.coalesce(1), SECRET).collect()
    keys = [r.patient_key for r in rows]
    assert keys[0] == keys[1] == keys[6]
    assert len({keys[0], keys[2], keys[3], keys[7]}) == 4 and keys[4:6] == [None, None]
    assert rows[1].prescriptiondate - rows[0].prescriptiondate == dt.timedelta(10)
    assert rows[5].prescriptiondate - rows[4].prescriptiondate == dt.timedelta(4)
    assert rows[6].prescriptiondate is None and rows[7].prescriptiondate is None
    assert [tuple(r)[3:] for r in rows] == [f[3:] for f in FILLS]
    # Other rows in the table change nothing; another secret changes every key.
    alone = deidentified(fills.where("drug = 'y'"), SECRET).first()
    assert alone == rows[1]
    other = deidentified(fills.coalesce(1), SECRET + "!").collect()
    assert not {k for k in keys if k} & {r.patient_key for r in other}
    with pytest.raises(ValueError):
        deidentified(fills, "short")


def test_every_patient_moves_by_up_to_a_year(spark):
    fills = spark.range(20_000).selectExpr(
        "cast(id as string) patient_uuid", "'d' drug", "'01/02/2021' prescriptiondate", "1 mg", "1 quantity", "1 dosage"
    )
    moved = deidentified(fills, SECRET).select(F.datediff("prescriptiondate", F.lit("2021-02-01")).alias("d"))
    days = {r.d for r in moved.distinct().collect()}
    assert days == set(range(-365, 366)) - {0}


def test_secret_is_in_no_plan(spark):
    plan = deidentified(spark.createDataFrame(FILLS, KIND), SECRET)._jdf.queryExecution().toString()
    assert SECRET not in plan and SECRET.encode().hex() not in plan.lower()


def test_written_extract_keeps_every_fill(spark):
    fills = read_table(spark, data_dir("odd"), "prescriptions")
    extract = rx_deidentified_extract(spark, data_dir("odd"))
    kept = ["drug", "mg", "quantity", "dosage"]
    dated = [F.col("prescriptiondate").isNull()]
    assert bag(extract.select(*kept, *dated).collect()) == bag(parse_dates(fills).select(*kept, *dated).collect())
    assert bag(extract.collect()) == bag(rx_deidentified_extract(spark, data_dir("odd")).collect())
    assert extract.where("patient_key is null").count() == fills.where("patient_uuid is null").count()
