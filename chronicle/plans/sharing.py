"""A copy of the fills that may be shared: pseudonyms for patients, shifted dates."""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.plans.prescriptions import DATE, P, parse_dates
from chronicle.sources.tables import read_table
from chronicle.storage import fresh_folder

SECRET_VARIABLE = "CHRONICLE_EXTRACT_SECRET"
SHIFT_DAYS = 365
_for_this_process = secrets.token_hex(32)


def deidentified(fills: DataFrame, secret: str) -> DataFrame:
    """Every fill with ``patient_key`` in place of the patient and its date moved.

    The key is a keyed hash (HMAC-SHA-256) of the patient exactly as written, so equal
    patients share a key and nobody can compute it without ``secret``. The same
    hash gives each patient a number of days, from 1 to 365 in either
    direction, by which all of the patient's dates move: gaps between fills stay.
    A NULL patient has a NULL key, and all of them move alike. A missing or
    unparsable date is NULL. Another secret gives other keys and days.

    The hash is computed in a function that holds the secret, not in an SQL
    expression, because those are shown in plans and event logs.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 characters, or patients could be found by trying secrets")
    key = secret.encode()

    def pseudonym(patient: str | None) -> tuple[str | None, int]:
        # The first byte keeps a missing patient apart from every text.
        message = b"0" if patient is None else b"1" + patient.encode()
        digest = hmac.digest(key, message, hashlib.sha256)
        days = int.from_bytes(digest[24:]) % (2 * SHIFT_DAYS) - SHIFT_DAYS
        return None if patient is None else digest[:16].hex(), days + (days >= 0)

    @F.pandas_udf("patient_key string, days int")
    def pseudonyms(patients: pd.Series) -> pd.DataFrame:
        patients = patients.astype(object).where(patients.notna(), None)
        known = {patient: pseudonym(patient) for patient in set(patients)}
        return pd.DataFrame([known[patient] for patient in patients], columns=["patient_key", "days"])

    return parse_dates(fills).withColumn("_new", pseudonyms(P)).select(
        F.col("_new.patient_key").alias("patient_key"),
        "drug",
        F.date_add(DATE, F.col("_new.days")).alias(DATE),
        "mg",
        "quantity",
        "dosage",
    )


def write_deidentified(fills: DataFrame, secret: str, output: str) -> DataFrame:
    """Write the extract to ``output``, a new folder, and read it back."""
    extract = deidentified(fills, secret)
    extract.write.parquet(output)
    return fills.sparkSession.read.schema(extract.schema).parquet(output)


def rx_deidentified_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write an extract of the fills to share below the shared folder.

    The secret comes from the environment variable ``CHRONICLE_EXTRACT_SECRET``.
    Without it, a random one serves until this process ends.
    """
    secret = os.environ.get(SECRET_VARIABLE) or _for_this_process
    return write_deidentified(read_table(spark, folder, "prescriptions"), secret, fresh_folder(spark, "extracts"))
