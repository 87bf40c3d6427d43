"""Declared schemas of the six feeds. Every column is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SCHEMA_DDL = {
    "station": "station_id BIGINT, station_name STRING, number_of_spaces INT",
    "parking_info": (
        "station_id BIGINT, year INT, month INT, number_of_cars_parked INT, percent_filled DOUBLE"
    ),
    "parking_daily": "station_id BIGINT, day DATE, cars INT",
    "prescriptions": (
        "patient_uuid STRING, drug STRING, prescriptiondate STRING, mg INT, quantity INT, dosage INT"
    ),
    "claims": "claim BIGINT, line INT, date DATE, line_amt DOUBLE, fnd_cd STRING",
    "claims_revision": (
        "claim BIGINT, line INT, date DATE, line_amt DOUBLE, fnd_cd STRING, revision_order INT"
    ),
}

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "DATE": DateType(),
}


def _from_ddl(ddl: str) -> StructType:
    # Flat "name TYPE, ..." lists only; parsed here so that no session is needed.
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _from_ddl(ddl) for name, ddl in SCHEMA_DDL.items()}

# The claim revision feed spells its order column this way at the source.
REVISION_ORDER_SOURCE_NAME = "Revion_Order"


def schema_of(name: str) -> StructType:
    """The declared schema of feed ``name``."""
    return SCHEMAS[name]
