"""Inputs: schemas, checked CSV ingest, Parquet tables and SQL views."""

from chronicle.sources.csv import read_csv_checked, read_claims_revision_csv
from chronicle.sources.schemas import SCHEMAS, schema_of
from chronicle.sources.tables import read_table, read_tables
from chronicle.sources.views import register_views

__all__ = [
    "SCHEMAS",
    "read_claims_revision_csv",
    "read_csv_checked",
    "read_table",
    "read_tables",
    "register_views",
    "schema_of",
]
