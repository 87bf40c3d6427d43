"""Columnar (Parquet) tables in a folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronicle.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with only the declared columns of a known feed.

    Selecting the declared columns keeps the scan's ReadSchema narrow; Catalyst
    prunes further to what each report uses.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in SCHEMAS:
        df = df.select(*[f.name for f in SCHEMAS[name].fields])
    return df


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several tables of one folder, in the order named."""
    return [read_table(spark, folder, n) for n in names]
