"""Streaming claim jobs: current state of claim lines and renumbered versions.

Base lines and revisions arrive as two file streams, stacked into one stream
of rows (base rows with order 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from chronicle.operators.versioning import IS_REVISION, ORDER
from chronicle.plans import claim_state
from chronicle.plans import claims as claims_plans
from chronicle.streaming.common import feed_stream, start, store_result, store_rows, stored_result, stored_rows

STACKED_SCHEMA = StructType(
    [
        StructField("claim", LongType(), True),
        StructField("line", IntegerType(), True),
        StructField("date", DateType(), True),
        StructField("line_amt", DoubleType(), True),
        StructField("fnd_cd", StringType(), True),
        StructField(ORDER, IntegerType(), True),
        StructField(IS_REVISION, IntegerType(), True),
    ]
)


def stacked_stream(
    spark: SparkSession, claims_folder: str, revisions_folder: str, files_per_batch: int | None, text: bool = False
) -> DataFrame:
    """Base lines and revisions as one stream of stacked rows."""
    base = feed_stream(spark, claims_folder, "claims", files_per_batch, text)
    rev = feed_stream(spark, revisions_folder, "claims_revision", files_per_batch, text)
    return claim_state.as_batch(base=base, revisions=rev).select(
        *[F.col(f.name).cast(f.dataType) for f in STACKED_SCHEMA.fields]
    )


def run_current_state(
    spark: SparkSession,
    claims_folder: str,
    revisions_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    text: bool = False,
) -> StreamingQuery:
    """Merge every micro-batch of stacked rows into the claim-line state at ``output``."""

    def merge(batch: DataFrame, number: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        claim_state.upsert_batch(output, f"{stream}-{number}", batch)

    rows = stacked_stream(spark, claims_folder, revisions_folder, files_per_batch, text)
    query = start(rows.writeStream.foreachBatch(merge), "claims_current_state", checkpoint, until_caught_up=True)
    query.awaitTermination()
    return query


def read_current_state(spark: SparkSession, output: str) -> DataFrame:
    """Current claim lines as stored by ``run_current_state``."""
    return claim_state.read_state(spark, output)


def run_versions(
    spark: SparkSession,
    claims_folder: str,
    revisions_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    text: bool = False,
) -> StreamingQuery:
    """Store the stacked rows and write the versions of every claim line after the run.

    So a revision that arrives before its base line is renumbered when the base line arrives.
    """
    rows = stacked_stream(spark, claims_folder, revisions_folder, files_per_batch, text)
    query = store_rows(rows, f"{output}/history", checkpoint, "claims_versions")
    query.awaitTermination()
    stored = stored_rows(spark, f"{output}/history", STACKED_SCHEMA)
    store_result(claims_plans.versions_of_stacked(stored, latest_only=False), f"{output}/result")
    return query


def read_versions(spark: SparkSession, output: str) -> DataFrame:
    """Claim line versions as stored by ``run_versions``."""
    return stored_result(spark, f"{output}/result")
