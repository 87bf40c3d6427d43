"""Current state of claim lines kept in a stored table, merged batch by batch.

The state of a line is two ranking structs -- the newest row, and the newest
row that has an amount -- combined with ``max``. ``max`` is associative,
commutative and idempotent, so the state does not depend on how the rows are
cut into batches, in which order batches arrive or whether one comes again. A
batch is reduced to one row for each of its lines and appended to a folder with its name;
reading combines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from chronicle.operators.versioning import (
    IS_REVISION,
    ORDER,
    current_state_parts,
    merge_state_parts,
    state_rows,
)
from chronicle.sources.tables import read_table
from chronicle.storage import fresh_folder, list_children, path_exists, written_at

_RANK = "struct<o:int,r:int,d:date,a:double,f:string>"
_RANK_TYPE = StructType(
    [
        StructField("o", IntegerType(), True),
        StructField("r", IntegerType(), True),
        StructField("d", DateType(), True),
        StructField("a", DoubleType(), True),
        StructField("f", StringType(), True),
    ]
)
STATE_SCHEMA = StructType(
    [
        StructField("claim", LongType(), True),
        StructField("line", IntegerType(), True),
        StructField("newest", _RANK_TYPE, True),
        StructField("newest_amount", _RANK_TYPE, True),
    ]
)


def as_batch(base: DataFrame | None = None, revisions: DataFrame | None = None) -> DataFrame:
    """Stack base lines (order 1) and/or revisions into rows ready to merge."""
    parts = []
    if base is not None:
        parts.append(
            base.select("claim", "line", "date", "line_amt", "fnd_cd")
            .withColumn(ORDER, F.lit(1).cast("int"))
            .withColumn(IS_REVISION, F.lit(0))
        )
    if revisions is not None:
        parts.append(
            revisions.select("claim", "line", "date", "line_amt", "fnd_cd", F.col(ORDER).cast("int"))
            .withColumn(IS_REVISION, F.lit(1))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_batch(path: str, batch_id: str, stacked_rows: DataFrame) -> bool:
    """Merge one batch of stacked rows into the state at ``path``; False if it was merged before."""
    spark = stacked_rows.sparkSession
    folder = f"{path}/batch={batch_id}"
    if written_at(spark, folder) is not None:
        return False
    current_state_parts(stacked_rows).select(
        "claim",
        "line",
        F.col("newest").cast(_RANK).alias("newest"),
        F.col("newest_amount").cast(_RANK).alias("newest_amount"),
    ).write.mode("append").parquet(folder)
    return True


def applied_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the batches merged into the state at ``path``, in the order they were merged."""
    times = {name: written_at(spark, f"{path}/{name}") for name in list_children(spark, path)}
    merged = sorted((time, name) for name, time in times.items() if time is not None)
    return [name.removeprefix("batch=") for _, name in merged]


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """claim, line, date, line_amt, fnd_cd, revision_order of every stored line."""
    if not path_exists(spark, path):
        return state_rows(spark.createDataFrame([], STATE_SCHEMA))
    parts = spark.read.schema(STATE_SCHEMA).parquet(path).select(*STATE_SCHEMA.fieldNames())
    return state_rows(merge_state_parts(parts))


def claims_revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the base feed and the revision feed, as two batches, into a fresh state table."""
    path = fresh_folder(spark, "claim_state")
    upsert_batch(path, "claims", as_batch(base=read_table(spark, folder, "claims")))
    upsert_batch(path, "claims_revision", as_batch(revisions=read_table(spark, folder, "claims_revision")))
    return read_state(spark, path)
