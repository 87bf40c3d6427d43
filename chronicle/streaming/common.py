"""Stream sources and the ways in which streaming jobs store what they find.

* ``store_rows`` appends rows with Spark's file sink, which writes each row once
  however often the job stops and resumes.
* ``store_totals`` keeps grouped totals in Spark's state store and appends the
  totals that a micro-batch changed. Reading takes the newest of each group, so a
  batch that is written again changes nothing.
* ``store_result`` writes a report that depends on all rows, after a run.

A micro-batch writes about as many rows as it holds; nothing stored is copied
or removed.
"""

from __future__ import annotations

import hashlib
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from chronicle.sources.csv import with_csv_options
from chronicle.sources.schemas import schema_of
from chronicle.storage import list_children, path_exists, written_at


def feed_stream(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int | None = None, text: bool = False
) -> DataFrame:
    """Files arriving in ``folder`` as a stream of feed ``feed`` with its declared schema.

    The files are Parquet or, with ``text``, comma-separated with a header that is checked.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if text:
        return with_csv_options(reader, schema_of(feed)).csv(folder)
    return reader.schema(schema_of(feed)).parquet(folder)


def start(writer: DataStreamWriter, name: str, checkpoint: str, until_caught_up: bool) -> StreamingQuery:
    """Start a query that keeps its progress in ``checkpoint``.

    With ``until_caught_up`` it takes in every file present at the start, in as many
    micro-batches as the source options give, and stops; the caller waits for it.
    Without it, it keeps running and picks up new files as they land.
    """
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if until_caught_up else writer).start()


def store_rows(
    rows: DataFrame, folder: str, checkpoint: str, name: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Append the rows of a stream to Parquet files in ``folder``, each exactly once.

    Each checkpoint has a subfolder of its own, so several feeds can fill one table.
    """
    own = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    return start(rows.writeStream.format("parquet").option("path", f"{folder}/{own}"), name, checkpoint, until_caught_up)


def stored_rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows that streams stored in ``folder``."""
    reader = spark.read.schema(schema)
    parts = [reader.parquet(f"{folder}/{own}") for own in list_children(spark, folder)]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def store_totals(
    totals: DataFrame, folder: str, checkpoint: str, name: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Append the groups of a streaming aggregation that each micro-batch changed to ``folder``."""

    def append(changed: DataFrame, batch: int) -> None:
        stream = changed.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        changed.select("*", F.lit(stream).alias("stream"), F.lit(batch).cast("long").alias("batch")).write.mode(
            "append"
        ).parquet(folder)

    return start(totals.writeStream.outputMode("update").foreachBatch(append), name, checkpoint, until_caught_up)


def stored_totals(
    spark: SparkSession, folder: str, schema: StructType, keys: list[str], together: list[str] | None = None
) -> DataFrame:
    """The newest totals of each group, with one row for each stream that fills ``folder``.

    Reports add up, or take the least of, the rows of several streams. Rows are shuffled
    once, by ``together``, some of the ``keys`` (all by default): what groups or joins by these
    or more columns afterwards finds its rows in place.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields]).add("stream", "string").add("batch", "long")).parquet(folder)
    values = F.struct(*[c for c in schema.fieldNames() if c not in keys])
    newest = rows.repartition(*(together or keys)).groupBy(*keys, "stream").agg(F.max_by(values, "batch").alias("newest"))
    return newest.select(*keys, "newest.*").select(*schema.fieldNames())


def store_result(result: DataFrame, folder: str) -> None:
    """Write a report as the newest result in ``folder``; earlier results stay until the owner removes them."""
    result.write.parquet(f"{folder}/run={time.time_ns():020d}")


def stored_result(spark: SparkSession, folder: str) -> DataFrame:
    """The newest result in ``folder`` that was written to its end."""
    runs = [run for run in list_children(spark, folder) if written_at(spark, f"{folder}/{run}") is not None]
    return spark.read.parquet(f"{folder}/{runs[-1]}")
