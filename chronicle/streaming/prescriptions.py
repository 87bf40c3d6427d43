"""Streaming prescription jobs: daily usage, first fills, running usage, followed dose.

Fill files stream in. Totals are kept in Spark's state store. Reports that
depend on a patient's whole history (running usage, follow-ups) keep the fills, or
their totals, and are written after each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from chronicle.plans import prescriptions as rx
from chronicle.sources.csv import read_checked_lines, split_line
from chronicle.sources.schemas import schema_of
from chronicle.streaming.common import (
    feed_stream,
    start,
    store_result,
    store_rows,
    store_totals,
    stored_result,
    stored_rows,
    stored_totals,
)

P, DRUG, DATE = rx.P, rx.DRUG, rx.DATE


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


DAILY_SCHEMA = _schema(
    (P, StringType()), (DRUG, StringType()), (DATE, DateType()), ("total_usage", LongType())
)
FIRST_FILL_SCHEMA = _schema(
    (P, StringType()), (DRUG, StringType()), ("first_date", DateType()), ("fills", LongType())
)
FILL_SCHEMA = _schema(
    (P, StringType()), (DRUG, StringType()), (DATE, DateType()),
    ("mg", IntegerType()), ("quantity", IntegerType()), ("dosage", IntegerType()),
)
TUPLE_SCHEMA = _schema(
    (P, StringType()), (DRUG, StringType()), (DATE, DateType()),
    ("mg", IntegerType()), ("quantity", IntegerType()),
)
DOSE_GROUP_SCHEMA = _schema(
    (P, StringType()), (DATE, DateType()), (DRUG, StringType()),
    ("dosage", IntegerType()), ("mg", IntegerType()), ("total_dose", LongType()),
)
DOSE_KEYS = [P, DATE, DRUG, "dosage", "mg"]


def run_daily_usage(
    spark: SparkSession,
    fills_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    text: bool = False,
) -> StreamingQuery:
    """Keep usage per (patient, drug, date) up to date at ``output``."""
    fills = feed_stream(spark, fills_folder, "prescriptions", files_per_batch, text)
    query = store_totals(rx.daily_usage(rx.parse_dates(fills)), output, checkpoint, "rx_daily_usage")
    query.awaitTermination()
    return query


def read_daily_usage(spark: SparkSession, output: str) -> DataFrame:
    """Usage per (patient, drug, date) as stored by ``run_daily_usage``."""
    totals = stored_totals(spark, output, DAILY_SCHEMA, [P, DRUG, DATE])
    return totals.groupBy(P, DRUG, DATE).agg(F.sum("total_usage").alias("total_usage"))


def run_first_fill(
    spark: SparkSession,
    fills_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    text: bool = False,
) -> StreamingQuery:
    """Keep each (patient, drug)'s first dated fill and its number of dated fills."""
    fills = rx.parse_dates(feed_stream(spark, fills_folder, "prescriptions", files_per_batch, text))
    dated = fills.where(F.col(P).isNotNull() & F.col(DRUG).isNotNull() & F.col(DATE).isNotNull())
    firsts = dated.groupBy(P, DRUG).agg(F.min(DATE).alias("first_date"), F.count(F.lit(1)).alias("fills"))
    query = store_totals(firsts, output, checkpoint, "rx_first_fill")
    query.awaitTermination()
    return query


def read_first_fill(spark: SparkSession, output: str) -> DataFrame:
    """First dated fill and dated fills per (patient, drug) as stored by ``run_first_fill``."""
    totals = stored_totals(spark, output, FIRST_FILL_SCHEMA, [P, DRUG])
    return totals.groupBy(P, DRUG).agg(F.min("first_date").alias("first_date"), F.sum("fills").alias("fills"))


def run_running_usage(
    spark: SparkSession,
    fills_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    text: bool = False,
) -> StreamingQuery:
    """Store the parsed fills and write each patient's lifetime running usage after the run."""
    fills = rx.parse_dates(feed_stream(spark, fills_folder, "prescriptions", files_per_batch, text))
    folder = f"{output}/fills"
    query = store_rows(fills.select(*TUPLE_SCHEMA.fieldNames()), folder, checkpoint, "rx_running_usage")
    query.awaitTermination()
    store_result(rx.running_usage(stored_rows(spark, folder, TUPLE_SCHEMA), [P]), f"{output}/result")
    return query


def read_running_usage(spark: SparkSession, output: str) -> DataFrame:
    """Distinct fills with running usage as stored by ``run_running_usage``."""
    return stored_result(spark, f"{output}/result")


def run_followed_dose(
    spark: SparkSession,
    fills_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    text: bool = False,
) -> StreamingQuery:
    """Keep the dose of fills the same patient follows within 1-30 days.

    Dose totals per (patient, date, drug, dosage, mg) are kept up to date as fills
    arrive. The follow-up rule is decided after the run, so a follow-up arriving
    later still qualifies its earlier fill.
    """
    fills = rx.with_dose(rx.parse_dates(feed_stream(spark, fills_folder, "prescriptions", files_per_batch, text)))
    dated = fills.where(F.col(P).isNotNull() & F.col(DATE).isNotNull())
    groups = dated.groupBy(*DOSE_KEYS).agg(F.sum("dose").alias("total_dose"))
    query = store_totals(groups, f"{output}/groups", checkpoint, "rx_followed_dose")
    query.awaitTermination()
    stored = stored_totals(spark, f"{output}/groups", DOSE_GROUP_SCHEMA, DOSE_KEYS, [P, DATE])
    stored = stored.groupBy(*DOSE_KEYS).agg(F.sum("total_dose").alias("total_dose"))
    followed = rx.follow_up_keys(stored, [P], DATE, rx.FOLLOW_UP_DAYS)
    store_result(stored.join(followed, [P, DATE], "left_semi"), f"{output}/result")
    return query


def read_followed_dose(spark: SparkSession, output: str) -> DataFrame:
    """Followed dose groups as stored by ``run_followed_dose``."""
    return stored_result(spark, f"{output}/result").select(P, DATE, "total_dose", DRUG, "dosage", "mg")


def checked_fills(lines: DataFrame) -> DataFrame:
    """Each ``line`` of a fill file with its ``fill``, typed, or NULL where the line is unusable.

    A line is usable if it has all six fields, its numbers are integers or
    missing, and its date is missing or strictly dd/MM/yyyy. Texts stay as they are written.
    """
    schema = schema_of("prescriptions")
    parsed = lines.withColumn("_fields", split_line("line", schema))
    texts = {name: F.col(f"_fields.{name}") for name in schema.fieldNames()}
    # Numbers are written with digits and a sign only; others and too large ones are NULL here.
    typed = {
        name: F.when(texts[name].rlike("^[+-]?[0-9]+$"), texts[name].try_cast("int"))
        for name in ("mg", "quantity", "dosage")
    }
    typed[DATE] = rx.parse_day_month_year(texts[DATE])
    usable = F.col("_fields").isNotNull()
    for name, value in typed.items():
        usable &= texts[name].isNull() | value.isNotNull()
    fill = F.struct(*[typed.get(name, texts[name]).alias(name) for name in schema.fieldNames()])
    return parsed.select("line", F.when(usable, fill).alias("fill"))


def run_text_feed(
    spark: SparkSession,
    fills_folder: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    until_caught_up: bool = True,
) -> list[StreamingQuery]:
    """Load fill files into the table at ``output/fills`` as they arrive; set unusable lines aside.

    Those lines go to ``output/quarantine`` as they were written. Both are written by a
    query of their own, with its own progress, so that every line ends in exactly
    one of them, once, however often the job stops and resumes. A file
    whose header doesn't name the six columns stops the job.
    """
    def lines() -> DataFrame:
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return checked_fills(read_checked_lines(reader, fills_folder, schema_of("prescriptions")))

    parts = {
        "fills": lines().where("fill is not null").select("fill.*"),
        "quarantine": lines().where("fill is null").select("line"),
    }
    queries = [
        start(rows.writeStream.format("parquet").option("path", f"{output}/{name}"),
              f"rx_text_feed_{name}", f"{checkpoint}/{name}", until_caught_up)
        for name, rows in parts.items()
    ]
    if until_caught_up:
        for query in queries:
            query.awaitTermination()
    return queries


def read_text_feed(spark: SparkSession, output: str) -> DataFrame:
    """The fills stored by ``run_text_feed``."""
    return spark.read.schema(FILL_SCHEMA).parquet(f"{output}/fills")


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """The unusable lines, in a column ``line``, stored by ``run_text_feed``."""
    return spark.read.schema("line string").parquet(f"{output}/quarantine")
