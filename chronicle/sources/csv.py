"""Comma-separated feeds with a header row, read with a declared schema.

The header of every file is checked against the schema (names compared
ignoring case) instead of being skipped, so a reordered or renamed file is an
error rather than a silent positional read. Values that do not fit their
type are NULL. An unquoted empty field is NULL; a quoted empty field is the
empty string; leading and trailing blanks are kept.
"""

from __future__ import annotations

import re
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from chronicle.sources.schemas import REVISION_ORDER_SOURCE_NAME, schema_of
from chronicle.storage import first_line

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

# Never present in text feeds, so only unquoted empty fields match it.
NULL_MARKER = "\u0000"


def with_csv_options(reader: Reader, schema: StructType) -> Reader:
    """A batch or stream reader set up for headered feeds with ``schema``; end it with ``.csv(path)``."""
    return (
        reader.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        # A quote inside a quoted field is written twice.
        .option("escape", '"')
        # An unquoted empty field is reported as the null marker and a quoted
        # empty field as the empty string; a NUL marker keeps the two apart.
        .option("nullValue", NULL_MARKER)
    )


def read_csv_checked(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files at ``path`` with ``schema`` (a StructType or feed name), checking headers."""
    if isinstance(schema, str):
        schema = schema_of(schema)
    return with_csv_options(spark.read, schema).csv(path)


def read_claims_revision_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read claim revisions whose header spells the order column either way.

    The source spelling ``Revion_Order`` is delivered as ``revision_order``.
    Each file may have either spelling. The first line of each file tells which,
    and every header is still checked when its file is read.
    """
    canonical = schema_of("claims_revision")
    fields = [
        StructField(REVISION_ORDER_SOURCE_NAME, f.dataType, True) if f.name == "revision_order" else f
        for f in canonical.fields
    ]
    source_header = ",".join(f.name for f in fields).lower()
    theirs, ours = [], []
    for file in map(unquote, spark.read.text(path).inputFiles()):
        header = re.sub(r'["\s\ufeff]', "", first_line(spark, file)).lower()
        (theirs if header == source_header else ours).append(file)
    if not theirs:
        return with_csv_options(spark.read, canonical).csv(path)
    renamed = with_csv_options(spark.read, StructType(fields)).csv(theirs if ours else path)
    renamed = renamed.withColumnRenamed(REVISION_ORDER_SOURCE_NAME, "revision_order")
    return renamed.unionByName(with_csv_options(spark.read, canonical).csv(ours)) if ours else renamed


def read_checked_lines(reader: Reader, path: str, schema: StructType) -> DataFrame:
    """The lines of headered text files as they were written, in a column ``line``.

    The header of every file is checked against the names of ``schema``,
    ignoring case, and left out. Lines are not split yet, so that those that
    don't fit can be set aside unchanged. Lines without any text are no rows.
    """
    header = StructType([StructField(",".join(schema.fieldNames()), StringType())])
    # A separator that no text holds and no quotes make a line one field.
    lines = with_csv_options(reader, header).option("sep", "\u0001\u0002\u0001").option("quote", "").csv(path)
    return lines.toDF("line")


def split_line(line: str, schema: StructType) -> Column:
    """The fields of a comma-separated line as texts in a struct, NULL unless there is one for each of ``schema``."""
    texts = [StructField(f.name, StringType()) for f in schema.fields]
    broken = StructField("_broken", StringType())
    options = {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken", "escape": '"', "nullValue": NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    fields = F.from_csv(line, StructType([*texts, broken]).simpleString()[len("struct<"):-1].replace(":", " "), options)
    return F.when(fields["_broken"].isNull(), fields)
