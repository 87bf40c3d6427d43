"""Secrets in text, scanned once for each distinct content and each version of the rules."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.llm.scratch import new_path, written
from chronicle.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how long the given group of a match must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
_SPANS = "array<struct<kind: string, start: long, end: long>>"


def _scan(rules: tuple[Rule, ...]):
    # Only A-Z have two cases here: without ASCII, other letters would match "s" and "k" too.
    ready = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]

    def spans(text: str) -> list[dict]:
        found = [
            (match.start(), place, match.end(), rule.kind)
            for place, (rule, pattern) in enumerate(ready)
            for match in pattern.finditer(text)
            if match.end(rule.group) - match.start(rule.group) >= rule.least
        ]
        return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["blob"]].assign(spans=[spans(text) for text in frame["text"]])

    return rows


def find_secrets(
    files: DataFrame, ledger: str, id_column: str = "doc_id", text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """``(id, blob, spans)`` for every row of ``files``, each row being one version of a file.

    ``ledger`` is the path of a Parquet folder that this function creates and
    extends. It holds the findings of every content (named by its SHA-256) and
    rule version scanned so far. Only contents that it lacks are scanned, each
    once, however many rows have them; the findings are then joined to all rows.
    One run at a time may extend a ledger. Changed rules are a new version.

    ``spans`` lists each rule's leftmost matches that do not overlap, as code
    points with the end excluded, by start and then in the order of the rules.
    A NULL text counts as empty. Rows with a NULL or repeated id are all kept.
    """
    spark = files.sparkSession
    version = hashlib.sha256(repr(rules).encode()).hexdigest()[:16]
    text = F.coalesce(text_column, F.lit(""))
    contents = files.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    named = written(contents.select("id", "blob"))

    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    known = f"blob binary, spans {_SPANS}, version string"
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        done = spark.read.schema(known).parquet(ledger).where(F.col("version") == version)
    else:
        done = spark.createDataFrame([], known)
    # One row stands for each content; texts themselves are shuffled once, by id.
    new = written(named.join(done, "blob", "left_anti").groupBy("blob").agg(F.min("id").alias("first")))
    picked = contents.join(
        new.withColumnRenamed("blob", "wanted"), F.col("id").eqNullSafe(F.col("first")) & (F.col("blob") == F.col("wanted"))
    )
    found = picked.select("blob", "text").mapInPandas(_scan(rules), f"blob binary, spans {_SPANS}")
    found.withColumn("version", F.lit(version)).write.mode("append").parquet(ledger)

    findings = spark.read.schema(known).parquet(ledger).where(F.col("version") == version)
    # Repeated rows of one id and content are scanned alike; one finding stands for them.
    findings = findings.groupBy("blob").agg(F.first("spans").alias("spans"))
    return named.join(findings, "blob").select(F.col("id").alias(id_column), "blob", "spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, their digest, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"), new_path(spark))
    base = F.filter("spans", lambda s: s["kind"].isin(*[rule.kind for rule in BASE]))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[count(rule.kind) for rule in BASE],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
