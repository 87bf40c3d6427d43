"""Choosing documents that resemble target texts, by importance weights of hashed word runs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronicle.llm.scratch import written
from chronicle.llm.words import slices
from chronicle.sources.tables import read_table

# ASCII digits and lower-case letters, and every byte of other characters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def features(texts: pd.Series, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text number of every run of 1 to ``longest`` words, and each text's number of words.

    The texts are joined with a separator that no word holds, so that one pass
    of the pattern finds the words of all of them. Runs that begin in one text and end
    in another are taken out by the places where the texts start.
    """
    data = [text.encode() if isinstance(text, str) else b"" for text in texts]
    starts = np.cumsum([0] + [len(d) + 1 for d in data[:-1]])
    places, words = [], []
    for found in _WORD.finditer(b"\n".join(data).lower()):
        places.append(found.start())
        words.append(found[0])
    owner = np.searchsorted(starts, np.array(places, dtype=np.int64), side="right") - 1
    codes = [crc32(word) for word in words]
    out, owners = [np.array(codes, dtype=np.int64) % buckets], [owner]
    if longest > 1:
        spaced = [b" " + word for word in words]
    for length in range(2, longest + 1):
        codes = [crc32(word, code) for word, code in zip(spaced[length - 1 :], codes[: len(codes) - 1])]
        inside = owner[length - 1 :] == owner[: len(codes)]
        out.append(np.array(codes, dtype=np.int64)[inside] % buckets)
        owners.append(owner[: len(codes)][inside])
    return np.concatenate(out), np.concatenate(owners), np.bincount(owner, minlength=len(data))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each bucket."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in slices(frames):
            total += np.bincount(features(frame["text"], longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    for r in texts.select("text").mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over its share in the source, smoothed."""
    size = len(source)
    own, wanted = float(source.sum() + size), float(target.sum() + size)
    return np.floor(1000 * np.log((target + 1.0) * own / ((source + 1.0) * wanted))).astype(np.int64)


def resample(
    documents: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """One row ``(id, n_features, weight, score, rank)`` per document; ``rank`` is NULL unless it is drawn.

    A document's weight says how much likelier its runs of 1 to ``longest``
    words are in the target texts than in all documents. Adding noise that the
    id and ``seed`` decide and taking the highest scores draws documents without
    replacement in proportion to their weights. ``percent`` of the documents with at
    least ``least_words`` words are drawn; equal scores go to the smaller id.

    NULL and empty texts have no runs and weight 0. Without target texts, rare words
    weigh more. A document with a NULL id is never drawn and doesn't count.
    Repeated rows take part one by one.
    Only the counts of ``buckets`` buckets pass through the driver.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(
        bucket_counts(texts, longest, buckets),
        bucket_counts(target.select(F.col(target_column).alias("text")), longest, buckets),
    )

    def weighed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            found, owner, words = features(frame["text"], longest, buckets)
            size = len(frame)
            yield pd.DataFrame({
                "id": frame["id"].to_numpy(),
                "n_features": np.bincount(owner, minlength=size),
                "weight": np.bincount(owner, gains[found], size).astype(np.int64),
                "n_words": words,
            })

    kind = texts.schema["id"].dataType.simpleString()
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    scored = texts.mapInPandas(weighed, f"id {kind}, n_features long, weight long, n_words long").select(
        "id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        ((F.col("n_words") >= least_words) & F.col("id").isNotNull()).alias("eligible"),
    )
    return _ranked(scored, percent).withColumnRenamed("id", id_column)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Number the eligible rows by falling score, in pieces that each hold a range of scores.

    A row's number is its place in its piece plus the sizes of the pieces before it.
    """
    order = [F.desc("eligible"), F.desc("score"), F.asc("id")]
    # Finding the ranges reads the rows once more, so they are written first.
    placed = written(
        written(scored).repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    )
    # The upper bits of a place number the piece, the lower 33 the row within it.
    piece = F.shiftright("place", 33)
    earlier = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    sizes = (
        placed.groupBy(piece.alias("piece")).agg(F.count_if("eligible").alias("size"))
        .select(
            "piece",
            F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
            F.floor(percent * F.sum("size").over(everywhere) / 100).alias("draws"),
        )
    )
    rank = F.col("place").bitwiseAND(2**33 - 1) + F.col("before") + 1
    return placed.withColumn("piece", piece).join(F.broadcast(sizes), "piece").select(
        "id", "n_features", "weight", "score",
        F.when(F.col("eligible") & (rank <= F.col("draws")), rank).alias("rank"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark's texts by their words."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
