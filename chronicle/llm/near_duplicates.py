"""Near-duplicate documents: many hash minima, banding, exact checks, connected components."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.llm.components import link_buckets, shared_buckets
from chronicle.llm.scratch import written
from chronicle.llm.words import LOWER, run_hashes, slices, word_hashes
from chronicle.sources.tables import read_table

BANDS, ROWS = 32, 5


def shingle_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` lower-cased words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, starts = word_hashes(texts, LOWER)
    runs = run_hashes(hashes, words)
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        if end - start >= words:
            yield np.unique(runs[start : end - words + 1])
        else:
            yield run_hashes(hashes[start:end], end - start) if end > start else hashes[:0]


def _signatures(words: int):
    draw = np.random.default_rng(20_231)
    factors = draw.integers(0, 2**32, (BANDS * ROWS, 1), np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 2**32, (BANDS * ROWS, 1), np.uint32)
    bands = np.arange(BANDS, dtype=np.uint64)

    def minima(shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
        for at in range(0, len(short), 4096):
            np.minimum(least, (factors * short[at : at + 4096] + shifts).min(axis=1), out=least)
        return least

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            out = []
            for node, shingles in zip(frame["node"], shingle_sets(frame["text"], words), strict=True):
                if not len(shingles):
                    out.append((node, 0, None, None, None))
                    continue
                least = minima(shingles).astype(np.uint64)
                keys = bands.copy()
                for column in least.reshape(BANDS, ROWS).T:
                    keys = run_hashes(np.stack([keys, column]).T.ravel(), 2)[::2]
                same = np.frombuffer(hashlib.md5(shingles.tobytes()).digest(), np.int64)
                out.append((node, len(shingles), *same, keys.view(np.int64)))
            yield pd.DataFrame(out, columns=["node", "n_shingles", "set1", "set2", "bands"])

    return rows


def _sets(words: int):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            own = [shingles.view(np.int64) for shingles in shingle_sets(frame["text"], words)]
            yield pd.DataFrame({"node": frame["node"].to_numpy(), "own": own})

    return rows


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row ``(id, n_shingles, component_id, kept)`` per document.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks that document.

    1. Documents with equal sets are one class; only its smallest id goes on.
    2. 32 bands of 5 universal hash minima each bring similar sets together:
       a pair at 0.8 misses all bands with a chance of 3 in a million.
    3. Members of a band's bucket are compared on whole sets, and the links
       found are joined into components. ``link_buckets``
       tells how large groups of copies do without all pairs.

    NULL, empty and blank texts have no shingles and no links. A NULL id is kept
    with a NULL component. Rows that share an id count as one document.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    signed = written(
        texts.mapInPandas(
            _signatures(words),
            "node long, n_shingles long, set1 long, set2 long, bands array<long>",
        )
    )
    filled = signed.where("n_shingles > 0 and node is not null")
    classes = filled.groupBy("set1", "set2").agg(F.min("node").alias("class"), F.count("*").alias("copies"))
    copies = written(
        filled.join(classes.where("copies > 1"), ["set1", "set2"]).where("node != class").select("node", "class")
    )
    single = filled.join(copies, "node", "left_anti")
    # Only texts that share a band with another are compared. They grow with the
    # documents, so they are joined by a shuffle at every size.
    members = shared_buckets(single.select(F.explode("bands").alias("key"), "node"))
    near = texts.join(members.select("node").distinct().hint("merge"), "node", "left_semi").dropDuplicates(["node"])
    final = link_buckets(members, written(near.mapInPandas(_sets(words), "node long, own array<long>")), percent)

    grouped = copies.withColumnRenamed("class", "near").join(
        final.withColumnRenamed("node", "near"), "near", "left"
    ).select("node", F.coalesce("component", "near").alias("component"))
    # A document is either a copy or the one that stands for its class.
    found = final.union(grouped).groupBy("node").agg(F.min("component").alias("component"))
    component = F.coalesce("component", "node")
    return signed.join(found, "node", "left").select(
        F.col("node").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, folder, "documents"), words=2)
