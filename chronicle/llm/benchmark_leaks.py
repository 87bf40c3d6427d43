"""Benchmark passages in training texts, found by hashes that skip some words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.llm.scratch import written
from chronicle.llm.words import PLAIN, mixed, slices, word_hashes
from chronicle.sources.tables import read_table

# 1: the word counts, 0: it may differ.
MASKS = ("11101011", "110100111", "1011001101")
# Runs of words for short items: those of under 8 words as a whole, those of 8 and 9 by their first and last 4.
RUNS = tuple("1" * length for length in range(1, 8))
FILTER_BITS = 2**25


def seeds(words: np.ndarray, starts: np.ndarray, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the counted words under each mask at each place of each text, those places, and a run's length or 0."""
    ends = np.repeat(starts[1:], np.diff(starts))
    hashes, places, runs = [], [], []
    for mask in masks:
        at = np.flatnonzero(np.arange(len(words)) + len(mask) <= ends)
        seed = np.full(len(at), int(mask, 2), np.uint64)
        for skip, counts in enumerate(mask):
            if counts == "1":
                seed = mixed(seed, words[at + skip])
        hashes.append(seed)
        places.append(at)
        runs.append(np.full(len(at), len(mask) if mask in RUNS else 0))
    return np.concatenate(hashes), np.concatenate(places), np.concatenate(runs)


def _item_seeds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in slices(frames):
        words, starts = word_hashes(frame["text"], PLAIN)
        seed, place, run = seeds(words, starts, MASKS + RUNS)
        owner = np.searchsorted(starts, place, side="right") - 1
        size, place = np.diff(starts)[owner], place - starts[owner]
        half = (run == 4) & (size >= 8) & (size <= 9) & ((place == 0) | (place == size - 4))
        rows = pd.DataFrame(
            {"node": frame["node"].to_numpy(np.int64)[owner], "seed": seed.view(np.int64), "place": place, "run": run,
             "whole": run == size}
        )
        yield rows[(run == 0) | (run == size) | half]


def _document_seeds(passing: np.ndarray, masks: tuple[str, ...]):
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            words, starts = word_hashes(frame["text"], PLAIN)
            seed, place, _ = seeds(words, starts, masks)
            slot = seed % np.uint64(FILTER_BITS)
            hit = (passing[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
            seed, place = seed[hit], place[hit]
            owner = np.searchsorted(starts, place, side="right") - 1
            yield pd.DataFrame(
                {"node": frame["node"].to_numpy(np.int64)[owner], "seed": seed.view(np.int64), "place": place - starts[owner]}
            )

    return rows


def _overlap(same: np.ndarray) -> tuple[int, int]:
    """The longest stretch from one equal word to another in which at least 80 % are equal.

    That is so where the sum is not negative when an equal word counts 1 and another -4.
    """
    at = np.flatnonzero(same)
    if not len(at):
        return 0, 0
    sums = np.r_[0, np.cumsum(np.where(same, 1, -4))]
    # The first start whose sum is no higher than that at the end is the furthest one for this end.
    lowest = np.minimum.accumulate(sums[at])
    starts = at[np.searchsorted(-lowest, -sums[at + 1])]
    longest = int((at - starts).argmax())
    return int(starts[longest]), int(at[longest]) + 1


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    least: int = 13) -> DataFrame:
    """``(id, item_id, start, end, n_same)`` for each document and benchmark item it shares a passage with.

    A passage is the whole item, or a stretch of at least ``least`` words from
    one shared word to another. At least 80 % of its words are the same in the
    same order, with other words in place of the rest. ``start`` and ``end``
    count the document's words from 0, from the first shared word to the last.
    Letter case and ASCII punctuation don't matter.

    1. Each mask hashes the words that it counts, at every place of every item
       and document, so that a substitution leaves other masks' hashes alone.
    2. A bitmap of fixed size, set from the items' hashes, goes to every task
       and drops nearly all of the documents' hashes; a join finds true hits.
       More items than it can hold let more hashes through, and lose none.
    3. Item and document are laid over each other at each hit and compared.

    Items of under 8 words count only where a document holds them word for word;
    documents are searched for such short runs only if there are such items.
    Rows with a NULL id or text take no part. Items with equal text are reported
    under their smallest id.
    """
    items = written(
        benchmark.dropna(subset=["item_id", "text"]).groupBy("text").agg(F.min("item_id").cast("long").alias("node"))
    )
    kind = "node long, seed long, place long"
    wanted = written(items.mapInPandas(_item_seeds, f"{kind}, run int, whole boolean"))
    # At most one row for each length of a run.
    runs = tuple("1" * row["run"] for row in wanted.where("run > 0").select("run").distinct().collect())
    slot = F.col("seed").bitwiseAND(FILTER_BITS - 1)
    bits = wanted.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits")
    ).toPandas()
    passing = np.zeros(FILTER_BITS // 64, np.uint64)
    passing[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)

    texts = documents.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text")).dropna()
    probes = texts.mapInPandas(_document_seeds(passing, MASKS + runs), kind)
    hits = written(
        probes.join(
            wanted.select("seed", F.col("node").alias("item"), F.col("place").alias("at"), "run", "whole"), "seed"
        )
        .select("node", "item", (F.col("place") - F.col("at")).alias("offset"), F.when(F.col("whole"), F.col("run")).alias("size"))
        .distinct()
    )
    short = hits.where("size is not null").selectExpr(
        "node", "item as item_id", "offset as start", "offset + size as end", "cast(size as long) as n_same"
    )
    # A text and an item meet once, however often their words repeat.
    met = hits.where("size is null").groupBy("node", "item").agg(F.collect_list("offset").alias("offsets"))
    pairs = texts.join(met, "node").join(
        items.select(F.col("node").alias("item"), F.col("text").alias("passage")), "item"
    )

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            words, starts = word_hashes(frame["text"], PLAIN)
            passages, firsts = word_hashes(frame["passage"], PLAIN)
            rows = []
            for n, (node, item, offsets) in enumerate(zip(frame["node"], frame["item"], frame["offsets"], strict=True)):
                own, passage = words[starts[n] : starts[n + 1]], passages[firsts[n] : firsts[n + 1]]
                found = []
                for offset in offsets:
                    first = max(offset, 0)
                    shared = passage[first - offset : len(own) - offset]
                    same = own[first : first + len(shared)] == shared
                    start, end = _overlap(same)
                    whole = len(same) == len(passage) and 5 * same.sum() >= 4 * len(same)
                    if whole or end - start >= least:
                        found.append((same[start:end].sum(), -first - start, first + end))
                if found:
                    count, start, end = max(found)
                    rows.append((node, item, -start, end, count))
            yield pd.DataFrame(rows, columns=["node", "item_id", "start", "end", "n_same"])

    found = pairs.mapInPandas(compared, "node long, item_id long, start long, end long, n_same long")
    best = F.max_by(F.struct("start", "end", "n_same"), F.struct("n_same", -F.col("start"))).alias("best")
    return found.union(short).groupBy("node", "item_id").agg(best).select(F.col("node").alias(id_column), "item_id", "best.*")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the place of each."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
