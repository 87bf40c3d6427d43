"""Passages that occur more than once in a collection, found from fixed blocks of words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.llm.scratch import written
from chronicle.llm.words import run_hashes, slices, split_words, word_hashes
from chronicle.sources.tables import read_table

PART_CHARS = 8_000_000


def _packed(values: np.ndarray) -> bytes:
    """Little-endian integers, byte by byte, so that high bytes that are all alike compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _by_target(nodes: np.ndarray, places: np.ndarray, parts: int) -> pd.DataFrame:
    """Places in texts, packed into one row for each part that the texts' ids belong to."""
    order = np.lexsort((places, nodes, nodes % parts))
    nodes, places = nodes[order], places[order].astype(np.uint32)
    cut = np.searchsorted(nodes % parts, np.arange(parts + 1))
    rows = [(p, _packed(nodes[a:b]), _packed(places[a:b])) for p, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if a < b]
    return pd.DataFrame(rows, columns=["target", "nodes", "places"])


def _by_node(frame: pd.DataFrame) -> pd.DataFrame:
    """One row for each text with all its places, from the rows of one part."""
    nodes = np.concatenate([_unpacked(x, np.int64) for x in frame["nodes"]])
    places = np.concatenate([_unpacked(x, np.uint32) for x in frame["places"]])
    order = np.argsort(nodes, kind="stable")
    nodes, places = nodes[order], places[order]
    starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
    cut = np.r_[starts, len(nodes)]
    return pd.DataFrame(
        {"node": nodes[starts], "places": [places[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]}
    )


def _candidates(places: bytes, length: int, window: int, block: int) -> np.ndarray:
    """Starts of the windows that hold a hit: a block of words that occurs elsewhere too."""
    marks = np.zeros(length + 1, np.int64)
    hits = np.frombuffer(places, np.uint32).astype(np.int64)
    np.add.at(marks, np.maximum(hits - (window - block), 0), 1)
    np.add.at(marks, hits + 1, -1)
    return np.flatnonzero(np.cumsum(marks)[: max(length - window + 1, 0)] > 0)


def _repeated(
    texts: DataFrame, parts: int, run: int, every: int, near: tuple[int, int] | None = None
) -> DataFrame:
    """Places ``(node, places)`` whose run of ``run`` words also starts at another place.

    One of the equal runs starts at a multiple of ``every``, unless two of them
    lie in the same slice of texts: those are reported in any case. ``near``
    (window, block) looks only at windows around the hits in column ``hits``.

    A slice of texts sends each distinct run once to the one of ``parts`` groups
    that owns the range of its hash. Runs that repeat inside a slice are settled there, so
    that a passage in every document still reaches its task once per slice.
    """
    def sent(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, chars=2_000_000):
            words, starts = word_hashes(frame["text"])
            counts = np.diff(starts)
            owner = np.repeat(np.arange(len(frame)), counts)
            place = np.arange(len(words)) - np.repeat(starts[:-1], counts)
            hashes = run_hashes(words, run)
            if near:
                at = np.concatenate(
                    [s + _candidates(h, n, *near) for s, h, n in zip(starts[:-1], frame["hits"], counts, strict=True)]
                )
            else:
                # 48 bits do for hits, as whole windows are compared afterwards, and take less room.
                hashes &= ~np.uint64(0xFFFF)
                at = np.flatnonzero(place[: len(hashes)] + run <= counts[owner[: len(hashes)]])
            if not len(at):
                continue
            hashes, owner, place = hashes[at], owner[at], place[at]
            order = np.argsort(hashes, kind="stable")
            hashes, owner, place = hashes[order], owner[order], place[order]
            first = np.r_[True, hashes[1:] != hashes[:-1]]
            group = np.cumsum(first) - 1
            anchor = np.bincount(group, place % every == 0) > 0
            known = (np.bincount(group) > 1)[group]
            nodes = frame["node"].to_numpy(np.int64)
            local = _by_target(nodes[owner[known]], place[known], parts)
            yield local.assign(part=local["target"], hashes=None)

            hashes, owner, place = hashes[first], owner[first], place[first]
            part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cut = np.searchsorted(part, np.arange(parts + 1))
            rows = []
            for p, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
                if a < b:
                    gaps = np.diff(hashes[a:b], prepend=np.uint64(0))
                    used, index = np.unique(owner[a:b], return_inverse=True)
                    spot = place[a:b].astype(np.uint32) * np.uint32(2) + anchor[a:b]
                    ends = b"".join(_packed(x.astype(np.uint32)) for x in (index, spot))
                    rows.append((p, None, _packed(nodes[used]), ends, _packed(gaps)))
            yield pd.DataFrame(rows, columns=["part", "target", "nodes", "places", "hashes"])

    def met(frame: pd.DataFrame) -> pd.DataFrame:
        whole = frame["hashes"].notna()
        out = [frame.loc[~whole, ["target", "nodes", "places"]]]
        if whole.any():
            hashes, nodes, spots = [], [], []
            for row in frame[whole].itertuples():
                hashes.append(np.cumsum(_unpacked(row.hashes, np.uint64), dtype=np.uint64))
                half = len(row.places) // 2
                nodes.append(_unpacked(row.nodes, np.int64)[_unpacked(row.places[:half], np.uint32)])
                spots.append(_unpacked(row.places[half:], np.uint32))
            hashes, nodes, spots = map(np.concatenate, (hashes, nodes, spots))
            anchors = np.unique(hashes[spots % 2 == 1])
            if len(anchors):
                at = np.minimum(np.searchsorted(anchors, hashes), len(anchors) - 1)
                same = anchors[at] == hashes
                hit = same & (np.bincount(at[same], minlength=len(anchors)) > 1)[at]
                out.append(_by_target(nodes[hit], spots[hit] // 2, parts))
        return pd.concat(out)

    packed = "target int, nodes binary, places binary"
    packets = texts.mapInPandas(sent, f"part int, {packed}, hashes binary")
    found = packets.groupBy("part").applyInPandas(met, packed)
    return found.groupBy("target").applyInPandas(_by_node, "node long, places binary")


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      window: int = 35) -> DataFrame:
    """``(id, text, passages)`` for the documents that hold a repeated run of ``window`` words.

    ``passages`` lists the maximal stretches ``(start, end)`` of words, counted
    from 0 with the end excluded, that such runs cover. A run counts if its
    words, split at ASCII white space and otherwise unchanged, also start at
    any other place of the collection, the same document included.

    1. Every text is cut into reference blocks of (window + 1) / 2 words, so
       that any repeated run contains a whole block of one of its copies. All
       rolling runs of that length probe the blocks.
    2. Around each hit, every window is compared as a whole, which extends the
       hit to both sides for as long as the words still occur elsewhere.

    Windows are compared by 64-bit hashes. NULL and short texts hold no window.
    Ids must be unique and not NULL; rows with a NULL id are left out.
    The work is divided into parts of about ``PART_CHARS`` characters of text, at
    any size of the collection. A task needs about 40 bytes of memory for each word of a part.
    """
    block = (window + 1) // 2
    texts = documents.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text")).where(
        "node is not null"
    )
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // PART_CHARS
    hits = _repeated(texts, parts, block, block).withColumnRenamed("places", "hits")
    suspects = written(texts.join(hits, "node"))
    found = _repeated(suspects, parts, window, 1, (window, block))

    def stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = []
            for places in frame["places"]:
                at = np.unique(np.frombuffer(places, np.uint32)).astype(np.int64)
                new = np.flatnonzero(np.diff(at) > window) + 1
                ends = at[np.r_[new - 1, len(at) - 1]] + window
                spans.append([{"start": a, "end": b} for a, b in zip(at[np.r_[0, new]], ends, strict=True)])
            yield frame[["node", "text"]].assign(passages=spans)

    return (
        suspects.drop("hits")
        .join(found, "node")
        .mapInPandas(stretches, "node long, text string, passages array<struct<start: long, end: long>>")
        .withColumnRenamed("node", id_column)
        .withColumnRenamed("text", text_column)
    )


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word counts and the hash of what is left of each text without its passages."""
    for frame in frames:
        rows = []
        for node, text, passages in zip(frame["doc_id"], frame["text"], frame["passages"], strict=True):
            words = split_words(text)
            kept, at = [], 0
            for span in passages if passages is not None else ():
                kept += words[at : span["start"]]
                at = span["end"]
            kept += words[at:]
            rows.append((node, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when passages of 35 words or more that occur elsewhere are removed."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    kind = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    spans = "array<struct<start: long, end: long>>"
    whole = documents.withColumn("passages", F.lit(None).cast(spans)).mapInPandas(_digests, kind)
    cut = repeated_passages(documents).mapInPandas(_digests, kind)
    cut = cut.select("doc_id", F.col("n_removed").alias("gone"), F.col("kept_sha256").alias("left_sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("gone", "n_removed").alias("n_removed"),
        F.coalesce("left_sha256", "kept_sha256").alias("kept_sha256"),
    )
