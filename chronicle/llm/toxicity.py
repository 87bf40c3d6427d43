"""Toxicity of a text, voted by the labelled examples that are most like it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.llm.languages import held_out
from chronicle.llm.scratch import written
from chronicle.llm.words import PLAIN, slices, word_hashes
from chronicle.sources.tables import read_table

BLOCK = 512
# How many blocks a text visits before its bounds decide, and how many texts are searched for at once.
FIRST_BLOCKS, TEXTS = 2, 500
# The weight of a term that every example has, such as the one for all other words.
OTHER = 0.5


def _term_counts(frame: pd.DataFrame, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, term, count)`` of the distinct words of each text.

    With sorted ``terms``, a word is given by its place among them, and all
    other words count as one more term, the last.
    """
    words, starts = word_hashes(frame["text"], PLAIN)
    owner = np.repeat(np.arange(len(frame)), np.diff(starts))
    if terms is not None:
        place = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
        known = terms[place] == words if len(terms) else np.zeros(len(words), bool)
        others = np.diff(starts) - np.bincount(owner[known], minlength=len(frame))
        words, owner = place[known].astype(np.uint64), owner[known]
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])][: len(words)])
    counts = np.diff(np.r_[first, len(words)])
    owner, words = owner[first], words[first]
    if terms is not None:
        some = np.flatnonzero(others)
        order = np.argsort(np.r_[owner, some], kind="stable")
        words = np.r_[words, np.full(len(some), len(terms), np.uint64)][order]
        owner, counts = np.r_[owner, some][order], np.r_[counts, others[some]][order]
    return owner, words, counts


class BlockMaxIndex:
    """Postings of the examples' TF-IDF vectors, in blocks that each know every term's largest weight.

    ``nearest`` searches the blocks for many texts at once. Each text first visits
    the blocks with the highest possible cosines, and then those that can still
    reach its k-th best: its result is exact.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int, n_terms: int):
        seen = np.bincount(terms, minlength=n_terms)
        self.idf = np.log((1 + size) / (1 + seen)) + OTHER
        weights = self._weights(rows, terms, counts, size)
        # Examples with the same leading term share blocks, which keeps the bounds tight.
        lead = np.zeros(size, np.int64)
        order = np.argsort(weights, kind="stable")
        lead[rows[order]] = terms[order] + 1
        self.names = np.argsort(lead, kind="stable")
        place = np.empty(size, np.int64)
        place[self.names] = np.arange(size)
        order = np.argsort(place[rows], kind="stable")
        self.rows, self.terms, self.weights = place[rows][order], terms[order], weights[order]
        self.blocks = -(-size // BLOCK)
        self.starts = np.searchsorted(self.rows, np.arange(self.blocks + 1) * BLOCK)
        ends = zip(self.starts[:-1], self.starts[1:], strict=True)
        self.own_terms = [np.unique(self.terms[a:b], return_inverse=True) for a, b in ends]
        self.most = np.zeros((n_terms, self.blocks))
        np.maximum.at(self.most, (self.terms, self.rows // BLOCK), self.weights)

    def _weights(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt(np.bincount(rows, weights**2, size))[rows]

    def nearest(
        self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, example, cosine)``: up to ``k`` largest cosines above 0 of each of ``size`` texts, largest first."""
        k = min(k, self.blocks * BLOCK)
        if not k:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        texts = np.zeros((size, len(self.idf)))
        texts[rows, terms] = self._weights(rows, terms, counts, size)
        bounds = texts @ self.most
        best = np.argsort(-bounds, axis=1, kind="stable")[:, :FIRST_BLOCKS]
        near = np.zeros((size, max(best.shape[1] * BLOCK, k)))
        wanted = np.zeros(bounds.shape, bool)
        np.put_along_axis(wanted, best, True, axis=1)
        for block, some, cosines in self._visit(texts, wanted & (bounds > 0)):
            place = np.argmax(best[some] == block, axis=1) * BLOCK
            near[some[:, None], place[:, None] + np.arange(BLOCK)] = cosines
        least = np.partition(near, -k, axis=1)[:, -k]

        # Only cosines that can be among the k best are kept, not those with every example.
        row, place = np.nonzero((near >= least[:, None]) & (near > 0))
        found = [(row, best[row, place // BLOCK] * BLOCK + place % BLOCK, near[row, place])]
        for block, some, cosines in self._visit(texts, ~wanted & (bounds > least[:, None] * (1 - 1e-9))):
            row, place = np.nonzero(cosines >= np.maximum(least[some], 1e-9)[:, None])
            found.append((some[row], block * BLOCK + place, cosines[row, place]))
        row, name, value = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((name, -value, row))
        row, name, value = row[order], name[order], value[order]
        most = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[most], self.names[name[most]], value[most]

    def _visit(self, texts: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(block, texts, cosines)``: the cosines of the texts that want a block with all its examples."""
        for block in np.flatnonzero(wanted.any(axis=0)):
            some = np.flatnonzero(wanted[:, block])
            own = slice(self.starts[block], self.starts[block + 1])
            terms, place = self.own_terms[block]
            examples = np.zeros((len(terms), BLOCK))
            examples[place, self.rows[own] - block * BLOCK] = self.weights[own]
            # Rounded, so that equal examples are equally near in every batch of texts.
            yield block, some, np.round(texts[np.ix_(some, terms)] @ examples, 9)


class ToxicityModel:
    """The index of labelled examples, with what a vote of each counts."""

    def __init__(self, terms: np.ndarray, examples: pd.DataFrame, shares: dict[int, float]):
        self.terms, self.ids = terms, examples["node"].to_numpy(np.int64)
        self.toxic = examples["toxic"].to_numpy() == 1
        # Toxic examples are drawn more often than others: each counts for the rows it was drawn from.
        self.votes = np.where(self.toxic, shares.get(1, 1.0), shares.get(0, 1.0))
        self.prior = (self.votes * self.toxic).sum() / max(self.votes.sum(), 1)
        sizes = examples["terms"].map(len)
        self.index = BlockMaxIndex(
            np.repeat(np.arange(len(examples)), sizes),
            np.concatenate([*examples["terms"], np.empty(0, np.int64)]).astype(np.int64),
            np.concatenate([*examples["counts"], np.empty(0, np.int64)]),
            len(examples),
            len(terms) + 1,
        )
        self.usual = self.score(np.array([0]), np.array([len(terms)]), np.array([1]), 1, 20)[0][0]

    def score(
        self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int, k: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each text's share of toxic votes, weighted by cosine, with one more vote for the overall share."""
        row, names, cosines = self.index.nearest(rows, terms, counts, size, k)
        votes = cosines * self.votes[names]
        scores = (np.bincount(row, votes * self.toxic[names], size) + self.prior) / (np.bincount(row, votes, size) + 1)
        return scores, np.split(self.ids[names], np.searchsorted(row, np.arange(1, size)))


def learn_toxicity(labelled: DataFrame, documents: DataFrame, examples: int = 10_000, terms: int = 4096) -> ToxicityModel:
    """Index up to ``examples`` labelled documents, half of them toxic if there are enough.

    ``labelled`` holds ``doc_id`` and ``toxic``, 0 or 1; ``documents`` has the
    texts. The examples are the rows with the smallest hashes of their ids.
    Their vectors hold the up to ``terms`` words whose share of toxic examples
    differs most from that of the others, by 5 standard errors at least, and one
    term for all other words, so that a single word in a long text weighs little.
    """
    rows = labelled.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = rows.where("toxic = 1").orderBy(*order).limit(examples // 2).union(
        rows.where("toxic = 0").orderBy(*order).limit(examples // 2)
    )
    # At most ``examples`` rows of two numbers each.
    texts = written(
        documents.join(F.broadcast(picked), "doc_id").select(F.col("doc_id").alias("node"), "toxic", "text").dropna()
    )
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            row, word, _ = _term_counts(frame)
            yield pd.DataFrame({"word": word.view(np.int64), "toxic": frame["toxic"].to_numpy()[row]})

    seen = texts.mapInPandas(words, "word long, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    share = (F.col("bad") + F.col("good")) / max(bad + good, 1)
    error = F.sqrt(share * (1 - share) * (1 / max(bad, 1) + 1 / max(good, 1)))
    gap = F.abs(F.col("bad") / max(bad, 1) - F.col("good") / max(good, 1)) / error
    chosen = seen.where(share < 1).withColumn("gap", gap).where("gap >= 5").orderBy(F.desc("gap"), "word").limit(terms)
    known = np.sort(chosen.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64))

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            row, term, count = _term_counts(frame, known)
            cut = np.searchsorted(row, np.arange(1, len(frame)))
            yield frame[["node", "toxic"]].assign(terms=np.split(term.astype(np.int64), cut), counts=np.split(count, cut))

    found = texts.mapInPandas(vectors, "node long, toxic int, terms array<long>, counts array<long>")
    return ToxicityModel(known, found.toPandas().sort_values("node"), {k: counts[k] / n for k, n in sizes.items()})


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text", k: int = 20) -> DataFrame:
    """All columns, with ``score`` from 0 to 1, ``predicted`` (score of 0.5 or more) and ``evidence``.

    ``evidence`` lists the ids of up to ``k`` nearest examples by exact TF-IDF
    cosine, nearest first. Texts without any of the model's words, NULL and
    empty ones included, all get the same low score and no evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("score", "predicted", "evidence")]
    kind = documents.select(*kept).withColumns(
        {"score": F.lit(0.0), "predicted": F.lit(0), "evidence": F.array().cast("array<bigint>")}
    ).schema

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for frame in slices(frames, column=text_column):
            row, term, count = _term_counts(frame[[text_column]].set_axis(["text"], axis=1), own.terms)
            scores, evidence = np.full(len(frame), own.usual), [np.empty(0, np.int64)] * len(frame)
            known = np.unique(row[term < len(own.terms)])
            for at in range(0, len(known), TEXTS):
                some = known[at : at + TEXTS]
                used = np.flatnonzero(np.isin(row, some))
                found = own.score(np.searchsorted(some, row[used]), term[used].astype(np.int64), count[used], len(some), k)
                scores[some] = found[0]
                for n, ids in zip(some, found[1], strict=True):
                    evidence[n] = ids
            yield frame.assign(score=scores, predicted=(scores >= 0.5).astype(int), evidence=evidence)

    return documents.select(*kept).mapInPandas(scored, kind)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(documents, learn_toxicity(labels, documents))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
