"""Language of a text, by high-dimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.llm.words import slices
from chronicle.sources.tables import read_table

SIZE, SYMBOLS, GRAM = 1024, 64, 3


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of the rows, chosen by id, that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


class Profiles:
    """Bundles of bound letter vectors.

    Every letter has a random vector of +1 and -1. A run of three symbols is
    bound by multiplying the letters' vectors, each rotated by its place, and a
    text's vector is the sum over its runs. a-z have a symbol each, all other
    letters share 37, and anything between words counts as one blank.
    """

    def __init__(self) -> None:
        letters = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, SIZE))
        self.places = [np.roll(letters, place, axis=1) for place in range(GRAM)]
        points = np.arange(0x110000)
        other = np.array([chr(p).isalpha() for p in points])
        self.symbols = np.where(other, 27 + points % (SYMBOLS - 27), 0).astype(np.int32)
        self.symbols[97:123] = np.arange(1, 27)

    def vectors(self, texts: list[str]) -> np.ndarray:
        """One vector for each text; zeros if it has no letter."""
        data = [text.lower().encode("utf-32-le") for text in texts]
        symbols = self.symbols[np.frombuffer(b"".join(data), "<u4")]
        owner = np.repeat(np.arange(len(texts)), [len(x) // 4 for x in data])
        keep = symbols > 0
        keep[1:] |= symbols[:-1] > 0
        symbols, owner = symbols[keep], owner[keep]
        runs = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        whole = owner[:-2] == owner[2:]
        runs, owner = runs[whole], owner[:-2][whole]
        seen = np.flatnonzero(np.bincount(runs, minlength=1))
        if not len(runs):
            return np.zeros((len(texts), SIZE), np.float32)
        place = np.zeros(SYMBOLS**GRAM, np.int64)
        place[seen] = np.arange(len(seen))
        counts = np.bincount(owner * len(seen) + place[runs], minlength=len(texts) * len(seen))
        bound = self.places[0][seen // SYMBOLS**2]
        bound *= self.places[1][seen // SYMBOLS % SYMBOLS]
        bound *= self.places[2][seen % SYMBOLS]
        return counts.reshape(len(texts), -1).astype(np.float32) @ bound


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> pd.DataFrame:
    """One prototype vector for each language: the sum of all its texts' vectors, indexed by language.

    Every task adds up its own texts first, so that the driver gets one vector
    for each language. Rows without a text or language teach nothing.
    """

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, total = Profiles(), {}
        for frame in slices(frames, 500_000):
            # Texts of one language are joined, as their vectors would be added anyway.
            texts = frame.groupby("lang")["text"].agg("\n".join)
            for lang, vector in zip(texts.index, profiles.vectors(list(texts)), strict=True):
                total[lang] = total.get(lang, 0) + vector.astype(float)
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(SIZE), "value": vector})

    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    parts = rows.mapInPandas(sums, "lang string, place int, value double")
    table = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    return table.pivot(index="lang", columns="place", values="value").sort_index()


def predict_languages(documents: DataFrame, prototypes: pd.DataFrame, text_column: str = "text") -> DataFrame:
    """All columns but the text, with ``lang_pred`` and ``score``, the cosine with that language's prototype.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if there are no prototypes. Of equal scores the first language wins.
    """
    names = np.array([*prototypes.index, "und"], dtype=object)
    known = prototypes.to_numpy(dtype=np.float32).reshape(-1, SIZE)
    known = known / np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-9)

    def predicted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles = Profiles()
        for frame in slices(frames, 500_000):
            own = profiles.vectors([text if isinstance(text, str) else "" for text in frame["text"]])
            length = np.linalg.norm(own, axis=1)
            letters = [isinstance(t, str) and any(map(str.isalpha, t)) for t in frame["text"]]
            cosines = np.c_[own @ known.T / np.maximum(length, 1e-9)[:, None], np.full(len(own), -2.0)]
            best = np.where(letters, cosines.argmax(axis=1), len(known))
            score = np.where(best < len(known), cosines[np.arange(len(own)), best], 0).clip(0, 1)
            yield frame.drop(columns="text").assign(lang_pred=names[best], score=score.astype(float))

    rest = [c for c in documents.columns if c not in (text_column, "lang_pred", "score")]
    source = documents.select(*rest, F.col(text_column).alias("text"))
    kind = source.drop("text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return source.mapInPandas(predicted, kind)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out())
    prototypes = learn_languages(documents.where("not held_out"))
    return predict_languages(documents.select("doc_id", "held_out", "text"), prototypes)
