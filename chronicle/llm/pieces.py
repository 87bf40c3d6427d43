"""Encoding texts into the pieces of a SentencePiece model, and back, for many texts at once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronicle.sources.tables import read_table

BLANK = "▁".encode()
_END = 0xFF  # never part of UTF-8
_UNKNOWN = -1
_NEVER = 2**40  # the rank of a merge that does not exist


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every stretch, one stretch after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class Pieces:
    """A byte-pair SentencePiece model that leaves text as it is and has a piece for every byte.

    Merging pairs, best first, gives one encoding. A sequence of pieces is that
    encoding exactly if each piece, and each two neighbours, would come out of
    merging their own text. So an encoding can be found from left to right: at
    each place, one last piece fits the encoding that ends where it begins.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = [library.id_to_piece(i).encode().replace(BLANK, b" ") for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in range(size)]
        self.bytes_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.texts = np.array([b"" if s else n for n, s in zip(names, special, strict=True)], dtype=object)
        self.texts[self.bytes_ids] = [bytes([b]) for b in range(256)]
        plain = [i for i in range(size) if not special[i] and not library.is_byte(i)]
        if any(re.search(b"[^ ] ", names[i]) for i in plain):
            raise ValueError("a piece of this model goes on after a blank, so words can't be encoded apart")

        ids = {names[i]: i for i in plain}
        self.rank = np.full(size, -1)
        several = [i for i in plain if len(names[i].decode()) > 1]
        for place, i in enumerate(sorted(several, key=lambda i: (-library.get_score(i), i))):
            self.rank[i] = place
        pairs = {}
        for i in several:
            for cut in range(1, len(names[i])):
                halves = ids.get(names[i][:cut]), ids.get(names[i][cut:])
                if None not in halves:
                    pairs[halves] = i
        self.left, self.right = np.full((2, size), -1)
        whole = [i for i in plain if self.rank[i] < 0]
        for i in several:
            parts = [ids.get(c.encode()) for c in names[i].decode()]
            while len(parts) > 1:
                merges = [(self.rank[pairs[p]], n) for n, p in enumerate(zip(parts[:-1], parts[1:], strict=True)) if p in pairs]
                if not merges:
                    break
                at = min(merges)[1]
                last = parts[at], parts[at + 1]
                parts[at : at + 2] = [pairs[last]]
            if parts == [i]:
                self.left[i], self.right[i] = last
                whole.append(i)
        self._index_pairs(pairs, size)
        self._sort_pieces({names[i]: i for i in whole})

    def _index_pairs(self, pairs: dict, size: int) -> None:
        """A hash table from two pieces to the rank of their merge, with open addressing."""
        self.slots = np.full(2**20, -1)
        self.ranks = np.full(2**20, _NEVER)
        keys = np.array([a * size + b for a, b in pairs])
        ranks = self.rank[list(pairs.values())]
        for key, rank, slot in zip(keys.tolist(), ranks.tolist(), self._slot(keys).tolist(), strict=True):
            while self.slots[slot] >= 0:
                slot = (slot + 1) % len(self.slots)
            self.slots[slot], self.ranks[slot] = key, rank

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * len(self.rank) + b
        slot = self._slot(keys)
        other = np.flatnonzero((self.slots[slot] != keys) & (self.slots[slot] >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) % len(self.slots)
            found = self.slots[slot[other]]
            other = other[(found != keys[other]) & (found >= 0)]
        return self.ranks[slot]

    def _sort_pieces(self, ids: dict[bytes, int]) -> None:
        """Each piece's bytes, eight at a time, as the smallest and largest number that start with them."""
        names = sorted(ids, key=len)
        self.ids = np.array([ids[n] for n in names])
        self.sizes = np.array([len(n) for n in names])
        self.single = np.array([len(n.decode()) == 1 for n in names])
        self.low, self.high = (
            np.array(
                [[int.from_bytes(n[at : at + 8].ljust(8, fill), "big") for n in names] for at in range(0, self.sizes[-1], 8)],
                np.uint64,
            )
            for fill in (b"\0", b"\xff")
        )

    def _fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces a and b keeps them apart.

        Their merges are undone, latest first. The two parts that meet at the
        border must not merge before the next merge takes one of them away.
        Equal merges happen from left to right.
        """
        fits = np.ones(len(a), bool)
        at, limit = np.arange(len(a)), np.full(len(a), 2 * _NEVER)
        while len(at):
            apart = 2 * self._merge_rank(a, b) >= limit
            fits[at[~apart]] = False
            go = apart & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            at, a, b = at[go], a[go], b[go]
            first = self.rank[a] > self.rank[b]
            limit = np.where(first, 2 * self.rank[a], 2 * self.rank[b] + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return fits

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of every piece in ``data``: its start, end and id.

        Sorts the suffixes by their first 8 bytes and finds each piece's range by
        binary search; longer pieces then compare the rest. Characters without a
        piece become unknown edges.
        """
        padded = np.r_[data, np.full(8 * len(self.low) + 8, _END, np.uint8)].astype(np.uint64)
        keys = np.zeros(len(data) + 8 * len(self.low), np.uint64)
        for shift in range(8):
            keys = (keys << np.uint64(8)) | padded[shift : shift + len(keys)]
        begins = np.flatnonzero((data != _END) & (data & 0xC0 != 0x80))
        first = keys[begins]
        order = np.argsort(first)
        suffixes, first = begins[order], first[order]
        low = np.searchsorted(first, self.low[0])
        high = np.searchsorted(first, self.high[0], side="right")
        piece = np.repeat(np.arange(len(low)), high - low)
        start = suffixes[_ragged(low, high - low)]
        for part in range(1, len(self.low)):
            long = np.flatnonzero(self.sizes[piece] > 8 * part)
            rest = keys[start[long] + 8 * part]
            same = np.ones(len(piece), bool)
            same[long] = (rest >= self.low[part, piece[long]]) & (rest <= self.high[part, piece[long]])
            piece, start = piece[same], start[same]
        known = np.zeros(len(data) + 1, bool)
        known[start[self.single[piece]]] = True
        odd = begins[~known[begins]]
        ends = np.flatnonzero(np.r_[data & 0xC0 != 0x80, True])
        return (
            np.r_[start, odd],
            np.r_[start + self.sizes[piece], ends[np.searchsorted(ends, odd, side="right")]],
            np.r_[self.ids[piece], np.full(len(odd), _UNKNOWN)],
        )

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        data = np.frombuffer(b"\xff".join(words) + b"\xff", np.uint8)
        ends = np.flatnonzero(data == _END)
        begins = np.r_[0, ends[:-1] + 1]
        start, end, piece = self._edges(data)
        offset = end - np.repeat(begins, ends - begins + 1)[start]
        # Small integers are sorted in linear time.
        order = np.argsort(offset.astype(np.min_scalar_type(offset.max())), kind="stable")
        start, end, piece, offset = start[order], end[order], piece[order], offset[order]
        last, origin = np.full((2, len(data) + 1), _UNKNOWN)
        opening = np.zeros(len(data) + 1, bool)
        opening[begins] = True
        cuts = np.r_[0, np.flatnonzero(np.diff(offset)) + 1, len(offset)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            before, now = last[start[a:b]], piece[a:b]
            fits = opening[start[a:b]] | (before == _UNKNOWN) | (now == _UNKNOWN)
            check = np.flatnonzero(~fits)
            fits[check] = self._fits(before[check], now[check])
            last[end[a:b][fits]], origin[end[a:b][fits]] = now[fits], start[a:b][fits]

        # Back from each word's end; unknown characters become one piece for each byte.
        owner, at, steps = np.arange(len(words)), ends, []
        while len(at):
            steps.append((owner, origin[at], at, last[at]))
            more = origin[at] > begins[owner]
            owner, at = owner[more], origin[at][more]
        owner, start, end, piece = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.argsort(start, kind="stable")
        owner, start, end, piece = owner[order], start[order], end[order], piece[order]
        counts = np.where(piece == _UNKNOWN, end - start, 1)
        ids = np.repeat(piece, counts)
        spot = _ragged(start, counts)
        ids[ids == _UNKNOWN] = self.bytes_ids[data[spot[ids == _UNKNOWN]]]
        return ids, np.bincount(owner, counts, minlength=len(words)).astype(np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts (one entry more than texts).

        A NULL or empty text has none.
        """
        words, sizes = [], []
        for text in texts:
            own = re.findall(rb" *[^ ]+| +", b" " + text.encode().replace(BLANK, b" ")) if text else []
            words += own
            sizes.append(len(own))
        if not words:
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        column = np.empty(len(words), dtype=object)
        column[:] = words
        codes, distinct = pd.factorize(column)
        ids, counts = self._encode_words(distinct)
        starts = np.cumsum(counts) - counts
        out = ids[_ragged(starts[codes], counts[codes])].astype(np.int32)
        return out, np.r_[0, np.cumsum(counts[codes])][np.r_[0, np.cumsum(sizes)]]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids. The blank that encoding puts first is taken off."""
        return b"".join(self.texts[ids]).decode(errors="replace").removeprefix(" ")


def _read_model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _parts(batches: Iterable[pa.RecordBatch], column: str, size: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``size`` bytes. A text is never cut.

    Encoding takes about a hundred bytes of memory for each byte of a part.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64) + 1) // size
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


def encode_pieces(
    documents: DataFrame, model: str | None = None, text_column: str = "text", decoded: str | None = None
) -> DataFrame:
    """All columns, with ``pieces``, the ids of the text's SentencePiece encoding.

    ``model`` is the path of a byte-pair model, by default the one in the
    folder TOKENIZER_DIR. The ids equal those of the sentencepiece library.
    NULL and empty texts have no pieces. ``decoded`` names a column for the
    text that the pieces decode to, which saves a pass of its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Pieces(_read_model(model)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, text_column):
            ids, starts = shared.value.encode(batch.column(text_column).to_pylist())
            columns = {**dict(zip(batch.schema.names, batch.columns, strict=True)),
                       "pieces": pa.ListArray.from_arrays(starts.astype(np.int32), ids)}
            if decoded:
                ends = zip(starts[:-1], starts[1:], strict=True)
                columns[decoded] = pa.array([shared.value.decode(ids[a:b]) for a, b in ends], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    rest = documents.drop("pieces", *[decoded] * bool(decoded))
    out = rest.withColumn("pieces", F.array().cast("array<int>"))
    if decoded:
        out = out.withColumn(decoded, F.lit(None).cast("string"))
    return rest.mapInArrow(encoded, out.schema)


def decode_pieces(encoded: DataFrame, model: str | None = None, out: str = "decoded") -> DataFrame:
    """All columns, with the text of ``pieces`` in column ``out``; NULL for NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(_read_model(model)))

    def decoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(**{out: [None if ids is None else shared.value.decode(ids) for ids in frame["pieces"]]})

    rest = encoded.drop(out)
    return rest.mapInPandas(decoded, rest.withColumn(out, F.lit(None).cast("string")).schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, and whether decoding them gives its text again."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(documents, decoded="decoded").select(
        "doc_id",
        F.size("pieces").alias("n_pieces"),
        "pieces",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same"),
    )
