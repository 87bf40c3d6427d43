"""Vector search against brute force, and pieces against the sentencepiece library."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import sentencepiece

from chronicle.llm.nearest_vectors import nearest_vectors
from chronicle.llm.pieces import Pieces, _parts, decode_pieces, encode_pieces


def test_nearest_vectors_equal_brute_force_with_ties(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-9, 9, (400, 6))
    vectors[100:220] = vectors[7]
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "id long, vector array<long>")
    found = nearest_vectors(table.where("id % 10 = 0"), table, k=5, block_rows=64).collect()
    expected = []
    for query in range(0, 400, 10):
        scores = vectors @ vectors[query]
        best = sorted((-int(s), n) for n, s in enumerate(scores) if n != query)[:5]
        expected += [(query, rank + 1, n, -s) for rank, (s, n) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_nearest_vectors_of_an_empty_table(spark):
    table = spark.createDataFrame([], "id long, vector array<long>")
    assert nearest_vectors(table, table).collect() == []


def test_pieces_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab e tthin  .\n=-é日🎉", k=draw.randint(1, 60))) for _ in range(3000)]
    texts += ["", " ", "  a  b ", "a" * 5000, "x\t　y", "\x00", " " * 40 + "x", "<s> <0x41>"]
    pieces = Pieces(model)
    ids, starts = pieces.encode(texts)
    encoded = np.split(ids, starts[1:-1])
    assert [list(ids) for ids in encoded] == library.encode(texts)
    assert [pieces.decode(ids) for ids in encoded] == texts
    assert [len(part) for part in pieces.encode([None, ""])] == [0, 3]


def test_encoding_a_large_batch_takes_bounded_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = Pieces(file.read())
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choices("abeinrst", k=8)) for _ in range(500)) for _ in range(700)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    ends = [pieces.encode(part.column("text").to_pylist())[1][-1] for part in _parts([batch], "text")]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(ends) > 700 * 500
    assert most < 150e6


def test_pieces_of_a_table_decode_to_its_texts(spark):
    texts = ["a line\nand more", None, "", "é日🎉 " * 3000, "a line\nand more"]
    table = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "id long, text string, pieces string")
    rows = sorted(encode_pieces(table, decoded="again").collect())
    assert [r.again for r in rows] == [t or "" for t in texts]
    assert [len(r.pieces) > 0 for r in rows] == [bool(t) for t in texts]
    apart = decode_pieces(encode_pieces(table)).collect()
    assert [r.decoded for r in sorted(apart)] == [r.again for r in rows]
    assert encode_pieces(table.where("false"), decoded="text2").collect() == []
