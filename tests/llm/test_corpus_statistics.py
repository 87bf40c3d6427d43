"""Set joins, whitening and resampling against plain Python. All texts are made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from chronicle.llm.resampling import resample
from chronicle.llm.set_joins import join_similar_sets
from chronicle.llm.whitening import cross_products, whiten


def _altered_texts(seed: int) -> list[str | None]:
    """Texts of 3 to 120 words with copies of which some words differ, and odd ones."""
    draw = random.Random(seed)
    letters = [a + b for a in "abcdefg" for b in "hijklmn"]
    texts: list[str | None] = [None, "", "  \t\n", "one", "One", "one two", "one two", "a b c"]
    for size in [3, 6, 8, 9, 12, 15, 20, 30, 60, 120] * 3:
        base = draw.choices(letters, k=size)
        for changes in [0, 0, 1, 1, 2, 3, 5]:
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(size)] = draw.choice(letters)
            texts.append(" ".join(copy[draw.randrange(2) :]))
    # A passage that many otherwise different texts share.
    shared = draw.choices(letters, k=40)
    texts += [" ".join(draw.choices(letters, k=20) + shared) for _ in range(25)]
    texts.append(" ".join(draw.choices(letters, k=20_000)))
    draw.shuffle(texts)
    return texts


def _components(texts: list[str | None], words: int, percent: int) -> list[tuple[int, int, int]]:
    sets = []
    for text in texts:
        own = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        runs = [tuple(own[at : at + words]) for at in range(len(own) - words + 1)]
        sets.append(set(runs or ([tuple(own)] if own else [])))
    least = list(range(len(texts)))
    changed = True
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return [(n, len(own), component) for n, (own, component) in enumerate(zip(sets, least, strict=True))]


@pytest.mark.parametrize(("words", "percent"), [(1, 85), (2, 60), (4, 85)])
def test_set_join_misses_no_link(spark, words, percent):
    texts = _altered_texts(words)
    table = spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(texts)], "doc_id long, text string, size string, n int")
    found = join_similar_sets(table, words=words, percent=percent).collect()
    assert sorted(map(tuple, found)) == _components(texts, words, percent)


def test_set_join_of_odd_tables(spark):
    table = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (1, "z")], "doc_id long, text string")
    assert join_similar_sets(table.where("false")).collect() == []
    rows = {(r.doc_id, r.component_id) for r in join_similar_sets(table).collect()}
    assert rows == {(None, None), (2, 2), (1, 1)}


def test_cross_products_equal_integer_products():
    draw = np.random.default_rng(1)
    for values in (draw.integers(-5, 900, (333, 7)), draw.integers(-(2**40), 2**40, (65, 3)), np.full((1, 4), -3)):
        wide = values.astype(object)
        assert (cross_products(values) == wide.T @ wide).all()


def test_whitened_vectors_have_no_correlation(spark):
    draw = np.random.default_rng(4)
    values = np.floor(draw.normal(size=(500, 5)) @ draw.normal(size=(5, 5)) * 300).astype(int) + 100_000
    values[100:200] = values[7]
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(values)], "id long, vector array<long>")
    rows = whiten(table.repartition(3), components=4).collect()
    assert len(rows) == 2000
    covariance = np.cov(values.T, bias=True)
    shares = np.sort(np.linalg.eigvalsh(covariance))[::-1] / np.trace(covariance)
    whitened = np.zeros((500, 4))
    total = values.sum(axis=0)
    for r in rows:
        whitened[r.id, r.component - 1] = r.whitened
        assert r.n == 500
        assert r.deviation == sum(int(v) ** 2 for v in 500 * values[r.id] - total)
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(4)).max() < 1e-9
    # Every component is an eigenvector: its correlation with the data gives its variance back.
    loads = (values - values.mean(axis=0)).T @ whitened / 500
    assert np.allclose(covariance @ loads, loads * (shares[:4] * np.trace(covariance)))


def test_whitening_of_odd_tables(spark):
    kind = "id long, vector array<long>"
    assert whiten(spark.createDataFrame([], kind)).collect() == []
    rows = whiten(spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (None, [5, 5])], kind)).collect()
    assert len(rows) == 6
    assert {(r.whitened, r.identity_error, r.deviation) for r in rows} == {(None, 0.0, 0)}
    flat = whiten(spark.createDataFrame([(n, [n, 7]) for n in range(4)], kind)).collect()
    assert [r.whitened is None for r in sorted(flat)] == [False, True] * 4


def _drawn(texts, target, longest, percent, least_words):
    def runs(text):
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out = [" ".join(own[at : at + k]) for k in range(1, longest + 1) for at in range(len(own) - k + 1)]
        return [zlib.crc32(run.encode()) % 50 for run in out], len(own)

    own, wanted = (Counter(b for text in many for b in runs(text)[0]) for many in (texts, target))
    sizes = own.total() + 50, wanted.total() + 50
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((own[b] + 1) * sizes[1]))) for b in range(50)]
    rows = []
    for n, text in enumerate(texts):
        found, words = runs(text)
        h = int(hashlib.sha256(f"7:{n}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append([n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    eligible = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_python(spark, longest):
    draw = random.Random(longest)
    signs = ["a", "Bc", "É", "é9", "日本", ".", ",", "\n", "\x00", "x-y", "zz"]
    texts = [" ".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(200)] + [None, "", "word " * 30_000]
    target = ["a a bc", None, "zz x-y"]
    table = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, score int")
    found = resample(
        table.repartition(4), spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, least_words=10, longest=longest, buckets=50, seed=7,
    )
    assert sorted(map(tuple, found.collect())) == _drawn(texts, target, longest, 30, 10)


def test_resampling_of_odd_tables(spark):
    text = "one two three"
    large = 2**60 + 1
    table = spark.createDataFrame([(None, text), (large, text), (large, text)], "doc_id long, text string")
    assert resample(table.where("false"), table).collect() == []
    rows = resample(table, table.where("false"), percent=100, least_words=3).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in rows) == [(0, 0), (large, 1), (large, 2)]
