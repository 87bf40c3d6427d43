"""The text operators on small tables, with NULL, empty, repeated and very long texts among them.

All texts, labels and credentials here are made up for these tests.
"""

import random
import time
import tracemalloc

import numpy as np
import pytest
from chronicle.llm.benchmark_leaks import _overlap, benchmark_leaks
from chronicle.llm.components import _likely, _marks, _similar, connected_components
from chronicle.llm.languages import learn_languages, predict_languages
from chronicle.llm.licences import NOTICES, notice_blocks, phrase_places
from chronicle.llm.near_duplicates import near_duplicates
from chronicle.llm.repeated_passages import repeated_passages
from chronicle.llm.scratch import SHUFFLE_CLEANUP, new_path, written
from chronicle.llm.secrets import find_secrets
from chronicle.llm.toxicity import BlockMaxIndex, learn_toxicity, score_toxicity

KIND = "doc_id long, text string, n_shingles string"  # a column whose name an operator uses too


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(count)]


def documents(spark, texts):
    return spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)], KIND)


def test_components_of_a_chain_a_star_and_a_self_link(spark):
    links = [(n, n + 1) for n in range(10, 20)] + [(50, n) for n in range(30, 35)] + [(7, 7), (1, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: 10 for n in range(10, 21)} | {
        n: 30 for n in (30, 31, 32, 33, 34, 50)
    }


def test_unlike_pairs_go_before_whole_sets_are_compared(spark):
    draw = random.Random(70)
    base = [draw.randrange(-(2**31), 2**31) for _ in range(250)]
    sets = [base[:n] + [draw.randrange(-(2**31), 2**31) for _ in range(250 - n)] for n in range(0, 251, 10)] + [base[:3]]
    table = spark.createDataFrame(list(enumerate(sets)), "node int, own array<int>")
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)]
    likely = _likely(spark.createDataFrame(pairs, "a int, b int"), _marks(table), 80)
    similar = {(a, b) for a, b in pairs if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert similar <= {(r.a, r.b) for r in likely.collect()} < {p for p in pairs if len(sets) - 1 not in p}
    assert likely.count() < len(pairs) / 4
    assert {(r.a, r.b) for r in _similar(likely, table, lambda own: own).collect()} == similar


def test_written_tables_leave_no_shuffled_data_and_no_setting(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before, files = spark.conf.get(SHUFFLE_CLEANUP), blocks.getAllFiles().size()
    table = written(spark.range(1000).repartition(7, "id"))
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
    for _ in range(100):
        if blocks.getAllFiles().size() > files:
            time.sleep(0.1)
    assert blocks.getAllFiles().size() <= files
    assert table.count() == 1000


def test_near_duplicates_link_copies_and_leave_the_rest(spark):
    base = words(1, 200)
    near = base[:100] + ["other"] + base[101:]
    texts = [" ".join(words(2, 200)), " ".join(base), None, " ".join(near), "", " ".join(base).upper(), "one", "One"]
    texts.append(" ".join(words(3, 30_000)))
    rows = near_duplicates(documents(spark, texts)).collect()
    assert [r.component_id for r in sorted(rows)] == [0, 1, 2, 1, 4, 1, 6, 6, 8]
    assert [r.n_shingles for r in sorted(rows)][2:5] == [0, 196, 0]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(documents(spark, ["x"]).where("false")).collect() == []


def test_repeated_passages_are_maximal_and_may_repeat_within_a_text(spark):
    shared, own = words(4, 50), words(5, 100)
    short = words(6, 34)
    texts = [
        " ".join(own[:7] + shared + own[7:20]),
        " ".join(own[20:31] + shared + own[31:40] + short),
        " ".join(own[40:50] + short + own[50:60]),
        None,
        "",
        " ".join(words(7, 40) * 2),
    ]
    found = {r.doc_id: [tuple(s) for s in r.passages] for r in repeated_passages(documents(spark, texts)).collect()}
    assert found == {0: [(7, 57)], 1: [(11, 61)], 5: [(0, 80)]}


def test_benchmark_leaks_tolerate_substitutions_only(spark):
    item = words(9, 40)
    changed = [w if n % 8 else "changed" for n, w in enumerate(item)]
    texts = ["a b " + " ".join(item).upper(), " ".join(changed) + ".", " ".join(words(10, 50)), None, " ".join(item[:9])]
    items = spark.createDataFrame([(5, " ".join(item)), (4, " ".join(item)), (6, None), (7, "a b")], "item_id long, text string")
    found = sorted(benchmark_leaks(documents(spark, texts), items).collect())
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 4), (0, 7), (1, 4)]
    assert (found[0].start, found[0].end, found[0].n_same) == (2, 42, 40)


def test_benchmark_leaks_with_one_word_replaced_anywhere(spark):
    items = [words(20, 15), words(21, 13)]
    texts = [
        " ".join(words(22, 5) + item[:at] + ["changed"] + item[at + 1 :] + words(23, 5))
        for item in items
        for at in range(len(item))
    ]
    table = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    found = sorted(benchmark_leaks(documents(spark, texts), table).collect())
    assert [(r.doc_id, r.item_id, r.n_same) for r in found] == [
        (n, int(n >= 15), 14 if n < 15 else 12) for n in range(28)
    ]


def test_short_benchmark_items(spark):
    items = [words(60 + size, size) for size in range(1, 11)]
    table = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    texts, expected = [], []
    for n, item in enumerate(items):
        for at in range(-1, len(item)):  # -1: nothing is replaced
            changed = ["changed" if place == at else word for place, word in enumerate(item)]
            if at < 0 or len(item) >= 8:
                expected.append((len(texts), n, len(item) - (at >= 0)))
            texts.append(" ".join(["before", *changed, "after"]))
    found = sorted(benchmark_leaks(documents(spark, texts), table).collect())
    assert [(r.doc_id, r.item_id, r.n_same) for r in found] == expected


def test_the_overlap_is_the_longest_stretch_of_all():
    draw = random.Random(24)
    for _ in range(300):
        same = np.array([draw.random() < 0.75 for _ in range(draw.randrange(30))], bool)
        lengths = [
            end - start
            for end in range(len(same) + 1)
            for start in range(end)
            if same[start] and same[end - 1] and 5 * same[start:end].sum() >= 4 * (end - start)
        ]
        start, end = _overlap(same)
        assert end - start == max(lengths, default=0)
        assert 5 * same[start:end].sum() >= 4 * (end - start)


def test_phrases_at_the_start_of_a_text(spark):
    texts = ["MIT License\n\nmit license", "apache license", "(CC-BY) or the MIT license"]
    places = sorted(phrase_places(documents(spark, texts)).collect())
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base) for r in places] == [
        (4, 2, 0, 2, ["mit"]), (2, 1, 0, 0, ["apache"]), (6, 2, 0, 4, ["cc-by", "mit"]),
    ]


def test_phrases_and_notices(spark):
    notice = "Permission is hereby granted,\nfree of charge, to any person obtaining a copy of this software!"
    texts = ["The MIT-License, mit license", notice, None, "permit license", "mit mit license"]
    places = sorted(phrase_places(documents(spark, texts)).collect())
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base) for r in places] == [
        (5, 2, 1, 3, ["mit"]), (16, 0, None, None, []), (0, 0, None, None, []), (2, 0, None, None, []), (3, 1, 1, 1, ["mit"]),
    ]
    found = notice_blocks(documents(spark, ["x\n\n" + notice + " and associated files", None])).collect()
    assert [(r.doc_id, r.block, r.label) for r in found] == [(0, 1, "mit")]


def test_later_paragraphs_of_a_notice_are_found_alone(spark):
    texts = [paragraph for paragraphs in NOTICES.values() for paragraph in paragraphs[1:]]
    labels = [label for label, paragraphs in NOTICES.items() for _ in paragraphs[1:]]
    texts.append(" ".join(NOTICES["gpl"]))
    found = notice_blocks(documents(spark, texts)).collect()
    assert {(n, label, 1.0) for n, label in enumerate([*labels, "gpl"])} <= {(r.doc_id, r.label, r.share) for r in found}
    assert len({(r.doc_id, r.label) for r in found}) == len(found)


def test_secrets_are_scanned_once_for_each_content(spark):
    ledger = new_path(spark)
    texts = ["é token = 'abcdefgh1'", "é token = 'abcdefgh1'", None, "token: short"]
    for _ in range(2):
        rows = sorted(find_secrets(documents(spark, texts), ledger).collect())
        assert [[tuple(s) for s in r.spans] for r in rows] == [[("assign", 2, 20)]] * 2 + [[], []]
        assert spark.read.parquet(ledger).count() == 3


def test_languages_and_texts_without_letters(spark):
    rows = [("the cat and the other thing " * 5, "en"), ("le chat est dans une maison " * 5, "fr"), (None, "fr"), ("x", None)]
    prototypes = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = predict_languages(documents(spark, ["the thing", "une maison est", None, "12 !"]), prototypes).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)] == ["en", "fr", "und", "und"]


@pytest.mark.parametrize("labelled", [True, False])
def test_toxicity_follows_the_labelled_examples(spark, labelled):
    texts = [" ".join(words(n, 30) + ["awful"] * (n % 2)) for n in range(100)] + ["awful awful", "", None]
    labels = spark.createDataFrame([(n, n % 2) for n in range(100 * labelled)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    rows = sorted(score_toxicity(docs, learn_toxicity(labels, docs)).collect(), key=lambda r: r.doc_id)
    assert [r.predicted for r in rows[-3:]] == [int(labelled), 0, 0]
    assert all(0 <= r.score <= 1 for r in rows)


def test_nearest_examples_equal_brute_force():
    draw = np.random.default_rng(8)
    table = draw.poisson(0.15, (900, 60))
    table[300:420] = table[5]  # many ties
    table[:, 59] = 1
    rows, terms = np.nonzero(table)
    index = BlockMaxIndex(rows, terms, table[rows, terms], 900, 60)
    weights = np.where(table > 0, 1 + np.log(np.maximum(table, 1)), 0) * index.idf
    weights /= np.sqrt((weights**2).sum(axis=1, keepdims=True))
    queries = np.arange(0, 900, 9)
    used, terms = np.nonzero(table[queries])
    row, names, cosines = index.nearest(used, terms, table[queries[used], terms], 100, 20)
    expected = weights[queries] @ weights.T
    assert np.allclose(cosines.reshape(100, 20), np.sort(expected, axis=1)[:, ::-1][:, :20])
    assert np.allclose(expected[row, names], cosines)
    assert all(len(set(found)) == 20 for found in names.reshape(100, 20))


def _cut(texts, window):
    """Repeated windows of words, found by comparing all of them."""
    places = {}
    for n, text in enumerate(texts):
        own = (text or "").split()
        for at in range(len(own) - window + 1):
            places.setdefault(tuple(own[at : at + window]), []).append((n, at))
    covered = [set() for _ in texts]
    for found in places.values():
        for n, at in found if len(found) > 1 else ():
            covered[n].update(range(at, at + window))
    return covered


def test_nearest_examples_need_no_table_of_all_cosines():
    table = np.random.default_rng(4).poisson(0.1, (20_000, 60))
    rows, terms = np.nonzero(table)
    index = BlockMaxIndex(rows, terms, table[rows, terms], 20_000, 60)
    few = rows < 500
    tracemalloc.start()
    index.nearest(rows[few], terms[few], table[rows[few], terms[few]], 500, 10)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 500 * 20_000 * 8 / 2


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(12)
    passages = [draw.choices("abcdefgh", k=draw.randrange(5, 40)) for _ in range(12)]
    texts = [None, "", "a", "x " * 9000]
    for _ in range(150):
        parts = [draw.choice(passages) if draw.random() < 0.5 else draw.choices("abcdefgh", k=9) for _ in range(6)]
        texts.append(" ".join(word for part in parts for word in part))
    found = repeated_passages(documents(spark, texts).repartition(3), window=9).collect()
    got = {r.doc_id: {at for p in r.passages for at in range(p["start"], p["end"])} for r in found}
    assert got == {n: places for n, places in enumerate(_cut(texts, 9)) if places}
    assert repeated_passages(documents(spark, texts).where("false"), window=9).collect() == []


def test_leaks_in_a_text_of_one_repeated_word(spark):
    docs = documents(spark, ["same " * 16_000, "other " * 20])
    items = spark.createDataFrame([(1, "same " * 30), (2, "same")], "item_id long, text string")
    found = benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.end) for r in found) == [(0, 1, 0, 30), (0, 2, 0, 1)]
