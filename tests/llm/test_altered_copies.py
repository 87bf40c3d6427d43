"""Groups of altered copies, compared with a search over all pairs. All texts are made up for these tests."""

import random

import pytest

from chronicle.llm.near_duplicates import near_duplicates


def altered_copies(seed: int, count: int) -> list[str]:
    """Copies of one text with 0 to 9 changed words; some share a change, so that copies of copies occur."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    texts = [[word() for _ in range(80)]]
    for _ in range(count):
        copy = list(draw.choice(texts[:5]))
        for at in draw.sample(range(len(copy)), draw.randrange(10)):
            copy[at] = word()
        texts.append(copy)
    return [" ".join(text) for text in texts]


def components_of_all_pairs(texts: list[str], percent: int) -> list[int]:
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    component = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return component


@pytest.mark.parametrize("seed", [1, 2])
def test_components_are_those_of_all_pairs(spark, seed):
    texts = altered_copies(seed, 80)
    expected = components_of_all_pairs(texts, 80)
    assert 1 < len(set(expected)) < len(texts)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2)
    assert [r.component_id for r in sorted(found.collect())] == expected
