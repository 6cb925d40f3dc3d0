"""Large groups of copies, with and without the text they were copied from, against all pairs. All texts are made up."""

import random

import pytest

from airshed.llm import near_duplicates as near_duplicates_module
from airshed.llm.near_duplicates import near_duplicates


@pytest.mark.parametrize("original", [True, False])
def test_edited_copies_equal_all_pairs(spark, original):
    chance = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base)] if original else []
    for _ in range(90):
        words = list(base)
        for _ in range(chance.choice([1, 2, 3, 4, 5])):
            if chance.random() < 0.5:
                del words[chance.randrange(len(words))]
            else:
                words[chance.randrange(len(words))] = f"x{chance.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < len(root)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n int, reach int")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(root))


def test_copies_edited_too_much_are_not_compared_pairwise(spark, monkeypatch):
    chance = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base)]
    for _ in range(400):
        words = list(base)
        for i in range(0, 120, 24):
            words[i + 8 + chance.randrange(8)] = f"x{chance.randrange(40)}"
        texts.append(" ".join(words))
    compared = []
    similar = near_duplicates_module._similar

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(near_duplicates_module, "_similar", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.kept for r in near_duplicates(docs).collect())
    # A copy shares one of its edits with some six others.
    assert 0 < sum(compared) < 20 * len(texts)
