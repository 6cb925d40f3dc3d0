"""Benchmark passages in documents, against a plain search for runs of words. All questions are made up for these tests."""

import random
import re

from airshed.llm.decontamination import find_leaks

WORD = re.compile(r"[^\W\d_]+|[0-9]+(?:[.,][0-9]+)*")
ITEM = "Tom has 3 apples in a bag. Anna gives him 5 more apples. Tom eats 2 of them. How many are left in the bag now?"


def _found(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, length int")
    return {(r.doc_id, r.item_id): (r.n_words, r.changed) for r in find_leaks(docs, benchmark).collect()}


def _longest(a, b):
    best = 0
    for i in range(len(a)):
        for j in range(len(b)):
            n = 0
            while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
                n += 1
            best = max(best, n)
    return best


def test_copied_passages_equal_a_plain_search(spark):
    chance = random.Random(8)
    words = ["ab", "cd", "é", "xyz", "12", "3.5", "the", "of"]
    items = [" ".join(chance.choices(words, k=chance.choice([4, 5, 7, 9, 10, 14, 30]))) for _ in range(25)] + [None, ""]
    texts = [None, "", "ab"]
    for _ in range(120):
        parts = chance.choice(items[:25]).split()
        cut = chance.randint(0, len(parts) - 1)
        texts.append(" ".join(chance.choices(words, k=chance.randint(0, 12)) + parts[cut : cut + chance.randint(4, 30)] + chance.choices(words, k=chance.randint(0, 9))).upper())
    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            a, b = (WORD.findall((t or "").lower()) for t in (item, text))
            if len(a) >= 5 and _longest(a, b) >= min(10, len(a)):
                want[d, i] = _longest(a, b)
    got = _found(spark, texts, items)
    assert len(want) > 20 and {k: n for k, (n, changed) in got.items() if not changed} == {k: want[k] for k in want if not got[k][1]}
    assert set(want) <= set(got)


def test_other_names_numbers_and_things(spark):
    changed = ITEM.replace("Tom", "Mary Ann").replace("Anna", "Zoe").replace("3", "17").replace("apples", "green pears")
    texts = {
        "Well. " + ITEM: False, ITEM.replace("Tom", "Bob").replace("3", "5"): True, ITEM.replace("Tom", "Mary Ann").replace("apples", "pears"): True,
        "So " + ITEM.replace("Tom", "Bob").replace(". ", ".\n"): True, ITEM.lower(): False, ITEM.upper(): False}
    got = _found(spark, [*texts, changed], [ITEM])
    assert {d: c for (d, _), (_, c) in got.items() if d < len(texts)} == dict(enumerate(texts.values()))


def test_one_odd_value_does_not_hide_a_copied_passage(spark):
    odd = ITEM.replace("Tom eats 2 of them", "Max eats 4 of them")
    assert _found(spark, [odd, odd.replace("Tom", "Bob").replace("3", "8")], [ITEM]) == {(0, 0): (13, False), (1, 0): (10, False)}


def test_same_form_is_not_enough(spark):
    table = "Anna 1 Bea 2 Carl 3 Dora 4 Emil 5 Fred 6 Gina 7 Hans 8"
    assert _found(spark, [re.sub("[0-9]", lambda m: str(9 - int(m[0])), table)], [table]) == {}


def test_variants_beside_each_other(spark):
    other = ITEM.replace("Tom", "Bob").replace("3", "7").replace("Anna", "Tom")
    got = _found(spark, [f"{ITEM} {other}", "x"], [ITEM, other])
    assert set(got) == {(0, 0), (0, 1)} and not any(changed for _, changed in got.values())


def test_empty_tables(spark):
    assert _found(spark, [ITEM], [None]) == {}
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_leaks(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
