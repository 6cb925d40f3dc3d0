"""Spelling variants against a comparison of all words with each other. All texts are made up for these tests."""

import collections
import random
import re

import pytest

from airshed.llm.spelling import near_words, spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _near(a, b):
    """One replaced, inserted or deleted character apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts, length=6, least=5, ratio=5):
    counts = collections.Counter(w for t in texts for w in RUN.findall((t or "").translate(LOWER)))
    words = {w: n for w, n in counts.items() if len(w) >= length and n >= least}
    forms, out = {}, {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if _near(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= ratio * n else None
        out[w] = (forms[w], n, len(near), words.get(forms[w]))
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (out[w][0], root, *out[w][1:])
    return out


def _texts():
    chance = random.Random(11)
    words = {"".join(chance.choices("aaabé÷", k=chance.randint(5, 7))) for _ in range(150)} | {"bbbbbÉ"}
    texts = [None, "", "1 2"] + ["planets"] * 900 + ["planetz"] * 150 + ["planezz"] * 30 + ["plamezz"] * 6
    for w in sorted(words):
        texts += [f"{w}, {w.upper() if w.isascii() else w}’"] * int(5 ** chance.uniform(0, 4))
    return texts


def test_variants_equal_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    want = _expected(texts)
    assert got == want
    assert any(v[0] and v[0] != v[1] for v in want.values()), "the texts should hold forms that have forms"


def test_equal_letters_in_a_row_count_once(spark):
    words = spark.createDataFrame([("aaab", 9), ("aab", 8), ("aabb", 8), ("zz", 1)], "word string, n long")
    assert {(r.word, r.n_near, r.near, r.near_n) for r in near_words(words).collect()} == {("aaab", 2, "aab", 8), ("aab", 2, "aaab", 9), ("aabb", 2, "aaab", 9)}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), ratio=1)
