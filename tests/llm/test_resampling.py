"""Importance resampling against plain Python. All texts are made up for these tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from airshed.llm import pieces, resampling
from airshed.llm.resampling import draw_highest, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
_random = random.Random(3)
_words = ["".join(_random.choices("abcéÀ1Z日", k=_random.randint(1, 4))) for _ in range(80)]
TEXTS = [None, "", " \n.", "One", "a-b_c  d\x00e"] + [" ".join(_random.choices(_words, k=_random.randint(1, 60))) + "." for _ in range(150)]
TARGET = [None, "", "one two"] + [" ".join(_random.choices(_words[:20], k=30)) for _ in range(5)]


def _features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def _expected(rows, target):
    s, t = (collections.Counter(f for text in texts for f in _features(text)[1]) for texts in ([r[1] for r in rows], target))
    s_all, t_all = sum(s.values()), sum(t.values())
    out = {}
    for doc_id, text in rows:
        words, features = _features(text)
        gains = [math.floor(1000 * math.log((t[f] + 1) * (s_all + 10_000) / ((s[f] + 1) * (t_all + 10_000)))) for f in features]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(words), len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((-v[3], d) for d, v in out.items() if v[0] >= 20)
    ranks = {d: i for i, (_, d) in enumerate(able[: len(able) * 25 // 100], 1)}
    return {d: (*v, ranks.get(d)) for d, v in out.items()}


@pytest.mark.parametrize("piece", [1 << 20, 7])
def test_resampling_equals_plain_counts(spark, monkeypatch, piece):
    monkeypatch.setattr(pieces, "PIECE_BYTES", piece)
    if piece == 7:  # workers don't see the change, so pieces are compared here
        for text in TEXTS:
            found = [b for part in resampling.feature_buckets((text or "").encode()) for b in part.tolist()]
            assert sorted(found) == sorted(_features(text)[1])
        return
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, score int, rank int").repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in resample(docs, target, percent=25).collect()}
    assert got == _expected(rows, TARGET)


def test_draw_with_ties_repeated_ids_and_missing_ids(spark):
    rows = [(i % 50, 5 + (i % 7 == 0)) for i in range(200)] + [(None, 100)] * 3
    drawn = draw_highest(spark.createDataFrame(rows, "doc_id long, score long"), F.lit(True), 30).collect()
    chosen = sorted((r["rank"], -r.score, r.doc_id) for r in drawn if r["rank"])
    best = sorted((-s, d) for d, s in rows if d is not None)[:60]
    assert len(drawn) == 203 and [c[0] for c in chosen] == list(range(1, 61)) and [c[1:] for c in chosen] == best


def test_bracket_is_widened_until_it_holds_the_place(spark, monkeypatch):
    scores = spark.range(1000).select(F.col("id").alias("score")).where("score < 10 or score > 990")
    asked = []

    def wrong(column, shares, accuracy):
        asked.append(shares)
        return F.array(F.min(column) + 3, F.min(column) + 4)

    monkeypatch.setattr(resampling.F, "percentile_approx", wrong)
    low, high, above = resampling._bracket(scores, 5, 19)
    assert len(asked) == 3 and above < 5 and low <= 995 <= high


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20), (2, None)], "doc_id long, text string")
    assert resample(none, some, 50).count() == 0
    assert {r.doc_id: r["rank"] for r in resample(some, none, 100).collect()} == {1: 1, 2: None}
