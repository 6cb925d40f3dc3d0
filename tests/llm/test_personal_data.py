"""Personal data against plain regular expressions. All names, numbers and addresses are made up for these tests."""

import random
import re

from airshed.llm.personal_data import find_personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")), "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def _expected(text):
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(BASE.items()) for m in re.finditer(p, text or "") if _valid(kind, m[0]))


def _found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    return {r.doc_id: r.personal_data for r in find_personal_data(docs).collect()}


def test_spans_equal_plain_patterns(spark):
    chance = random.Random(1)
    parts = ["a", "a.b", "@", "_", "x@y.z", ".", "1", "12", "255", "256", "+", "+1 ", "-", " ", "(", ")", "é", "😀", "\n", "4111 1111 1111 1111", "4111111111111112", "1.2.3.4", "+1 (555) 010-4477", "00012.1.1.1"]
    texts = [None, "", "no data here", "a@b.c_d@e.f", "@a.b"] + ["".join(chance.choices(parts, k=chance.randint(1, 25))) for _ in range(1500)]
    got = _found(spark, texts)
    for i, text in enumerate(texts):
        assert [(s.start, s.end, s.kind) for s in got[i] if s.kind in BASE] == [(s, e, k) for s, _, e, k in _expected(text)], text


def test_checksums_and_words_nearby(spark):
    texts = {
        "to DE89 3704 0044 0532 0130 00 please": ["iban"], "to DE88 3704 0044 0532 0130 00 please": [], "GB82WEST12345698765432": ["iban"],
        "phone: 555-010-4477": ["local_phone"], "order 555-010-4477": [], "Tel. (555) 010-4477.": ["local_phone"], "phone +1 555-010-4477": ["phone"],
        "her SSN is 123-45-6789": ["ssn"], "part 123-45-6789": [], "SSN 000-45-6789": []}
    got = _found(spark, list(texts))
    assert {t: [s.kind for s in got[i]] for i, t in enumerate(texts)} == texts
    scores = {t: s.score for t, (s,) in zip(("a", "b"), (v for _, v in sorted(_found(spark, ["host 10.0.0.1", "10.0.0.1"]).items())))}
    assert scores["a"] > scores["b"]


def test_long_texts(spark):
    many = "a@b.cd 10.0.0.1 " * 20_000
    got = _found(spark, [many, "9" * 300_000, "a." * 200_000 + "@", "x@" + "a." * 100_000 + "a", "1.2.3." * 50_000])
    assert len(got[0]) == 40_000 and (got[0][-1].start, got[0][-1].end) == (len(many) - 9, len(many) - 1)
    assert got[1] == [] and got[2] == [] and [(s.start, s.end) for s in got[3]] == [(0, 200_003)] and len(got[4]) == 37_500
