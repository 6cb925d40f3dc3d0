"""Corpus operators against plain Python on small rows, odd ones included. All texts are made up for these tests."""

import collections
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airshed.llm import language_model, repeats, tokens, toxicity
from airshed.llm.components import connected_components
from airshed.llm.near_duplicates import near_duplicates
from airshed.llm.packing import pack_documents
from airshed.llm.quality import filter_quality
from airshed.llm.records import frame, read_records, unframe, write_records
from airshed.llm.repeats import remove_repeats
from airshed.llm.sharding import permuted, shard_documents
from airshed.llm.words import find_words, slices, word_hashes
from airshed.session import fresh_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_random = random.Random(5)
_vocabulary = ["".join(_random.choices("abcdefgé", k=_random.randint(1, 6))) for _ in range(300)]
BASE = [" ".join(_random.choices(_vocabulary, k=n)) for n in (60, 120, 400, 3000)]
ODD = [None, "", " \n ", "a", "a b c", "a b c", "\n\na b\na b\n", "don't 'x !'s <|endoftext|> 　 z  ", "日本 😀\t\t."]


def _edited(text, n):
    words = text.split(" ")
    for i in _random.sample(range(len(words)), n):
        words[i] = "changed"
    return " ".join(words)


TEXTS = ODD + BASE + BASE[:2] + [_edited(BASE[2], n) for n in (1, 4, 9, 12, 15, 30)] + [BASE[3][:4000] + " " + BASE[1]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids(tokenizer_file):
    return [e.ids for e in tokens._load(tokenizer_file).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_token_counts_equal_the_library(docs, tokenizer_file, ids):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.token_counts(docs, tokenizer_file).collect()}
    assert got == {i: (len((t or "").encode()), len(ids[i])) for i, t in enumerate(TEXTS)}


def test_ids_of_random_texts_equal_the_library(tokenizer_file):
    parts = [" ", "\n", "a", "b", "é", "'", "s", ",", ".", "1", "\t", "—", "The", " ", "!"]
    texts = ["".join(_random.choices(parts, k=_random.randint(0, 14))) for _ in range(3000)]
    got = [a.tolist() for _, ids, n in tokens.encode_column(pa.array(texts), tokenizer_file, tokens.proven_tokens(tokenizer_file)) for a in np.split(ids, np.cumsum(n)[:-1])]
    assert got == [e.ids for e in tokens._load(tokenizer_file).encode_batch(texts, add_special_tokens=False)]


def test_records_round_trip(spark, docs, tokenizer_file, ids):
    rows = read_records(write_records(docs, fresh_folder(spark, "records"), tokenizer_file, end_id=2)).orderBy("doc_id").collect()
    start = 0
    for r in rows:
        want = [*ids[r.doc_id], 2]
        assert (r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()) == (start, want)
        start += len(want)
    assert len(rows) == len(TEXTS)


def test_damaged_record_is_refused():
    data = bytearray(frame(7, np.array([1, 2, 3], "<u2")))
    assert unframe(memoryview(bytes(data)))[0] == 7
    data[-6] ^= 1
    with pytest.raises(ValueError):
        unframe(memoryview(bytes(data)))


def test_packing_holds_every_id_once(docs, tokenizer_file, ids):
    pieces = pack_documents(docs, tokenizer_file, capacity=64).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, np.frombuffer(bytes(p.ids), "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert {d: [x for _, part in sorted(v) for x in part] for d, v in by_doc.items()} == {i: [*x, 0] for i, x in enumerate(ids)}
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_near_duplicates_equal_all_pairs(docs):
    sets = []
    for t in TEXTS:
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_components_of_a_long_path(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(links, "a", "b").collect()} == {(i, 0) for i in range(1, 41)}


@pytest.mark.parametrize("group_bytes, step_bits", [(repeats.GROUP_BYTES, repeats.STEP_BITS), (1, 5)])
def test_removed_passages_equal_all_windows(docs, monkeypatch, group_bytes, step_bits):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeats, "STEP_BITS", step_bits)
    words = [WORD.findall(t or "") for t in TEXTS]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    for r in remove_repeats(docs).collect():
        w, gone = words[r.doc_id], set()
        for j in range(len(w) - 12):
            if first[tuple(w[j : j + 13])] < r.doc_id:
                gone |= set(range(j, j + 13))
        assert (r.n_words, r.n_removed, r.kept_text) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_word_hashes_need_little_memory():
    line = "alpha beta gamma beta "
    (texts,) = slices(pa.array([line * 200_000]), max_bytes=1 << 23)
    words = find_words(texts)
    tracemalloc.start()
    hashes = word_hashes(texts, words, lower=False).reshape(-1, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * len(texts.data)
    assert (hashes == hashes[0]).all() and len(set(hashes[0].tolist())) == 3 and hashes[0, 1] == hashes[0, 3]


def test_shards_are_even_and_reproducible(spark, docs):
    for n in (1, 2, 5, 97, 1000):
        assert sorted(r.p for r in spark.range(n).select(permuted(F.col("id"), n, 3).alias("p")).collect()) == list(range(n))
    doubled = docs.union(docs.where("doc_id < 5"))
    rows = sorted(map(tuple, shard_documents(doubled, 4).collect()))
    assert rows == sorted(map(tuple, shard_documents(doubled.repartition(7), 4).collect()))
    slots = collections.defaultdict(list)
    for doc_id, size, crc, shard, slot in rows:
        text = (TEXTS[doc_id] or "").encode()
        assert (size, crc) == (len(text) + 1, zlib.crc32(text))
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(TEXTS) + 5
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_quality_counts(docs):
    for r in filter_quality(docs).collect():
        text = TEXTS[r.doc_id] or ""
        w = WORD.findall(text)
        trios = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {k for i in range(len(w) - 2) if trios[tuple(w[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and not (r.kept and r.base_failed)


def test_model_probabilities_add_up_to_one(docs):
    model = language_model.train(docs)
    text = language_model.slices(pa.array([" ".join(TEXTS[i] or "" for i in range(len(TEXTS)))]))
    words = np.unique(np.concatenate([language_model._tokens(t)[0] for t in text]))
    known = language_model._look_up(model, "words", words, words)["n"] > 0
    vocabulary = np.append(words[known], np.uint64(12345))  # one unknown word
    for before in (vocabulary[3], vocabulary[40], vocabulary[-1], language_model.START):
        logs, _ = language_model.log_probabilities(model, vocabulary, np.full(len(vocabulary), before))
        assert len(vocabulary) == model["distinct"] + 1 and (10**logs).sum() == pytest.approx(1)


def test_model_probabilities_equal_plain_counts(spark):
    texts = ["a b c a b d", "a c b", "c a b a d d", "e a b"]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    lines = [["<s>", *t.split(), "</s>"] for t in texts]
    pairs = collections.Counter(p for line in lines for p in zip(line, line[1:]))
    words = {w for _, w in pairs}

    def discount(kind, n):
        return model[kind][min(n, 3)]

    def expected(before, word):
        ending = collections.Counter(w for _, w in pairs)
        spare = sum(discount("word_discounts", n) for n in ending.values()) / len(pairs)
        lower = max(ending[word] - discount("word_discounts", ending[word]), 0) / len(pairs) + spare / (len(words) + 1)
        after = [n for (b, _), n in pairs.items() if b == before]
        rest = sum(discount("pair_discounts", n) for n in after) / sum(after)
        n = pairs[before, word]
        return max(n - discount("pair_discounts", n), 0) / sum(after) + rest * lower

    for line in (*lines, ["<s>", "d", "a", "c", "e", "</s>"]):
        for part in language_model.slices(pa.array([" ".join(line[1:-1])])):
            tokens, before, _ = language_model._tokens(part)
            logs, _ = language_model.log_probabilities(model, tokens, before)
            assert 10**logs == pytest.approx([expected(b, w) for b, w in zip(line, line[1:])])


def test_toxicity_on_held_out_texts():
    def text(bad):
        return " ".join(_random.choices(_vocabulary, k=60) + ["vilething", "nastyword"] * int(bad))

    labels = np.arange(200) % 2 == 1
    model = toxicity.fit([text(b) for b in labels], labels)
    for bad in (False, True):
        for part in toxicity.slices(pa.array([text(bad)])):
            words = toxicity.find_words(part, toxicity.NOT_LETTER)
            begins = np.arange(len(words.starts)) == 0
            p = toxicity.forward_backward(model.weights[toxicity.features(part.data, words)].sum(1), begins, model.moves)[2]
            assert (toxicity._summaries(p, words.bounds) @ model.document > 0) == bad
            assert not bad or (p[-2:] > 0.5).all()


def test_only_near_copies_are_left_out_of_the_fit():
    texts = [" ".join(_random.choices(_vocabulary, k=40)) + " all rights are reserved by the authors" for _ in range(200)]
    texts += [_edited(texts[0], 3), texts[1], texts[2], "a b", "a b", ""]
    labels = np.arange(len(texts)) == 202  # a copy with another label
    parts = [(part, toxicity.find_words(part, toxicity.NOT_LETTER)) for part in toxicity.slices(pa.array(texts))]
    numbers = np.concatenate([toxicity.features(part.data, words) for part, words in parts])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(words.bounds) for _, words in parts]))])
    assert np.flatnonzero(~toxicity._first_copies(numbers, bounds, labels)).tolist() == [200, 201]


def test_empty_tables(docs, spark, tokenizer_file):
    none = docs.limit(0)
    for result in (near_duplicates(none), remove_repeats(none), shard_documents(none), filter_quality(none), tokens.token_counts(none, tokenizer_file),
                   pack_documents(none, tokenizer_file), read_records(write_records(none, fresh_folder(spark, "records"), tokenizer_file, 2)),
                   language_model.score_texts(docs, language_model.train(none)).limit(0), toxicity.score_toxicity(none, toxicity.fit([], np.zeros(0)))):
        assert result.count() == 0
