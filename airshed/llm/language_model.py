"""An interpolated modified Kneser-Ney bigram model, counted by Spark and read by workers as memory-mapped arrays.

The model is a folder of sorted hash arrays on storage that all machines mount: for each group of hashes a file of
repeated word pairs, one of pairs seen once, which need no count, one of contexts and one of words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.repeats import _planes as planes, _values as values
from airshed.llm.storage import saved
from airshed.llm.words import find_words, mix, slices, sums_between, word_hashes
from airshed.session import fresh_folder

START, END = np.uint64(0x5bd1e9955bd1e995), np.uint64(0xc2b2ae3d27d4eb4f)
CUT_BYTES = 4 << 20
#: Leading bits that part the vocabulary. A fixed number, as every group of contexts sends a row to each of these groups.
WORD_BITS = 8
PAIR = np.dtype([("key", "<u8"), ("n", "<i8")])
ONCE = np.dtype([("key", "<u8")])
CONTEXT = np.dtype([("key", "<u8"), ("total", "<i8"), ("once", "<i8"), ("twice", "<i8"), ("more", "<i8")])
WORD = np.dtype([("key", "<u8"), ("n", "<i8"), ("contexts", "<i8")])
KINDS = {"pairs": PAIR, "once": ONCE, "contexts": CONTEXT, "words": WORD}


def _tokens(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (lower-cased words and an end per document), of the token before each, and the bounds."""
    words = find_words(texts)
    tokens = np.insert(word_hashes(texts, words, lower=True), words.bounds[1:], END)
    bounds = words.bounds + np.arange(len(words.bounds))
    before = np.concatenate([[START], tokens[:-1]])
    before[bounds[:-1]] = START
    return tokens, before, bounds


def _pair(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) ^ tokens)


def _summed(keys: list[np.ndarray], *columns: np.ndarray, order: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Sum columns over equal keys; keys come out sorted, or in the given order, where only neighbours are summed."""
    order = np.lexsort(keys[::-1]) if order is None else order
    ranked = [k[order] for k in keys]
    new = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in ranked], axis=0)]) if len(order) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    return *(k[first] for k in ranked), *(np.add.reduceat(c[order], first) if len(first) else c[:0] for c in columns)


def _blobs(bits: int, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Rows sorted by their first key, packed into one row per group of leading bits."""
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    filled = np.flatnonzero(np.diff(edges))
    packed = [pa.array([planes(np.ascontiguousarray(c[edges[g] : edges[g + 1]])) for g in filled], pa.binary()) for c in (keys, *columns)]
    return pa.RecordBatch.from_arrays([pa.array(filled), *packed], ["bucket", "a", "b", "c"][: 2 + len(columns)])


def _write(folder: str, rows: np.ndarray) -> str:
    name = f"{folder}/{uuid.uuid4().hex}"
    rows.tofile(name)
    return name


def train(docs: DataFrame, text_col: str = "text") -> dict:
    """Count the texts and write the model; returns its totals, discounts and the files of each group."""
    spark = docs.sparkSession
    folder = urlparse(fresh_folder(spark, "bigrams")).path
    bits = max(8, (2 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0), CUT_BYTES):
                tokens, before, _ = _tokens(texts)
                # Half of each hash sorts faster than both; pairs that it leaves apart are summed by their group.
                halves = (before & np.uint64(0xFFFFFFFF00000000)) | (_pair(before, tokens) >> np.uint64(32))
                yield _blobs(bits, *_summed([before, tokens], np.ones(len(tokens), np.int64), order=np.argsort(halves)))

    def contexts(table: pa.Table) -> pa.Table:
        import os

        os.makedirs(folder, exist_ok=True)
        parts = [np.concatenate([values(x, kind) for x in table[c].to_pylist()]) for c, kind in (("a", np.uint64), ("b", np.uint64), ("c", np.int64))]
        before, tokens, n = _summed(parts[:2], parts[2])
        stats = np.stack(_summed([before], n, (n == 1).astype(np.int64), (n == 2).astype(np.int64), (n > 2).astype(np.int64))[1:], 1)
        rows = np.empty(len(stats), CONTEXT)
        rows["key"] = np.unique(before)
        for i, name in enumerate(CONTEXT.names[1:]):
            rows[name] = stats[:, i]
        often = n > 1
        pairs = np.empty(int(often.sum()), PAIR)
        pairs["key"], pairs["n"] = _pair(before[often], tokens[often]), n[often]
        pairs.sort(order="key")
        once = np.sort(_pair(before[~often], tokens[~often])).view(ONCE)
        words = _summed([tokens], n, np.ones(len(n), np.int64))
        sent = pa.Table.from_batches([_blobs(WORD_BITS, *words)])
        group = pa.array([table["bucket"][0].as_py()] * len(sent), pa.int64())
        files = [pa.array([f] * len(sent)) for f in (_write(folder, pairs), _write(folder, once), _write(folder, rows))]
        levels = pa.array([[int((n == k).sum()) for k in (1, 2, 3, 4)]] * len(sent), pa.list_(pa.int64()))
        return pa.table([group, *files, levels, *sent.columns], ["source", "pairs", "once", "contexts", "levels", "bucket", "a", "b", "c"])

    def words(table: pa.Table) -> pa.Table:
        parts = [np.concatenate([values(x, kind) for x in table[c].to_pylist()]) for c, kind in (("a", np.uint64), ("b", np.int64), ("c", np.int64))]
        rows = np.empty(len(np.unique(parts[0])), WORD)
        rows["key"], rows["n"], rows["contexts"] = _summed(parts[:1], *parts[1:])
        seen = [int((rows["contexts"] == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table([table["bucket"][:1], pa.array([_write(folder, rows)]), pa.array([[len(rows), int(rows["n"].sum()), int(rows["contexts"].sum()), *seen]], pa.list_(pa.int64()))], ["bucket", "words", "totals"])

    counted = docs.select(text_col).mapInArrow(count, "bucket long, a binary, b binary, c binary").groupBy("bucket")
    by_context = saved(counted.applyInArrow(contexts, "source long, pairs string, once string, contexts string, levels array<long>, bucket long, a binary, b binary, c binary"), "contexts")
    by_word = saved(by_context.groupBy("bucket").applyInArrow(words, "bucket long, words string, totals array<long>"), "words")
    # One row per group and file: as many as there are groups, however large the corpus.
    sources, groups = by_context.select("source", "pairs", "once", "contexts", "levels").distinct().collect(), by_word.collect()
    levels = np.array([r["levels"] for r in sources]).reshape(-1, 4).sum(0)
    totals = np.array([r["totals"] for r in groups]).reshape(-1, 7).sum(0)
    files = {**{kind: {r["source"]: r[kind] for r in sources} for kind in ("pairs", "once", "contexts")}, "words": {r["bucket"]: r["words"] for r in groups}}
    return {"bits": {"pairs": bits, "once": bits, "contexts": bits, "words": WORD_BITS}, "files": files, "distinct": int(totals[0]), "tokens": int(totals[1]), "links": int(totals[2]), "low": totals[3:7].tolist(), "pair_discounts": discounts(levels), "word_discounts": discounts(totals[3:7])}


def discounts(levels: np.ndarray) -> list[float]:
    """Discounts of counts 0, 1, 2 and more, from how many things were counted 1 to 4 times; 0.5, 1 and 1.5 where these are too few."""
    n1, n2, n3, n4 = (float(x) for x in levels)
    if min(n1, n2, n3, n4) <= 0:
        return [0.0, 0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [0.0, *(min(max(d, 0.1 * k), 0.95 * k) for k, d in enumerate(found, 1))]


@lru_cache(maxsize=4096)
def _mapped(name: str, kind: str) -> np.ndarray:
    dtype = KINDS[kind]
    import os

    return np.memmap(name, dtype, "r") if os.path.getsize(name) else np.zeros(0, dtype)


def _look_up(model: dict, kind: str, groups: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The stored rows of some keys (zeros for unknown ones); ``groups`` are the hashes whose leading bits name the file."""
    dtype = KINDS[kind]
    out = np.zeros(len(keys), dtype)
    bits = np.uint64(model["bits"][kind])
    groups = groups >> (np.uint64(64) - bits)
    order = np.argsort((groups << (np.uint64(64) - bits)) | (keys >> bits))
    where = groups[order]
    edges = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1], [True]])) if len(where) else [0]
    for a, b in zip(edges[:-1], edges[1:]):
        name = model["files"][kind].get(int(where[a]))
        if name and len(rows := _mapped(name, kind)):
            asked = keys[order[a:b]]
            at = np.minimum(np.searchsorted(rows["key"], asked), len(rows) - 1)
            out[order[a:b]] = np.where(rows["key"][at] == asked, rows[at], np.zeros(1, dtype))
    return out


def log_probabilities(model: dict, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every token's log10 probability after the token before it, and its count in the training texts."""
    distinct, which = np.unique(tokens, return_inverse=True)
    word = _look_up(model, "words", distinct, distinct)
    low, high = np.array(model["word_discounts"]), np.array(model["pair_discounts"])
    links, m = max(model["links"], 1), model["low"]
    spare = (low[1] * m[0] + low[2] * m[1] + low[3] * (model["distinct"] - m[0] - m[1])) / links if model["links"] else 1.0
    lower = (np.maximum(word["contexts"] - low[np.minimum(word["contexts"], 3)], 0) / links + spare / (model["distinct"] + 1))[which]
    ahead, of = np.unique(before, return_inverse=True)
    context = _look_up(model, "contexts", ahead, ahead)[of]
    keys = _pair(before, tokens)
    pairs = _look_up(model, "pairs", before, keys)["n"] + (_look_up(model, "once", before, keys)["key"] == keys)
    total = np.maximum(context["total"], 1)
    rest = np.where(context["total"] > 0, (high[1] * context["once"] + high[2] * context["twice"] + high[3] * context["more"]) / total, 1.0)
    return np.log10(np.maximum(pairs - high[np.minimum(pairs, 3)], 0) / total + rest * lower), word["n"][which]


def score_texts(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one row per input row.

    ``score`` is the model's log10 probability of the text with its end, ``base_score`` that of single words with one
    added to every count. Null and empty texts are an end alone.
    """
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1), CUT_BYTES):
                tokens, before, bounds = _tokens(texts)
                logs, known = log_probabilities(model, tokens, before)
                base = np.log10((known + 1) / (model["tokens"] + model["distinct"] + 1))
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (base, logs)]
                counts = [np.diff(bounds), sums_between(known > 0, bounds), np.full(len(bounds) - 1, model["tokens"])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(bounds) - 1), *(pa.array(c.astype(np.int64)) for c in counts), *map(pa.array, sums)], [f.split()[0] for f in schema.split(", ")])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scored, schema)
