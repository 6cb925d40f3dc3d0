"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.words import LOWER_CODES, Words, find_words, mix, range_hashes, slices, sums_between

#: Words are runs of letters here; all bytes from 0x80 on count as letters.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: A word is described by itself and by its first bytes, where it is longer.
PREFIXES = (5, 6, 7, 8)
WEIGHTS = 1 << 20
STEPS = 256
#: How many features may count as toxic by chance. Fewer lose rare insults; of some levels, this one parted toxic and other
#: documents best when one half of the training rows was used to judge a model of the other half.
CHANCE = 30


class Model(NamedTuple):
    """Weights of the toxic state per feature, ``moves[from, to]`` between the states, and the document's weights."""

    weights: np.ndarray
    moves: np.ndarray
    document: np.ndarray


def features(data: np.ndarray, words: Words) -> np.ndarray:
    """The numbers of each word's features, one column per kind; a prefix that a word doesn't reach has number 0."""
    codes, columns = LOWER_CODES[data], []
    for length in (0, *PREFIXES):
        ends = np.minimum(words.starts + length, words.ends) if length else words.ends
        number = (range_hashes(codes, words.starts, ends) + np.uint64(length)) % np.uint64(WEIGHTS - 1) + np.uint64(1)
        columns.append(np.where(words.ends - words.starts > length, number, np.uint64(0)).astype(np.int64))
    return np.stack(columns, 1)


def forward_backward(scores: np.ndarray, begins: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward vectors of every word, scaled, and the toxic state's marginal probability.

    All documents form one chain of 2x2 matrices; where one ``begins`` the matrix forgets what came before. The chain
    is cut into columns of ``STEPS`` words, which are multiplied side by side and then joined.
    """
    n = len(scores)
    width = -(-n // STEPS)
    weight = np.ones((width * STEPS, 2))
    weight[:n, 1] = np.exp(np.clip(scores, -30, 30))
    fresh = np.ones(width * STEPS, bool)
    fresh[:n] = begins
    chain = np.where(fresh[:, None, None], 1.0, np.exp(moves)[None]) * weight[:, None, :]
    chain = np.ascontiguousarray(chain.reshape(width, STEPS, 2, 2).transpose(1, 2, 3, 0))
    whole = np.stack([np.stack([np.ones(width), np.zeros(width)]), np.stack([np.zeros(width), np.ones(width)])])
    for a in chain:
        whole = whole[:, :1] * a[None, 0] + whole[:, 1:] * a[None, 1]
        whole /= whole.sum((0, 1))
    into, out = np.empty((2, width)), np.empty((2, width))
    x, y = 0.5, 0.5
    for c, ((a, b), (d, e)) in enumerate(whole.transpose(2, 0, 1).tolist()):
        into[:, c] = x, y
        x, y = x * a + y * d, x * b + y * e
        x, y = x / (x + y), y / (x + y)
    x, y = 0.5, 0.5
    for c, ((a, b), (d, e)) in reversed(list(enumerate(whole.transpose(2, 0, 1).tolist()))):
        out[:, c] = x, y
        x, y = a * x + b * y, d * x + e * y
        x, y = x / (x + y), y / (x + y)
    forward, backward = np.empty((STEPS, 2, width)), np.empty((STEPS, 2, width))
    for t in range(STEPS):
        into = into[0] * chain[t, 0] + into[1] * chain[t, 1]
        into /= into.sum(0)
        forward[t] = into
    for t in range(STEPS - 1, -1, -1):
        backward[t] = out
        out = chain[t, :, 0] * out[0] + chain[t, :, 1] * out[1]
        out /= out.sum(0)
    forward, backward = (x.transpose(2, 0, 1).reshape(-1, 2)[:n] for x in (forward, backward))
    both = forward * backward
    return forward, backward, both[:, 1] / both.sum(1)


def _summaries(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document: a constant, the expected number of toxic words (log), their share, and the highest marginal."""
    total, counts = sums_between(marginals, bounds), np.diff(bounds)
    highest = np.zeros(len(counts))
    if (counts > 0).any():
        highest[counts > 0] = np.maximum.reduceat(marginals, bounds[:-1][counts > 0])
    return np.stack([np.ones(len(counts)), np.log1p(np.maximum(total, 0)), total / np.maximum(counts, 1), highest], 1)


def _first_copies(numbers: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Marks the documents that are no near-copies of an earlier marked one with the same label.

    Copies would make any of their words telling. Two documents count as near-copies if they share at least half of all
    the different runs of three words that either has. Texts of fewer words stay.
    """
    word = mix(numbers[:, 0].astype(np.uint64))
    trio = mix(mix(word[:-2] ^ (word[1:-1] << np.uint64(1))) ^ (word[2:] << np.uint64(2)))
    doc = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    within = doc[:-2] == doc[2:]
    doc, trio = doc[:-2][within], trio[within]
    # Labels are kept apart by their own runs.
    kinds = np.unique(trio ^ toxic[doc].astype(np.uint64), return_inverse=True)[1].ravel()
    pairs = np.unique(kinds * len(toxic) + doc)
    kinds, holders = pairs // len(toxic), pairs % len(toxic)
    starts = np.searchsorted(kinds, np.arange(kinds[-1] + 2 if len(kinds) else 1))
    sizes = np.bincount(holders, minlength=len(toxic))
    own = np.split(kinds[np.argsort(holders, kind="stable")], np.cumsum(sizes)[:-1])
    first = np.ones(len(toxic), bool)
    for d in np.flatnonzero(sizes):
        if first[d]:
            lengths = starts[own[d] + 1] - starts[own[d]]
            places = np.arange(lengths.sum()) + np.repeat(starts[own[d]] - (np.cumsum(lengths) - lengths), lengths)
            shared = np.bincount(holders[places], minlength=len(toxic))
            alike = (shared > 0) & (2 * shared >= sizes + sizes[d] - shared)
            first[d + 1 :] &= ~alike[d + 1 :]
    return first


class Part(NamedTuple):
    """Some training documents: their words' features, each document's range of words, and its label."""

    numbers: np.ndarray
    bounds: np.ndarray
    toxic: np.ndarray

    def begins(self) -> np.ndarray:
        marks = np.zeros(len(self.numbers) + 1, bool)
        marks[self.bounds] = True
        return marks[:-1]


def _telling(parts: list[Part], ratio: float = 12, chance: float = CHANCE) -> np.ndarray:
    """Marks the features of toxic words: at least ``ratio`` times as frequent among toxic documents as among others, and
    in so many that at most ``chance`` of all features are expected to be so one-sided by chance.

    If a feature stood in documents regardless of their labels, the share of toxic ones among its n documents would be
    s or more with a probability of at most ``exp(-n * divergence(s, share of all))``.
    """
    bad, good = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for numbers, bounds, toxic in parts:
        doc = np.repeat(np.arange(len(toxic)), np.diff(bounds))
        held = np.unique(doc[:, None] * WEIGHTS + numbers)
        for counts, label in ((bad, True), (good, False)):
            counts += np.bincount(held[toxic[held // WEIGHTS] == label] % WEIGHTS, minlength=WEIGHTS)
    n_bad, n_good = (sum(int((p.toxic == label).sum()) for p in parts) for label in (True, False))
    n, usual = bad + good, n_bad / max(n_bad + n_good, 1)
    share = np.clip(bad / np.maximum(n, 1), 1e-12, 1 - 1e-12)
    usual = min(max(usual, 1e-12), 1 - 1e-12)
    divergence = share * np.log(share / usual) + (1 - share) * np.log((1 - share) / (1 - usual))
    marks = ((bad + 0.5) / (n_bad + 1) >= ratio * (good + 0.5) / (n_good + 1)) & (n * divergence >= np.log(max((n > 0).sum(), 1) / chance))
    marks[0] = False
    return marks


def fit(texts: list[str] | pa.Array, toxic: np.ndarray, share: float | None = None, rounds: int = 30) -> Model:
    """Fit the field to word labels by gradient steps on its likelihood, then documents' scores to its marginals.

    Words of toxic documents are labelled toxic if one of their features is telling. ``share`` is how many of all
    documents are toxic, where the given ones hold more or fewer. Of near-copies, only the first is learnt from.
    Everything but the weights is worked out for about a megabyte of text at a time.
    """
    toxic = np.asarray(toxic, bool)
    weights, moves, document = np.zeros(WEIGHTS), np.zeros((2, 2)), np.array([-20.0, 0, 0, 0])
    parts = []
    for part in slices(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())):
        words = find_words(part, NOT_LETTER)
        parts.append(Part(features(part.data, words).astype(np.int32), words.bounds, toxic[part.first : part.last]))
    if not sum(len(p.numbers) for p in parts):
        return Model(weights, moves, document)
    counts = np.concatenate([np.diff(p.bounds) for p in parts])
    first = _first_copies(np.concatenate([p.numbers[:, :1] for p in parts]), np.concatenate([[0], np.cumsum(counts)]), toxic)
    for i, (numbers, bounds, labels) in enumerate(parts):
        kept, first = first[: len(labels)], first[len(labels) :]
        lengths = np.diff(bounds)
        parts[i] = Part(numbers[np.repeat(kept, lengths)], np.concatenate([[0], np.cumsum(lengths[kept])]), labels[kept])
    parts = [p for p in parts if len(p.numbers)]

    telling, known, seen = _telling(parts), np.zeros(WEIGHTS), np.zeros((2, 2))
    for part in parts:
        marked = telling[part.numbers].any(1) & np.repeat(part.toxic, np.diff(part.bounds))
        known += np.bincount(part.numbers[marked].ravel(), minlength=WEIGHTS)
        inner = np.flatnonzero(~part.begins())
        seen += np.bincount(marked[inner - 1] * 2 + marked[inner], minlength=4).reshape(2, 2)
    steps_w, steps_m = np.full(WEIGHTS, 1e-3), np.full((2, 2), 1e-3)
    weights[1:] = -1.0
    for _ in range(rounds):
        slope, turn = known - 0.01 * weights, seen - moves
        for part in parts:
            scores, begins = weights[part.numbers].sum(1), part.begins()
            forward, backward, p = forward_backward(scores, begins, moves)
            slope -= np.bincount(part.numbers.ravel(), np.repeat(p, part.numbers.shape[1]), WEIGHTS)
            inner = np.flatnonzero(~begins)
            into = np.stack([np.ones(len(inner)), np.exp(np.clip(scores[inner], -30, 30))], 1) * backward[inner]
            pair = forward[inner - 1][:, :, None] * np.exp(moves)[None] * into[:, None, :]
            turn -= (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        slope[0] = 0
        steps_w += slope**2
        steps_m += turn**2
        weights += slope / np.sqrt(steps_w)
        moves += 0.5 * turn / np.sqrt(steps_m)
    found = np.concatenate([_summaries(forward_backward(weights[p.numbers].sum(1), p.begins(), moves)[2], p.bounds) for p in parts])
    toxic = np.concatenate([p.toxic for p in parts])
    document = np.zeros(found.shape[1])
    for _ in range(25):  # Newton's method, with a small penalty
        p = 1 / (1 + np.exp(-np.clip(found @ document, -30, 30)))
        curve = (found * (p * (1 - p))[:, None]).T @ found + 0.1 * np.eye(found.shape[1])
        document = document + np.linalg.solve(curve, found.T @ (toxic - p) - 0.1 * document)
    if share and 0 < toxic.mean() < 1:
        document[0] += np.log(share / (1 - share)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return Model(weights, moves, document)


def fit_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = 1500) -> Model:
    """Fit a model on at most ``most`` toxic and ``most`` other labelled documents, chosen by a hash of their id.

    This bound is for the fit alone; every document is scored. Rows without id or label teach nothing.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_toxic"))
    chosen = known.where("_toxic = 1").orderBy(F.xxhash64("_id"), "_id").limit(most).union(known.where("_toxic = 0").orderBy(F.xxhash64("_id"), "_id").limit(most))
    share = known.agg(F.avg("_toxic")).first()[0]
    share = min(share or 0, 0.99)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).join(F.broadcast(chosen), "_id").limit(2 * most)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [b for b in batches if b.num_rows]
        if sample:
            table = pa.Table.from_batches(sample).sort_by([("_id", "ascending"), ("_text", "ascending")]).combine_chunks()
            texts, toxic = (pa.concat_arrays(table.column(c).chunks) for c in ("_text", "_toxic"))
            model = fit(texts, toxic.to_numpy(zero_copy_only=False) == 1, share)
            parts = [model.weights.astype(np.float32), model.moves, model.document]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], list(Model._fields))

    # One task fits the bounded sample, so that the driver holds neither texts nor intermediate results.
    found = rows.select("_id", "_text", "_toxic").repartition(1).mapInArrow(fitted, ", ".join(f"{f} binary" for f in Model._fields)).collect()
    if not found:
        return fit([], np.zeros(0))
    weights, moves, document = found[0]
    return Model(np.frombuffer(weights, np.float32), np.frombuffer(moves).reshape(2, 2), np.frombuffer(document))


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` to every row: byte ranges of words that are more likely toxic than not.

    Whole texts are read. Null and empty texts get the score of a text without toxic words, and no spans. Columns that
    have these names already are replaced.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c == text_col or c not in ("toxicity", "toxic_spans")))
    columns = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(Model(model.weights.astype(np.float32), model.moves, model.document))
    at = columns.index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, moves, document = sent.value
        for batch in batches:
            for texts in slices(batch.column(at)):
                words = find_words(texts, NOT_LETTER)
                begins = np.zeros(len(words.starts) + 1, bool)
                begins[words.bounds] = True
                p = forward_backward(weights[features(texts.data, words)].sum(1), begins[:-1], moves)[2] if len(words.starts) else np.zeros(0)
                scores = 1 / (1 + np.exp(-np.clip(_summaries(p, words.bounds) @ document, -30, 30)))
                hits = np.flatnonzero(p > 0.5)
                doc = np.searchsorted(words.bounds, hits, "right") - 1
                ranges = np.stack([words.starts[hits], words.ends[hits]], 1) - texts.offsets[doc][:, None]
                inner = pa.ListArray.from_arrays(pa.array(np.arange(len(hits) + 1) * 2, pa.int32()), pa.array(ranges.ravel().astype(np.int64)))
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(scores) + 1)), pa.int32()), inner)
                yield pa.RecordBatch.from_arrays([*(c.slice(texts.first, len(scores)) for c in batch.columns), pa.array(scores), spans], [*columns, "toxicity", "toxic_spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scored, f"{schema}, toxicity double, toxic_spans array<array<long>>")
