"""Remove passages that an earlier document already has.

The suffixes of all documents form a tree, of which only the nodes 13 words deep matter: two suffixes meet there if
their next 13 words are the same. Suffixes are parted by a prefix, the leading bits of a hash of these words. The
prefix is lengthened step by step until a group stands for ``GROUP_BYTES`` of text, so a group fits in a task's memory
however large the corpus is. Each group is sorted to find its nodes and the smallest document of each. Runs of
neighbouring suffixes that end in such nodes are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.words import covered_words, find_words, mix, slices, sums_between, windows, word_hashes

#: Suffixes that a task sorts at once before it sends them on, by bytes of text.
SORTED_BYTES = 4 << 20
#: Text behind one group of suffixes: some 24 MB of hashes and documents, for words of six bytes.
GROUP_BYTES = 8 << 20
#: Text behind one task, which goes through its groups one by one.
TASK_BYTES = 256 << 20
#: Bits that a prefix grows by in one shuffle. More would cut the suffixes of a slice into rows of a few each.
STEP_BITS = 14
#: Suffixes that a task sorts at once when their prefixes are lengthened.
SORTED_AGAIN = 4 << 20
LAST = 2**63 - 1
GROUPED = "bucket long, suffixes binary, documents binary, doc_id long, text_key long, runs binary"
FOUND = "doc_id long, text_key long, runs binary, suffixes binary"


def _planes(values: np.ndarray) -> bytes:
    """Values byte by byte of equal rank: sorted hashes and close ids then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _least(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The order by hash, where each distinct hash begins in it, its smallest document, and that for every entry."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    least = np.minimum.reduceat(docs[order], first)
    return order, first, least, np.repeat(least, np.diff(np.append(first, len(order))))


def _parted(hashes: np.ndarray, docs: np.ndarray, bits: int) -> pa.RecordBatch:
    """Ascending hashes and their documents, one row for each prefix of ``bits`` bits."""
    prefixes = hashes >> np.uint64(64 - bits)
    first = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]]))
    edges = np.append(first, len(hashes))
    parts = [pa.array([_planes(x[a:b]) for a, b in zip(edges[:-1], edges[1:])], pa.binary()) for x in (hashes, docs)]
    none = pa.nulls(len(first), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(prefixes[first].view(np.int64)), *parts, none, none, pa.nulls(len(first), pa.binary())], _names(GROUPED))


def _names(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


def _lengthened(groups: DataFrame, tasks: int, bits: int) -> DataFrame:
    """The same suffixes under prefixes of ``bits`` bits; those of one shorter prefix are brought into one of ``tasks`` tasks first."""

    def sorted_again(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, docs = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(hashes)
        return _parted(hashes[order], docs[order], bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            found = batch.filter(pc.is_valid(batch["runs"]))
            if len(found):
                yield found
            for a, b in zip(batch["suffixes"], batch["documents"]):
                if a.is_valid:
                    held.append((_values(a.as_py(), np.uint64), _values(b.as_py(), np.int64)))
                    size += len(held[-1][0])
                    if size >= SORTED_AGAIN:
                        yield sorted_again(held)
                        held, size = [], 0
        if held:
            yield sorted_again(held)

    return groups.repartition(tasks, "bucket").mapInArrow(cut, GROUPED)


def _suffixes(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """Groups of suffixes, one entry per distinct 13 words and task, and what is repeated within the task already."""
    names = _names(GROUPED)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy() for c in (0, 1))
            for texts in slices(batch.column(2), SORTED_BYTES):
                words = find_words(texts)
                found = windows(word_hashes(texts, words, lower=False), words.bounds, size)
                if not len(found.hashes):
                    continue
                row = np.repeat(np.arange(texts.first, texts.last), np.diff(found.bounds))
                order, first, least, of_each = _least(found.hashes, ids[row])
                later = np.zeros(len(order), bool)
                later[order] = ids[row][order] > of_each
                # Runs of repeated suffixes within one document, as first and last word.
                marks = np.flatnonzero(later)
                if len(marks):
                    begins = np.flatnonzero(np.concatenate([[True], (np.diff(marks) > 1) | (np.diff(row[marks]) > 0)]))
                    ends = np.append(begins[1:], len(marks)) - 1
                    runs = np.stack([marks[begins], marks[ends]], 1) - found.bounds[row[marks[begins]] - texts.first][:, None]
                    owner = row[marks[begins]]
                    edges = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]]))
                    rows = owner[edges[:-1]]
                    packed = [runs[a:b].astype("<i8").tobytes() for a, b in zip(edges[:-1], edges[1:])]
                    none = pa.nulls(len(rows), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(mix(ids[rows].view(np.uint64)).view(np.int64) & ((1 << bits) - 1)), none, none, pa.array(ids[rows]), pa.array(keys[rows]), pa.array(packed, pa.binary())], names)
                yield _parted(found.hashes[order[first]], least, bits)

    return docs.select("doc_id", "text_key", "text").mapInArrow(cut, GROUPED)


def _repeated(table: pa.Table) -> pa.Table:
    """Of one group: the suffixes that also start in a smaller document, by document; earlier findings pass through."""
    names = _names(FOUND)
    known = table.filter(pc.is_valid(table["runs"])).select(["doc_id", "text_key", "runs"])
    out = [known.append_column("suffixes", pa.nulls(len(known), pa.binary()))]
    blobs = [(a, b) for a, b in zip(table["suffixes"].to_pylist(), table["documents"].to_pylist()) if a]
    if blobs:
        hashes = np.concatenate([_values(a, np.uint64) for a, _ in blobs])
        docs = np.concatenate([_values(b, np.int64) for _, b in blobs])
        order, _, _, least = _least(hashes, docs)
        later = order[docs[order] > least]
        later = later[np.argsort(docs[later], kind="stable")]
        owner = docs[later]
        edges = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]])) if len(owner) else np.zeros(1, int)
        packed = [hashes[later[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        none = [pa.nulls(len(packed), t) for t in (pa.int64(), pa.binary())]
        out.append(pa.table([pa.array(owner[edges[:-1]]), *none, pa.array(packed, pa.binary())], names))
    return pa.concat_tables(out)


def remove_repeats(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by ``size`` consecutive words that a document with a smaller id holds as well.

    Returns the rows with all their columns, plus ``kept_text`` (the words left, joined by single spaces), ``n_words`` and ``n_removed``.
    Shorter texts lose nothing; null and empty ones have no words. Rows of the same id don't shorten each other, and
    rows without an id come last.
    """
    session, columns = docs.sparkSession, docs.columns
    size_of_all = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    bits = max(8, (size_of_all // GROUP_BYTES).bit_length())
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), size_of_all // TASK_BYTES)
    keys = {"_id": F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)), "_key": F.xxhash64(text_col)}
    keyed = docs.withColumns(keys)
    narrow = keyed.select(F.col("_id").alias("doc_id"), F.col("_key").alias("text_key"), F.col(text_col).alias("text"))
    reached = min(bits, STEP_BITS)
    groups = _suffixes(narrow, size, reached)
    while reached < bits:
        reached = min(bits, reached + STEP_BITS)
        groups = _lengthened(groups, tasks, reached)
    found = groups.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(_repeated, FOUND)
    found = found.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set(F.when(F.col("runs").isNotNull(), F.struct("text_key", "runs"))).alias("_runs"), F.collect_list("suffixes").alias("_suffixes"))
    # Texts take most of the memory here, so each is handed to Python once and put back in its place there.
    others = [c for c in columns if c != text_col]
    joined = keyed.join(found, "_id", "left").select(F.col(text_col).alias("_text"), "_key", "_runs", "_suffixes", *others)
    places = [4 + others.index(c) if c in others else 0 for c in columns]

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_pylist()
            for texts in slices(batch.column(0)):
                words = find_words(texts)
                n = len(words.starts)
                removed, hashed = np.zeros(n, bool), None
                runs, suffixes = (batch.column(c).slice(texts.first, texts.last - texts.first).to_pylist() for c in (2, 3))
                for d in range(texts.last - texts.first):
                    if not runs[d] and not suffixes[d]:
                        continue
                    a, b = words.bounds[d], words.bounds[d + 1]
                    for run in runs[d] or []:
                        if run["text_key"] == keys[texts.first + d]:
                            for low, high in np.frombuffer(run["runs"], "<i8").reshape(-1, 2):
                                removed[a + low : a + high + size] = True
                    if suffixes[d] and b - a >= size:
                        if hashed is None:
                            hashed = windows(word_hashes(texts, words, lower=False), words.bounds, size)
                        own = slice(hashed.bounds[d], hashed.bounds[d + 1])
                        again = np.isin(hashed.hashes[own], np.frombuffer(b"".join(suffixes[d]), np.uint64))
                        removed[a:b] |= covered_words(b - a, hashed.starts[own][again] - a, size)
                kept = np.flatnonzero(~removed)
                lengths = words.ends[kept] - words.starts[kept] + 1
                upto = np.cumsum(lengths)
                source = np.arange(upto[-1] if len(upto) else 0) + np.repeat(words.starts[kept] - (upto - lengths), lengths)
                content = texts.data[np.minimum(source, max(len(texts.data) - 1, 0))]
                content[upto - 1] = 0x20
                edges = np.concatenate([[0], upto])[np.searchsorted(kept, words.bounds)]
                joined_text = pa.array([content[a : max(a, b - 1)].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()).cast(pa.string())
                counts = [np.diff(words.bounds), sums_between(removed, words.bounds)]
                rest = [batch.column(c).slice(texts.first, texts.last - texts.first) for c in places]
                yield pa.RecordBatch.from_arrays([*rest, joined_text, *(pa.array(c.astype(np.int64)) for c in counts)], [*columns, "kept_text", "n_words", "n_removed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(shorten, f"{schema}, kept_text string, n_words long, n_removed long")
