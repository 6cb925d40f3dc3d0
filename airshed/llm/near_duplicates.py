"""Near-duplicate documents by SetSketch registers over word shingles.

A register is the smallest of many exponential variates, one per shingle, truncated to a power of ``BASE``. Registers
merge by their maximum, and two sets agree in a register about as often as the sets' similarity says. Bands of
registers find candidates, the joint likelihood of all registers sorts out chance meetings, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.components import connected_components
from airshed.llm.storage import saved
from airshed.llm.words import distinct_per_document, find_words, mix, slices, windows, word_hashes

REGISTERS = 128
BAND = 4
BASE = 1.001
RATE = 20.0
TOP = 2**16 - 1
PAIRS = 512
SEEDS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, (2, REGISTERS), np.uint64)
SEEDS[1] |= np.uint64(1)


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The registers of each set, one row per set: ``floor(1 - log_BASE(x))`` of the smallest variate x.

    The variates come from hashes by a rising function, so the smallest hash gives the smallest variate. No set may be empty.
    """
    least = np.empty((len(bounds) - 1, REGISTERS), np.uint64)
    work = np.empty_like(hashes)
    for i in range(REGISTERS):
        np.bitwise_xor(hashes, SEEDS[0, i], out=work)
        np.multiply(work, SEEDS[1, i], out=work)
        least[:, i] = np.minimum.reduceat(work, bounds[:-1])
    variates = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(variates) / np.log(BASE)), 0, TOP).astype("<u2")


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets, given how many registers are larger, smaller and equal."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    j = np.linspace(0, 1, 201)[None, :] * np.minimum(share_a / share_b, share_b / share_a)

    def larger(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = larger(share_a - share_b * j), larger(share_b - share_a * j)
    logs = [n * np.log(np.maximum(x, 1e-12)) for n, x in ((more, p), (less, q), (a.shape[1] - more - less, 1 - p - q))]
    return np.take_along_axis(j, np.argmax(sum(logs), 1)[:, None], 1)[:, 0]


def _shingles(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for texts in slices(column):
        words = find_words(texts)
        found = windows(word_hashes(texts, words, lower=True), words.bounds, size, short=True)
        yield texts.first, texts.last, *distinct_per_document(found.hashes, found.bounds)


def sketch_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row: its keys, the number of distinct shingles, a 128-bit fingerprint of their set, and its registers."""
    schema = "doc_id long, text_key long, n_shingles long, fingerprint binary, registers binary"

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in _shingles(batch.column(2), shingle):
                sizes = np.diff(bounds)
                filled, prints, rows = np.flatnonzero(sizes), [None] * len(sizes), [None] * len(sizes)
                if len(filled):
                    edges = np.concatenate([bounds[filled], bounds[-1:]])
                    scrambled = mix(hashes)
                    sums = np.stack([np.add.reduceat(x, edges[:-1]) for x in (scrambled, mix(scrambled ^ SEEDS[0, 0]))], 1)
                    sums[:, 0] += sizes[filled].astype(np.uint64)
                    for i, p, r in zip(filled.tolist(), sums, registers(scrambled, edges)):
                        prints[i], rows[i] = p.tobytes(), r.tobytes()
                keys = [batch.column(c).slice(first, last - first) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(sizes.astype(np.int64)), pa.array(prints, pa.binary()), pa.array(rows, pa.binary())], [f.split()[0] for f in schema.split(", ")])

    return docs.select("doc_id", "text_key", "text").mapInArrow(sketched, schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ``PAIRS`` rows at most, so that what is worked out for each pair stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAIRS):
            yield batch.slice(start, PAIRS)


def _plausible(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs whose registers don't rule out a similarity of ``least`` by more than five standard errors."""
    floor = least - 5 * np.sqrt(least * (1 - least) / REGISTERS)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("ra", "rb"))
            ok = likely_similarity(a, b, *(batch.column(c).to_numpy().astype(float) for c in ("na", "nb"))) >= floor
            yield batch.select(["a", "b"]).filter(pa.array(ok))

    return pairs.select("a", "b", "ra", "rb", "na", "nb").mapInArrow(judged, "a long, b long")


def _confirmed(pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            order = pa.array(np.arange(2 * batch.num_rows).reshape(2, -1).T.ravel())
            both = pa.concat_arrays([batch.column("ta"), batch.column("tb")]).take(order)
            sets = [hashes[s:e] for _, _, hashes, bounds in _shingles(both, shingle) for s, e in zip(bounds[:-1], bounds[1:])]
            ok = []
            for a, b in zip(sets[::2], sets[1::2]):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                ok.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return pairs.select("a", "b", "ta", "tb").mapInArrow(judged, "a long, b long")


def _similar(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of classes that are near-duplicates, by their registers first and their texts then."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("id").alias(side), F.col("registers").alias(f"r{side}"), F.col("n_shingles").alias(f"n{side}")), side)
    pairs = _plausible(pairs, percent / 100)
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"t{side}")), side)
    return _confirmed(pairs, shingle, percent)


def _pivots(members: DataFrame, most: int) -> DataFrame:
    """The ``most`` classes of each bucket that meet the most classes in all their buckets together.

    The text that a large group was copied from is among them, as it is closest to all, and links the group at once.
    """
    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    weights = members.join(sizes, "band").groupBy("id").agg(F.sum("size").alias("weight"))
    found = members.join(weights, "id").select("band", F.struct((-F.col("weight")).alias("order"), "id", "root", "n", "reach").alias("pivot"))
    if most == 1:
        first = found.groupBy("band").agg(F.min("pivot").alias("pivot"))
    else:
        first = found.withColumn("rank", F.row_number().over(Window.partitionBy("band").orderBy("pivot"))).where(F.col("rank") <= most)
    return first.select("band", F.col("pivot.id").alias("pivot"), F.col("pivot.root").alias("pivot_root"), F.col("pivot.n").alias("pivot_n"), F.col("pivot.reach").alias("pivot_reach"))


def _by_rare_shingles(members: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Deal classes into buckets anew, by the rarest shingles that they can share with a class of another group.

    With shingles ordered from rare to frequent, the first that two sets share has all others behind it. So two sets of n
    and m shingles can be ``percent`` alike only if ``percent * (n + m) <= (100 + percent) * left`` holds in both, where
    ``left`` counts the shareable shingles from that one on. ``reach`` is the largest m for which it does. Copies of
    one text that were edited too much to be alike have their edits first, and no longer meet in what they all copied.
    """
    schema = "id long, root long, n long, shingle long"

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in _shingles(batch.column(3), shingle):
                rows = pa.array(np.repeat(np.arange(first, last), np.diff(bounds)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in (0, 1, 2)), pa.array(hashes.view(np.int64))], ["id", "root", "n", "shingle"])

    held = members.select("id", "root", "n").distinct().join(texts, "id").select("id", "root", "n", "text").mapInArrow(listed, schema)
    held = saved(held, "shingles")
    elsewhere = held.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("holders")).where("low < high")
    left = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("holders"), "shingle"))
    reach = F.floor(left * (100 + percent) / percent - F.col("n")).alias("reach")
    dealt = held.join(elsewhere.select("shingle", "holders"), "shingle").select(F.col("shingle").alias("band"), "id", "root", "n", reach)
    return dealt.where(F.col("reach") * 100 >= F.col("n") * percent)


def _unsettled(members: DataFrame) -> DataFrame:
    """Classes in buckets that hold different groups, if the bucket's smallest set is within their reach."""
    mixed = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("n").alias("least")).where("low < high")
    return saved(members.join(mixed.select("band", "least"), "band").where("least <= reach").drop("least"), "members")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs (A-Z lower-cased) are ``percent`` per cent alike or more.

    Documents of one shingle set form a class, and only classes are compared. Within a band's bucket, the best connected
    class is compared with all others. Classes of buckets that still hold different groups are then dealt anew, by rare
    shingles (:func:`_by_rare_shingles`), and later rounds take 16, 4096, ... pivots of each bucket until none holds
    different groups. So large groups cost one comparison per member, and no pair that shares a band is skipped unless
    its classes are already in one group, or share too few shingles by count.
    A pair at the threshold meets in no band once in 190,000.

    Returns one row per input row: ``doc_id``, ``text_key`` (a hash that tells rows of one id apart), ``n_shingles``,
    ``component_id`` (the smallest id of its group) and ``kept`` (it has that id). A text of fewer words is one
    shingle; texts without words, and null ones, have none and are linked with nothing. Null ids are never smallest.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    rows = saved(sketch_documents(docs, shingle), "sketches")
    classes = rows.where("n_shingles > 0").groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    classes = saved(classes.withColumn("id", F.monotonically_increasing_id()), "classes")

    band = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * (2 * BAND) + 1, F.lit(2 * BAND))))
    reach = F.floor(F.col("n_shingles") * 100 / percent).alias("reach")
    members = classes.select(F.explode(band).alias("band"), "id", F.col("id").alias("root"), F.col("n_shingles").alias("n"), reach)
    texts = links = groups = None
    pivots = 1
    while True:
        members = _unsettled(members)
        if members.isEmpty():
            break
        if texts is None:
            wanted = members.select("id").distinct().join(classes.select("id", "row.*"), "id").withColumnsRenamed({"doc_id": "row_id", "text_key": "row_key"})
            found = docs.join(wanted, (F.col("text_key") == F.col("row_key")) & F.col("doc_id").eqNullSafe(F.col("row_id")))
            texts = saved(found.groupBy("id").agg(F.first("text").alias("text")), "texts")
        first = saved(_pivots(members, pivots), "pivots")
        pairs = members.join(first, "band").where("id != pivot and root != pivot_root and n <= pivot_reach and pivot_n <= reach")
        pairs = pairs.select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct()
        similar = saved(_similar(pairs, classes, texts, shingle, percent), "links")
        if links is None or not similar.isEmpty():
            links = similar if links is None else links.union(similar)
            groups = connected_components(links, "a", "b")
        members = members.join(first.select("band", F.col("pivot").alias("id")), ["band", "id"], "left_anti").drop("root")
        members = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        if pivots == 1:
            members = _by_rare_shingles(_unsettled(members), texts, shingle, percent)
        # A few more pivots link what the first ones missed of a group; after them, few pairs are left to be linked.
        pivots *= 16 if pivots == 1 else 256

    if groups is not None:
        classes = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        smallest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        classes = classes.join(smallest, "root")
    else:
        classes = classes.withColumn("component_id", F.col("doc_id"))
    labelled = rows.join(classes.select("fingerprint", "component_id"), "fingerprint", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return labelled.select("doc_id", "text_key", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
