"""Draw the documents that resemble a target collection most, with chance deciding between similar ones.

Texts are compared by hashed features: every word and every pair of neighbouring words falls into one of ``BUCKETS``
buckets. A bucket's gain says how much more frequent it is in the target collection than in the documents, and a
document's weight is its features' mean gain. Adding Gumbel noise to the weights and taking the highest sums draws
without replacement, in proportion to the weights' exponentials.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.pieces import fold_table, pieces, texts
from airshed.llm.storage import saved
from airshed.operators.common import global_positions

BUCKETS = 10_000
#: Weights, gains and scores are whole thousandths of a natural logarithm.
SCALE = 1000
LETTERS_AND_DIGITS = fold_table(b"abcdefghijklmnopqrstuvwxyz0123456789")


def feature_buckets(text: bytes) -> Iterator[np.ndarray]:
    """The buckets of a text's words and word pairs, repeats included, piece by piece."""
    last: list[int] = []
    for piece in pieces(text, LETTERS_AND_DIGITS):
        words = piece.split()
        if words:
            singles = list(map(crc32, words))
            before = last + singles[:-1]
            # A checksum goes on from an earlier one, so pairs need no text of their own.
            pairs = list(map(crc32, words[1 - len(last) :], map(crc32, repeat(b" "), before)))
            last = singles[-1:]
            yield np.array(singles + pairs, np.int64) % BUCKETS


def count_features(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in texts(batch.column(0)):
                for found in feature_buckets(text):
                    counts += np.bincount(found, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select(text_col).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain, smoothed by one feature per bucket, in thousandths rounded down."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (0 for texts without words, null ones included)."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((batch.num_rows, 2), np.int64)
            for row, text in zip(sums, texts(batch.column(1))):
                for found in feature_buckets(text):
                    row += len(found), gains[found].sum()
            features, total = sums.T
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((features + 1) // 2), pa.array(features), pa.array(total // np.maximum(features, 1))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise that depends on the id and the seed alone, in thousandths rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-float(SCALE)) * F.log(-F.log(share)))


def _bracket(scores: DataFrame, wanted: int, total: int) -> tuple[int, int, int]:
    """Two scores between which the ``wanted``-th highest lies, and how many are above them.

    They come from a quantile sketch, which is merged from all tasks and may err. Exact counts tell whether the place
    lies between them; if not, they are set further apart.
    """
    slack, place = 0.001, 1 - wanted / total
    while True:
        if slack < 1:
            low, high = scores.agg(F.percentile_approx("score", [max(place - slack, 0.0), min(place + slack, 1.0)], 10_000)).first()[0]
        else:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + within:
            return low, high, above
        slack *= 10


def draw_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3, ... for the highest ``score`` values among eligible rows, ties to the smaller ``doc_id``.

    ``percent`` in a hundred eligible rows are drawn, rounded down; all others get null. Rows without an id are never
    eligible. ``scored`` is read several times and should be a stored table.
    """
    able = F.coalesce(eligible & F.col("doc_id").isNotNull(), F.lit(False))
    scores = scored.where(able)
    total = scores.count()
    wanted = total * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    low, high, above = _bracket(scores, wanted, total)
    order = [F.col("score").desc(), F.col("doc_id")]
    inside = global_positions(scores.where(F.col("score").between(low, high)).select("score", "doc_id"), order, "place", "long")
    last = inside.where(F.col("place") == wanted - above).first()
    drawn = able & ((F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & (F.col("doc_id") <= last["doc_id"])))
    ranked = global_positions(scored.where(drawn), order, "rank", "long")
    # Rows with the last one's id tie with it and could be one too many.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 7, id_col: str = "doc_id", text_col: str = "text", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` in a hundred documents of ``least_words`` words or more, preferring those like ``target``.

    Words are runs of letters and digits (A-Z lower-cased; all characters beyond ASCII count as letters). Both
    collections are counted whole. Returns one row per document: ``doc_id, n_words, n_features, weight, score, rank``;
    documents that aren't drawn have no rank. The draw depends on ids, texts and ``seed`` only. Null and empty texts
    weigh 0 and are not drawn, nor are rows without an id; of repeated rows, each is drawn by itself. With an empty
    target all gains come from the documents alone.
    """
    gains = bucket_gains(count_features(docs, text_col), count_features(target, target_text))
    scored = weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise(F.coalesce("doc_id", F.lit(-1)), seed))
    return draw_highest(saved(scored, "scores"), F.col("n_words") >= least_words, percent)
