"""Group spelling variants: find the frequent word that one changed character turns a rarer word into.

Every word is closed by a mark and rotated to begin at each of its places. Two words that differ by one replaced
character share the rotation that begins behind it, but for that character, which then stands last. If one of them
lacks the character, the rest is its whole rotation. So all words that one edit at one place turns into each other
stand together when rotations are sorted without their last character, and are found by reading each such group once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.pieces import fold_table, pieces, texts
from airshed.llm.storage import saved

#: Letters are a-z and U+00C0 to U+00FF, which UTF-8 writes as 0xC3 and one more byte.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
ONLY_LETTERS = fold_table(b"abcdefghijklmnopqrstuvwxyz")
#: A task passes its counts on when it holds so many different words.
HELD_WORDS = 500_000
MARK = "$"


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All different words of all texts, A-Z lower-cased, and how often each occurs: ``word, n``."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in texts(batch.column(0)):
                for piece in pieces(text, ONLY_LETTERS):
                    counts.update(WORD.findall(piece))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(text_col).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(word: Column) -> Column:
    """A word's rotations: ``rest`` is what neighbours share, ``lacks`` whether the word is the one without the character.

    Dropping any of several equal characters in a row gives the same word; ``first`` marks the first of them, so that
    such a neighbour counts once.
    """
    length = F.length(word)

    def without(i: Column) -> Column:
        first = (i == 1) | (F.substring(word, i, F.lit(1)) != F.substring(word, i - 1, F.lit(1)))
        return F.struct(F.concat(F.substring(word, i + 1, length), F.lit(MARK), F.substring(word, F.lit(1), i - 1)).alias("rest"), F.lit(False).alias("lacks"), first.alias("first"))

    def whole(i: Column) -> Column:
        return F.struct(F.concat(F.substring(word, i + 1, length), F.lit(MARK), F.substring(word, F.lit(1), i)).alias("rest"), F.lit(True).alias("lacks"), F.lit(False).alias("first"))

    return F.concat(F.transform(F.sequence(F.lit(1), length), without), F.transform(F.sequence(F.lit(0), length), whole))


def near_words(words: DataFrame) -> DataFrame:
    """Per word with neighbours: how many words are one edit away, ``n_near``, and the most frequent one, ``near`` with ``near_n``.

    Takes different, non-empty words as ``word, n``. A group holds at most one word per letter and one that lacks it,
    so none can grow with the vocabulary, and neighbours are counted without pairing them.
    """
    turned = words.select("word", "n", F.inline(_rotations(F.col("word"))))
    group = Window.partitionBy("rest")
    ranked = group.orderBy(F.col("n").desc(), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("less"), F.col("word").alias("near"))
    scanned = turned.select(
        "word", "lacks", "first", F.count("*").over(group).alias("members"), F.count_if("lacks").over(group).alias("lacking"), F.count_if("first").over(group).alias("firsts"),
        F.first(entry).over(ranked).alias("top"), F.nth_value(entry, 2).over(ranked).alias("second")).where("members > 1")
    others = F.when(F.col("lacks"), F.col("firsts")).otherwise(F.col("members") - F.col("lacking") - 1 + F.when(F.col("first"), F.col("lacking")).otherwise(0))
    best = F.when(F.col("top.near") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    found = scanned.groupBy("word").agg(F.sum(others).alias("n_near"), F.min(best).alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """Group the words of all texts under the spelling they are most likely a variant of.

    Words are runs of the letters A-Z (lower-cased), a-z and U+00C0 to U+00FF with ``least_length`` letters that occur
    ``least_count`` times or more. A word's ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it is at least ``ratio`` times as frequent, and ``root`` is where following forms ends.

    Returns one row per word: ``word, form, root, n, n_near, form_n``. Words without a form are their own root. Null and
    empty texts have no words. The work for one word grows with the square of its length.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead back to their words")
    words = saved(count_words(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    near = F.col("near_n") >= ratio * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(near, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(near, F.col("near_n")).alias("form_n"))
    found = saved(found, "forms")

    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 0
    longest = math.log(max(most / least_count, 1), ratio)  # each step leads to a word at least `ratio` times as frequent
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        steps = saved(steps.join(ahead, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "roots")
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
