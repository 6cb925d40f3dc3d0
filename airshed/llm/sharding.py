"""A reproducible shuffle into shards: a Feistel permutation of global row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 14
ROUNDS = 6
#: Walks that leave the range of rows more often than this happen less than once in 10**100 tables.
LONGEST_WALK = 64


def permuted(number: Column, total: int, seed: int) -> Column:
    """Where a permutation of ``0 .. total - 1`` that ``seed`` picks puts ``number``.

    A Feistel network permutes the pairs (left, right) of a rectangle of ``a * b`` cells, the smallest near-square
    that holds ``total``. A result beyond the last row goes through the network again until it lies within.
    """
    a = max(1, math.isqrt(max(total - 1, 0)) + 1)
    b = max(1, -(-total // a))

    def mixed(s: Column, i: Column) -> Column:
        left, right = s["l"], s["r"]
        moved_left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), i, right), F.lit(a)), F.lit(a))
        moved_right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), i, left), F.lit(b)), F.lit(b))
        even = i % 2 == 0
        return F.struct(F.when(even, moved_left).otherwise(left).alias("l"), F.when(even, right).otherwise(moved_right).alias("r"))

    def network(x: Column) -> Column:
        start = F.struct(F.floor(x / b).cast("long").alias("l"), (x % b).cast("long").alias("r"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mixed, lambda s: s["l"] * b + s["r"])

    again = F.sequence(F.lit(1), F.lit(min(a * b - total + 1, LONGEST_WALK)))
    return F.aggregate(again, network(number), lambda x, _: F.when(x >= total, network(x)).otherwise(x))


def shard_rows(rows: DataFrame, shards: int, key: str, seed: int = 0) -> DataFrame:
    """Number all rows in order of a hash of ``key``, permute the numbers and deal them out: adds ``shard`` and ``slot``.

    Shard sizes differ by one row at most, slots run from 0 without gaps, and the result depends on the rows and
    ``seed`` alone, not on files or partitions. Keep long texts out of ``rows``; ``write_shards`` brings them back.
    Equal rows are counted before they are numbered, so no task meets all copies; each copy gets a place of its own.
    Null keys count as a key like any other. An empty table gives an empty one.
    """
    total = rows.count()
    counted = rows.groupBy(rows.columns).agg(F.count("*").alias("_copies"))
    counted = counted.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(BUCKETS)))
    sizes = counted.groupBy("_bucket").agg(F.sum("_copies").alias("_size"))
    before = sizes.select("_bucket", (F.sum("_size").over(Window.orderBy("_bucket")) - F.col("_size")).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy(*rows.columns).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_before") + F.coalesce(F.sum("_copies").over(within), F.lit(0))
    numbered = counted.join(before, "_bucket").withColumn("_number", first)
    numbered = numbered.withColumn("_number", F.explode(F.sequence("_number", F.col("_number") + F.col("_copies") - 1)))
    place = numbered.withColumn("_place", permuted(F.col("_number"), total, seed))
    return place.select(*rows.columns, (F.col("_place") % shards).cast("int").alias("shard"), F.floor(F.col("_place") / shards).cast("long").alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shard and slot for every document: ``doc_id, size, text_crc32, shard, slot``, one row per input row.

    ``size`` is the text's UTF-8 bytes plus 1, ``text_crc32`` their checksum; a null text has no bytes.
    """
    text = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    narrow = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(narrow, shards, "doc_id", seed)


def write_shards(docs: DataFrame, folder: str, shards: int = 16, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all documents as Parquet to one folder per shard, in order of slot.

    Rows of one id and text count as copies: each is written, with the other columns of one of them.
    """
    places = shard_documents(docs, shards, seed, id_col, text_col)
    text = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    keyed = docs.withColumns({"_size": (F.octet_length(text) + 1).cast("long"), "_crc": F.crc32(text)}).dropDuplicates([id_col, "_size", "_crc"])
    same = F.col("_id").eqNullSafe(keyed[id_col]) & (F.col("size") == F.col("_size")) & (F.col("text_crc32") == F.col("_crc"))
    placed = keyed.join(places.withColumnRenamed("doc_id", "_id"), same).select(*docs.columns, "shard", "slot")
    placed.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
