"""The named corpus queries: each takes (spark, folder of tables), covers the whole table and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.decontamination import find_leaks
from airshed.llm.language_model import score_texts, train
from airshed.llm.near_duplicates import near_duplicates
from airshed.llm.packing import pack_documents
from airshed.llm.personal_data import find_personal_data
from airshed.llm.quality import filter_quality
from airshed.llm.records import read_records, write_records
from airshed.llm.repeats import remove_repeats
from airshed.llm.resampling import resample
from airshed.llm.sharding import shard_documents
from airshed.llm.tokens import token_counts
from airshed.llm.toxicity import fit_on, score_toxicity
from airshed.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as binary records in order of id, read them back and digest them."""
    index = write_records(_table(spark, folder, "documents"), fresh_folder(spark, "records"), _tokenizer(), end_id=2)
    return read_records(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document's token ids into sequences of 1,024, with a digest of each piece's ids."""
    pieces = pack_documents(_table(spark, folder, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and mark those of more than 512."""
    return token_counts(_table(spark, folder, "documents"), _tokenizer()).withColumn("over_limit", F.col("n_tokens") > 512)


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Count quality signals of every document and judge it against the bounds of its language and source."""
    return filter_quality(_table(spark, folder, "documents")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by near-duplicates and mark the first of each group."""
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 16 shards whose row counts differ by one at most."""
    places = shard_documents(_table(spark, folder, "documents"), shards=16)
    return places.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold passages of benchmark items, with the items."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select("doc_id", "item_id", "n_words", "changed")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the passages of 13 words or more that an earlier one has, and digest what is left."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _part(modulus: int) -> Column:
    """Deals documents into parts by a checksum of their id; documents without id are in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus, F.lit(0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; documents in part 1 of 3 teach nothing."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on(docs, _table(spark, folder, "labels").where(_part(3) != 1))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (_part(3) == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_spans")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a bigram model of those outside part 2 of 7."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scores = score_texts(docs, train(docs.where(_part(7) != 2)))
    return scores.select("doc_id", (_part(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of all documents of 20 words or more, preferring those that resemble the benchmark texts."""
    drawn = resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=25)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the personal data in every document, and count and digest addresses, cards and international phone numbers."""
    docs = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), into="found")
    plain = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    return docs.select("doc_id", *counts, F.sha2(listed(of(*plain)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
