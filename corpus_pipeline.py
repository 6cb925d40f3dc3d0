"""Prepare a corpus for training: drop toxic documents, near-duplicates, repeated passages and leaked questions, then pack.

``run(spark, folder)`` takes the ``documents`` of a folder of tables through all stages. Every stage gets what the
one before it kept, as a written table; ``TOKENIZER_DIR`` names the folder with ``byte_bpe_50k.json``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.decontamination import find_leaks
from airshed.llm.near_duplicates import near_duplicates
from airshed.llm.packing import pack_documents
from airshed.llm.repeats import remove_repeats
from airshed.llm.storage import saved
from airshed.llm.toxicity import fit_on, score_toxicity


def _same_row(docs: DataFrame, found: DataFrame) -> list:
    """Joins rows to findings about them, by id and text."""
    return [docs["doc_id"].eqNullSafe(found["doc_id"]), F.xxhash64(docs["text"]) == found["text_key"]]


def _bundled(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all columns in one, so that their names can't clash with those that a step adds."""
    return docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns if c != "text"), F.lit(0).alias("_none")).alias("columns"))


def _unbundled(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("columns")[c].alias(c) for c in names))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity is below 0.7; the model learns from the folder's ``labels``."""
    model = fit_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _unbundled(score_toxicity(_bundled(docs), model).where("toxicity < 0.7"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and of repeated rows one."""
    groups = near_duplicates(docs)
    kept = groups.where(F.col("kept") | F.col("component_id").isNull()).select("doc_id", "text_key", "component_id").distinct()
    return docs.join(kept, _same_row(docs, kept)).select(*(docs[c] for c in docs.columns)).dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has; other texts stay as they are."""
    shorter = remove_repeats(_bundled(docs))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _unbundled(shorter.withColumn("text", text), docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id", "text_key").distinct()
    return docs.join(leaks, _same_row(docs, leaks), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts' token ids into sequences of 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
