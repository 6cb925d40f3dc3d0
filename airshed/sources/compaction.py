"""Fewer, larger files for the gold table after many small merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.session import fresh_folder
from airshed.sources.gold_table import DATE, LAYOUT
from airshed.sources.paths import path_exists
from airshed.sources.replacement import finish, replace

FILE_BYTES = 128 << 20


def files_by_date(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Per date of the table: its ``files``, their ``bytes``, how many are ``small`` (under a quarter of ``file_bytes``),
    and how many files to write, ``wanted``. No column of the data is read."""
    files = spark.read.schema(LAYOUT).parquet(path).select(DATE, "_metadata.file_path", "_metadata.file_size").distinct()
    counted = files.groupBy(DATE).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"), F.count_if(F.col("file_size") < file_bytes / 4).alias("small"))
    fitting = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    # Two small files can always become one; a date with fewer of them is compact.
    return counted.withColumn("wanted", F.when(F.col("small") > 1, F.least(fitting, F.col("files") - 1)).otherwise(F.col("files")))


def compact_gold_table(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the dates that hold several small files into fewer of about ``file_bytes``; no row changes.

    Compact dates stay untouched, so a second run rewrites nothing. The new files are complete before they replace the
    old ones, and a run that was stopped is finished by the next. Returns one row per date, ``date, files_before,
    files_after``; an absent or empty table gives none.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{DATE} date, files_before long, files_after long")
    finish(spark, path, LAYOUT, DATE)
    before = fresh_folder(spark, "gold-files")
    files_by_date(spark, path, file_bytes).write.parquet(before)
    before = spark.read.parquet(before)
    source, plan = path, before.where("small > 1")
    while not plan.isEmpty():
        # Merged files can be much smaller than the sum of their parts, so the sizes are looked at again.
        rows = spark.read.schema(LAYOUT).parquet(source).join(F.broadcast(plan.select(DATE, "wanted")), DATE)
        dealt = rows.withColumn("_file", F.pmod(F.xxhash64("gold_id"), "wanted")).repartition(DATE, "_file")
        source = fresh_folder(spark, "gold-compact")
        dealt.drop("_file", "wanted").write.partitionBy(DATE).parquet(source)
        written = files_by_date(spark, source, file_bytes)
        plan = written if not written.where("small > 1").isEmpty() else written.limit(0)
    if source != path:
        replace(spark, path, source, LAYOUT, DATE)
    after = files_by_date(spark, path, file_bytes)
    return before.select(DATE, F.col("files").alias("files_before")).join(after.select(DATE, F.col("files").alias("files_after")), DATE)
