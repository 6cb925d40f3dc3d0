"""Move old responses from the landing zone to an archive from which they can be replayed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.timeutil import utc_date
from airshed.schemas import LANDED_RESPONSES
from airshed.session import fresh_folder
from airshed.sources.paths import path_exists
from airshed.sources.replacement import finish, last_note, replace

DAY, MOVE = "request_date", "move"
LANDING = T.StructType([*LANDED_RESPONSES.fields, T.StructField(DAY, T.DateType())])
ARCHIVE = T.StructType([*LANDING.fields, T.StructField(MOVE, T.LongType())])
COLUMNS = LANDED_RESPONSES.fieldNames()


def store_landing(responses: DataFrame, path: str) -> None:
    """Add responses to the landing zone, laid out by the UTC date on which their request window ends."""
    responses.select(*COLUMNS).withColumn(DAY, utc_date("request_end_utc")).write.mode("append").partitionBy(DAY).parquet(path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The responses in the landing zone, also while a move is going on or after it was stopped."""
    note = last_note(spark, path)
    return spark.read.schema(LANDING).parquet(path if note["done"] else note["staged"]).select(*COLUMNS)


def read_archive(spark: SparkSession, path: str, landing: str) -> DataFrame:
    """The archived responses, each once."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LANDED_RESPONSES)
    # Only a noted move counts; rows that a stopped one left behind are still in the landing zone.
    return spark.read.schema(ARCHIVE).parquet(path).where(F.col(MOVE) <= last_note(spark, landing)["number"]).select(*COLUMNS)


def archive_responses(spark: SparkSession, landing: str, archive: str, cutoff: Column) -> DataFrame:
    """Move every response whose request window ends before ``cutoff`` to the archive; returns the archive.

    Identical repeated rows, which share their ``envelope_id``, are archived once, also if they land again after an
    earlier move. Payloads are copied as they are. Responses without a request end stay.

    First the old responses are added to the archive under the move's number, then the remaining ones are written
    aside. The note that names them makes the move: from then on, readers find the old responses in the archive and
    no longer in the landing zone, whose files are replaced last. After a stop before the note nothing has moved, and
    the next run writes the same folders anew; after a later one the next run goes on. The work follows what is moved
    and what stays, so moving often keeps both small.
    """
    finish(spark, landing, LANDING, DAY)
    landed = spark.read.schema(LANDING).parquet(landing)
    # The date reaches the folders, so that days on one side of the cutoff are not read for the other.
    is_old = F.coalesce(F.col("request_end_utc") < cutoff, F.lit(False))
    old = landed.where((F.col(DAY) <= utc_date(cutoff)) & is_old)
    if not old.isEmpty():
        known = read_archive(spark, archive, landing).select("envelope_id")
        number = last_note(spark, landing)["number"] + 1
        fresh = old.join(known, "envelope_id", "left_anti").dropDuplicates(["envelope_id"])
        fresh.select(*LANDING.fieldNames()).write.mode("overwrite").partitionBy(DAY).parquet(f"{archive.rstrip('/')}/{MOVE}={number}")
        left = fresh_folder(spark, "landing-left")
        landed.where((F.col(DAY).isNull() | (F.col(DAY) >= utc_date(cutoff))) & ~is_old).write.partitionBy(DAY).parquet(left)
        replace(spark, landing, left, LANDING, DAY, whole=True)
    return read_archive(spark, archive, landing)
