"""Spells of poor air: unbroken runs of hours, found in pieces and put together from the pieces' summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
POOR = (4, 5)
PIECE_HOURS = 1024


def _summary(hours: Column, peak: Column) -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last"), hours.alias("hours"), F.max(peak).alias("peak")]


def pollution_episodes(gold: DataFrame, piece_hours: int = PIECE_HOURS) -> DataFrame:
    """Every longest run of readings with a poor AQI, each exactly one hour after the one before, per location.

    A missing hour, or one whose AQI is anything but 4 or 5, ends an episode. ``peak_pm2_5`` is its greatest PM2.5 and
    ``peak_ts`` the earliest time of it, both null if none was measured. Readings repeated at one time count each.

    A location's time line is cut into pieces of ``piece_hours``. Runs are first found and summed up within each piece;
    only those that touch a piece's border, two a piece at most, are then joined with their neighbours. So no task needs
    a location's whole history, and an episode can be of any length.
    """
    micros = F.unix_micros("ts")
    line = ["geo_id", "phase"]  # readings off the full hour follow each other at the same minute
    poor = gold.where(F.col("aqi").isin(*POOR) & F.col("ts").isNotNull()).select(
        "geo_id", F.pmod(micros, F.lit(HOUR)).alias("phase"), "pm2_5", micros.alias("micros"))
    poor = poor.withColumn("first", ((F.col("micros") - F.col("phase")) / HOUR).cast("long")).withColumn("last", F.col("first"))
    poor = poor.withColumn("piece", F.floor(F.col("first") / piece_hours))
    run = F.col("first") - F.dense_rank().over(Window.partitionBy(*line, "piece").orderBy("first"))
    peak = F.when(F.col("pm2_5").isNotNull(), F.struct("pm2_5", (-F.col("micros")).alias("earlier")))
    runs = poor.withColumn("run", run).groupBy(*line, "piece", "run").agg(*_summary(F.count(F.lit(1)), peak)).drop("run")

    cut = (F.col("first") == F.col("piece") * piece_hours) | (F.col("last") == (F.col("piece") + 1) * piece_hours - 1)
    order = Window.partitionBy(*line).orderBy("first")
    begins = F.coalesce(F.col("first") != F.lag("last").over(order) + 1, F.lit(True))
    joined = (runs.where(cut).withColumn("begins", begins.cast("long")).withColumn("run", F.sum("begins").over(order))
              .groupBy(*line, "run").agg(*_summary(F.sum("hours"), F.col("peak"))).drop("run"))
    return joined.unionByName(runs.where(~cut).drop("piece")).select(
        "geo_id", F.timestamp_micros(F.col("first") * HOUR + F.col("phase")).alias("start_ts"),
        F.timestamp_micros(F.col("last") * HOUR + F.col("phase")).alias("end_ts"), F.col("hours").cast("long").alias("hours"),
        F.col("peak.pm2_5").alias("peak_pm2_5"), F.timestamp_micros(-F.col("peak.earlier")).alias("peak_ts"))
