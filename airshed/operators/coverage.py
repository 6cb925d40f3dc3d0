"""Which hours of a city's history nobody has fetched yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def _time(hour: Column) -> Column:
    return F.timestamp_micros(hour * HOUR)


def missing_hours(cities: DataFrame, readings: DataFrame, span: DataFrame) -> DataFrame:
    """The longest runs of whole UTC hours without a reading, per city: first and last hour, and their number.

    ``cities`` holds ``city_id`` and columns to keep, ``readings`` ``city_id, ts``, and ``span`` one row ``start, end``:
    hours from ``start`` to ``end`` are wanted, both included; none if either is null. A city without readings gets the
    whole span, a complete one nothing.

    Hours are never listed: covered ones are reduced to one row each before the shuffle, and what lies between two
    that follow each other is missing. A city has at most as many covered hours as the span has, however many readings.
    """
    wanted = span.select(F.ceil(F.unix_micros("start") / HOUR).alias("from_hour"), F.floor(F.unix_micros("end") / HOUR).alias("to_hour")).where("from_hour <= to_hour")
    ids = cities.select("city_id").distinct()
    covered = readings.where(F.col("ts").isNotNull()).select("city_id", F.floor(F.unix_micros("ts") / HOUR).alias("hour")).distinct()
    covered = covered.join(ids, "city_id", "left_semi").crossJoin(F.broadcast(wanted)).where("hour between from_hour and to_hour").select("city_id", "hour")
    borders = ids.crossJoin(F.broadcast(wanted)).select("city_id", F.explode(F.array(F.col("from_hour") - 1, F.col("to_hour") + 1)).alias("hour"))
    before = F.lag("hour").over(Window.partitionBy("city_id").orderBy("hour"))
    gaps = covered.unionByName(borders).withColumn("before", before).where("hour > before + 1")
    return gaps.select("city_id", _time(F.col("before") + 1).alias("request_start_utc"), _time(F.col("hour") - 1).alias("request_end_utc"),
                       (F.col("hour") - F.col("before") - 1).alias("missing_hours")).join(cities, "city_id")
