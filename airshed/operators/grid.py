"""Estimate PM2.5 between the measured locations, on a world grid of 1 by 1 degree cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.session import cut_lineage

EARTH_KM = 6371
RADIUS_KM = 200
#: Pairs of a location and a cell near it that may be sent to every executor: some 50 MB. More are joined by shuffling.
SENT_PAIRS = 1_000_000
CENTRE = T.DecimalType(4, 1)


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    lat, lon, other_lat, other_lon = (F.radians(c.cast("double")) for c in (lat, lon, other_lat, other_lon))
    half = (F.pow(F.sin((other_lat - lat) / 2), 2)
            + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cells_near(places: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Every cell whose centre is within ``radius_km`` of a place (``lat, lon``), with its weight ``1/d²``, ``d`` at least 1 km.

    Cells are listed from a box around the place and then judged by distance. The box wraps at the 180th meridian, and
    spans all longitudes if a pole is within reach.
    """
    reach = radius_km / EARTH_KM
    height = math.degrees(reach)
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    narrow = math.sin(min(reach, math.pi / 2)) / F.cos(F.radians(lat))
    width = F.when((F.abs(lat) + height < 90) & (narrow < 1), F.degrees(F.asin(narrow))).otherwise(180.0)
    rows = F.sequence(F.greatest(F.floor(lat - height), F.lit(-90)), F.least(F.floor(lat + height), F.lit(89)))
    west = F.floor(lon - width)
    columns = F.sequence(west, F.least(F.floor(lon + width), west + 359))
    boxed = (places.select("lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
             .select("lat", "lon", F.explode(rows).alias("_row"), columns.alias("_columns"))
             .select("lat", "lon", (F.col("_row") + 0.5).cast(CENTRE).alias("cell_lat"), F.explode("_columns").alias("_column"))
             .select("lat", "lon", "cell_lat", (F.pmod(F.col("_column") + 180, F.lit(360)) - 179.5).cast(CENTRE).alias("cell_lon")))
    away = distance_km(F.col("lat"), F.col("lon"), F.col("cell_lat"), F.col("cell_lon"))
    return (boxed.withColumn("_km", away).where(F.col("_km") <= radius_km)
            .select("lat", "lon", "cell_lat", "cell_lon", F.pow(F.greatest("_km", F.lit(1.0)), -2).alias("weight")))


def pm25_map(gold: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Per cell and hour with a PM2.5 reading near by: the number of readings, and their mean weighted by ``1/d²``.

    Distances are computed once for each location. Readings are parted by time before they are copied to the some ten
    cells around them, so the copies are summed where they arise. An estimate never leaves the range of its readings.
    """
    near = cut_lineage(cells_near(gold, radius_km))
    value = F.col("pm2_5").cast("double")
    read = gold.where(F.col("pm2_5").isNotNull() & F.col("ts").isNotNull()).select("lat", "lon", "ts", value.alias("pm2_5"))
    if near.count() <= SENT_PAIRS:
        near, read = F.broadcast(near), read.repartition("ts")
    sums = (read.join(near, ["lat", "lon"]).groupBy("cell_lat", "cell_lon", "ts")
            .agg(F.count("pm2_5").alias("readings"), F.sum(F.col("weight") * F.col("pm2_5")).alias("_sum"),
                 F.sum("weight").alias("_weight"), F.min("pm2_5").alias("_low"), F.max("pm2_5").alias("_high")))
    estimate = F.least(F.greatest(F.col("_sum") / F.col("_weight"), "_low"), "_high")
    return sums.select("cell_lat", "cell_lon", "ts", "readings", estimate.alias("pm2_5_estimate"))
