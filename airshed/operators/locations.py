"""Give every city one location, and with it one unbroken series, although its coordinates changed between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.keys import geo_id
from airshed.operators.common import first_by

PLACE = ["geo_id", "city", "country_code", "lat", "lon"]


def city_locations(rows: DataFrame, registry: DataFrame, coordinates: DataFrame) -> DataFrame:
    """The one location of every city that has rows: ``city_id`` and the columns of ``PLACE``.

    ``coordinates`` are those that the next run will use (``city_id, lat, lon``). A city without any keeps the location
    of its newest row, of rows of the same hour the one with the smallest key.
    """
    newest = first_by(rows, ["city_id"], [-F.unix_micros("ts"), F.col("geo_id")], PLACE).alias("n")
    named = (coordinates.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("city_id", "lat", "lon")
             .join(registry.select("city_id", "city", "country_code"), "city_id")
             .withColumn("geo_id", geo_id("city", "country_code", "lat", "lon")).alias("c"))
    known = F.col("c.geo_id").isNotNull()
    return (newest.join(named, F.col("n.city_id") == F.col("c.city_id"), "left")
            .select(F.col("n.city_id").alias("city_id"), *[F.when(known, F.col(f"c.{x}")).otherwise(F.col(f"n.{x}")).alias(x) for x in PLACE]))


def changed_keys(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Every location key that a city gives up, with the one it takes: ``city_id, old_geo_id, geo_id``."""
    old = rows.select("city_id", F.col("geo_id").alias("old_geo_id")).distinct()
    return old.join(locations.select("city_id", "geo_id"), "city_id").where(F.col("old_geo_id") != F.col("geo_id"))


def unify_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows moved to their city's one location, one row for each location and hour.

    ``rows`` is a merged history (:func:`airshed.operators.merge.merged_history`). Where rows meet, one stays whole: a
    reading before a row known from the gold table only, then the newest response, then the smallest old key. Rows
    without a city stay where they are.
    """
    r, to = rows.alias("r"), locations.alias("to")
    moved = r.join(to, F.col("r.city_id") == F.col("to.city_id"), "left").select(
        *[F.coalesce(F.col(f"to.{c}"), F.col(f"r.{c}")).alias(c) if c in PLACE else F.col(f"r.{c}") for c in rows.columns],
        F.col("r.geo_id").alias("_old"))
    rank = [~F.col("_hit"), F.col("raw_response_id").isNull(), -F.col("raw_response_id"), F.col("_old")]
    return first_by(moved, ["geo_id", "ts"], rank, [c for c in rows.columns if c not in ("geo_id", "ts")])
