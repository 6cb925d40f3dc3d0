"""Landed pollution responses: validation, one stored response per window, and the raw records.

Payload text is the bulk of the data. Winners are chosen on a narrow
projection (ids, window, time and a validity flag) and the payloads are
joined back once, so the documents cross the network in one shuffle only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.keys import geo_id, round_coord
from airshed.functions.payload import is_valid_json, with_record_count
from airshed.functions.timeutil import epoch_seconds
from airshed.operators.common import first_by

WINDOW = ["city_id", "request_start_utc", "request_end_utc"]
STORED_COLUMNS = [
    "raw_response_id", "pipeline_run_id", "city_id", "geo_id", "lat", "lon", "request_url",
    "request_start_utc", "request_end_utc", "status_code", "record_count", "payload_json", "fetched_at",
]


def envelope_index(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """One narrow row per distinct envelope: ids, window, fetch time, validity and city membership."""
    narrow = landed.select(
        "envelope_id", "pipeline_run_id", *WINDOW, "fetched_at",
        is_valid_json(F.col("payload_json")).alias("valid_json"),
    ).dropDuplicates(["envelope_id"])
    known = registry.select("city_id").distinct().withColumn("known_city", F.lit(True))
    return (narrow.join(known, "city_id", "left")
            .withColumn("known_city", F.coalesce("known_city", F.lit(False))))


def choose_stored(index: DataFrame) -> DataFrame:
    """Per exact window, the envelope kept: earliest ``fetched_at``, ties to the lowest id."""
    eligible = index.filter(F.col("valid_json") & F.col("known_city"))
    return first_by(eligible, WINDOW, ["fetched_at", "envelope_id"], ["envelope_id", "pipeline_run_id"])


def stored_responses(landed: DataFrame, registry: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """The stored raw-response table: one response per city and exact request window."""
    if winners is None:
        winners = choose_stored(envelope_index(landed, registry))
    picked = (landed.join(winners.select("envelope_id"), "envelope_id", "left_semi")
              .dropDuplicates(["envelope_id"]))
    names = registry.select("city_id", "city", "country_code")
    lat6, lon6 = round_coord("lat"), round_coord("lon")
    return with_record_count(picked.join(names, "city_id")).select(
        F.col("envelope_id").alias("raw_response_id"), "pipeline_run_id", "city_id",
        geo_id("city", "country_code", lat6, lon6).alias("geo_id"),
        lat6.alias("lat"), lon6.alias("lon"), "request_url", "request_start_utc", "request_end_utc",
        "status_code", "record_count", "payload_json", "fetched_at",
    )


def ingest_quarantine(index: DataFrame) -> DataFrame:
    """Envelopes that are not stored because of their content, with the reason."""
    reason = (F.when(~F.col("valid_json"), F.lit("invalid_json"))
              .when(~F.col("known_city"), F.lit("unknown_city")))
    return index.select("envelope_id", "pipeline_run_id", "city_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def raw_records(stored: DataFrame, registry: DataFrame) -> DataFrame:
    """Stored responses with their city's name and country and coordinates as doubles."""
    names = registry.select("city_id", "city", "country_code")
    return stored.join(names, "city_id").select(
        "raw_response_id", "pipeline_run_id", "city_id", "city", "country_code",
        F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"), "geo_id",
        "request_start_utc", "request_end_utc", "status_code", "record_count", "payload_json", "fetched_at",
    )


def location_keys(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """The location key of every distinct (city, coordinates) pair that was requested."""
    pairs = landed.select("city_id", "lat", "lon").distinct()
    names = registry.select("city_id", "city", "country_code")
    return pairs.join(names, "city_id").select(
        "city_id", "lat", "lon", geo_id("city", "country_code", round_coord("lat"), round_coord("lon")).alias("geo_id"))


def envelope_record_counts(landed: DataFrame) -> DataFrame:
    """Readings per distinct envelope before any deduplication."""
    envelopes = landed.select("envelope_id", "payload_json").dropDuplicates(["envelope_id"])
    return with_record_count(envelopes).select("envelope_id", "record_count")


def request_epochs(landed: DataFrame) -> DataFrame:
    """Each envelope's request window as whole epoch seconds."""
    return (landed.select("envelope_id", "request_start_utc", "request_end_utc").dropDuplicates(["envelope_id"])
            .select("envelope_id", epoch_seconds("request_start_utc").alias("start_epoch"),
                    epoch_seconds("request_end_utc").alias("end_epoch")))


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Per run: landed rows, exact repeats, envelopes, windows and refetches within the run."""
    per_envelope = landed.groupBy("pipeline_run_id", "envelope_id", *WINDOW).agg(F.count(F.lit(1)).alias("copies"))
    per_window = per_envelope.groupBy("pipeline_run_id", *WINDOW).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("envs"))
    return per_window.groupBy("pipeline_run_id").agg(
        F.sum("rows").cast("long").alias("landed_rows"),
        (F.sum("rows") - F.sum("envs")).cast("long").alias("exact_repeats"),
        F.sum("envs").cast("long").alias("envelopes"),
        F.count(F.lit(1)).cast("long").alias("windows"),
        (F.sum("envs") - F.count(F.lit(1))).cast("long").alias("refetches"),
    )
