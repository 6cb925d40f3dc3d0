"""Data-quality reports over the stored and landed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.keys import geo_id, round_coord
from airshed.functions.payload import is_valid_json
from airshed.functions.scoring import aqi_category, risk_score, stored_decimal
from airshed.functions.timeutil import hours_between
from airshed.operators.common import last_by
from airshed.operators.observations import flatten_observations, mean_as_double, rolling_pm25_sums
from airshed.operators.registry import active_cities
from airshed.operators.series import along_series
from airshed.schemas import MEASURES



def _hour() -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(1))


def hourly_gaps(gold: DataFrame) -> DataFrame:
    """Runs of missing hours inside every location's series, one row per gap."""
    rows = along_series(gold.filter(F.col("ts").isNotNull()).select("geo_id", "ts"), ["geo_id"], 1,
                        {"prev": lambda w: F.lag("ts").over(w)})
    gaps = rows.filter(F.col("prev").isNotNull() & (F.unix_micros("ts") - F.unix_micros("prev") > 3_600_000_000))
    start, end = F.col("prev") + _hour(), F.col("ts") - _hour()
    return gaps.select("geo_id", start.alias("gap_start"), end.alias("gap_end"),
                       (hours_between(end, start) + 1).alias("missing_hours"))


def stale_cities(registry: DataFrame, gold: DataFrame, as_of: Column, max_age_hours: int = 24) -> DataFrame:
    """Active cities whose newest reading is older than ``as_of - max_age_hours``, or that have none."""
    newest = gold.groupBy("city_id").agg(F.max("ts").alias("last_ts"))
    cities = active_cities(registry).join(newest, "city_id", "left")
    limit = as_of - F.make_dt_interval(F.lit(0), F.lit(max_age_hours))
    stale = cities.filter(F.col("last_ts").isNull() | (F.col("last_ts") < limit))
    return stale.select("city_id", "city", "country_code", "last_ts",
                        F.when(F.col("last_ts").isNotNull(), hours_between(as_of, F.col("last_ts"))).alias("age_hours"))


def stale_scores(gold: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Stored rows whose category, risk score or rolling mean disagree with a recomputation."""
    rolled = rolling_pm25_sums(gold.select("geo_id", "ts", "aqi", "aqi_category", "pm2_5", "pm10", "o3", "no2",
                                           "risk_score", "pm2_5_24h_avg"), ("geo_id",))
    recomputed_mean = mean_as_double()
    recomputed_risk = stored_decimal(risk_score())
    category_ok = F.col("aqi_category").eqNullSafe(aqi_category("aqi"))
    risk_ok = F.coalesce(F.abs(F.col("risk_score") - recomputed_risk) <= F.lit(tolerance), F.lit(False))
    mean = F.col("pm2_5_24h_avg").cast("double")
    mean_ok = (F.when(mean.isNull() & recomputed_mean.isNull(), F.lit(True))
               .otherwise(F.coalesce(F.abs(mean - recomputed_mean) <= F.lit(tolerance + 1e-9), F.lit(False))))
    flagged = rolled.select("geo_id", "ts", category_ok.alias("category_ok"), risk_ok.alias("risk_ok"),
                            mean_ok.alias("mean_ok"))
    return flagged.filter(~(F.col("category_ok") & F.col("risk_ok") & F.col("mean_ok")))


def split_locations(gold: DataFrame, stored: DataFrame) -> DataFrame:
    """Cities whose readings are spread over more than one location key."""
    keys = gold.select("city_id", "geo_id").unionByName(stored.select("city_id", "geo_id")).distinct()
    per_city = keys.groupBy("city_id").agg(F.array_sort(F.collect_list("geo_id")).alias("geo_ids"))
    split = per_city.filter(F.size("geo_ids") > 1)
    rows = gold.groupBy("city_id").agg(F.count(F.lit(1)).cast("long").alias("gold_rows"))
    return split.join(rows, "city_id", "left").select(
        "city_id", F.size("geo_ids").cast("int").alias("geo_count"), "geo_ids",
        F.coalesce("gold_rows", F.lit(0)).cast("long").alias("gold_rows"))


def envelope_records(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Every distinct landed envelope with valid JSON and a registry city, in raw-record form."""
    envelopes = landed.dropDuplicates(["envelope_id"]).filter(is_valid_json(F.col("payload_json")))
    names = registry.select("city_id", "city", "country_code")
    lat6, lon6 = round_coord("lat"), round_coord("lon")
    return envelopes.join(names, "city_id").select(
        F.col("envelope_id").alias("raw_response_id"), "pipeline_run_id", "city_id", "city", "country_code",
        lat6.cast("double").alias("lat"), lon6.cast("double").alias("lon"),
        geo_id("city", "country_code", lat6, lon6).alias("geo_id"), "payload_json")


def revised_readings(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Hours whose readings differ between the envelopes that carry them."""
    flat = flatten_observations(envelope_records(landed, registry)).repartition("geo_id", "ts")
    # One exchange on (location, hour) serves both aggregations; an hour's rows are bounded by the
    # envelopes that carry it.
    per_envelope = last_by(flat, ["geo_id", "ts", "raw_response_id"], ["pos"], ["aqi", *MEASURES])
    values = F.struct(*[F.col(c) for c in ["aqi", *MEASURES]])
    hours = per_envelope.groupBy("geo_id", "ts").agg(
        F.count(F.lit(1)).alias("_envelopes"),
        F.count_distinct(values).cast("int").alias("versions"),
        F.min("raw_response_id").alias("first_envelope_id"),
        F.max("raw_response_id").alias("last_envelope_id"),
        F.min_by("pm2_5", "raw_response_id").alias("pm2_5_first"),
        F.max_by("pm2_5", "raw_response_id").alias("pm2_5_last"),
    )
    return hours.filter((F.col("_envelopes") >= 2) & (F.col("versions") >= 2)).drop("_envelopes")
