"""Integrity checks the database schema used to enforce, and its cascade rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.common import IDENTITY

GOLD_NOT_NULL = ["pipeline_run_id", "city_id", "ts", "city", "country_code", "lat", "lon", "geo_id", "aqi_category"]


@dataclass(frozen=True)
class Stored:
    """The five stored tables an audit or a cascade works on."""

    registry: DataFrame
    cache: DataFrame
    landed: DataFrame
    events: DataFrame
    gold: DataFrame


def _shared(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key (nulls equal) is shared with another row."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    cond = None
    for k in keys:
        part = df[k].eqNullSafe(counted[k])
        cond = part if cond is None else cond & part
    return df.join(counted, cond, "left_semi")


def _orphans(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null ``key`` has no parent row; a null key is a NOT NULL matter."""
    return df.filter(F.col(key).isNotNull()).join(parent.select(key).distinct(), key, "left_anti")


def integrity_rejects(t: Stored) -> DataFrame:
    """Every offending row per constraint, as (constraint_name, table_name, row_key)."""
    created = t.events.filter(F.col("event_type") == "create").select("pipeline_run_id").distinct()
    cities = t.registry.select("city_id")

    def tag(df: DataFrame, name: str, table: str, key) -> DataFrame:
        return df.select(F.lit(name).alias("constraint_name"), F.lit(table).alias("table_name"),
                         key.cast("string").alias("row_key"))

    gold_key = F.concat_ws("|", "geo_id", F.col("ts").cast("string"))
    null_in_gold = None
    for c in GOLD_NOT_NULL:
        part = F.col(c).isNull()
        null_in_gold = part if null_in_gold is None else null_in_gold | part
    parts = [
        tag(_shared(t.registry, IDENTITY), "city_identity_unique", "city_registry", F.col("city_id")),
        tag(_shared(t.cache, ["city_id"]), "geocode_city_unique", "geocode_cache", F.col("cache_id")),
        tag(_orphans(t.cache, cities, "city_id"), "geocode_city_fk", "geocode_cache", F.col("cache_id")),
        tag(_orphans(t.landed, cities, "city_id"), "landed_city_fk", "landed_responses", F.col("envelope_id")),
        tag(_orphans(t.gold, cities, "city_id"), "gold_city_fk", "gold_store", F.col("gold_id")),
        tag(_orphans(t.landed, created, "pipeline_run_id"), "landed_run_fk", "landed_responses",
            F.col("envelope_id")),
        tag(_orphans(t.gold, created, "pipeline_run_id"), "gold_run_fk", "gold_store", F.col("gold_id")),
        tag(_shared(t.landed, ["envelope_id"]), "landed_envelope_unique", "landed_responses", F.col("envelope_id")),
        tag(_shared(t.gold, ["geo_id", "ts"]), "gold_key_unique", "gold_store", gold_key),
        tag(t.gold.filter(null_in_gold), "gold_not_null", "gold_store", F.col("gold_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CONSTRAINTS = [
    "city_identity_unique", "geocode_city_unique", "geocode_city_fk", "landed_city_fk", "gold_city_fk",
    "landed_run_fk", "gold_run_fk", "landed_envelope_unique", "gold_key_unique", "gold_not_null",
]


def audit_integrity(rejects: DataFrame) -> DataFrame:
    """Violations per constraint, exactly one row for each of the ten, 0 when none."""
    spark = rejects.sparkSession
    names = spark.createDataFrame([(c,) for c in CONSTRAINTS], "constraint_name string")
    counts = rejects.groupBy("constraint_name").agg(F.count(F.lit(1)).alias("violations"))
    return names.join(F.broadcast(counts), "constraint_name", "left").select(
        "constraint_name", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def cascade_delete(t: Stored, cities: DataFrame, runs: DataFrame) -> tuple[Stored, DataFrame]:
    """Remove cities (``city_id``) and runs (``pipeline_run_id``) with everything depending on them.

    Returns the surviving tables and a report of rows left and removed per
    table. Surviving gold rows that pointed at a removed landed envelope keep
    their row with ``raw_response_id`` set to null.
    """
    c = cities.select("city_id").distinct()
    r = runs.select("pipeline_run_id").distinct()
    run_ids = t.events.join(r, "pipeline_run_id", "left_semi").select("run_id").distinct()

    registry = t.registry.join(c, "city_id", "left_anti")
    cache = t.cache.join(c, "city_id", "left_anti")
    # Updates name no run but share its run id; so may another run's create event, which stays.
    others = t.events.join(r, "pipeline_run_id", "left_anti").join(run_ids.withColumn("_gone", F.lit(True)), "run_id", "left")
    events = others.where(F.col("_gone").isNull() | (F.col("event_type") != "update")).select(*t.events.columns)
    landed = t.landed.join(c, "city_id", "left_anti").join(r, "pipeline_run_id", "left_anti")
    gone_envelopes = (t.landed.select("envelope_id").distinct()
                      .join(landed.select("envelope_id"), "envelope_id", "left_anti")
                      .withColumn("_gone", F.lit(True)))
    gold_kept = t.gold.join(c, "city_id", "left_anti").join(r, "pipeline_run_id", "left_anti")
    gold = (gold_kept.join(gone_envelopes.withColumnRenamed("envelope_id", "raw_response_id"),
                           "raw_response_id", "left")
            .withColumn("raw_response_id",
                        F.when(F.col("_gone"), F.lit(None).cast("long")).otherwise(F.col("raw_response_id")))
            .select(*t.gold.columns))
    after = Stored(registry, cache, landed, events, gold)

    def report(name: str, before: DataFrame, left: DataFrame) -> DataFrame:
        b = before.agg(F.count(F.lit(1)).alias("_before"))
        a = left.agg(F.count(F.lit(1)).alias("rows_left"))
        return b.crossJoin(a).select(F.lit(name).alias("table_name"), F.col("rows_left").cast("long"),
                                     (F.col("_before") - F.col("rows_left")).cast("long").alias("rows_removed"))

    rep = report("city_registry", t.registry, registry)
    for name, before, left in [("geocode_cache", t.cache, cache), ("landed_responses", t.landed, landed),
                               ("run_events", t.events, events), ("gold_store", t.gold, gold)]:
        rep = rep.unionByName(report(name, before, left))
    return after, rep
