"""Merging gold batches into the stored gold table.

The stored table is keyed by (geo_id, ts) and laid out by UTC date. A merge
reads only the dates its batch touches: rows of other dates pass through
untouched and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.scoring import aqi_category, risk_score, stored_decimal
from airshed.functions.timeutil import utc_date
from airshed.operators.common import last_by, with_new_ids
from airshed.operators.observations import (
    conform_gold, dedupe_observations, mean_as_stored, rolling_pm25_sums,
)
from airshed.schemas import COORD, GOLD_CONFORMED, GOLD_STORE, MEASURES
from airshed.session import cut_lineage

KEY = ["geo_id", "ts"]
STORED_ORDER = [f.name for f in GOLD_STORE.fields]
VALUE_COLUMNS = [c for c in GOLD_CONFORMED if c not in KEY]
# What a stored reading says itself; the other columns are derived.
TAKEN = ["pipeline_run_id", "raw_response_id", "city_id", "city", "country_code", "lat", "lon", "aqi", *MEASURES]


def touched_dates(batch: DataFrame) -> DataFrame:
    """The UTC dates a batch covers. At most one row per calendar day of history."""
    return batch.select(utc_date("ts").alias("_date")).distinct()


def split_by_dates(gold: DataFrame, dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows split into (rows on the given dates, all other rows).

    The date set holds one row per calendar day, so broadcasting it is safe
    at any table size.
    """
    dated = gold.withColumn("_date", utc_date("ts"))
    small = F.broadcast(dates)
    return (dated.join(small, "_date", "left_semi").drop("_date"),
            dated.join(small, "_date", "left_anti").drop("_date"))


def merge_rows(old: DataFrame, batch: DataFrame, as_of: Column, top: DataFrame) -> DataFrame:
    """Full outer merge on (geo_id, ts): batch columns win, nulls included; other keys stay.

    Existing keys keep ``gold_id`` and ``created_at``; new keys get the next free
    ids and ``created_at = as_of``. Touched rows get ``updated_at = as_of``.
    ``top`` is a one-row frame holding the largest ``gold_id`` in use (``_top``).
    """
    present = [c for c in VALUE_COLUMNS if c in batch.columns]
    b = batch.select(*KEY, *present, F.lit(True).alias("_in_batch")).alias("b")
    o = old.alias("o")
    joined = o.join(b, KEY, "full_outer")
    hit = F.coalesce(F.col("b._in_batch"), F.lit(False))

    def value(c: str) -> Column:
        if c in present:
            return F.when(hit, F.col(f"b.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
        return F.col(f"o.{c}").alias(c)

    merged = joined.select(
        F.col("o.gold_id").alias("gold_id"), *KEY, *[value(c) for c in VALUE_COLUMNS],
        F.coalesce(F.col("o.created_at"), as_of).alias("created_at"),
        F.when(hit, as_of).otherwise(F.col("o.updated_at")).alias("updated_at"),
    )
    fresh = with_new_ids(merged.filter(F.col("gold_id").isNull()).drop("gold_id"), KEY, top, "gold_id")
    kept = merged.filter(F.col("gold_id").isNotNull())
    return kept.select(*STORED_ORDER).unionByName(fresh.select(*STORED_ORDER))


def max_gold_id(gold: DataFrame) -> DataFrame:
    """One row, ``_top``: the largest ``gold_id`` in use, 0 for an empty table."""
    return gold.agg(F.coalesce(F.max("gold_id"), F.lit(0)).alias("_top"))


def upsert_gold(gold: DataFrame, batch: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Merge a conformed batch into the stored table.

    Returns (the whole merged table, the rewritten rows of the touched dates).
    An empty batch touches no date and changes nothing.
    """
    dates = touched_dates(batch)
    on_dates, elsewhere = split_by_dates(gold.select(*STORED_ORDER), dates)
    rewritten = merge_rows(on_dates, batch, as_of, max_gold_id(gold))
    return rewritten.unionByName(elsewhere), rewritten


def run_order(runs: DataFrame) -> DataFrame:
    """The order runs' batches are applied in: first create time, then ``pipeline_run_id``."""
    return runs.select("pipeline_run_id", F.struct(F.col("started_at"), F.col("pipeline_run_id")).alias("_order"))


def last_batch_rows(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (geo_id, ts), the row of the last applied batch containing it, in stored form.

    Applying batches one after another, each overwriting every column of its
    keys, leaves exactly these rows, so one keyed aggregation replaces the loop.
    """
    ordered = batches.join(run_order(runs), "pipeline_run_id")
    winners = last_by(ordered, KEY, ["_order"], [c for c in batches.columns if c not in KEY])
    if "pm2_5_24h_avg_exact" in winners.columns:
        winners = winners.withColumn("pm2_5_24h_avg", F.col("pm2_5_24h_avg_exact")).drop("pm2_5_24h_avg_exact")
    return conform_gold(winners)


def incremental_refresh(gold: DataFrame, batches: DataFrame, runs: DataFrame, as_of: Column) -> DataFrame:
    """The stored table after applying every run's batch in run order (21 stored columns + ids)."""
    merged, _ = upsert_gold(gold, last_batch_rows(batches, runs), as_of)
    return merged


def pm25_history(gold: DataFrame, records: DataFrame) -> DataFrame:
    """Only ``geo_id, ts, pm2_5`` of what :func:`rebuild_rolling_history` would store: every stored reading, and stored
    gold where there is none. One aggregation over narrow rows."""
    from airshed.operators.observations import flatten_observations

    readings = flatten_observations(records).select(*KEY, "raw_response_id", "pos", stored_decimal("pm2_5").alias("pm2_5"))
    stored = gold.select(*KEY, F.lit(None).cast("long").alias("raw_response_id"), F.lit(None).cast("int").alias("pos"), "pm2_5")
    # Nulls come first, so any reading outranks the gold row.
    return last_by(readings.unionByName(stored), KEY, ["raw_response_id", "pos"], ["pm2_5"])


def merged_history(gold: DataFrame, records: DataFrame) -> DataFrame:
    """Stored gold merged with every stored reading, before anything is derived from the measures.

    A key present in the deduplicated readings takes that reading (ids, city
    fields, AQI and measures, the fetching run as ``pipeline_run_id``) and has
    ``_hit`` set. ``gold_id`` and ``created_at`` are null for keys new to gold.
    """
    from airshed.operators.observations import flatten_observations

    readings = dedupe_observations(flatten_observations(records))
    r = readings.select(*KEY, "pipeline_run_id", "raw_response_id", "city_id", "city", "country_code",
                        F.col("lat").cast(COORD).alias("lat"), F.col("lon").cast(COORD).alias("lon"),
                        "aqi", *MEASURES, F.lit(True).alias("_r")).alias("r")
    g = gold.select(*STORED_ORDER).alias("g")
    joined = g.join(r, KEY, "full_outer")
    hit = F.coalesce(F.col("r._r"), F.lit(False))

    def pick(c: str) -> Column:
        return F.when(hit, F.col(f"r.{c}")).otherwise(F.col(f"g.{c}").cast(r.schema[c].dataType)).alias(c)

    return joined.select(F.col("g.gold_id").alias("gold_id"), *KEY, *[pick(c) for c in TAKEN],
                         F.col("g.created_at").alias("created_at"), hit.alias("_hit"))


def gold_history_rows(gold: DataFrame) -> DataFrame:
    """Stored gold alone, in the form of :func:`merged_history`."""
    taken = [F.col(c).cast("double").alias(c) if c in MEASURES else F.col(c) for c in TAKEN]
    return gold.select("gold_id", *KEY, *taken, "created_at", F.lit(False).alias("_hit"))


def derive_history(rows: DataFrame, gold: DataFrame, as_of: Column) -> DataFrame:
    """Gold rows in stored form from a merged history: rolling mean, category and score of every row, ids for new ones."""
    rows = cut_lineage(rows.dropna(subset=KEY))
    # Ids depend on the keys alone. Given out first, they leave one pass over the series for all rows.
    fresh = with_new_ids(rows.filter(F.col("gold_id").isNull()).drop("gold_id"), KEY, max_gold_id(gold), "gold_id")
    rolled = rolling_pm25_sums(rows.filter(F.col("gold_id").isNotNull()).unionByName(fresh), ("geo_id",))
    return rolled.select(
        "gold_id", *KEY, *TAKEN[:-len(MEASURES)],
        *[stored_decimal(m).alias(m) for m in MEASURES],
        mean_as_stored().alias("pm2_5_24h_avg"),
        aqi_category("aqi").alias("aqi_category"),
        stored_decimal(risk_score()).alias("risk_score"),
        F.coalesce("created_at", as_of).alias("created_at"),
        as_of.alias("updated_at"),
    ).select(*STORED_ORDER)


def rebuild_rolling_history(gold: DataFrame, records: DataFrame, as_of: Column) -> DataFrame:
    """Stored gold merged with every stored reading, means recomputed over the merged history.

    The rolling mean, category and score are recomputed for every row over its
    location's whole merged series. The result does not depend on arrival order.
    """
    return derive_history(merged_history(gold, records), gold, as_of)
