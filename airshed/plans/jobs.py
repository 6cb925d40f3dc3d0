"""Whole jobs: one air-quality refresh run, and publishing a gold batch to its sinks.

A job reads the landed inputs and keeps its own tables (stored responses,
gold, coordinate cache, run events, exports) under one workspace folder on
shared storage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import schemas
from airshed.functions.timeutil import request_window, run_id_text
from airshed.operators import geocoding, ingest, observations
from airshed.operators.ledger import batch_responses
from airshed.sources import sinks
from airshed.sources.gold_table import merge_into_gold_table, path_exists, read_gold_table, start_gold_table
from airshed.sources.tables import Tables

SINKS = ("table", "file", "blob")


@dataclass(frozen=True)
class Workspace:
    """The folders a job writes, all under one root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_air_pollution_responses"

    @property
    def gold(self) -> str:
        return f"{self.root}/air_pollution_gold"

    @property
    def changed_keys(self) -> str:
        return f"{self.root}/changed_location_keys"

    @property
    def cache(self) -> str:
        return f"{self.root}/geocoding_cache"

    @property
    def cache_versions(self) -> str:
        return f"{self.root}/geocoding_cache_versions"

    @property
    def events(self) -> str:
        return f"{self.root}/run_events"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def objects(self) -> str:
        return f"{self.root}/object_store"


def seed_workspace(spark: SparkSession, tables: Tables, ws: Workspace) -> None:
    """Start a workspace from existing stored tables: the gold table, whose rows are read in place, and the coordinate cache."""
    start_gold_table(spark, ws.gold, f"{tables.folder.rstrip('/')}/gold_store.parquet")
    if not path_exists(spark, ws.cache):
        tables.geocode_cache.write.parquet(ws.cache)


def run_events(spark: SparkSession, tables: Tables, ws: Workspace) -> DataFrame:
    """The run events: the landed ledger plus every event this workspace appended."""
    base = tables.run_events
    if path_exists(spark, ws.events):
        base = base.unionByName(spark.read.schema(schemas.RUN_EVENTS).parquet(ws.events))
    return base


def append_event(spark: SparkSession, tables: Tables, ws: Workspace, **fields) -> None:
    """Append one ledger event; ``event_id`` continues after the largest in use."""
    top = run_events(spark, tables, ws).agg(F.max("event_id")).first()[0] or 0
    now = dt.datetime.now(dt.timezone.utc)
    row = {f.name: None for f in schemas.RUN_EVENTS.fields}
    row.update(event_id=top + 1, event_at=now, **fields)
    spark.createDataFrame([row], schemas.RUN_EVENTS).write.mode("append").parquet(ws.events)


def create_run(spark: SparkSession, tables: Tables, ws: Workspace, pipeline_run_id: int,
               as_of: dt.datetime | None = None, history_hours: int = 72, source: str = "history_api") -> str:
    """Open a run: append its create event (status ``running``) unless its run id already has one.

    The window is the ``history_hours`` before ``as_of`` (now by default) and
    the run id is ``as_of`` as ``yyyyMMddTHHmmssZ``. Returns the run id.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    clock = spark.createDataFrame([(as_of,)], "as_of timestamp")
    start, end = request_window(F.col("as_of"), history_hours)
    row = clock.select(run_id_text("as_of").alias("run_id"), start.alias("s"), end.alias("e")).first()
    exists = (run_events(spark, tables, ws).filter((F.col("run_id") == row["run_id"])
                                                   & (F.col("event_type") == "create")).limit(1).count())
    if not exists:
        append_event(spark, tables, ws, run_id=row["run_id"], event_type="create", pipeline_run_id=pipeline_run_id,
                     source=source, history_hours=history_hours, window_start_utc=row["s"],
                     window_end_utc=row["e"], status="running")
    return row["run_id"]


def stored_table(spark: SparkSession, ws: Workspace) -> DataFrame | None:
    if not path_exists(spark, ws.raw):
        return None
    return spark.read.parquet(ws.raw)


def ingest_landing(spark: SparkSession, tables: Tables, ws: Workspace, window: tuple | None = None) -> DataFrame:
    """Append windows not yet stored to the workspace's raw table; a rerun adds nothing.

    With ``window`` (start, end) only landings of exactly that request window
    are read; the filter reaches the Parquet scan. Unparseable payloads and
    unknown cities go to the quarantine with a reason.
    """
    landed = tables.landed_responses
    if window is not None:
        landed = landed.filter((F.col("request_start_utc") == F.lit(window[0]))
                               & (F.col("request_end_utc") == F.lit(window[1])))
    index = ingest.envelope_index(landed, tables.city_registry)
    winners = ingest.choose_stored(index)
    existing = stored_table(spark, ws)
    if existing is not None:
        winners = winners.join(existing.select(*ingest.WINDOW), ingest.WINDOW, "left_anti")
    fresh = ingest.stored_responses(landed, tables.city_registry, winners)
    fresh.write.mode("append").parquet(ws.raw)
    refused, aside = ingest.ingest_quarantine(index), f"{ws.quarantine}/ingest"
    if path_exists(spark, aside):
        refused = refused.join(spark.read.schema("envelope_id long").parquet(aside), "envelope_id", "left_anti")
    refused.write.mode("append").parquet(aside)
    return spark.read.parquet(ws.raw)


def current_cache(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The coordinate cache as the last refresh left it."""
    if not path_exists(spark, ws.cache_versions):
        return spark.read.schema(schemas.GEOCODE_CACHE).parquet(ws.cache)
    layout = T.StructType([*schemas.GEOCODE_CACHE.fields, T.StructField("version", T.StringType())])
    versions = spark.read.schema(layout).parquet(ws.cache_versions)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(newest)).drop("version")


def refresh_cache(spark: SparkSession, tables: Tables, ws: Workspace) -> DataFrame:
    """Give active cities coordinates, upserting reply coordinates into a new cache version."""
    cache = current_cache(spark, ws)
    refreshed_path = f"{ws.root}/coordinates_{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    geocoding.refresh_geocodes(tables.city_registry, cache, tables.geocode_replies).write.parquet(refreshed_path)
    refreshed = spark.read.parquet(refreshed_path)
    updated = geocoding.refreshed_cache(tables.city_registry, cache, tables.geocode_replies)
    updated.write.parquet(f"{ws.cache_versions}/version=v{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")
    refreshed.filter(F.col("source") == "missing").write.mode("overwrite").parquet(f"{ws.quarantine}/no_coordinates")
    return refreshed


def run_batch(records: DataFrame, runs: DataFrame, pipeline_run_id: int) -> DataFrame:
    """One run's gold batch from stored records."""
    run = runs.filter(F.col("pipeline_run_id") == F.lit(pipeline_run_id))
    return observations.build_gold(records, run)


def publish(spark: SparkSession, batch: DataFrame, ws: Workspace, enabled: tuple[str, ...] = SINKS,
            table_name: str = sinks.DEFAULT_TABLE, template: str | None = sinks.DEFAULT_OBJECT_TEMPLATE,
            as_of: Column | None = None) -> DataFrame:
    """Publish a gold batch to each enabled sink in the order table, file, blob.

    Returns one row per sink: its name, target and the batch's row count.
    """
    chosen = [s for s in SINKS if s in enabled]
    unknown = set(enabled) - set(SINKS)
    if unknown:
        raise ValueError(f"unknown sinks: {', '.join(sorted(unknown))}")
    if not chosen:
        raise ValueError("no sink is enabled")
    conformed = observations.conform_gold(batch)
    stamp = as_of if as_of is not None else F.current_timestamp()
    results = []
    rows = None
    for sink in chosen:
        if sink == "table":
            merge_into_gold_table(spark, ws.gold, conformed, stamp)
            target = table_name
        elif sink == "file":
            target, rows = sinks.export_parquet(conformed, ws.exports, table_name)
        else:
            target, rows = sinks.export_object_store(conformed, ws.objects, template, table_name)
        results.append((sink, target))
    if rows is None:
        rows = conformed.count()
    return spark.createDataFrame([(s, t, int(rows)) for s, t in results], "sink string, target string, rows long")


def process_run(spark: SparkSession, tables: Tables, ws: Workspace, pipeline_run_id: int) -> DataFrame:
    """One refresh for a created run: ledger, coordinates, responses, gold batch, publish, close.

    Returns the run's gold batch (21 columns). Any error marks the run failed
    with the message and the counts reached, and is raised again. Running the same run twice returns
    the same rows and leaves the same gold table.
    """
    runs = observations.run_windows(run_events(spark, tables, ws))
    found = runs.filter(F.col("pipeline_run_id") == F.lit(pipeline_run_id)).first()
    if found is None:
        raise ValueError(f"run {pipeline_run_id} has no create event")
    run_id = found["run_id"]
    window = (found["window_start_utc"], found["window_end_utc"])
    append_event(spark, tables, ws, run_id=run_id, event_type="update", status="running")
    reached: dict[str, int | None] = {}
    try:
        seed_workspace(spark, tables, ws)
        refresh_cache(spark, tables, ws)
        stored = ingest_landing(spark, tables, ws, window)
        pairs = batch_responses(stored, runs.filter(F.col("pipeline_run_id") == F.lit(pipeline_run_id)))
        counts = pairs.agg(F.count_distinct("city_id").alias("c"), F.count(F.lit(1)).alias("r")).first()
        reached = {"city_count": int(counts["c"]), "raw_response_count": int(counts["r"])}
        records = ingest.raw_records(stored, tables.city_registry)
        batch_path = f"{ws.root}/batches/pipeline_run_id={pipeline_run_id}"
        run_batch(records, runs, pipeline_run_id).write.mode("overwrite").parquet(batch_path)
        batch = spark.read.parquet(batch_path)
        publish(spark, batch, ws, ("table", "file"))
        append_event(spark, tables, ws, run_id=run_id, event_type="update", status="succeeded",
                     **reached, gold_row_count=int(batch.count()), finished_at=dt.datetime.now(dt.timezone.utc))
        return batch
    except Exception as exc:
        append_event(spark, tables, ws, run_id=run_id, event_type="update", status="failed",
                     **{k: n or None for k, n in reached.items()}, error_message=str(exc), finished_at=dt.datetime.now(dt.timezone.utc))
        raise


def current_gold(spark: SparkSession, ws: Workspace) -> DataFrame:
    return read_gold_table(spark, ws.gold)
