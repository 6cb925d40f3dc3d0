"""The named queries. Each takes ``(spark, folder)``, reads the tables of ``folder`` and returns a DataFrame.

Queries that need a run use the latest created run; queries that need an
instant use the newest time found in the data they read. Jobs with side
effects write into a fresh folder under the session's work root and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airshed.functions.scoring import aqi_category as label_aqi
from airshed.functions.scoring import risk_score as score_risk
from airshed.functions.timeutil import utc_date
from airshed.operators import (
    audit, coverage, episodes, forecast, grid, history, ingest, ledger, locations, merge, observations, outliers, quality,
    registry, trend, views,
)
from airshed.operators.common import IDENTITY
from airshed.plans import jobs
from airshed.schemas import GOLD_CONFORMED
from airshed.session import cut_lineage, fresh_folder
from airshed.sources import archive, sinks
from airshed.sources.tables import Tables
from airshed.streaming import snapshot

# ---------------------------------------------------------------- shared steps


def _lines(t: Tables) -> DataFrame:
    # Under its own columns: a declared schema would fill a missing required column with nulls.
    return registry.city_lines(t.spark.read.parquet(f"{t.folder}/city_file_rows.parquet"))


def _stored(t: Tables) -> DataFrame:
    return ingest.stored_responses(t.landed_responses, t.city_registry)


def _records(t: Tables) -> DataFrame:
    return ingest.raw_records(_stored(t), t.city_registry)


def _runs(t: Tables) -> DataFrame:
    return observations.run_windows(t.run_events)


def _latest_run(t: Tables) -> Row:
    """The created run with the latest first create (ties by the higher id).

    Without any created run this is a stand-in that matches no rows, so the
    run's batch is empty.
    """
    row = _runs(t).orderBy(F.col("started_at").desc(), F.col("pipeline_run_id").desc()).first()
    if row is None:
        return Row(pipeline_run_id=-1, started_at=dt.datetime(1970, 1, 1), run_id=None,
                   window_start_utc=None, window_end_utc=None)
    return row


def _stored_for(t: Tables, run: Row) -> DataFrame:
    """Stored responses of one run's window. They are chosen per window, so other windows need not be read."""
    landed = t.landed_responses.filter((F.col("request_start_utc") == F.lit(run["window_start_utc"]))
                                       & (F.col("request_end_utc") == F.lit(run["window_end_utc"])))
    return ingest.stored_responses(landed, t.city_registry)


def _batch(t: Tables, run_id: int, keep_fetched_run: bool = False) -> DataFrame:
    runs = _runs(t).filter(F.col("pipeline_run_id") == F.lit(run_id))
    run = runs.first() or Row(window_start_utc=None, window_end_utc=None)
    return observations.build_gold(ingest.raw_records(_stored_for(t, run), t.city_registry), runs, keep_fetched_run)


def _write_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = fresh_folder(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _riskiest_location(t: Tables) -> str | None:
    row = views.highest_risk_city(t.gold_store).select("geo_id").first()
    return row["geo_id"] if row else None


# ---------------------------------------------------------------- city registry


def read_city_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The cities file's lines as text, keyed by ``line_no``."""
    return _lines(Tables(spark, folder))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its text values trimmed and blanks as null."""
    return registry.normalize_lines(_lines(Tables(spark, folder)))


def valid_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a city and a country; rejected lines are written aside with the missing fields."""
    valid, rejects = registry.split_valid(_lines(Tables(spark, folder)))
    rejects.write.parquet(fresh_folder(spark, "city-rejects"))
    return valid


def distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid identity of the cities file once, with its first line."""
    return registry.distinct_cities(_lines(Tables(spark, folder)))


def seed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of what seeding the cities file would insert and skip."""
    t = Tables(spark, folder)
    return registry.seed_report(_lines(t), t.city_registry)


def seed_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The registry after seeding the cities file, written to a new registry table."""
    t = Tables(spark, folder)
    lines = _lines(t)
    _, rejects = registry.split_valid(lines)
    out = fresh_folder(spark, "seed")
    rejects.write.parquet(f"{out}/rejects")
    registry.seed_report(lines, t.city_registry).write.parquet(f"{out}/report")
    registry.seed_cities(lines, t.city_registry).write.parquet(f"{out}/city_registry")
    return spark.read.parquet(f"{out}/city_registry").select("city_id", *IDENTITY, "is_active")


def active_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Identities of the active cities."""
    return registry.active_cities(Tables(spark, folder).city_registry)


def resolve_city_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Registry ids of the cities file's identities; identities without one are written to a reject output."""
    t = Tables(spark, folder)
    resolved = _write_read(spark, registry.resolve_city_ids(_lines(t), t.city_registry), "resolved")
    resolved.filter(F.col("city_id").isNull()).write.parquet(fresh_folder(spark, "unresolved"))
    return resolved


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """The city identities a run processes, from the registry."""
    t = Tables(spark, folder)
    return registry.cities_to_process("table", t.city_registry)


# ---------------------------------------------------------------- coordinates


def refresh_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates for every active city; the cache is upserted and cities left without are reported."""
    t = Tables(spark, folder)
    ws = jobs.Workspace(fresh_folder(spark, "geocodes"))
    t.geocode_cache.write.parquet(ws.cache)
    return jobs.refresh_cache(spark, t, ws)


# ---------------------------------------------------------------- landed responses


def geo_id(spark: SparkSession, folder: str) -> DataFrame:
    """The location key of every requested (city, coordinates) pair."""
    t = Tables(spark, folder)
    return ingest.location_keys(t.landed_responses, t.city_registry)


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per landed envelope."""
    return ingest.envelope_record_counts(Tables(spark, folder).landed_responses)


def to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Each envelope's request window in epoch seconds."""
    return ingest.request_epochs(Tables(spark, folder).landed_responses)


def ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw-response table built from the landing zone, quarantine written aside."""
    t = Tables(spark, folder)
    ws = jobs.Workspace(fresh_folder(spark, "ingest"))
    stored = jobs.ingest_landing(spark, t, ws)
    return stored.select(*ingest.STORED_COLUMNS)


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored responses with city names and double coordinates: the transform's input."""
    return _records(Tables(spark, folder))


def flatten_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading of every stored response; elements without a usable time are written aside."""
    t = Tables(spark, folder)
    path = fresh_folder(spark, "flattened")
    tagged = observations.flatten_tagged(_records(t)).withColumn("kept", F.col("reason").isNull())
    tagged.write.partitionBy("kept").parquet(path)
    return spark.read.schema(tagged.schema).parquet(path).filter("kept").select(*observations.FLAT)


def quarantine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents and elements that cannot be flattened, with the reason."""
    return observations.payload_quarantine(Tables(spark, folder).landed_responses)


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and refetched landings per run."""
    return ingest.duplicate_landings(Tables(spark, folder).landed_responses)


def dedupe_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per location and hour over all stored responses."""
    return observations.observations_all(_records(Tables(spark, folder)))


def rolling_pm25(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings with the mean PM2.5 of each location's last 24 readings."""
    deduped = observations.observations_all(_records(Tables(spark, folder)))
    return observations.rolling_pm25(cut_lineage(deduped.select("geo_id", "ts", "pm2_5")))


def aqi_category(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings with their AQI category."""
    deduped = observations.observations_all(_records(Tables(spark, folder)))
    return deduped.select("geo_id", "ts", "aqi", label_aqi("aqi").alias("aqi_category"))


def risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings with their risk score."""
    deduped = observations.observations_all(_records(Tables(spark, folder)))
    return deduped.select("geo_id", "ts", score_risk().alias("risk_score"))


# ---------------------------------------------------------------- gold batches


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Every created run's gold batch."""
    t = Tables(spark, folder)
    return observations.build_gold(_records(t), _runs(t))


def stamp_run(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage of the latest run's batch: batch run, response and the run that fetched it."""
    t = Tables(spark, folder)
    batch = _batch(t, _latest_run(t)["pipeline_run_id"], keep_fetched_run=True)
    return batch.select("geo_id", "ts", "pipeline_run_id", "raw_response_id", "fetched_run_id")


def conform_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's batch in stored types."""
    t = Tables(spark, folder)
    return observations.conform_gold(_batch(t, _latest_run(t)["pipeline_run_id"]))


def gold_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every gold row over all runs, written as a table by date."""
    t = Tables(spark, folder)
    runs = _runs(t)
    batches = observations.build_gold(_records(t), runs, exact_mean=True)
    versions = history.add_versions(history.stored_versions(t.gold_store), batches, runs)
    path = fresh_folder(spark, "gold-history")
    versions.withColumn("date", utc_date("ts")).write.partitionBy("date").parquet(path)
    return spark.read.parquet(path).select(*versions.columns)


def export_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's conformed batch written alone as the table's Parquet file, read back."""
    t = Tables(spark, folder)
    batch = observations.conform_gold(_batch(t, _latest_run(t)["pipeline_run_id"]))
    path, _ = sinks.export_parquet(batch, fresh_folder(spark, "export"))
    return spark.read.parquet(path)


def export_object_store(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's batch written at the templated object path; one row with target and count."""
    t = Tables(spark, folder)
    batch = observations.conform_gold(_batch(t, _latest_run(t)["pipeline_run_id"]))
    target, rows = sinks.export_object_store(batch, fresh_folder(spark, "objects"))
    return spark.createDataFrame([(target, rows)], "target string, row_count long")


def publish_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's batch published to table, file and object store."""
    t = Tables(spark, folder)
    run = _latest_run(t)
    ws = jobs.Workspace(fresh_folder(spark, "publish"))
    jobs.seed_workspace(spark, t, ws)
    batch = _write_read(spark, _batch(t, run["pipeline_run_id"]), "batch")
    return jobs.publish(spark, batch, ws, jobs.SINKS, as_of=F.lit(run["started_at"]))


def process_run(spark: SparkSession, folder: str) -> DataFrame:
    """One full refresh of the latest created run; returns its gold batch."""
    t = Tables(spark, folder)
    run = _latest_run(t)
    ws = jobs.Workspace(fresh_folder(spark, "run"))
    return jobs.process_run(spark, t, ws, run["pipeline_run_id"])


# ---------------------------------------------------------------- archive and planning


def archive_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose window ended over 14 days before the newest one, moved from a landing zone to its archive."""
    t = Tables(spark, folder)
    root = fresh_folder(spark, "responses")
    archive.store_landing(t.landed_responses, f"{root}/landing")
    newest = t.landed_responses.agg(F.max("request_end_utc")).first()[0] or dt.datetime(1970, 1, 15)
    return archive.archive_responses(spark, f"{root}/landing", f"{root}/archive", F.lit(newest - dt.timedelta(days=14)))


# ---------------------------------------------------------------- ledger


def request_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's request window beside the one that its end and history hours give."""
    return ledger.request_windows(Tables(spark, folder).run_events)


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One current ledger row per created run."""
    return ledger.run_ledger(Tables(spark, folder).run_events)


def open_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs never closed, as of the newest event, and updates of runs never created."""
    events = Tables(spark, folder).run_events
    as_of = events.agg(F.max("event_at")).first()[0]
    return ledger.open_runs(events, F.lit(as_of))


def plan_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Reuse or fetch per active city for the latest run."""
    t = Tables(spark, folder)
    run = _latest_run(t)
    one = _runs(t).filter(F.col("pipeline_run_id") == F.lit(run["pipeline_run_id"]))
    return ledger.plan_requests(t.city_registry, _stored_for(t, run), one)


def reuse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: batch responses fetched, reused, and refetches dropped."""
    t = Tables(spark, folder)
    index = ingest.envelope_index(t.landed_responses, t.city_registry)
    stored = ingest.stored_responses(t.landed_responses, t.city_registry, ingest.choose_stored(index))
    return ledger.reuse_report(stored, _runs(t), index)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: recomputed counts next to the ledger's."""
    t = Tables(spark, folder)
    stored = _stored(t)
    runs = _runs(t)
    readings = observations.batch_readings(ingest.raw_records(stored, t.city_registry), runs)
    keys = readings.select("pipeline_run_id", "geo_id", "ts").distinct()  # one row of the run's batch each
    return ledger.run_metrics(stored, runs, keys, ledger.run_ledger(t.run_events))


def recent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Newest runs, newest stored responses, newest and first gold rows."""
    t = Tables(spark, folder)
    return ledger.recent_records(ledger.run_ledger(t.run_events), _stored(t), t.gold_store)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the registry, the stored responses and the refreshed gold table."""
    t = Tables(spark, folder)
    stored = _stored(t)
    readings = observations.batch_readings(ingest.raw_records(stored, t.city_registry), _runs(t))
    # A refresh keeps every stored row and adds one for each key that only batches have; no row need be built to count them.
    kept = t.gold_store.select(*merge.KEY)
    added = readings.select(*merge.KEY).distinct().join(kept, merge.KEY, "left_anti")
    index = ingest.envelope_index(t.landed_responses, t.city_registry)
    return ledger.table_counts(t.city_registry, ingest.choose_stored(index), kept.unionByName(added))


# ---------------------------------------------------------------- integrity


def _stored_tables(t: Tables) -> audit.Stored:
    return audit.Stored(t.city_registry, t.geocode_cache, t.landed_responses, t.run_events, t.gold_store)


def audit_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per declared constraint; the offending rows are written to a reject table."""
    rejects = _write_read(spark, audit.integrity_rejects(_stored_tables(Tables(spark, folder))), "integrity-rejects")
    return audit.audit_integrity(rejects)


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Remove inactive cities and failed runs with their dependents; write the tables back and count."""
    t = Tables(spark, folder)
    cities = t.city_registry.filter(~F.col("is_active")).select("city_id")
    runs = ledger.run_ledger(t.run_events).filter(F.col("status") == "failed").select("pipeline_run_id")
    after, report = audit.cascade_delete(_stored_tables(t), cities, runs)
    out = fresh_folder(spark, "cascade")
    for name, df in [("city_registry", after.registry), ("geocode_cache", after.cache),
                     ("landed_responses", after.landed), ("run_events", after.events), ("gold_store", after.gold)]:
        df.write.parquet(f"{out}/{name}.parquet")
    return report


# ---------------------------------------------------------------- dashboard


def observations_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored observation with the 18 read-side columns."""
    return views.observations(Tables(spark, folder).gold_store)


def latest_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """The newest row of every location."""
    return views.latest_by_city(Tables(spark, folder).gold_store)


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard summary."""
    return views.summary(Tables(spark, folder).gold_store)


def approx_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard summary with an approximate location count."""
    return views.approx_summary(Tables(spark, folder).gold_store)


def city_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The AQI series of the location with the highest current risk."""
    t = Tables(spark, folder)
    return views.city_trend(t.gold_store, _riskiest_location(t), "aqi")


def city_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest row of the location with the highest current risk."""
    t = Tables(spark, folder)
    return views.city_snapshot(t.gold_store, _riskiest_location(t))


def city_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every location's rank by risk score and by PM10."""
    return views.city_ranks(Tables(spark, folder).gold_store)


def risk_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Every location's latest risk score beside that of a day earlier, largest rises first."""
    return views.risk_movers(Tables(spark, folder).gold_store)


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken spell of poor air at every location."""
    return episodes.pollution_episodes(Tables(spark, folder).gold_store)


def pm25_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 of the seven days up to the newest response, forecast from what was measured before them; the errors are written aside."""
    t = Tables(spark, folder)
    newest = t.landed_responses.agg(F.max("request_end_utc")).first()[0] or dt.datetime(1970, 1, 8)
    as_of = F.lit(newest - dt.timedelta(days=7))
    measured = _write_read(spark, merge.pm25_history(t.gold_store, _records(t)), "pm25-history")
    predicted = _write_read(spark, forecast.pm25_forecast(measured, as_of), "pm25-forecast")
    forecast.forecast_errors(predicted, measured, as_of).write.parquet(fresh_folder(spark, "pm25-forecast-errors"))
    return predicted


def pm25_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every location's PM2.5 has been rising or falling over its whole history."""
    t = Tables(spark, folder)
    return trend.pm25_trend(merge.pm25_history(t.gold_store, _records(t)))


def pm25_map(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 around the locations, hour by hour, on a grid of 1 by 1 degree cells."""
    return grid.pm25_map(Tables(spark, folder).gold_store)


def recent_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every location's eight newest rows."""
    return views.recent_observations(Tables(spark, folder).gold_store)


def highest_risk_city(spark: SparkSession, folder: str) -> DataFrame:
    """The latest row with the highest risk score."""
    return views.highest_risk_city(Tables(spark, folder).gold_store)


def worst_pm25_city(spark: SparkSession, folder: str) -> DataFrame:
    """The latest row with the highest PM2.5."""
    return views.worst_pm25_city(Tables(spark, folder).gold_store)


def compare_cities(spark: SparkSession, folder: str) -> DataFrame:
    """All locations ordered by risk score."""
    return views.compare_cities(Tables(spark, folder).gold_store, "risk_score")


def top_risk_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The five riskiest locations with their rolling PM2.5."""
    return views.top_risk_cities(Tables(spark, folder).gold_store)


def pm25_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily PM2.5 figures and missing hours per location."""
    return views.pm25_daily_rollup(Tables(spark, folder).gold_store)


def normalize_output(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation rendered as the dashboard serves it."""
    return views.normalize_output(Tables(spark, folder).gold_store)


def _documents(gold: DataFrame) -> dict[str, DataFrame]:
    """The observation rows, the latest row per location, and the summary with its two leaders' whole rows."""
    def rendered(rows: DataFrame) -> DataFrame:
        return views.normalize_output(rows).drop("ts").withColumnRenamed("ts_text", "ts")

    def leader(row: DataFrame, name: str) -> DataFrame:
        served = rendered(row)
        return served.agg(F.first(F.struct(*served.columns)).alias(name))  # one row, null for an empty table

    summary = (views.summary(gold).drop("highest_risk_geo_id", "worst_pm25_geo_id")
               .crossJoin(leader(views.highest_risk_city(gold), "highest_risk_city")).crossJoin(leader(views.worst_pm25_city(gold), "worst_pm25_city")))
    return {"rows": rendered(gold), "latestByCity": rendered(views.latest_by_city(gold)), "summary": summary}


def dashboard_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard document as JSON text, one row per entry, nulls kept explicit."""
    docs = _documents(Tables(spark, folder).gold_store)
    opts = {"ignoreNullFields": "false"}
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), opts).alias("json"))
             for name, df in docs.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Observations, latest rows and summary written as JSON documents; one row per document written."""
    docs = _documents(Tables(spark, folder).gold_store)
    written = sinks.export_json(docs, fresh_folder(spark, "json"))
    return spark.createDataFrame([(name, path, rows) for name, (path, rows) in written.items()], "document string, path string, rows long")


# ---------------------------------------------------------------- data quality


def hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing hours inside every location's stored series."""
    return quality.hourly_gaps(Tables(spark, folder).gold_store)


def stale_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Active cities without a reading in the 24 hours before the newest stored reading."""
    t = Tables(spark, folder)
    as_of = t.gold_store.agg(F.max("ts")).first()[0]
    return quality.stale_cities(t.city_registry, t.gold_store, F.lit(as_of), 24)


def stale_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose derived values disagree with a recomputation."""
    return quality.stale_scores(Tables(spark, folder).gold_store)


def suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values far outside what their location shows in the surrounding hours."""
    return outliers.suspect_readings(Tables(spark, folder).gold_store)


def split_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Cities whose readings are spread over several location keys."""
    t = Tables(spark, folder)
    return quality.split_locations(t.gold_store, _stored(t))


def revised_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose readings changed between fetches."""
    t = Tables(spark, folder)
    return quality.revised_readings(t.landed_responses, t.city_registry)


# ---------------------------------------------------------------- streaming


def stream_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every location's latest reading and rolling mean, kept current from the response stream."""
    return snapshot.stream_snapshot_folder(spark, folder)
