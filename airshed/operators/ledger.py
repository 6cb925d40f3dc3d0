"""The run ledger, kept as appended events and folded into one row per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.timeutil import hours_between, request_window, utc_wall_clock
from airshed.operators.common import first_by
from airshed.operators.ingest import WINDOW
from airshed.operators.registry import active_cities

CREATE_FIELDS = ["pipeline_run_id", "source", "history_hours", "window_start_utc", "window_end_utc"]
PATCH_FIELDS = ["city_count", "raw_response_count", "gold_row_count", "error_message", "finished_at"]
LEDGER = ["run_id", *CREATE_FIELDS, "status", *PATCH_FIELDS[:4], "started_at", "finished_at"]


def _event_order() -> Column:
    return F.struct(F.col("event_at"), F.col("event_id"))


def first_creates(events: DataFrame) -> DataFrame:
    """Per run id, its first create event (by ``event_at``, then ``event_id``)."""
    creates = events.filter(F.col("event_type") == "create")
    first = first_by(creates, ["run_id"], ["event_at", "event_id"], [*CREATE_FIELDS, "event_at", "event_id"])
    return first.withColumnRenamed("event_at", "started_at").withColumnRenamed("event_id", "create_event_id")


def run_ledger(events: DataFrame) -> DataFrame:
    """One current row per created run.

    Creation fields come from the first create. Each later update sets the
    status, and the counts, message and finish time where its value is
    non-null. Updates before the first create, or of runs never created,
    change nothing.
    """
    creates = first_creates(events)
    starts = creates.select("run_id", F.struct("started_at", "create_event_id").alias("_start"))
    updates = (events.filter(F.col("event_type") == "update").join(starts, "run_id")
               .filter(_event_order() > F.col("_start")))
    order = _event_order()
    patches = updates.groupBy("run_id").agg(
        F.max_by("status", order).alias("status"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in PATCH_FIELDS],
    )
    ledger = creates.join(patches, "run_id", "left")
    return ledger.select(
        "run_id", *CREATE_FIELDS, F.coalesce("status", F.lit("running")).alias("status"),
        *PATCH_FIELDS[:4], "started_at", "finished_at",
    )


def request_windows(events: DataFrame) -> DataFrame:
    """Per run of the ledger the start that follows from its end and history hours (72 if unset), and whether the
    stored start equals it; false where either is missing."""
    expected, end = request_window(F.col("window_end_utc"), F.coalesce("history_hours", F.lit(72)))
    return run_ledger(events).select(
        "run_id", "pipeline_run_id", "window_start_utc", end.alias("window_end_utc"), expected.alias("expected_start_utc"),
        F.coalesce(F.col("window_start_utc") == expected, F.lit(False)).alias("window_ok"))


def open_runs(events: DataFrame, as_of: Column) -> DataFrame:
    """Runs still running, with whole hours open, and run ids that only have updates."""
    ledger = run_ledger(events)
    still_open = ledger.filter(F.col("status") == "running").select(
        "run_id", F.lit("open").alias("kind"), "pipeline_run_id", "started_at",
        hours_between(as_of, F.col("started_at")).alias("hours_open"))
    created = events.filter(F.col("event_type") == "create").select("run_id")
    orphans = (events.filter(F.col("event_type") == "update").select("run_id")
               .join(created, "run_id", "left_anti").distinct())
    orphan_rows = orphans.select(
        "run_id", F.lit("orphan_update").alias("kind"), F.lit(None).cast("long").alias("pipeline_run_id"),
        F.lit(None).cast("timestamp").alias("started_at"), F.lit(None).cast("long").alias("hours_open"))
    return still_open.unionByName(orphan_rows)


def batch_responses(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored responses paired with each run whose window equals their request window."""
    r = runs.select(F.col("pipeline_run_id").alias("batch_run_id"), "window_start_utc", "window_end_utc")
    joined = stored.select("raw_response_id", "pipeline_run_id", *WINDOW, "fetched_at").join(
        r, (F.col("request_start_utc") == F.col("window_start_utc"))
        & (F.col("request_end_utc") == F.col("window_end_utc")))
    return joined.select("batch_run_id", "raw_response_id", F.col("pipeline_run_id").alias("fetched_run_id"),
                         "city_id", "fetched_at")


def run_metrics(stored: DataFrame, runs: DataFrame, gold_batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per created run: cities, responses and gold rows of its batch, next to the ledger's figures."""
    pairs = batch_responses(stored, runs)
    responses = pairs.groupBy("batch_run_id").agg(
        F.count_distinct("city_id").alias("city_count"), F.count(F.lit(1)).alias("raw_response_count"))
    rows = gold_batches.groupBy("pipeline_run_id").agg(F.count(F.lit(1)).alias("gold_row_count"))
    reported = ledger.select(
        "pipeline_run_id", F.col("status").alias("reported_status"),
        F.col("city_count").alias("reported_city_count"),
        F.col("raw_response_count").alias("reported_raw_response_count"),
        F.col("gold_row_count").alias("reported_gold_row_count"))
    reported = first_by(reported, ["pipeline_run_id"], ["reported_status"])
    base = runs.select("pipeline_run_id")
    out = (base.join(responses.withColumnRenamed("batch_run_id", "pipeline_run_id"), "pipeline_run_id", "left")
           .join(rows, "pipeline_run_id", "left").join(reported, "pipeline_run_id", "left"))
    return out.select(
        "pipeline_run_id",
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ["city_count", "raw_response_count", "gold_row_count"]],
        "reported_status", *[F.col(f"reported_{c}").cast("int").alias(f"reported_{c}")
                             for c in ["city_count", "raw_response_count", "gold_row_count"]],
    )


def reuse_report(stored: DataFrame, runs: DataFrame, index: DataFrame) -> DataFrame:
    """Per created run: batch responses, those it fetched, those reused, and its dropped refetches.

    ``index`` is the narrow envelope index of the ingest; a dropped refetch is
    a valid envelope of a known city whose window was stored from another one.
    """
    pairs = batch_responses(stored, runs)
    batch = pairs.groupBy("batch_run_id").agg(
        F.count(F.lit(1)).alias("batch_responses"),
        F.count_if(F.col("fetched_run_id") == F.col("batch_run_id")).alias("fetched"))
    kept = stored.select(F.col("raw_response_id").alias("envelope_id"))
    stored_windows = stored.select(*WINDOW).distinct()
    dropped = (index.filter(F.col("valid_json") & F.col("known_city"))
               .join(kept, "envelope_id", "left_anti")
               .join(stored_windows, WINDOW, "left_semi")
               .groupBy("pipeline_run_id").agg(F.count_distinct("envelope_id").alias("dropped_refetches")))
    out = (runs.select("pipeline_run_id")
           .join(batch.withColumnRenamed("batch_run_id", "pipeline_run_id"), "pipeline_run_id", "left")
           .join(dropped, "pipeline_run_id", "left"))
    b, f, d = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ["batch_responses", "fetched", "dropped_refetches"])
    return out.select("pipeline_run_id", b.alias("batch_responses"), f.alias("fetched"), (b - f).alias("reused"),
                      d.alias("dropped_refetches"))


def plan_requests(registry: DataFrame, stored: DataFrame, run: DataFrame) -> DataFrame:
    """For one run (a one-row frame of ``run_windows``), reuse or fetch per active city.

    A stored response is reused only for exactly the run's window and when it
    was fetched before the run started.
    """
    r = run.select("window_start_utc", "window_end_utc", "started_at")
    usable = stored.select(*WINDOW, "fetched_at").crossJoin(F.broadcast(r)).filter(
        (F.col("request_start_utc") == F.col("window_start_utc"))
        & (F.col("request_end_utc") == F.col("window_end_utc"))
        & (F.col("fetched_at") < F.col("started_at"))).select("city_id").distinct()
    usable = usable.withColumn("_reuse", F.lit(True))
    cities = active_cities(registry).select("city_id").join(usable, "city_id", "left")
    return cities.select("city_id", F.when(F.col("_reuse"), F.lit("reuse")).otherwise(F.lit("fetch")).alias("action"))


def _numbered(df: DataFrame, name: str, order: list[Column], n: int, key: Column) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k), numbered from 1."""
    top = df.orderBy(*order).limit(n).select(key.alias("record_key"), *df.columns)
    w = Window.orderBy(*order)
    return top.select(F.lit(name).alias("list"), F.row_number().over(w).cast("int").alias("position"),
                      "record_key")


def recent_records(ledger: DataFrame, stored: DataFrame, gold: DataFrame) -> DataFrame:
    """The newest runs (5), newest stored responses (5), newest gold rows (10) and first gold rows (20)."""
    gold_key = F.concat(F.col("geo_id"), F.lit("|"), F.date_format(utc_wall_clock("ts"), "yyyy-MM-dd HH:mm:ss"))
    runs = _numbered(ledger.select("run_id", "started_at", "pipeline_run_id"), "runs",
                     [F.col("started_at").desc(), F.col("pipeline_run_id").desc()], 5, F.col("run_id"))
    raw = _numbered(stored.select("raw_response_id"), "raw", [F.col("raw_response_id").desc()], 5,
                    F.col("raw_response_id").cast("string"))
    g = gold.select("geo_id", "ts")
    newest = _numbered(g, "gold_newest", [F.col("ts").desc(), F.col("geo_id").asc()], 10, gold_key)
    first = _numbered(g, "gold_first", [F.col("geo_id").asc(), F.col("ts").asc()], 20, gold_key)
    return runs.unionByName(raw).unionByName(newest).unionByName(first)


def table_counts(registry: DataFrame, stored: DataFrame, gold: DataFrame) -> DataFrame:
    """Row counts of the registry, the stored raw responses and the gold table."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")

    return count(registry, "cities").unionByName(count(stored, "raw")).unionByName(count(gold, "gold"))
