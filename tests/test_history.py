"""Versions of gold rows: built at once, batch by batch, and compared with the refreshed table."""

import datetime as dt

from pyspark.sql import functions as F

from airshed.operators import ingest, merge, observations
from airshed.operators.history import SERVED, VERSION, add_versions, stored_versions
from airshed.sources.tables import Tables
from tests.builders import at, gold_rows, seen

GEO = "Test_City,TC:1.0000,2.0000"


def _batches(spark, rows):
    """Rows of (run, hour, pm2_5)."""
    columns = [c for c in merge.VALUE_COLUMNS if c not in ("pipeline_run_id", "pm2_5")]
    base = gold_rows(spark, [{"geo_id": GEO, "ts": at(h), "pipeline_run_id": run, "pm2_5": pm, "lat": 1, "lon": 2, "raw_response_id": 1} for run, h, pm in rows])
    return base.select("geo_id", "ts", "pipeline_run_id", "pm2_5", *columns, F.lit(None).cast("decimal(12,4)").alias("pm2_5_24h_avg_exact"))


def test_only_changes_add_versions(spark):
    runs = spark.createDataFrame([(5, at(1)), (3, at(2)), (4, at(2))], "pipeline_run_id long, started_at timestamp")
    stored = stored_versions(gold_rows(spark, [{"geo_id": GEO, "ts": at(0), "pm2_5": 1, "pipeline_run_id": 9}, {"geo_id": GEO, "ts": at(9)}]))
    rows = [(5, 0, 1), (3, 0, None), (4, 0, None), (5, 1, None), (3, 1, 7), (4, 1, None)]
    whole = add_versions(stored, _batches(spark, rows), runs)
    got = {(r.ts, r.version): (r.pipeline_run_id, r.valid_from, r.valid_to, r.pm2_5) for r in whole.collect()}
    assert got == {
        (seen(0), 1): (9, None, seen(2), 1), (seen(0), 2): (3, seen(2), None, None), (seen(9), 1): (1, None, None, None),
        (seen(1), 1): (5, seen(1), seen(2), None), (seen(1), 2): (3, seen(2), seen(2), 7), (seen(1), 3): (4, seen(2), None, None)}
    one_by_one = stored
    for run in (5, 3, 4):
        one_by_one = add_versions(one_by_one, _batches(spark, [r for r in rows if r[0] == run]), runs)
    assert sorted(map(str, one_by_one.select(*VERSION).collect())) == sorted(map(str, whole.select(*VERSION).collect()))


def test_last_versions_equal_the_refreshed_table(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    runs = observations.run_windows(t.run_events)
    records = ingest.raw_records(ingest.stored_responses(t.landed_responses, t.city_registry), t.city_registry)
    batches = observations.build_gold(records, runs, exact_mean=True)
    last = add_versions(stored_versions(t.gold_store), batches, runs).where("valid_to is null").select("geo_id", "ts", *SERVED)
    table = merge.incremental_refresh(t.gold_store, batches, runs, F.lit(dt.datetime(2026, 5, 1))).select("geo_id", "ts", *SERVED)
    assert last.count() == table.count() and last.exceptAll(table).isEmpty()
