"""The whole refresh job and publishing, on the smallest tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from airshed.plans import jobs, queries
from airshed.schemas import GOLD_CONFORMED
from airshed.sources import sinks
from airshed.sources.tables import Tables


def _latest(t):
    return queries._latest_run(t)["pipeline_run_id"]


def test_process_run_twice_is_idempotent_and_closes_the_ledger(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    run = _latest(t)
    ws = jobs.Workspace(tempfile.mkdtemp(prefix="run-") + "/ws")
    first = sorted(jobs.process_run(spark, t, ws, run).collect())
    gold_once = sorted(jobs.current_gold(spark, ws).select(*GOLD_CONFORMED).collect())
    raw_once = spark.read.parquet(ws.raw).count()
    second = sorted(jobs.process_run(spark, t, ws, run).collect())
    assert first == second
    assert sorted(jobs.current_gold(spark, ws).select(*GOLD_CONFORMED).collect()) == gold_once
    assert spark.read.parquet(ws.raw).count() == raw_once
    expected = sorted(queries._batch(t, run).collect())
    assert first == expected
    events = spark.read.parquet(ws.events).orderBy("event_id").collect()
    assert [e.status for e in events] == ["running", "succeeded", "running", "succeeded"]
    assert events[1].gold_row_count == len(first)
    exported = spark.read.parquet(f"{ws.exports}/{sinks.DEFAULT_TABLE}.parquet")
    assert exported.count() == len(first)


def test_failed_run_is_recorded_and_raised(spark, sf_tiny, monkeypatch):
    t = Tables(spark, sf_tiny)
    ws = jobs.Workspace(tempfile.mkdtemp(prefix="run-") + "/ws")

    def broken(*args, **kwargs):
        raise RuntimeError("sink is down")

    monkeypatch.setattr(jobs, "publish", broken)
    with pytest.raises(RuntimeError, match="sink is down"):
        jobs.process_run(spark, t, ws, _latest(t))
    last = spark.read.parquet(ws.events).orderBy(F.col("event_id").desc()).first()
    assert (last.status, last.error_message) == ("failed", "sink is down")
    with pytest.raises(ValueError, match="no create event"):
        jobs.process_run(spark, t, ws, -1)


def test_publish_needs_a_sink_and_templates_paths(spark, sf_tiny):
    ws = jobs.Workspace(tempfile.mkdtemp(prefix="pub-") + "/ws")
    batch = spark.createDataFrame([], "pipeline_run_id long")
    with pytest.raises(ValueError, match="no sink"):
        jobs.publish(spark, batch, ws, ())
    assert sinks.object_path("s3a://b/base", "  ", "gold") == "s3a://b/base/gold.parquet"
    assert sinks.object_path("s3a://b/base", None, "gold") == "s3a://b/base/gold.parquet"
    assert sinks.object_path("s3a://b/base/", "exports/{table_name}.parquet", "g") == "s3a://b/base/exports/g.parquet"


def test_create_run_is_idempotent_per_run_id(spark, sf_tiny):
    import datetime as dt
    t = Tables(spark, sf_tiny)
    ws = jobs.Workspace(tempfile.mkdtemp(prefix="create-") + "/ws")
    as_of = dt.datetime(2026, 4, 5, 12, 30, 15, 123456, tzinfo=dt.timezone.utc)
    assert jobs.create_run(spark, t, ws, 9001, as_of) == "20260405T123015Z"
    assert jobs.create_run(spark, t, ws, 9001, as_of) == "20260405T123015Z"
    created = spark.read.parquet(ws.events).collect()
    assert len(created) == 1
    row = created[0]
    assert (row.status, row.history_hours) == ("running", 72)
    assert row.window_end_utc - row.window_start_utc == dt.timedelta(hours=72)
