"""The streamed snapshot: the latest rows of the rebuilt history, whatever the batches and stops."""

import tempfile

import pytest

from airshed.plans.jobs import Workspace
from airshed.streaming import snapshot
from tests.builders import at, gold_rows, seen

READING = ("geo_id string, ts timestamp, raw_response_id long, pos int, city string, country_code string, lat double, "
           "lon double, aqi int, co double, no double, no2 double, o3 double, so2 double, nh3 double, pm2_5 double, pm10 double")


def _readings(spark, rows):
    """Rows of (geo_id, ts, raw_response_id, pm2_5)."""
    return spark.createDataFrame([(g, t, r, 0, "City", "CC", 1.0, 2.0, 3, *[None] * 6, pm, 10.0) for g, t, r, pm in rows], READING)


def _started(spark, rows):
    ws = Workspace(tempfile.mkdtemp(prefix="ws-") + "/ws")
    snapshot.start_snapshot(spark, gold_rows(spark, rows), ws)
    return ws


def _now(spark, ws):
    return {r["geo_id"]: (r["ts"], r["pm2_5"], r["pm2_5_24h_avg"]) for r in snapshot.read_snapshot(spark, ws).collect()}


def test_late_revised_and_new_readings(spark):
    ws = _started(spark, [dict(geo_id="a", ts=at(h), pm2_5=10) for h in range(30)] + [dict(geo_id="b", ts=at(5), pm2_5=7)])
    assert _now(spark, ws) == {"a": (seen(29), 10, 10), "b": (seen(5), 7, 7)}
    # An hour before the newest 24 changes nothing; a revised hour among them changes the mean alone.
    snapshot.update_snapshot(spark, ws, _readings(spark, [("a", at(5), 1, 999.0), ("a", at(6), 1, 34.0)]))
    assert _now(spark, ws) == {"a": (seen(29), 10, 11), "b": (seen(5), 7, 7)}
    # An older response doesn't undo a later one, and a reading without PM2.5 takes a place but does not count.
    snapshot.update_snapshot(spark, ws, _readings(spark, [("a", at(6), 0, 1.0), ("a", at(30), 2, None), ("c", at(1), 2, None)]))
    assert _now(spark, ws) == {"a": (seen(30), None, 10), "b": (seen(5), 7, 7), "c": (seen(1), None, None)}


def test_the_latest_hour_itself_is_revised_and_empty_batches_change_nothing(spark):
    ws = _started(spark, [dict(geo_id="a", ts=at(1), pm2_5=10)])
    news = _readings(spark, [("a", at(1), 3, 20.0)])
    for batch in (news, news, news.limit(0)):
        snapshot.update_snapshot(spark, ws, batch)
        assert _now(spark, ws) == {"a": (seen(1), 20, 20)}


def test_starts_from_nothing(spark):
    ws = _started(spark, [])
    assert _now(spark, ws) == {}
    snapshot.update_snapshot(spark, ws, _readings(spark, [("a", at(1), 3, 20.0)]))
    assert _now(spark, ws) == {"a": (seen(1), 20, 20)}
