"""Spells of poor air, missing hours, movers and forecasts, against plain Python on small series."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airshed.operators.coverage import missing_hours
from airshed.operators.episodes import pollution_episodes
from airshed.operators.forecast import forecast_errors, pm25_forecast
from airshed.operators.ledger import request_windows
from airshed.operators.views import risk_movers
from airshed.schemas import RUN_EVENTS
from tests.builders import at, gold_rows, seen

HOUR = dt.timedelta(hours=1)


def _expected(rows):
    out, run = [], []
    for r in sorted(rows, key=lambda r: r["ts"]):
        if r["aqi"] not in (4, 5) or (run and r["ts"] != run[-1]["ts"] + HOUR):
            out, run = out + [run] * bool(run), []
        if r["aqi"] in (4, 5):
            run.append(r)
    episodes = set()
    for run in out + [run] * bool(run):
        measured = [(r["pm2_5"], -r["ts"].timestamp(), r["ts"]) for r in run if r["pm2_5"] is not None]
        peak = max(measured) if measured else (None, None, None)
        episodes.add((run[0]["geo_id"], run[0]["ts"], run[-1]["ts"], len(run), peak[0], peak[2]))
    return episodes


@pytest.mark.parametrize("piece", [1, 3, 1024])
def test_episodes_across_pieces(spark, piece):
    chance = random.Random(piece)
    series = {g: [{"geo_id": g, "ts": at(h) + dt.timedelta(minutes=m), "aqi": chance.choice([4, 5, 5, 4, 5, *odd]), "pm2_5": chance.choice([None, Decimal(1), Decimal(2)])}
                  for h in range(120) if chance.random() < 0.95] for g, m, odd in (("a", 0, [None]), ("b", 30, [6, 3]), ("c", 0, []))}
    rows = [r for part in series.values() for r in part]
    got = pollution_episodes(gold_rows(spark, rows), piece).collect()
    want = set().union(*map(_expected, series.values()))
    assert {(r.geo_id, r.start_ts, r.end_ts, r.hours, r.peak_pm2_5, r.peak_ts) for r in got} == {(g, s.replace(tzinfo=None), e.replace(tzinfo=None), n, p, t and t.replace(tzinfo=None)) for g, s, e, n, p, t in want}
    assert len(got) == len(want) and sum(r.hours for r in got) == sum(r["aqi"] in (4, 5) for r in rows)


def test_no_poor_air(spark):
    assert pollution_episodes(gold_rows(spark, [{"geo_id": "a", "ts": at(1), "aqi": 3}, {"geo_id": "a", "ts": None, "aqi": 5}])).count() == 0


def test_movers_take_no_neighbour_for_a_missing_hour(spark):
    def row(city, hour, score):
        return {"geo_id": city, "city": city, "ts": at(hour), "risk_score": None if score is None else Decimal(score)}

    rows = [row("a", 48, 10), row("a", 24, 4), row("a", 23, 1), row("b", 48, 10), row("b", 25, 1), row("c", 50, None), row("c", 26, 3), row("d", 48, 1), row("d", 24, 9), row("e", 30, 5), row("e", 6, None)]
    got = [tuple(r) for r in risk_movers(gold_rows(spark, rows)).orderBy("position").select("position", "geo_id", "risk_score", "previous_risk_score", "change").collect()]
    assert got == [(1, "a", 10, 4, 6), (2, "d", 1, 9, -8), (3, "b", 10, None, None), (4, "c", None, 3, None), (5, "e", 5, None, None)]


def test_missing_hours_of_empty_complete_and_partial_cities(spark):
    cities = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "city_id long, lat double")
    half = dt.timedelta(minutes=30)
    readings = [(1, at(h)) for h in range(-3, 12)] + [(2, at(1) + half), (2, at(1)), (2, at(4)), (2, at(20)), (2, None), (9, at(3))]
    span = spark.createDataFrame([(at(0) - half, at(6) + half)], "start timestamp, end timestamp")
    got = missing_hours(cities, spark.createDataFrame(readings, "city_id long, ts timestamp"), span).collect()
    assert {(r.city_id, r.request_start_utc, r.request_end_utc, r.missing_hours, r.lat) for r in got} == {
        (2, seen(0), seen(0), 1, 2.0), (2, seen(2), seen(3), 2, 2.0), (2, seen(5), seen(6), 2, 2.0), (3, seen(0), seen(6), 7, 3.0)}
    for empty in ((None, None), (at(0) + half, at(0) + half)):
        assert missing_hours(cities, spark.createDataFrame(readings, "city_id long, ts timestamp"), spark.createDataFrame([empty], "start timestamp, end timestamp")).count() == 0


def test_forecast_learns_the_day_and_ignores_what_follows(spark):
    def level(hour):
        return 40.0 if 7 <= hour % 24 < 10 else 10.0

    history = [("a", at(h), level(h)) for h in range(240)] + [("b", at(3), 5.0), ("b", at(4), None), ("c", at(200), 1.0), ("d", at(1), None)]
    as_of = F.lit(at(168))

    def run(rows):
        frame = spark.createDataFrame(rows, "geo_id string, ts timestamp, pm2_5 double")
        return frame, pm25_forecast(frame, as_of, 48)

    frame, predicted = run(history)
    got = {(r.geo_id, r.ts): r.pm2_5_forecast for r in predicted.collect()}
    assert set(got) == {(g, seen(h)) for g in "ab" for h in range(169, 217)} and min(got.values()) >= 0
    assert {(r.geo_id, r.ts): r.pm2_5_forecast for r in run([(g, t, 999.0 if t > at(168) else v) for g, t, v in history])[1].collect()} == pytest.approx(got)
    errors = forecast_errors(predicted, frame, as_of).first()
    assert errors.hours == 48 and errors.forecast_error < 0.5 * errors.recent_mean_error


def test_request_windows(spark):
    def create(i, hours, start, end):
        return {f.name: None for f in RUN_EVENTS} | {"event_id": i, "run_id": f"r{i}", "event_type": "create", "pipeline_run_id": i, "history_hours": hours, "window_start_utc": start, "window_end_utc": end, "event_at": at(0)}

    micro = dt.timedelta(microseconds=1)
    events = [create(1, 24, at(0), at(24)), create(2, None, at(0), at(72)), create(3, 24, at(0) + micro, at(24)), create(4, 24, None, at(24)), create(5, 24, at(0), None)]
    got = {r.pipeline_run_id: (r.expected_start_utc, r.window_ok) for r in request_windows(spark.createDataFrame(events, RUN_EVENTS)).collect()}
    assert got == {1: (seen(0), True), 2: (seen(0), True), 3: (seen(0), False), 4: (seen(0), False), 5: (None, False)}
