"""Dashboard views on hand-built gold rows, including ties, nulls and empty input."""

from decimal import Decimal

import pytest

from airshed.operators import views
from tests.builders import at, gold_rows, seen


def _gold(spark):
    return gold_rows(spark, [
        dict(geo_id="A", city="Alpha", ts=at(0), aqi=1, pm2_5=Decimal("9"), risk_score=Decimal("50")),
        dict(geo_id="A", city="Alpha", ts=at(1), aqi=None, pm2_5=None, risk_score=None),
        dict(geo_id="B", city="Beta", ts=at(0), aqi=2, pm2_5=Decimal("0"), risk_score=Decimal("10")),
        dict(geo_id="C", city="Gamma", ts=at(0), aqi=4, pm2_5=Decimal("0"), risk_score=Decimal("10")),
    ])


def test_newest_row_wins_even_with_nulls(spark):
    latest = {r.geo_id: r for r in views.latest_by_city(_gold(spark)).collect()}
    assert latest["A"].ts == seen(1) and latest["A"].pm2_5 is None


def test_nulls_last_for_leaders_and_zero_for_ordering(spark):
    gold = _gold(spark)
    assert views.worst_pm25_city(gold).first().geo_id == "B"
    assert views.highest_risk_city(gold).first().geo_id == "B"
    order = [r.geo_id for r in views.compare_cities(gold, "pm2_5").orderBy("position").collect()]
    assert order == ["A", "B", "C"]
    ranks = {r.geo_id: (r.risk_rank, r.pm10_rank) for r in views.city_ranks(gold).collect()}
    assert ranks == {"B": (1, 2), "C": (2, 3), "A": (3, 1)}


def test_summary_and_empty_summary(spark):
    s = views.summary(_gold(spark)).first()
    assert (s.row_count, s.cities_count, s.average_aqi) == (4, 3, 3.0)
    assert (s.highest_risk_geo_id, s.worst_pm25_geo_id) == ("B", "B")
    empty = views.summary(_gold(spark).limit(0)).collect()
    assert [tuple(r) for r in empty] == [(0, None, 0, None, None, None)]
    approx = views.approx_summary(_gold(spark).limit(0)).collect()
    assert [tuple(r) for r in approx] == [(0, None, 0, None)]


def test_snapshot_falls_back_to_the_first_location(spark):
    gold = _gold(spark)
    assert views.city_snapshot(gold, "C").first().geo_id == "C"
    assert views.city_snapshot(gold, "nowhere").first().geo_id == "A"
    assert views.city_snapshot(gold, None).first().geo_id == "A"
    assert views.city_snapshot(gold.limit(0), "A").count() == 0


def test_trend_and_unknown_metric(spark):
    gold = _gold(spark)
    assert sorted((r.ts, r.value) for r in views.city_trend(gold, "A", "aqi").collect()) == [(seen(0), 1.0), (seen(1), None)]
    with pytest.raises(ValueError):
        views.city_trend(gold, "A", "temperature")


def test_recent_and_top(spark):
    rows = [dict(geo_id="A", ts=at(h), aqi=1) for h in range(12)]
    recent = views.recent_observations(gold_rows(spark, rows)).orderBy("position").collect()
    assert [r.ts for r in recent] == [seen(h) for h in range(11, 3, -1)]
    top = views.top_risk_cities(_gold(spark)).orderBy("position").collect()
    assert [(r.position, r.geo_id) for r in top] == [(1, "B"), (2, "C"), (3, "A")]


def test_normalize_output_text_time(spark):
    import datetime as dt
    gold = gold_rows(spark, [dict(geo_id="A", ts=at(0), lat=Decimal("1.234567")),
                             dict(geo_id="B", ts=at(0) + dt.timedelta(microseconds=5), lat=Decimal("-1.2345"))])
    out = {r.geo_id: (r.ts_text, r.lat) for r in views.normalize_output(gold).collect()}
    assert out == {"A": ("2026-01-01T00:00:00+00:00", 1.235), "B": ("2026-01-01T00:00:00.000005+00:00", -1.235)}


def test_daily_rollup_with_a_day_without_pm25(spark):
    rows = [dict(geo_id="A", ts=at(h), pm2_5=Decimal(h)) for h in range(0, 24, 2)]
    rows += [dict(geo_id="A", ts=at(h, day=2), pm2_5=None) for h in range(3)]
    out = {r.day.day: r for r in views.pm25_daily_rollup(gold_rows(spark, rows)).collect()}
    assert (out[1].readings, out[1].pm2_5_mean, out[1].pm2_5_max, out[1].missing_hours) == (12, 11.0, Decimal("22"), 12)
    assert (out[2].pm25_readings, out[2].pm2_5_mean, out[2].missing_hours) == (0, None, 21)
