"""Values out of line with the surrounding hours, and the direction of a location's whole history."""

import datetime as dt
import random
from decimal import Decimal
from statistics import median

import pytest

from airshed.operators.outliers import suspect_readings
from airshed.operators.trend import pm25_trend
from tests.builders import at, gold_rows, seen


def _found(df):
    return {(r["geo_id"], r["ts"], r["measure"]): (r["value"], r["usual"], r["spread"]) for r in df.collect()}


def test_every_value_is_judged_by_all_its_neighbours(spark):
    draw = random.Random(5)
    values = {h: Decimal(draw.choice([40, 41, 42, 43, 45, 300])) / 4 for h in range(24 * 20) if draw.random() < 0.8}
    expected = {}
    for h, v in values.items():
        near = [w for g, w in values.items() if 0 < abs(g - h) <= 12]
        usual = median(near)
        spread = median(abs(w - usual) for w in near)
        if len(near) >= 12 and spread > 0 and abs(v - usual) > 10 * spread:
            expected["g", seen(h), "pm10"] = (v, float(usual), float(spread))
    gold = gold_rows(spark, [dict(geo_id="g", ts=at(h), pm10=v) for h, v in values.items()])
    assert expected and _found(suspect_readings(gold)) == expected


def test_few_neighbours_equal_neighbours_and_nulls_are_not_judged(spark):
    few = [dict(geo_id="few", ts=at(h), co=h % 3) for h in range(11)] + [dict(geo_id="few", ts=at(11), co=999)]
    flat = [dict(geo_id="flat", ts=at(h), co=5) for h in range(20)] + [dict(geo_id="flat", ts=at(20), co=999)]
    unknown = [dict(geo_id="null", ts=at(h)) for h in range(20)]
    assert _found(suspect_readings(gold_rows(spark, few + flat + unknown))) == {}
    assert _found(suspect_readings(gold_rows(spark, few + [dict(geo_id="few", ts=at(12), co=1)]))).keys() == {("few", seen(11), "co")}
    assert _found(suspect_readings(gold_rows(spark, []))) == {}
    with pytest.raises(ValueError):
        suspect_readings(gold_rows(spark, []), hours=24 * 7)


def test_one_extreme_day_does_not_turn_the_trend(spark):
    daily = {1: 10, 2: 11, 3: 500, 5: 14, 9: 18}
    rows = [("up", at(h, day=d), Decimal(v)) for d, v in daily.items() for h in (0, 23)]
    rows += [("level", at(0, day=d), Decimal(3)) for d in (1, 2)] + [("once", at(0), Decimal(3)), ("once", at(0, day=2), None)]
    history = spark.createDataFrame(rows, "geo_id string, ts timestamp, pm2_5 decimal(12,4)")
    found = {r["geo_id"]: tuple(r)[1:] for r in pm25_trend(history).collect()}
    days = sorted(daily)
    slopes = [(daily[b] - daily[a]) / (b - a) for a in days for b in days if a < b]
    first, last = dt.date(2026, 1, 1), dt.date(2026, 1, 9)
    assert found == {"up": (5, first, last, pytest.approx(median(slopes)), sum(s > 0 for s in slopes) / len(slopes)),
                     "level": (2, first, dt.date(2026, 1, 2), 0.0, 0.5)}
