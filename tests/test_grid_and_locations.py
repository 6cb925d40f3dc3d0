"""PM2.5 between the locations, and cities brought to one location."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airshed.operators.grid import pm25_map
from airshed.operators.locations import changed_keys, city_locations, unify_locations
from tests.builders import at, gold_rows, seen

CENTRES = [(a + 0.5, o + 0.5) for a in range(-90, 90) for o in range(-180, 180)]


def _km(a, b):
    """Distance by the angle between two points on the sphere, another way than the library's."""
    points = [(math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)) for p, q in (map(math.radians, x) for x in (a, b))]
    crossed = [points[0][i] * points[1][j] - points[0][j] * points[1][i] for i, j in ((1, 2), (2, 0), (0, 1))]
    return 6371 * math.atan2(math.hypot(*crossed), sum(x * y for x, y in zip(*points)))


@pytest.mark.parametrize("radius", [200, 3000])
def test_map_equals_every_cell_against_every_reading(spark, radius):
    draw = random.Random(3)
    places = [(51.5, -0.12), (51.9, 0.4), (-16.8, 179.95), (-16.5, -179.9), (89.2, 10), (-90, 0), (0.5, 0.5), (88.3, -179)]
    rows = [dict(geo_id=str(i), ts=at(h), lat=Decimal(str(a)), lon=Decimal(str(o)), pm2_5=Decimal(draw.randint(0, 900)) / 4)
            for i, (a, o) in enumerate(places) for h in range(3) if draw.random() < 0.8]
    rows += [dict(geo_id="none", ts=at(0), lat=Decimal(10), lon=Decimal(10)), dict(geo_id="nowhere", ts=at(0), pm2_5=Decimal(5)),
             dict(geo_id="again", ts=at(1), lat=Decimal("0.5"), lon=Decimal("0.5"), pm2_5=Decimal(7))]
    expected = {}
    for r in rows:
        if r.get("pm2_5") is None or r.get("lat") is None:
            continue
        for cell in CENTRES:
            km = _km((r["lat"], r["lon"]), cell)
            if km <= radius:
                expected.setdefault((*cell, r["ts"].replace(tzinfo=None)), []).append((float(r["pm2_5"]), 1 / max(km, 1) ** 2))
    found = {(float(r.cell_lat), float(r.cell_lon), r.ts): (r.readings, r.pm2_5_estimate)
             for r in pm25_map(gold_rows(spark, rows), radius).collect()}
    assert found.keys() == expected.keys() and any(k[1] == -179.5 for k in found)
    for k, values in expected.items():
        assert found[k][0] == len(values)
        assert found[k][1] == pytest.approx(sum(v * w for v, w in values) / sum(w for _, w in values))
        assert min(v for v, _ in values) <= found[k][1] <= max(v for v, _ in values)


def test_map_of_no_readings_is_empty(spark):
    assert pm25_map(gold_rows(spark, [])).count() == 0


def _history(spark, rows):
    """Merged rows: partial gold rows, with ``hit`` for those that a stored response gave."""
    made = gold_rows(spark, [{k: v for k, v in r.items() if k != "hit"} for r in rows])
    hits = [i for i, r in enumerate(rows, start=1) if r.get("hit")]
    return made.withColumn("_hit", F.col("gold_id").isin(hits))


def test_a_city_takes_its_next_coordinates_and_keeps_every_hour(spark):
    rows = _history(spark, [
        dict(city_id=1, geo_id="Old,TC:1.0000,1.0000", ts=at(0), aqi=1, raw_response_id=9),
        dict(city_id=1, geo_id="Old,TC:2.0000,2.0000", ts=at(0), aqi=2, raw_response_id=3, hit=True),
        dict(city_id=1, geo_id="Old,TC:1.0000,1.0000", ts=at(1), aqi=3),
        dict(city_id=1, geo_id="Old,TC:2.0000,2.0000", ts=at(1), aqi=4, raw_response_id=1),
        dict(city_id=1, geo_id="Old,TC:1.0000,1.0000", ts=at(2), aqi=5),
        dict(city_id=1, geo_id="Old,TC:2.0000,2.0000", ts=at(2), aqi=6),
        # No coordinates for the next run: the newest hour decides, then the smaller key.
        dict(city_id=2, geo_id="B", ts=at(5), city="B", aqi=7), dict(city_id=2, geo_id="A", ts=at(5), city="A", aqi=8),
        dict(city_id=2, geo_id="0", ts=at(4), city="0", aqi=9),
    ])
    registry = spark.createDataFrame([(1, "New Town", "TC"), (2, "Two", "TC")], "city_id long, city string, country_code string")
    coordinates = spark.createDataFrame([(1, Decimal("1.5"), Decimal("-2.25")), (2, None, None)], "city_id long, lat decimal(9,6), lon decimal(9,6)")
    places = city_locations(rows, registry, coordinates)
    new = "New_Town,TC:1.5000,-2.2500"
    moved = {(r.geo_id, r.ts): (r.aqi, r.city, r.gold_id) for r in unify_locations(rows, places).collect()}
    assert moved == {(new, seen(0)): (2, "New Town", 2), (new, seen(1)): (4, "New Town", 4), (new, seen(2)): (5, "New Town", 5),
                     ("A", seen(5)): (8, "A", 8), ("A", seen(4)): (9, "A", 9)}
    assert {tuple(r) for r in changed_keys(rows, places).collect()} == {
        (1, "Old,TC:1.0000,1.0000", new), (1, "Old,TC:2.0000,2.0000", new), (2, "B", "A"), (2, "0", "A")}
