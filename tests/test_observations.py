"""Flattening, deduplication, rolling means, categories and scores on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airshed.functions.keys import geo_id
from airshed.functions.scoring import aqi_category, risk_score
from airshed.operators import observations as obs
from tests.builders import at, item, payload, records


def test_flatten_reads_numbers_written_as_text_and_truncates_aqi(spark):
    doc = payload({"dt": "1", "main": {"aqi": 2.7}, "components": {"pm2_5": "10.5", "co": "abc"}})
    row = obs.flatten_observations(records(spark, [(1, doc)])).collect()[0]
    assert int(row.ts.timestamp()) == 1
    assert row.aqi == 2
    assert row.pm2_5 == 10.5
    assert row.co is None and row.nh3 is None


@pytest.mark.parametrize("doc", ["{}", '{"list": []}', '{"list": null}', '{"coord": [1, 2]}'])
def test_empty_documents_give_no_rows_but_the_full_schema(spark, doc):
    out = obs.flatten_observations(records(spark, [(1, doc)]))
    assert out.count() == 0
    assert out.columns == obs.FLAT


def test_elements_without_a_usable_dt_are_quarantined(spark):
    # Made-up damaged documents for the test: a missing dt, a text dt, a truncated document.
    doc = payload(item(at(0), 1, pm2_5=1.0), {"main": {"aqi": 2}}, item("soon", 3))
    landed = spark.createDataFrame([(1, doc), (2, '{"list": [{"dt": 1'), (2, '{"list": [{"dt": 1')],
                                   "envelope_id long, payload_json string")
    bad = sorted((r.envelope_id, r.pos, r.reason) for r in obs.payload_quarantine(landed).collect())
    assert bad == [(1, 1, "missing_dt"), (1, 2, "missing_dt"), (2, None, "invalid_json")]
    assert obs.flatten_observations(records(spark, [(1, doc)])).count() == 1


def test_one_odd_element_does_not_hide_the_rest(spark):
    doc = '{"list": [7, {"dt": 3600, "main": {"aqi": 1}, "components": {"pm2_5": 4}}]}'
    rows = obs.flatten_observations(records(spark, [(1, doc)])).collect()
    assert [(r.pos, r.aqi, r.pm2_5) for r in rows] == [(1, 1, 4.0)]


def test_latest_response_then_latest_position_wins_whole(spark):
    early = payload(item(at(0), 1, pm2_5=1.0, pm10=9.0))
    late = payload(item(at(0), 2, pm2_5=5.0), item(at(0), 3))
    flat = obs.flatten_observations(records(spark, [(10, early), (11, late)]))
    row = obs.dedupe_observations(flat).collect()[0]
    assert (row.raw_response_id, row.pos, row.aqi, row.pm2_5, row.pm10) == (11, 1, 3, None, None)


def test_dedupe_is_idempotent_and_independent_of_partitioning(spark):
    docs = [(rid, payload(*[item(at(h), rid % 5 + 1, pm2_5=float(rid * h)) for h in range(rid % 7, 30)]))
            for rid in range(1, 40)]
    flat = obs.flatten_observations(records(spark, docs))
    once = obs.dedupe_observations(flat)
    twice = obs.dedupe_observations(once)
    shuffled = obs.dedupe_observations(flat.repartition(13, F.rand(7)))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def _series(spark, values, gaps=None):
    hours = gaps or list(range(len(values)))
    rows = [("g", at(h), v) for h, v in zip(hours, values)]
    return spark.createDataFrame(rows, "geo_id string, ts timestamp, pm2_5 double")


def test_rolling_mean_counts_rows_not_hours(spark):
    gaps = [h * 5 for h in range(25)]
    out = obs.rolling_pm25(_series(spark, [float(v) for v in range(1, 26)], gaps)).orderBy("ts").collect()
    assert out[23].pm2_5_24h_avg == 12.5
    assert out[24].pm2_5_24h_avg == 13.5
    assert out[0].pm2_5_24h_avg == 1.0


def test_rolling_mean_skips_nulls_but_they_take_a_slot(spark):
    out = obs.rolling_pm25(_series(spark, [None, 10.0, None, 20.0])).orderBy("ts").collect()
    assert [r.pm2_5_24h_avg for r in out] == [None, 10.0, 10.0, 15.0]


def test_rolling_mean_uses_the_stored_four_decimals(spark):
    out = obs.rolling_pm25(_series(spark, [0.00005, 0.00005])).orderBy("ts").collect()
    assert [r.pm2_5_24h_avg for r in out] == [0.0001, 0.0001]


def test_categories(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, 1, 2, 3, 4, 5, 6]], "aqi int")
    labels = [r.c for r in df.select(aqi_category("aqi").alias("c")).collect()]
    assert labels == ["Unknown", "Unknown", "Good", "Fair", "Moderate", "Poor", "Very Poor", "Unknown"]


@pytest.mark.parametrize("row,expected", [
    ((None, None, None, None, None), 0.0),
    ((2, 10.0, 20.0, 3.0, 0.2), 34.16),
    ((2, 10.0, 20.0, None, None), 34.0),
    ((3, 11.0, 21.0, None, None), 45.1),
    ((6, 100.0, 0.0, 0.0, 0.0), 140.0),
])
def test_risk_score(spark, row, expected):
    df = spark.createDataFrame([row], "aqi int, pm2_5 double, pm10 double, o3 double, no2 double")
    assert df.select(risk_score().alias("r")).first().r == expected


@pytest.mark.parametrize("city,lat,lon,expected", [
    ("New York", "43.653450", "-74.000000", "New_York,US:43.6534,-74.0000"),
    ("Tiny", "0.000050", "-0.000050", "Tiny,US:0.0001,-0.0001"),
    ("Tiny", "-0.000030", "0.031250", "Tiny,US:-0.0000,0.0312"),
    ("Far", "-89.999950", "179.999950", "Far,US:-89.9999,180.0000"),
])
def test_location_key(spark, city, lat, lon, expected):
    df = spark.createDataFrame([(city, "US", Decimal(lat), Decimal(lon))],
                               "city string, cc string, lat decimal(9,6), lon decimal(9,6)")
    assert df.select(geo_id("city", "cc", "lat", "lon").alias("k")).first().k == expected


def test_build_gold_uses_each_runs_window_and_stamps_the_batch_run(spark):
    doc = payload(item(at(0), 2, pm2_5=10.0, pm10=20.0, co=100.0), item(at(1), 3, pm2_5=11.0, pm10=21.0))
    recs = records(spark, [(5, doc, "g", 1)])
    runs = spark.createDataFrame([(1, at(0), at(72)), (2, at(0), at(72)), (3, at(1), at(72))],
                                 "pipeline_run_id long, window_start_utc timestamp, window_end_utc timestamp")
    gold = obs.build_gold(recs, runs, keep_fetched_run=True).orderBy("pipeline_run_id", "ts").collect()
    assert [(r.pipeline_run_id, r.fetched_run_id, r.pm2_5_24h_avg, r.aqi_category, r.risk_score) for r in gold] == [
        (1, 1, 10.0, "Fair", 34.0), (1, 1, 10.5, "Moderate", 45.1),
        (2, 1, 10.0, "Fair", 34.0), (2, 1, 10.5, "Moderate", 45.1)]


def test_conform_fails_naming_missing_columns_sorted(spark):
    batch = spark.createDataFrame([], "geo_id string, ts timestamp, city string")
    with pytest.raises(ValueError, match="city_id, country_code, lat, lon, pipeline_run_id, raw_response_id"):
        obs.conform_gold(batch)


def test_conform_rounds_half_away_and_nulls_nan(spark):
    batch = spark.createDataFrame(
        [(1, 2, 3, dt.datetime(2026, 1, 1), "c", "CC", 1.0000005, -2.0000005, "g", "Good", 0.00005, -0.00005,
          float("nan"))],
        "pipeline_run_id long, raw_response_id long, city_id long, ts timestamp, city string, country_code string, "
        "lat double, lon double, geo_id string, aqi_category string, pm2_5 double, pm10 double, co double")
    row = obs.conform_gold(batch).first()
    assert (row.lat, row.lon) == (Decimal("1.000001"), Decimal("-2.000001"))
    assert (row.pm2_5, row.pm10, row.co) == (Decimal("0.0001"), Decimal("-0.0001"), None)


def test_split_series_windows_equal_one_window(spark):
    from pyspark.sql import Window
    from airshed.operators.series import along_series
    rows = [("hot", at(h), float(h % 13) if h % 7 else None) for h in range(0, 3000, 1)]
    rows += [("hot", at(h) + dt.timedelta(minutes=30), 1.0) for h in range(0, 3000, 97)]
    rows += [("cold", at(h * 5), float(h)) for h in range(40)]
    df = spark.createDataFrame(rows, "geo_id string, ts timestamp, pm2_5 double")
    w = Window.partitionBy("geo_id").orderBy("ts")
    whole = df.withColumn("s", F.sum("pm2_5").over(w.rowsBetween(-23, 0))).withColumn("p", F.lag("ts").over(w))
    split = along_series(df, ["geo_id"], 23, {"s": lambda v: F.sum("pm2_5").over(v.rowsBetween(-23, 0)),
                                              "p": lambda v: F.lag("ts").over(v)}, chunk=100)
    assert sorted(whole.collect()) == sorted(split.collect())


def test_text_after_a_document_and_times_out_of_range_are_refused(spark):
    # Deliberately damaged documents, made up for this test.
    docs = ['{"list": []}', '{"list": []} junk', '{"a": 1}}', '{"a": 1}, {"a": 2}', '', payload(item(99999999999999, 1)) + "\n"]
    rows = spark.createDataFrame(list(enumerate(docs)), "envelope_id long, payload_json string")
    reasons = {r.envelope_id: r.reason for r in obs.payload_quarantine(rows).collect()}
    assert reasons == {1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "missing_dt"}
    assert obs.flatten_observations(records(spark, list(enumerate(docs)))).count() == 0


def test_each_document_is_parsed_once_whether_its_numbers_are_quoted_or_not(spark):
    plain = payload(item(at(0), 1, pm2_5=1.5, co=None), item(at(1), 2, pm2_5=2))
    mixed = payload({"dt": "3600", "main": {"aqi": "2"}, "components": {"pm2_5": "1.5", "co": "NaN", "no": True, "o3": ""}}, item(at(1), 2, pm2_5=2))
    flat = obs.flatten_observations(records(spark, [(1, plain), (2, mixed)]))
    below = flat._jdf.queryExecution().optimizedPlan().toString().split("Generate", 1)[1]
    assert "Filter" not in below
    rows = {(r.raw_response_id, r.pos): (r.aqi, r.pm2_5, r.co, r.no, r.o3) for r in flat.collect()}
    assert rows == {(1, 0): (1, 1.5, None, None, None), (1, 1): (2, 2.0, None, None, None),
                    (2, 0): (2, 1.5, None, None, None), (2, 1): (2, 2.0, None, None, None)}
