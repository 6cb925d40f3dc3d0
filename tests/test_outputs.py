"""Outputs without reference SQL: approximate counts, JSON documents and object-store copies."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from airshed.operators import observations, views
from airshed.plans import queries
from airshed.sources import sinks
from airshed.sources.tables import Tables


def test_approx_summary_is_close_to_the_exact_summary(spark, sf_small):
    gold = Tables(spark, sf_small).gold_store
    exact = views.summary(gold).first()
    approx = views.approx_summary(gold).first()
    assert (approx.row_count, approx.latest_timestamp, approx.average_aqi) == (
        exact.row_count, exact.latest_timestamp, exact.average_aqi)
    assert abs(approx.cities_count - exact.cities_count) <= 0.05 * exact.cities_count


def test_dashboard_documents_round_trip_with_explicit_nulls(spark, sf_tiny):
    gold = Tables(spark, sf_tiny).gold_store
    payload = queries.dashboard_payload(spark, sf_tiny).collect()
    sections = {}
    for row in payload:
        sections.setdefault(row.section, []).append(json.loads(row.json))
    assert len(sections["rows"]) == views.observations(gold).count()
    assert len(sections["latestByCity"]) == views.latest_by_city(gold).count()
    assert len(sections["summary"]) == 1
    first = sections["rows"][0]
    assert set(first) >= {"geo_id", "ts", "aqi", "pm2_5", "risk_score"}
    assert any(v is None for doc in sections["rows"] for v in doc.values())
    assert sections["summary"][0]["row_count"] == len(sections["rows"])
    written = queries.export_json(spark, sf_tiny).collect()
    assert {r.document: r.rows for r in written} == {
        "rows": len(sections["rows"]), "latestByCity": len(sections["latestByCity"]), "summary": 1}


def test_object_store_copy_round_trips(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    run = queries._latest_run(t)["pipeline_run_id"]
    batch = observations.conform_gold(queries._batch(t, run))
    base = "file://" + tempfile.mkdtemp(prefix="objects-")
    target, rows = sinks.export_object_store(batch, base, "exports/{table_name}.parquet", "air_pollution_gold")
    assert target == f"{base}/exports/air_pollution_gold.parquet"
    back = spark.read.parquet(target)
    assert rows == back.count() == batch.count()
    assert sorted(back.collect()) == sorted(batch.collect())
    path, n = sinks.export_parquet(batch.filter(F.lit(False)), tempfile.mkdtemp(prefix="empty-"))
    assert n == 0 and spark.read.parquet(path).columns == batch.columns
    assert os.path.exists(path)
