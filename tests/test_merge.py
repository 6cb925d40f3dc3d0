"""Upserts, run-ordered refreshes and history rebuilds on hand-built rows."""

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from airshed.operators import merge, observations as obs
from airshed.schemas import GOLD_CONFORMED
from tests.builders import at, gold_rows, item, payload, records, seen

RUNS = "pipeline_run_id long, window_start_utc timestamp, window_end_utc timestamp, started_at timestamp"


def test_upsert_overwrites_with_nulls_keeps_absent_columns_and_ids(spark):
    gold = gold_rows(spark, [dict(geo_id="A", ts=at(0), pm10=Decimal("5"), co=Decimal("1")),
                             dict(geo_id="B", ts=at(0, day=9), pm10=Decimal("7"))])
    batch = spark.createDataFrame([("A", at(0), 2, None), ("A", at(1), 2, Decimal("3"))],
                                  "geo_id string, ts timestamp, pipeline_run_id long, pm10 decimal(12,4)")
    merged, rewritten = merge.upsert_gold(gold, batch, F.lit(at(5)))
    rows = {(r.geo_id, r.ts): r for r in merged.collect()}
    a0 = rows[("A", seen(0))]
    assert (a0.gold_id, a0.pm10, a0.co, a0.pipeline_run_id) == (1, None, Decimal("1.0000"), 2)
    assert (a0.created_at, a0.updated_at) == (seen(0), seen(5))
    a1 = rows[("A", seen(1))]
    assert (a1.gold_id, a1.created_at) == (3, seen(5))
    assert rows[("B", seen(0, day=9))].updated_at == seen(0)
    assert {r.geo_id for r in rewritten.collect()} == {"A"}
    again, _ = merge.upsert_gold(merged, batch, F.lit(at(6)))
    strip = lambda df: sorted(tuple(r)[:-1] for r in df.collect())
    assert strip(again) == strip(merged)
    empty, touched = merge.upsert_gold(gold, batch.limit(0), F.lit(at(5)))
    assert sorted(empty.collect()) == sorted(gold.collect()) and touched.count() == 0


def _two_runs(spark):
    readings = [item(at(h), 2, pm2_5=float(h + 1)) for h in range(25)]
    recs = records(spark, [(1, payload(*readings), "g", 1), (2, payload(readings[-1]), "g", 2)])
    recs = recs.withColumn("request_start_utc", F.when(F.col("raw_response_id") == 2, F.lit(at(24)))
                           .otherwise(F.col("request_start_utc")))
    runs = spark.createDataFrame([(1, at(0), at(72), at(72)), (2, at(24), at(72), at(73))], RUNS)
    return recs, runs


def test_later_partial_batch_replaces_the_fuller_mean_and_rebuild_restores_it(spark):
    recs, runs = _two_runs(spark)
    batches = obs.build_gold(recs, runs, exact_mean=True)
    empty = gold_rows(spark, []).limit(0)
    refreshed = merge.incremental_refresh(empty, batches, runs, F.lit(at(80)))
    last = refreshed.filter(F.col("ts") == F.lit(at(24))).first()
    assert (last.pm2_5_24h_avg, last.pipeline_run_id) == (Decimal("25.0000"), 2)
    rebuilt = merge.rebuild_rolling_history(empty, recs, F.lit(at(80)))
    last = rebuilt.filter(F.col("ts") == F.lit(at(24))).first()
    assert (last.pm2_5_24h_avg, last.raw_response_id) == (Decimal("13.5000"), 2)


def test_rebuild_does_not_depend_on_arrival_order(spark):
    docs = [(rid, payload(*[item(at(h), 1 + rid % 4, pm2_5=float(rid + h)) for h in range(rid, rid + 30)]))
            for rid in range(1, 12)]
    recs = records(spark, docs)
    gold = gold_rows(spark, [dict(geo_id="Test_City,TC:1.0000,2.0000", ts=at(h), pm2_5=Decimal(h)) for h in range(50)])
    a = merge.rebuild_rolling_history(gold, recs, F.lit(at(99))).select(*GOLD_CONFORMED)
    b = merge.rebuild_rolling_history(gold, recs.repartition(5, F.rand(3)).orderBy(F.rand(1)),
                                      F.lit(at(99))).select(*GOLD_CONFORMED)
    assert sorted(a.collect()) == sorted(b.collect())
