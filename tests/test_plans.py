"""Plan shape: no Python evaluation, one exchange for the batch windows, pruned scans."""

import pytest

from airshed.plans import queries
from airshed.sources.tables import Tables
from airshed.operators import observations

PURE = ["build_gold", "dedupe_observations", "rolling_pm25", "latest_by_city", "summary", "city_ranks",
        "revised_readings", "run_ledger", "hourly_gaps", "stale_scores", "raw_records", "split_locations"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_plans(spark, sf_tiny, name):
    plan = _plan(getattr(queries, name)(spark, sf_tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_batch_dedupe_and_window_share_one_exchange(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    batch = observations.build_gold(queries._records(t), queries._runs(t))
    batch.write.format("noop").mode("overwrite").save()
    exchanges = [line for line in _plan(batch).splitlines() if "Exchange hashpartitioning" in line]
    on_batch_key = [line for line in exchanges if "pipeline_run_id" in line and "geo_id" in line]
    assert len(on_batch_key) == 1


def test_latest_rows_read_only_the_needed_columns(spark, sf_tiny):
    plan = _plan(queries.latest_by_city(spark, sf_tiny))
    assert "ReadSchema" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    assert "gold_id" not in read_schema and "created_at" not in read_schema


def test_spread_leaves_large_scans_alone(spark):
    from airshed.sources.tables import spread

    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert "Exchange" not in _plan(spread(wide))
    narrow = spark.range(0, 1000, numPartitions=1)
    assert "RoundRobinPartitioning" in _plan(spread(narrow))
