"""Queries over tables with no created run: run-based results are empty, nothing fails."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from airshed.plans import jobs, queries
from airshed.sources.tables import Tables

RUN_QUERIES = ["stamp_run", "conform_gold", "export_parquet", "build_gold", "reuse_report", "run_metrics",
               "run_ledger"]


@pytest.fixture(scope="module")
def no_runs(sf_tiny):
    folder = tempfile.mkdtemp(prefix="no-runs-")
    for name in os.listdir(sf_tiny):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(sf_tiny, name), os.path.join(folder, name))
    events = pq.read_table(os.path.join(sf_tiny, "run_events.parquet"))
    pq.write_table(events.filter(pc.equal(events["event_type"], "update")), os.path.join(folder, "run_events.parquet"))
    return folder


@pytest.mark.parametrize("name", RUN_QUERIES)
def test_run_queries_are_empty_without_runs(spark, no_runs, name):
    assert getattr(queries, name)(spark, no_runs).count() == 0


def _without_rows(source, name):
    folder = tempfile.mkdtemp(prefix="empty-")
    for file in os.listdir(source):
        if file.endswith(".parquet"):
            shutil.copyfile(os.path.join(source, file), os.path.join(folder, file))
    pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")).slice(0, 0), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_an_empty_landing_table_gives_no_readings(spark, sf_tiny):
    assert queries.flatten_observations(spark, _without_rows(sf_tiny, "landed_responses")).count() == 0


def test_a_cities_file_without_its_required_column_fails(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="no-city-")
    pq.write_table(pq.read_table(os.path.join(sf_tiny, "city_file_rows.parquet")).drop_columns(["city"]), f"{folder}/city_file_rows.parquet")
    with pytest.raises(ValueError, match="city"):
        queries.read_city_csv(spark, folder)


def test_a_second_refresh_finds_coordinates_in_the_cache(spark, sf_tiny):
    tables, ws = Tables(spark, sf_tiny), jobs.Workspace(tempfile.mkdtemp(prefix="cache-") + "/ws")
    jobs.seed_workspace(spark, tables, ws)
    first = {r.city_id: r for r in jobs.refresh_cache(spark, tables, ws).collect()}
    second = {r.city_id: r for r in jobs.refresh_cache(spark, tables, ws).collect()}
    filled = [c for c, r in first.items() if r.source == "reply"]
    assert filled and all((second[c].source, second[c].lat, second[c].lon) == ("cache", first[c].lat, first[c].lon) for c in filled)
