"""What counts as a JSON document, what a removal takes along, and what seeding stores. All rows are made up."""

import json

import pytest
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.payload import is_valid_json, with_record_count
from airshed.operators.audit import Stored, cascade_delete
from airshed.operators.registry import seed_cities
from tests.builders import at, seen

VALID = ['{"a":1}', ' {"a": [1, 2]}\n', "{}", "[]", "1", "null", '"x"', '{"a":1,"a":2}', '{"a":"]}"}', '{"list":[{"dt":1},{"dt":1}]}', '{"é":"\\u00e9"}']
BROKEN = ['{"a":1}] junk', '{"a":1}} junk', "{'a':1}", '{"a":1} {"b":2}', '{"a":1}, {"b":2}', '{"a":NaN}', '{"a":1', "", " ", "x", '{"a":01}', '{a:1}', '{"a":1}]', '1], [1', '1}, {"document":1', '{"a":1,}', '[1 2]', '{"a":"\n"}']


def test_only_whole_documents_are_valid(spark):
    rows = spark.createDataFrame([(t,) for t in [*VALID, *BROKEN, None]], "doc string").select("doc", is_valid_json(F.col("doc")).alias("ok")).collect()
    assert {r.doc for r in rows if r.ok} == set(VALID)
    for text in VALID:
        json.loads(text)


def test_record_count_of_broken_documents_is_null(spark):
    docs = ['{"list":[{"dt":1},{"dt":1}]}', '{"list":[{"dt":1}]}] x', "{'list':[{'dt':1}]}", "{}"]
    frame = spark.createDataFrame([(t,) for t in docs], "payload_json string")
    assert {r.payload_json: r.record_count for r in with_record_count(frame).collect()} == dict(zip(docs, [2, None, None, 0]))


@pytest.mark.parametrize("removed, left", [([1], {2, 4, 5}), ([2], {1, 3, 5}), ([1, 2], {5}), ([], {1, 2, 3, 4, 5})])
def test_removed_runs_take_their_updates_but_no_other_run(spark, removed, left):
    """Events 1 and 2 create runs 1 and 2 under one run id; 3 and 4 update run id and run, 5 belongs elsewhere."""
    def event(i, kind, run_id, run):
        return {f.name: None for f in schemas.RUN_EVENTS.fields} | {"event_id": i, "event_type": kind, "run_id": run_id, "pipeline_run_id": run}

    events = [event(1, "create", "x", 1), event(2, "create", "x", 2), event(3, "update", "x", 1), event(4, "update", "x", 2), event(5, "update", "y", None)]
    if removed:  # whatever run they name, updates go with the run id
        left = left - {3, 4}
    none = {name: spark.createDataFrame([], s) for name, s in schemas.TABLES.items()}
    stored = Stored(none["city_registry"], none["geocode_cache"], none["landed_responses"], spark.createDataFrame(events, schemas.RUN_EVENTS), none["gold_store"])
    after, report = cascade_delete(stored, none["city_registry"], spark.createDataFrame([(r,) for r in removed], "pipeline_run_id long"))
    assert {r.event_id for r in after.events.collect()} == left
    assert {r.table_name: (r.rows_left, r.rows_removed) for r in report.collect()}["run_events"] == (len(left), 5 - len(left))


def test_seeded_registry_has_all_stored_columns(spark):
    registry = spark.createDataFrame([(3, "Old", "XX", None, False, at(0), at(1))], schemas.CITY_REGISTRY)
    lines = spark.createDataFrame([(1, " New ", "XX", None), (2, "Old", "XX", "")], "line_no long, city string, country_code string, state string")
    seeded = seed_cities(lines, registry, F.lit(at(5)))
    assert seeded.columns == [c for c in schemas.CITY_REGISTRY.fieldNames()]
    assert {tuple(r) for r in seeded.collect()} == {(3, "Old", "XX", None, False, seen(0), seen(1)), (4, "New", "XX", None, True, seen(5), seen(5))}
    assert seed_cities(lines, seeded).count() == 2
