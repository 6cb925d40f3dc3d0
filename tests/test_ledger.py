"""The run ledger fold on hand-built events."""

from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators import ledger
from tests.builders import at, seen


def _events(spark, rows):
    base = {f.name: None for f in schemas.RUN_EVENTS.fields}
    full = []
    for i, r in enumerate(rows, start=1):
        row = dict(base, event_id=i)
        row.update(r)
        full.append(row)
    return spark.createDataFrame(full, schemas.RUN_EVENTS)


def test_create_then_failed_update(spark):
    events = _events(spark, [
        dict(run_id="20260405T000000Z", event_type="update", status="succeeded", city_count=9, event_at=at(0)),
        dict(run_id="20260405T000000Z", event_type="create", pipeline_run_id=1, source="history", history_hours=72,
             window_start_utc=at(0), window_end_utc=at(72), status="running", event_at=at(1)),
        dict(run_id="20260405T000000Z", event_type="create", pipeline_run_id=1, source="other", history_hours=24,
             status="running", event_at=at(2)),
        dict(run_id="20260405T000000Z", event_type="update", status="failed", city_count=4, raw_response_count=2,
             error_message="boom", event_at=at(3)),
        dict(run_id="20260405T000000Z", event_type="update", status="failed", event_at=at(4)),
        dict(run_id="20260406T000000Z", event_type="create", pipeline_run_id=2, source="history", history_hours=72,
             status="running", event_at=at(5)),
        dict(run_id="19990101T000000Z", event_type="update", status="failed", event_at=at(6)),
    ])
    rows = {r.run_id: r for r in ledger.run_ledger(events).collect()}
    first = rows["20260405T000000Z"]
    assert (first.source, first.history_hours, first.status, first.city_count, first.raw_response_count,
            first.gold_row_count, first.error_message, first.started_at) == (
        "history", 72, "failed", 4, 2, None, "boom", seen(1))
    assert rows["20260406T000000Z"].status == "running"
    assert set(rows) == {"20260405T000000Z", "20260406T000000Z"}
    opened = {r.run_id: (r.kind, r.hours_open) for r in ledger.open_runs(events, F.lit(at(30))).collect()}
    assert opened == {"20260406T000000Z": ("open", 25), "19990101T000000Z": ("orphan_update", None)}
