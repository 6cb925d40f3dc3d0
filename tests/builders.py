"""Small hand-built inputs for operator tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas

UTC = dt.timezone.utc
RECORD_SCHEMA = ("raw_response_id long, pipeline_run_id long, city_id long, city string, country_code string, "
                 "lat double, lon double, geo_id string, request_start_utc timestamp, request_end_utc timestamp, "
                 "payload_json string")


def at(hour: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2026, 1, day, tzinfo=UTC) + dt.timedelta(hours=hour)


def epoch(t: dt.datetime) -> int:
    return int(t.timestamp())


def item(t: dt.datetime | int | str | None, aqi=None, **components) -> dict:
    out: dict = {}
    if t is not None:
        out["dt"] = epoch(t) if isinstance(t, dt.datetime) else t
    out["main"] = {"aqi": aqi} if aqi is not None else {}
    out["components"] = components
    return out


def payload(*items: dict) -> str:
    return json.dumps({"coord": [1.0, 2.0], "list": list(items)})


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (raw_response_id, payload_json[, geo_id[, pipeline_run_id]])."""
    start, end = at(0), at(72)
    full = []
    for r in rows:
        rid, doc = r[0], r[1]
        geo = r[2] if len(r) > 2 else "Test_City,TC:1.0000,2.0000"
        run = r[3] if len(r) > 3 else 1
        full.append((rid, run, 7, "Test City", "TC", 1.0, 2.0, geo, start, end, doc))
    return spark.createDataFrame(full, RECORD_SCHEMA)


def gold_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Gold-store rows from partial dicts; unspecified columns are null, ids are filled in, whole numbers fit any column."""
    base = {f.name: None for f in schemas.GOLD_STORE.fields}
    decimals = {f.name for f in schemas.GOLD_STORE.fields if f.dataType.typeName() == "decimal"}
    full = []
    for i, r in enumerate(rows, start=1):
        row = dict(base)
        row.update(gold_id=i, pipeline_run_id=1, city_id=7, city="Test City", country_code="TC",
                   aqi_category="Unknown", created_at=at(0), updated_at=at(0))
        row.update({c: Decimal(v) if c in decimals and isinstance(v, int) else v for c, v in r.items()})
        full.append(row)
    return spark.createDataFrame(full, schemas.GOLD_STORE)


def seen(hour: int, day: int = 1) -> dt.datetime:
    """``at(hour)`` as Spark returns it to Python under a UTC session: a naive datetime."""
    return at(hour, day).replace(tzinfo=None)
