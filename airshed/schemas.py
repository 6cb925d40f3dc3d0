"""Declared schemas: every table and document is read with one of these."""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = ["co", "no", "no2", "o3", "so2", "nh3", "pm2_5", "pm10"]
STORED_MEASURE = T.DecimalType(12, 4)
COORD = T.DecimalType(9, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TS = T.TimestampType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DOUBLE = T.DoubleType()

CITY_FILE_ROWS = _schema(("line_no", LONG), ("city", STR), ("country_code", STR), ("state", STR), ("notes", STR))

CITY_REGISTRY = _schema(
    ("city_id", LONG), ("city", STR), ("country_code", STR), ("state", STR),
    ("is_active", BOOL), ("created_at", TS), ("updated_at", TS),
)

GEOCODE_CACHE = _schema(
    ("cache_id", LONG), ("city_id", LONG), ("query_text", STR), ("lat", COORD), ("lon", COORD),
    ("provider_name", STR), ("provider_state", STR), ("provider_country", STR),
    ("fetched_at", TS), ("created_at", TS),
)

GEOCODE_REPLIES = _schema(
    ("reply_id", LONG), ("city_id", LONG), ("query_text", STR), ("status_code", INT),
    ("body_json", STR), ("fetched_at", TS),
)

RUN_EVENTS = _schema(
    ("event_id", LONG), ("run_id", STR), ("event_type", STR), ("pipeline_run_id", LONG), ("source", STR),
    ("history_hours", INT), ("window_start_utc", TS), ("window_end_utc", TS), ("status", STR),
    ("city_count", INT), ("raw_response_count", INT), ("gold_row_count", INT), ("error_message", STR),
    ("finished_at", TS), ("event_at", TS),
)

LANDED_RESPONSES = _schema(
    ("envelope_id", LONG), ("pipeline_run_id", LONG), ("city_id", LONG), ("lat", DOUBLE), ("lon", DOUBLE),
    ("request_url", STR), ("request_start_utc", TS), ("request_end_utc", TS), ("status_code", INT),
    ("payload_json", STR), ("fetched_at", TS),
)

GOLD_STORE = _schema(
    ("gold_id", LONG), ("pipeline_run_id", LONG), ("raw_response_id", LONG), ("city_id", LONG), ("ts", TS),
    ("city", STR), ("country_code", STR), ("lat", COORD), ("lon", COORD), ("geo_id", STR), ("aqi", INT),
    *[(m, STORED_MEASURE) for m in MEASURES],
    ("pm2_5_24h_avg", STORED_MEASURE), ("aqi_category", STR), ("risk_score", STORED_MEASURE),
    ("created_at", TS), ("updated_at", TS),
)

TABLES = {
    "city_file_rows": CITY_FILE_ROWS,
    "city_registry": CITY_REGISTRY,
    "geocode_cache": GEOCODE_CACHE,
    "geocode_replies": GEOCODE_REPLIES,
    "run_events": RUN_EVENTS,
    "landed_responses": LANDED_RESPONSES,
    "gold_store": GOLD_STORE,
}

# One element of a pollution response's "list". Leaves are read as text so a
# number written as a JSON string is still usable; the text is validated later.
def _payload_item(leaf: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("dt", leaf),
        T.StructField("main", T.StructType([T.StructField("aqi", leaf)])),
        T.StructField("components", T.StructType([T.StructField(m, leaf) for m in MEASURES])),
    ])


PAYLOAD_ITEM = _payload_item(STR)
# A response whose leaves are all plain numbers.
PAYLOAD = T.StructType([
    T.StructField("list", T.ArrayType(_payload_item(T.DoubleType()))),
    T.StructField("_corrupt", STR),
])
PAYLOAD_LIST_AS_TEXT = T.StructType([T.StructField("list", T.ArrayType(STR))])

# One geocoding candidate; lat and lon as text for the same reason.
GEOCODE_CANDIDATE = T.StructType([
    T.StructField("lat", STR), T.StructField("lon", STR), T.StructField("name", STR),
    T.StructField("state", STR), T.StructField("country", STR),
])

# The 18 columns the dashboard reads from gold.
READ_SIDE = [
    "ts", "city", "country_code", "lat", "lon", "geo_id", "aqi", *MEASURES,
    "pm2_5_24h_avg", "aqi_category", "risk_score",
]

# The 21 columns of a freshly built gold batch.
GOLD_BATCH = [
    "pipeline_run_id", "raw_response_id", "city_id", "ts", "city", "country_code", "lat", "lon", "geo_id",
    "aqi", *MEASURES, "pm2_5_24h_avg", "aqi_category", "risk_score",
]

# The stored (conformed) layout of a gold row, without ids and audit times.
GOLD_CONFORMED = [
    "geo_id", "ts", "pipeline_run_id", "raw_response_id", "city_id", "city", "country_code", "lat", "lon",
    "aqi", *MEASURES, "pm2_5_24h_avg", "aqi_category", "risk_score",
]

REQUIRED_GOLD_COLUMNS = [
    "pipeline_run_id", "raw_response_id", "city_id", "ts", "city", "country_code", "lat", "lon", "geo_id",
    "aqi_category",
]
