"""Reference SQL (DuckDB) for the queries whose result plain SQL can state.

The statements run over the same tables registered as views under their
names. Tests run them and compare the results with the Spark queries. Shared
steps are common table expressions defined once below.
"""

from __future__ import annotations

# Unicode white space, plus the ASCII separators 0x1C-0x1F, as an RE2 class.
WHITE_SPACE = r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# A decimal number written as text.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _norm(col: str) -> str:
    return f"NULLIF(regexp_replace({col}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), '')"


def _num(text: str) -> str:
    return f"(CASE WHEN regexp_matches({text}, '{NUMBER_TEXT}') THEN TRY_CAST({text} AS DOUBLE) END)"


def _dec(expr: str, scale: str) -> str:
    """A double rounded half away from zero from its shortest decimal text."""
    return f"CAST(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)) AS {scale})"


def _key(city: str, cc: str, lat6: str, lon6: str) -> str:
    return (f"replace({city} || ',' || {cc} || ':' || printf('%.4f', CAST({lat6} AS DOUBLE)) || ',' || "
            f"printf('%.4f', CAST({lon6} AS DOUBLE)), ' ', '_')")


def _risk(p: str = "") -> str:
    terms = [f"coalesce(CAST({p}aqi AS DOUBLE), 0) * CAST(10.0 AS DOUBLE)",
             f"coalesce(CAST({p}pm2_5 AS DOUBLE), 0) * CAST(0.8 AS DOUBLE)",
             f"coalesce(CAST({p}pm10 AS DOUBLE), 0) * CAST(0.3 AS DOUBLE)",
             f"coalesce(CAST({p}o3 AS DOUBLE), 0) * CAST(0.05 AS DOUBLE)",
             f"coalesce(CAST({p}no2 AS DOUBLE), 0) * CAST(0.05 AS DOUBLE)"]
    return f"(round_even(({' + '.join(terms)}) * 1000, 0) / 1000)"


def _category(col: str = "aqi") -> str:
    return (f"(CASE {col} WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate' WHEN 4 THEN 'Poor' "
            f"WHEN 5 THEN 'Very Poor' ELSE 'Unknown' END)")


MEASURES = ["co", "no", "no2", "o3", "so2", "nh3", "pm2_5", "pm10"]
READ_SIDE = ("ts, city, country_code, lat, lon, geo_id, aqi, co, no, no2, o3, so2, nh3, pm2_5, pm10, "
             "pm2_5_24h_avg, aqi_category, risk_score")

LINES = "lines AS (SELECT line_no, city, country_code, state FROM city_file_rows)"
NORMALIZED = (f"norm AS (SELECT line_no, {_norm('city')} AS city, {_norm('country_code')} AS country_code, "
              f"{_norm('state')} AS state FROM city_file_rows)")
VALID = "valid AS (SELECT * FROM norm WHERE city IS NOT NULL AND country_code IS NOT NULL)"
DISTINCT = "dist AS (SELECT city, country_code, state, min(line_no) AS first_line FROM valid GROUP BY ALL)"

ENVELOPES = ("env AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY envelope_id) AS rn "
             "FROM landed_responses) WHERE rn = 1)")
STORED = f"""{ENVELOPES},
elig AS (SELECT * FROM env WHERE json_valid(payload_json) AND city_id IN (SELECT city_id FROM city_registry)),
win AS (SELECT * EXCLUDE (wn) FROM (SELECT *, row_number() OVER (
          PARTITION BY city_id, request_start_utc, request_end_utc ORDER BY fetched_at, envelope_id) AS wn
        FROM elig) WHERE wn = 1),
stored AS (
  SELECT w.envelope_id AS raw_response_id, w.pipeline_run_id, w.city_id,
         {_key('r.city', 'r.country_code', 'w.lat6', 'w.lon6')} AS geo_id,
         w.lat6 AS lat, w.lon6 AS lon, w.request_url, w.request_start_utc, w.request_end_utc, w.status_code,
         CAST(coalesce(json_array_length(w.payload_json, '$.list'), 0) AS INTEGER) AS record_count,
         w.payload_json, w.fetched_at
  FROM (SELECT *, {_dec('lat', 'DECIMAL(9,6)')} AS lat6, {_dec('lon', 'DECIMAL(9,6)')} AS lon6 FROM win) w
  JOIN city_registry r USING (city_id))"""

RECORDS = f"""{STORED},
rec AS (SELECT s.raw_response_id, s.pipeline_run_id, s.city_id, r.city, r.country_code,
               CAST(s.lat AS DOUBLE) AS lat, CAST(s.lon AS DOUBLE) AS lon, s.geo_id, s.request_start_utc,
               s.request_end_utc, s.status_code, s.record_count, s.payload_json, s.fetched_at
        FROM stored s JOIN city_registry r USING (city_id))"""


def _flat(source: str) -> str:
    leaf = ", ".join(f"{_num(f'json_extract_string(item, {chr(39)}$.components.{m}{chr(39)})')} AS {m}"
                     for m in MEASURES)
    return f"""items AS (
  SELECT * EXCLUDE (arr, pos1), pos1 - 1 AS pos, arr[pos1] AS item FROM (
    SELECT *, unnest(generate_series(1, len(arr))) AS pos1 FROM (
      SELECT *, TRY_CAST(json_extract(payload_json, '$.list') AS JSON[]) AS arr FROM {source})
    WHERE len(arr) > 0)),
flat AS (
  SELECT raw_response_id, CAST(pos AS INTEGER) AS pos, pipeline_run_id, city_id, city, country_code, lat, lon, geo_id,
         to_timestamp(CAST(trunc({_num("json_extract_string(item, '$.dt')")}) AS BIGINT)) AS ts,
         TRY_CAST(trunc({_num("json_extract_string(item, '$.main.aqi')")}) AS INTEGER) AS aqi, {leaf}
  FROM items WHERE {_num("json_extract_string(item, '$.dt')")} IS NOT NULL)"""


DEDUPED = f"""{RECORDS},
{_flat('rec')},
dedup AS (SELECT * EXCLUDE (dn) FROM (SELECT *, row_number() OVER (
            PARTITION BY geo_id, ts ORDER BY raw_response_id DESC, pos DESC) AS dn FROM flat) WHERE dn = 1)"""


def _rolling(part: str) -> str:
    w = f"(PARTITION BY {part} ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"
    pm = _dec("pm2_5", "DECIMAL(12,4)")
    return (f"CASE WHEN count(pm2_5) OVER {w} > 0 THEN CAST(sum({pm}) OVER {w} AS DOUBLE) / "
            f"count(pm2_5) OVER {w} END")


def _rolling_stored(part: str) -> str:
    """The rolling mean in stored form, exactly: ten-thousandths summed as integers, rounded half away from zero."""
    w = f"(PARTITION BY {part} ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"
    units = f"CAST({_dec('pm2_5', 'DECIMAL(12,4)')} * 10000 AS BIGINT)"
    s, n = f"sum({units}) OVER {w}", f"count(pm2_5) OVER {w}"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(18,0)) "
            f"* CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(12,4)) END")


RUNS = """runs AS (
  SELECT pipeline_run_id, run_id, window_start_utc, window_end_utc, event_at AS started_at FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_run_id ORDER BY event_at, event_id) AS cn
    FROM run_events WHERE event_type = 'create' AND pipeline_run_id IS NOT NULL) WHERE cn = 1)"""
LATEST_RUN = "latest_run AS (SELECT * FROM runs ORDER BY started_at DESC, pipeline_run_id DESC LIMIT 1)"

BATCHES = f"""{RECORDS},
{RUNS},
paired AS (SELECT rec.* EXCLUDE (pipeline_run_id), rec.pipeline_run_id AS fetched_run_id,
                  runs.pipeline_run_id AS pipeline_run_id
           FROM rec JOIN runs ON rec.request_start_utc = runs.window_start_utc
                            AND rec.request_end_utc = runs.window_end_utc),
{_flat('paired')},
bdedup AS (SELECT * EXCLUDE (dn) FROM (SELECT *, row_number() OVER (
             PARTITION BY pipeline_run_id, geo_id, ts ORDER BY raw_response_id DESC, pos DESC) AS dn FROM flat)
           WHERE dn = 1),
gold_batch AS (
  SELECT pipeline_run_id, raw_response_id, city_id, ts, city, country_code, lat, lon, geo_id, aqi,
         {', '.join(MEASURES)}, {_rolling('pipeline_run_id, geo_id')} AS pm2_5_24h_avg,
         {_category()} AS aqi_category, {_risk()} AS risk_score
  FROM bdedup)"""

LATEST = f"""obs AS (SELECT {READ_SIDE} FROM gold_store WHERE ts IS NOT NULL),
latest AS (SELECT * EXCLUDE (ln) FROM (SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY ts DESC) AS ln
           FROM obs) WHERE ln = 1)"""

LEDGER = """creates AS (
  SELECT run_id, pipeline_run_id, source, history_hours, window_start_utc, window_end_utc,
         event_at AS started_at, event_id AS c_id FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_at, event_id) AS cn
    FROM run_events WHERE event_type = 'create') WHERE cn = 1),
upd AS (
  SELECT u.* FROM run_events u JOIN creates c USING (run_id)
  WHERE u.event_type = 'update' AND (u.event_at > c.started_at OR (u.event_at = c.started_at AND u.event_id > c.c_id))),
patch AS (
  SELECT run_id, arg_max(status, (event_at, event_id)) AS status,
         arg_max(city_count, (event_at, event_id)) FILTER (WHERE city_count IS NOT NULL) AS city_count,
         arg_max(raw_response_count, (event_at, event_id)) FILTER (WHERE raw_response_count IS NOT NULL)
           AS raw_response_count,
         arg_max(gold_row_count, (event_at, event_id)) FILTER (WHERE gold_row_count IS NOT NULL) AS gold_row_count,
         arg_max(error_message, (event_at, event_id)) FILTER (WHERE error_message IS NOT NULL) AS error_message,
         arg_max(finished_at, (event_at, event_id)) FILTER (WHERE finished_at IS NOT NULL) AS finished_at
  FROM upd GROUP BY run_id),
ledger AS (
  SELECT c.run_id, c.pipeline_run_id, c.source, c.history_hours, c.window_start_utc, c.window_end_utc,
         coalesce(p.status, 'running') AS status, p.city_count, p.raw_response_count, p.gold_row_count,
         p.error_message, c.started_at, p.finished_at
  FROM creates c LEFT JOIN patch p USING (run_id))"""

TIE = "city, country_code, geo_id"

READ_CITY_CSV = "SELECT line_no, city, country_code, state FROM city_file_rows"

NORMALIZE_TEXT = f"WITH {NORMALIZED} SELECT * FROM norm"

VALID_CITIES = f"WITH {NORMALIZED}, {VALID} SELECT * FROM valid"

DISTINCT_CITIES = f"WITH {NORMALIZED}, {VALID}, {DISTINCT} SELECT * FROM dist"

SEED_REPORT = f"""WITH {NORMALIZED}, {VALID}, {DISTINCT},
flag AS (SELECT EXISTS (SELECT 1 FROM city_registry r WHERE r.city = d.city AND r.country_code = d.country_code
                        AND r.state IS NOT DISTINCT FROM d.state) AS known FROM dist d)
SELECT CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE known) AS BIGINT) AS skipped_existing,
       (SELECT CAST(count(*) AS BIGINT) FROM norm WHERE city IS NULL OR country_code IS NULL) AS skipped_invalid
FROM flag"""

SEED_CITIES = f"""WITH {NORMALIZED}, {VALID}, {DISTINCT},
fresh AS (SELECT * FROM dist d WHERE NOT EXISTS (SELECT 1 FROM city_registry r WHERE r.city = d.city
          AND r.country_code = d.country_code AND r.state IS NOT DISTINCT FROM d.state))
SELECT city_id, city, country_code, state, is_active FROM city_registry
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM city_registry) + row_number() OVER (ORDER BY first_line),
       city, country_code, state, true FROM fresh"""

ACTIVE_CITIES = "SELECT city_id, city, country_code, state FROM city_registry WHERE is_active"

RESOLVE_CITY_IDS = f"""WITH {NORMALIZED}, {VALID}, {DISTINCT}
SELECT d.city, d.country_code, d.state, min(r.city_id) AS city_id
FROM dist d LEFT JOIN city_registry r ON r.city = d.city AND r.country_code = d.country_code
     AND r.state IS NOT DISTINCT FROM d.state
GROUP BY d.city, d.country_code, d.state"""

READ_TABLE = ACTIVE_CITIES

GEOCODE_QUERY = """SELECT city_id, CASE WHEN state IS NULL OR state = '' THEN city || ',' || country_code
                              ELSE city || ',' || state || ',' || country_code END AS query_text
FROM city_registry"""

ONE_CACHE_ROW = """cache AS (SELECT * EXCLUDE (kn) FROM (SELECT *, row_number() OVER (
                   PARTITION BY city_id ORDER BY fetched_at DESC, cache_id DESC) AS kn FROM geocode_cache) WHERE kn = 1)"""

ATTACH_COORDINATES = f"""WITH {ONE_CACHE_ROW}
SELECT r.city_id, r.city, r.country_code, r.state, c.query_text, c.lat, c.lon
FROM city_registry r LEFT JOIN cache c USING (city_id) WHERE r.is_active"""

PENDING_GEOCODES = f"""SELECT city_id, CASE WHEN state IS NULL OR state = '' THEN city || ',' || country_code
                              ELSE city || ',' || state || ',' || country_code END AS query_text
FROM city_registry r WHERE is_active AND NOT EXISTS (SELECT 1 FROM geocode_cache g WHERE g.city_id = r.city_id)"""

USABLE_REPLIES = f"""cand AS (SELECT *, CASE WHEN json_valid(body_json) AND json_type(body_json) = 'ARRAY'
                              AND json_array_length(body_json) > 0 THEN json_extract(body_json, '$[0]') END AS first
         FROM geocode_replies),
usable AS (SELECT reply_id, city_id, query_text, fetched_at,
                  {_num("json_extract_string(first, '$.lat')")} AS lat,
                  {_num("json_extract_string(first, '$.lon')")} AS lon,
                  json_extract_string(first, '$.lat') AS lat_text, json_extract_string(first, '$.lon') AS lon_text,
                  json_extract_string(first, '$.name') AS name, json_extract_string(first, '$.state') AS state,
                  json_extract_string(first, '$.country') AS country
           FROM cand WHERE first IS NOT NULL)"""

PICK_GEOCODE = f"""WITH {USABLE_REPLIES}
SELECT reply_id, city_id, lat, lon, name, state, country FROM usable WHERE lat IS NOT NULL AND lon IS NOT NULL"""

NEWEST_REPLY = """newest AS (SELECT * EXCLUDE (nn) FROM (SELECT *, row_number() OVER (
                   PARTITION BY city_id ORDER BY fetched_at DESC, reply_id DESC) AS nn
                 FROM usable WHERE lat IS NOT NULL AND lon IS NOT NULL) WHERE nn = 1)"""

UPSERT_GEOCODES = f"""WITH {USABLE_REPLIES}, {NEWEST_REPLY}, {ONE_CACHE_ROW}
SELECT coalesce(n.city_id, c.city_id) AS city_id,
       CASE WHEN n.city_id IS NOT NULL THEN n.query_text ELSE c.query_text END AS query_text,
       CASE WHEN n.city_id IS NOT NULL THEN CAST(CAST(n.lat_text AS DECIMAL(38,18)) AS DECIMAL(9,6)) ELSE c.lat END AS lat,
       CASE WHEN n.city_id IS NOT NULL THEN CAST(CAST(n.lon_text AS DECIMAL(38,18)) AS DECIMAL(9,6)) ELSE c.lon END AS lon,
       CASE WHEN n.city_id IS NOT NULL THEN n.name ELSE c.provider_name END AS provider_name,
       CASE WHEN n.city_id IS NOT NULL THEN n.state ELSE c.provider_state END AS provider_state,
       CASE WHEN n.city_id IS NOT NULL THEN n.country ELSE c.provider_country END AS provider_country,
       CASE WHEN n.city_id IS NOT NULL THEN n.fetched_at ELSE c.fetched_at END AS fetched_at
FROM cache c FULL OUTER JOIN newest n ON c.city_id = n.city_id"""

REFRESH_GEOCODES = f"""WITH {USABLE_REPLIES}, {NEWEST_REPLY}, {ONE_CACHE_ROW}
SELECT r.city_id,
       CASE WHEN c.city_id IS NOT NULL THEN c.query_text ELSE n.query_text END AS query_text,
       CASE WHEN c.city_id IS NOT NULL THEN c.lat ELSE CAST(CAST(n.lat_text AS DECIMAL(38,18)) AS DECIMAL(9,6)) END AS lat,
       CASE WHEN c.city_id IS NOT NULL THEN c.lon ELSE CAST(CAST(n.lon_text AS DECIMAL(38,18)) AS DECIMAL(9,6)) END AS lon,
       CASE WHEN c.city_id IS NOT NULL THEN 'cache' WHEN n.city_id IS NOT NULL THEN 'reply' ELSE 'missing' END
         AS source
FROM city_registry r LEFT JOIN cache c USING (city_id) LEFT JOIN newest n ON n.city_id = r.city_id
WHERE r.is_active"""

GEO_ID = f"""SELECT p.city_id, p.lat, p.lon,
       {_key('r.city', 'r.country_code', _dec('p.lat', 'DECIMAL(9,6)'), _dec('p.lon', 'DECIMAL(9,6)'))} AS geo_id
FROM (SELECT DISTINCT city_id, lat, lon FROM landed_responses) p JOIN city_registry r USING (city_id)"""

RECORD_COUNT = f"""WITH {ENVELOPES}
SELECT envelope_id, CASE WHEN json_valid(payload_json)
                         THEN CAST(coalesce(json_array_length(payload_json, '$.list'), 0) AS INTEGER) END AS record_count
FROM env"""

TO_UTC = f"""WITH {ENVELOPES}
SELECT envelope_id, CAST(epoch_us(request_start_utc) // 1000000 AS BIGINT) AS start_epoch,
       CAST(epoch_us(request_end_utc) // 1000000 AS BIGINT) AS end_epoch FROM env"""

INGEST_RESPONSES = f"""WITH {STORED}
SELECT raw_response_id, pipeline_run_id, city_id, geo_id, lat, lon, request_url, request_start_utc, request_end_utc,
       status_code, record_count, payload_json, fetched_at FROM stored"""

RAW_RECORDS = f"WITH {RECORDS} SELECT * FROM rec"

FLATTEN_OBSERVATIONS = f"WITH {RECORDS}, {_flat('rec')} SELECT * FROM flat"

DEDUPE_OBSERVATIONS = f"WITH {DEDUPED} SELECT * FROM dedup"

ROLLING_PM25 = f"WITH {DEDUPED} SELECT geo_id, ts, pm2_5, {_rolling('geo_id')} AS pm2_5_24h_avg FROM dedup"

AQI_CATEGORY = f"WITH {DEDUPED} SELECT geo_id, ts, aqi, {_category()} AS aqi_category FROM dedup"

RISK_SCORE = f"WITH {DEDUPED} SELECT geo_id, ts, {_risk()} AS risk_score FROM dedup"

QUARANTINE_PAYLOADS = f"""WITH {ENVELOPES},
bad AS (SELECT envelope_id, CAST(NULL AS INTEGER) AS pos, 'invalid_json' AS reason FROM env
        WHERE NOT json_valid(payload_json)),
items AS (SELECT envelope_id, pos1 - 1 AS pos, arr[pos1] AS item FROM (
            SELECT *, unnest(generate_series(1, len(arr))) AS pos1 FROM (
              SELECT envelope_id, TRY_CAST(json_extract(payload_json, '$.list') AS JSON[]) AS arr
              FROM env WHERE json_valid(payload_json)) WHERE len(arr) > 0))
SELECT * FROM bad
UNION ALL
SELECT envelope_id, CAST(pos AS INTEGER), 'missing_dt' FROM items
WHERE {_num("json_extract_string(item, '$.dt')")} IS NULL"""

DUPLICATE_LANDINGS = """WITH per_env AS (SELECT pipeline_run_id, envelope_id, city_id, request_start_utc, request_end_utc,
                        count(*) AS copies FROM landed_responses GROUP BY ALL),
per_win AS (SELECT pipeline_run_id, city_id, request_start_utc, request_end_utc, sum(copies) AS n,
                   count(*) AS envs FROM per_env GROUP BY ALL)
SELECT pipeline_run_id, CAST(sum(n) AS BIGINT) AS landed_rows, CAST(sum(n) - sum(envs) AS BIGINT) AS exact_repeats,
       CAST(sum(envs) AS BIGINT) AS envelopes, CAST(count(*) AS BIGINT) AS windows,
       CAST(sum(envs) - count(*) AS BIGINT) AS refetches
FROM per_win GROUP BY pipeline_run_id"""

BUILD_GOLD = f"WITH {BATCHES} SELECT * FROM gold_batch"

STAMP_RUN = f"""WITH {BATCHES}, {LATEST_RUN}
SELECT g.geo_id, g.ts, g.pipeline_run_id, g.raw_response_id, s.pipeline_run_id AS fetched_run_id
FROM gold_batch g JOIN latest_run USING (pipeline_run_id) JOIN stored s USING (raw_response_id)"""

CONFORM_GOLD = f"""WITH {BATCHES}, {LATEST_RUN}
SELECT geo_id, ts, pipeline_run_id, raw_response_id, city_id, city, country_code,
       {_dec('lat', 'DECIMAL(9,6)')} AS lat, {_dec('lon', 'DECIMAL(9,6)')} AS lon, aqi,
       {', '.join(_dec(m, 'DECIMAL(12,4)') + ' AS ' + m for m in MEASURES)},
       {_dec('pm2_5_24h_avg', 'DECIMAL(12,4)')} AS pm2_5_24h_avg, aqi_category,
       {_dec('risk_score', 'DECIMAL(12,4)')} AS risk_score
FROM gold_batch JOIN latest_run USING (pipeline_run_id)"""

RUN_LEDGER = f"WITH {LEDGER} SELECT * FROM ledger"

OPEN_RUNS = f"""WITH {LEDGER}, clock AS (SELECT max(event_at) AS t FROM run_events)
SELECT run_id, 'open' AS kind, pipeline_run_id, started_at,
       CAST(floor((epoch_us((SELECT t FROM clock)) - epoch_us(started_at)) / 3600000000) AS BIGINT) AS hours_open
FROM ledger WHERE status = 'running'
UNION ALL
SELECT DISTINCT run_id, 'orphan_update', CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS BIGINT)
FROM run_events u WHERE event_type = 'update'
  AND NOT EXISTS (SELECT 1 FROM run_events c WHERE c.event_type = 'create' AND c.run_id = u.run_id)"""

PLAN_REQUESTS = f"""WITH {STORED}, {RUNS}, {LATEST_RUN},
reusable AS (SELECT DISTINCT s.city_id FROM stored s, latest_run l
             WHERE s.request_start_utc = l.window_start_utc AND s.request_end_utc = l.window_end_utc
               AND s.fetched_at < l.started_at)
SELECT r.city_id, CASE WHEN u.city_id IS NOT NULL THEN 'reuse' ELSE 'fetch' END AS action
FROM city_registry r LEFT JOIN reusable u USING (city_id) WHERE r.is_active"""

REUSE_REPORT = f"""WITH {STORED}, {RUNS},
pairs AS (SELECT runs.pipeline_run_id AS run, s.pipeline_run_id AS fetched_by FROM stored s JOIN runs
          ON s.request_start_utc = runs.window_start_utc AND s.request_end_utc = runs.window_end_utc),
b AS (SELECT run, count(*) AS batch_responses, count(*) FILTER (WHERE fetched_by = run) AS fetched
      FROM pairs GROUP BY run),
dropped AS (SELECT e.pipeline_run_id, count(DISTINCT e.envelope_id) AS n FROM elig e
            WHERE e.envelope_id NOT IN (SELECT raw_response_id FROM stored)
              AND EXISTS (SELECT 1 FROM stored s WHERE s.city_id = e.city_id
                          AND s.request_start_utc = e.request_start_utc AND s.request_end_utc = e.request_end_utc)
            GROUP BY e.pipeline_run_id)
SELECT runs.pipeline_run_id, CAST(coalesce(b.batch_responses, 0) AS BIGINT) AS batch_responses,
       CAST(coalesce(b.fetched, 0) AS BIGINT) AS fetched,
       CAST(coalesce(b.batch_responses, 0) - coalesce(b.fetched, 0) AS BIGINT) AS reused,
       CAST(coalesce(d.n, 0) AS BIGINT) AS dropped_refetches
FROM runs LEFT JOIN b ON b.run = runs.pipeline_run_id LEFT JOIN dropped d USING (pipeline_run_id)"""

RUN_METRICS = f"""WITH {BATCHES}, {LEDGER},
pairs AS (SELECT runs.pipeline_run_id AS run, s.city_id FROM stored s JOIN runs
          ON s.request_start_utc = runs.window_start_utc AND s.request_end_utc = runs.window_end_utc),
resp AS (SELECT run, count(DISTINCT city_id) AS cities, count(*) AS responses FROM pairs GROUP BY run),
rows_ AS (SELECT pipeline_run_id, count(*) AS n FROM gold_batch GROUP BY pipeline_run_id),
rep AS (SELECT pipeline_run_id, arg_min_null(status, status) AS status,
               arg_min_null(city_count, status) AS city_count,
               arg_min_null(raw_response_count, status) AS raw_response_count,
               arg_min_null(gold_row_count, status) AS gold_row_count FROM ledger GROUP BY pipeline_run_id)
SELECT runs.pipeline_run_id, CAST(coalesce(resp.cities, 0) AS INTEGER) AS city_count,
       CAST(coalesce(resp.responses, 0) AS INTEGER) AS raw_response_count,
       CAST(coalesce(rows_.n, 0) AS INTEGER) AS gold_row_count,
       rep.status AS reported_status, rep.city_count AS reported_city_count,
       rep.raw_response_count AS reported_raw_response_count, rep.gold_row_count AS reported_gold_row_count
FROM runs LEFT JOIN resp ON resp.run = runs.pipeline_run_id LEFT JOIN rows_ USING (pipeline_run_id)
LEFT JOIN rep USING (pipeline_run_id)"""

RECENT_RECORDS = f"""WITH {STORED}, {LEDGER},
r1 AS (SELECT 'runs' AS list, CAST(row_number() OVER (ORDER BY started_at DESC, pipeline_run_id DESC) AS INTEGER)
         AS position, run_id AS record_key FROM ledger ORDER BY started_at DESC, pipeline_run_id DESC LIMIT 5),
r2 AS (SELECT 'raw', CAST(row_number() OVER (ORDER BY raw_response_id DESC) AS INTEGER),
              CAST(raw_response_id AS VARCHAR) FROM stored ORDER BY raw_response_id DESC LIMIT 5),
g AS (SELECT geo_id, ts, geo_id || '|' || strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS k FROM gold_store),
r3 AS (SELECT 'gold_newest', CAST(row_number() OVER (ORDER BY ts DESC, geo_id) AS INTEGER), k FROM g
       ORDER BY ts DESC, geo_id LIMIT 10),
r4 AS (SELECT 'gold_first', CAST(row_number() OVER (ORDER BY geo_id, ts) AS INTEGER), k FROM g
       ORDER BY geo_id, ts LIMIT 20)
SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3 UNION ALL SELECT * FROM r4"""

TABLE_COUNTS = f"""WITH {BATCHES}
SELECT 'cities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM city_registry
UNION ALL SELECT 'raw', CAST(count(*) AS BIGINT) FROM stored
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM (
  SELECT geo_id, ts FROM gold_store UNION SELECT geo_id, ts FROM gold_batch)"""

AUDIT_INTEGRITY = """WITH created AS (SELECT DISTINCT pipeline_run_id FROM run_events WHERE event_type = 'create'),
ids AS (SELECT DISTINCT city_id FROM city_registry),
c AS (
  SELECT 'city_identity_unique' AS constraint_name, coalesce(sum(n), 0) AS violations FROM (
    SELECT count(*) AS n FROM city_registry GROUP BY city, country_code, state HAVING count(*) > 1)
  UNION ALL SELECT 'geocode_city_unique', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM geocode_cache GROUP BY city_id HAVING count(*) > 1)
  UNION ALL SELECT 'geocode_city_fk', count(*) FROM geocode_cache WHERE city_id NOT IN (SELECT city_id FROM ids)
  UNION ALL SELECT 'landed_city_fk', count(*) FROM landed_responses WHERE city_id NOT IN (SELECT city_id FROM ids)
  UNION ALL SELECT 'gold_city_fk', count(*) FROM gold_store WHERE city_id NOT IN (SELECT city_id FROM ids)
  UNION ALL SELECT 'landed_run_fk', count(*) FROM landed_responses
    WHERE pipeline_run_id NOT IN (SELECT pipeline_run_id FROM created WHERE pipeline_run_id IS NOT NULL)
  UNION ALL SELECT 'gold_run_fk', count(*) FROM gold_store
    WHERE pipeline_run_id NOT IN (SELECT pipeline_run_id FROM created WHERE pipeline_run_id IS NOT NULL)
  UNION ALL SELECT 'landed_envelope_unique', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM landed_responses GROUP BY envelope_id HAVING count(*) > 1)
  UNION ALL SELECT 'gold_key_unique', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM gold_store GROUP BY geo_id, ts HAVING count(*) > 1)
  UNION ALL SELECT 'gold_not_null', count(*) FROM gold_store WHERE pipeline_run_id IS NULL OR city_id IS NULL
    OR ts IS NULL OR city IS NULL OR country_code IS NULL OR lat IS NULL OR lon IS NULL OR geo_id IS NULL
    OR aqi_category IS NULL)
SELECT constraint_name, CAST(violations AS BIGINT) AS violations FROM c"""

CASCADE_DELETE = f"""WITH {LEDGER},
gone_cities AS (SELECT city_id FROM city_registry WHERE NOT is_active),
gone_runs AS (SELECT DISTINCT pipeline_run_id FROM ledger WHERE status = 'failed'),
gone_run_ids AS (SELECT DISTINCT run_id FROM run_events WHERE pipeline_run_id IN (SELECT * FROM gone_runs)),
c AS (
  SELECT 'city_registry' AS table_name, count(*) AS before,
         count(*) FILTER (WHERE city_id NOT IN (SELECT * FROM gone_cities)) AS left_ FROM city_registry
  UNION ALL SELECT 'geocode_cache', count(*), count(*) FILTER (WHERE city_id NOT IN (SELECT * FROM gone_cities))
    FROM geocode_cache
  UNION ALL SELECT 'landed_responses', count(*), count(*) FILTER (WHERE city_id NOT IN (SELECT * FROM gone_cities)
    AND pipeline_run_id NOT IN (SELECT * FROM gone_runs)) FROM landed_responses
  UNION ALL SELECT 'run_events', count(*), count(*) FILTER (WHERE (pipeline_run_id IS NULL
    OR pipeline_run_id NOT IN (SELECT * FROM gone_runs)) AND run_id NOT IN (SELECT * FROM gone_run_ids)) FROM run_events
  UNION ALL SELECT 'gold_store', count(*), count(*) FILTER (WHERE city_id NOT IN (SELECT * FROM gone_cities)
    AND pipeline_run_id NOT IN (SELECT * FROM gone_runs)) FROM gold_store)
SELECT table_name, CAST(left_ AS BIGINT) AS rows_left, CAST(before - left_ AS BIGINT) AS rows_removed FROM c"""

OBSERVATIONS = f"SELECT {READ_SIDE} FROM gold_store WHERE ts IS NOT NULL"

LATEST_BY_CITY = f"WITH {LATEST} SELECT * FROM latest"

SUMMARY = f"""WITH {LATEST}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM obs) AS row_count, (SELECT max(ts) FROM obs) AS latest_timestamp,
       CAST(count(DISTINCT geo_id) AS BIGINT) AS cities_count, avg(CAST(aqi AS DOUBLE)) AS average_aqi,
       (SELECT geo_id FROM latest ORDER BY risk_score DESC NULLS LAST, {TIE} LIMIT 1) AS highest_risk_geo_id,
       (SELECT geo_id FROM latest ORDER BY pm2_5 DESC NULLS LAST, {TIE} LIMIT 1) AS worst_pm25_geo_id
FROM latest"""

RISKIEST = f"riskiest AS (SELECT geo_id FROM latest ORDER BY risk_score DESC NULLS LAST, {TIE} LIMIT 1)"

CITY_TREND = f"""WITH {LATEST}, {RISKIEST}
SELECT ts, CAST(aqi AS DOUBLE) AS value FROM gold_store WHERE ts IS NOT NULL AND geo_id = (SELECT geo_id FROM riskiest)"""

CITY_SNAPSHOT = f"""WITH {LATEST}, {RISKIEST}
SELECT * FROM latest ORDER BY coalesce(geo_id = (SELECT geo_id FROM riskiest), false) DESC, {TIE} LIMIT 1"""

CITY_RANKS = f"""WITH {LATEST}
SELECT geo_id,
       CAST(row_number() OVER (ORDER BY coalesce(CAST(risk_score AS DOUBLE), 0) DESC, {TIE}) AS INTEGER) AS risk_rank,
       CAST(row_number() OVER (ORDER BY coalesce(CAST(pm10 AS DOUBLE), 0) DESC, {TIE}) AS INTEGER) AS pm10_rank
FROM latest"""

RECENT_OBSERVATIONS = """SELECT geo_id, CAST(position AS INTEGER) AS position, ts, aqi, aqi_category, pm2_5, pm10, risk_score
FROM (SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY ts DESC) AS position FROM gold_store
      WHERE ts IS NOT NULL) WHERE position <= 8"""

HIGHEST_RISK_CITY = f"WITH {LATEST} SELECT * FROM latest ORDER BY risk_score DESC NULLS LAST, {TIE} LIMIT 1"

WORST_PM25_CITY = f"WITH {LATEST} SELECT * FROM latest ORDER BY pm2_5 DESC NULLS LAST, {TIE} LIMIT 1"

COMPARE_CITIES = f"""WITH {LATEST}
SELECT CAST(row_number() OVER (ORDER BY coalesce(CAST(risk_score AS DOUBLE), 0) DESC, {TIE}) AS INTEGER) AS position,
       geo_id, city, country_code, CAST(risk_score AS DOUBLE) AS value FROM latest"""

TOP_RISK_CITIES = f"""WITH {LATEST}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(CAST(risk_score AS DOUBLE), 0) DESC, {TIE}) AS INTEGER)
           AS position, geo_id, city, country_code, risk_score, pm2_5_24h_avg FROM latest)
WHERE position <= 5"""

HOURLY_GAPS = """SELECT geo_id, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       CAST(floor((epoch_us(ts - INTERVAL 1 HOUR) - epoch_us(prev + INTERVAL 1 HOUR)) / 3600000000) + 1 AS BIGINT)
         AS missing_hours
FROM (SELECT geo_id, ts, lag(ts) OVER (PARTITION BY geo_id ORDER BY ts) AS prev FROM gold_store WHERE ts IS NOT NULL)
WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > 3600000000"""

STALE_CITIES = """WITH clock AS (SELECT max(ts) AS t FROM gold_store),
last_ AS (SELECT city_id, max(ts) AS last_ts FROM gold_store GROUP BY city_id)
SELECT r.city_id, r.city, r.country_code, l.last_ts,
       CAST(floor((epoch_us((SELECT t FROM clock)) - epoch_us(l.last_ts)) / 3600000000) AS BIGINT) AS age_hours
FROM city_registry r LEFT JOIN last_ l USING (city_id)
WHERE r.is_active AND (l.last_ts IS NULL OR l.last_ts < (SELECT t FROM clock) - INTERVAL 24 HOUR)"""

STALE_SCORES = f"""WITH g AS (
  SELECT geo_id, ts, aqi_category = {_category()} AS category_ok,
         coalesce(abs(risk_score - {_dec(_risk(), 'DECIMAL(12,4)')}) <= 0.0001, false) AS risk_ok,
         CAST(pm2_5_24h_avg AS DOUBLE) AS mean, {_rolling('geo_id')} AS recomputed
  FROM gold_store)
SELECT geo_id, ts, coalesce(category_ok, false) AS category_ok, risk_ok,
       CASE WHEN mean IS NULL AND recomputed IS NULL THEN true
            ELSE coalesce(abs(mean - recomputed) <= 0.0001 + 1e-9, false) END AS mean_ok
FROM g
WHERE NOT (coalesce(category_ok, false) AND risk_ok AND
           CASE WHEN mean IS NULL AND recomputed IS NULL THEN true
                ELSE coalesce(abs(mean - recomputed) <= 0.0001 + 1e-9, false) END)"""

SPLIT_LOCATIONS = f"""WITH {STORED},
keys AS (SELECT city_id, geo_id FROM gold_store UNION SELECT city_id, geo_id FROM stored),
per AS (SELECT city_id, list_sort(list(geo_id)) AS geo_ids FROM keys GROUP BY city_id HAVING count(*) > 1),
rows_ AS (SELECT city_id, count(*) AS n FROM gold_store GROUP BY city_id)
SELECT per.city_id, CAST(len(geo_ids) AS INTEGER) AS geo_count, geo_ids, CAST(coalesce(n, 0) AS BIGINT) AS gold_rows
FROM per LEFT JOIN rows_ USING (city_id)"""

REVISED_READINGS = f"""WITH {ENVELOPES},
rec AS (SELECT e.envelope_id AS raw_response_id, e.pipeline_run_id, e.city_id, r.city, r.country_code,
               CAST({_dec('e.lat', 'DECIMAL(9,6)')} AS DOUBLE) AS lat, CAST({_dec('e.lon', 'DECIMAL(9,6)')} AS DOUBLE) AS lon,
               {_key('r.city', 'r.country_code', _dec('e.lat', 'DECIMAL(9,6)'), _dec('e.lon', 'DECIMAL(9,6)'))} AS geo_id,
               e.payload_json
        FROM env e JOIN city_registry r USING (city_id) WHERE json_valid(e.payload_json)),
{_flat('rec')},
per_env AS (SELECT * EXCLUDE (pn) FROM (SELECT *, row_number() OVER (
              PARTITION BY geo_id, ts, raw_response_id ORDER BY pos DESC) AS pn FROM flat) WHERE pn = 1)
SELECT geo_id, ts, CAST(count(DISTINCT (aqi, {', '.join(MEASURES)})) AS INTEGER) AS versions,
       min(raw_response_id) AS first_envelope_id, max(raw_response_id) AS last_envelope_id,
       arg_min_null(pm2_5, raw_response_id) AS pm2_5_first, arg_max_null(pm2_5, raw_response_id) AS pm2_5_last
FROM per_env GROUP BY geo_id, ts
HAVING count(*) >= 2 AND count(DISTINCT (aqi, {', '.join(MEASURES)})) >= 2"""

NORMALIZE_OUTPUT = f"""SELECT geo_id, ts,
       strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S') ||
         CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN strftime(timezone('UTC', ts), '.%f') ELSE '' END || '+00:00'
         AS ts_text,
       city, country_code, CAST(round(lat, 3) AS DOUBLE) AS lat,
       CAST(round(lon, 3) AS DOUBLE) AS lon, aqi,
       {', '.join(f'CAST(round({m}, 3) AS DOUBLE) AS {m}' for m in MEASURES)},
       CAST(round(pm2_5_24h_avg, 3) AS DOUBLE) AS pm2_5_24h_avg, aqi_category,
       CAST(round(risk_score, 3) AS DOUBLE) AS risk_score
FROM gold_store WHERE ts IS NOT NULL"""

PM25_DAILY_ROLLUP = """SELECT geo_id, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(pm2_5) AS BIGINT) AS pm25_readings, CAST(sum(pm2_5) AS DOUBLE) / count(pm2_5) AS pm2_5_mean,
       min(pm2_5) AS pm2_5_min, max(pm2_5) AS pm2_5_max,
       CAST(24 - count(DISTINCT hour(timezone('UTC', ts))) AS INTEGER) AS missing_hours
FROM gold_store WHERE ts IS NOT NULL GROUP BY geo_id, CAST(timezone('UTC', ts) AS DATE)"""

def _stored_form(p: str = "") -> str:
    return (f"{p}geo_id, {p}ts, {p}pipeline_run_id, {p}raw_response_id, {p}city_id, {p}city, {p}country_code, "
            f"{_dec(p + 'lat', 'DECIMAL(9,6)')} AS lat, {_dec(p + 'lon', 'DECIMAL(9,6)')} AS lon, {p}aqi, "
            + ", ".join(f"{_dec(p + m, 'DECIMAL(12,4)')} AS {m}" for m in MEASURES)
            + f", {_dec(p + 'pm2_5_24h_avg', 'DECIMAL(12,4)')} AS pm2_5_24h_avg, {p}aqi_category, "
            f"{_dec(p + 'risk_score', 'DECIMAL(12,4)')} AS risk_score")


STORED_VALUES = ("geo_id, ts, pipeline_run_id, raw_response_id, city_id, city, country_code, lat, lon, aqi, "
                 + ", ".join(MEASURES) + ", pm2_5_24h_avg, aqi_category, risk_score")

PROCESS_RUN = f"""WITH {BATCHES}, {LATEST_RUN}
SELECT gold_batch.* FROM gold_batch JOIN latest_run USING (pipeline_run_id)"""

STREAM_INGEST = f"""WITH {STORED}
SELECT raw_response_id, pipeline_run_id, city_id, geo_id, lat, lon, request_start_utc, request_end_utc, status_code,
       record_count, fetched_at FROM stored"""

INCREMENTAL_REFRESH = f"""WITH {BATCHES},
exact AS (SELECT *, {_rolling_stored('pipeline_run_id, geo_id')} AS stored_mean FROM bdedup),
scored AS (SELECT g.*, e.stored_mean FROM gold_batch g
           JOIN exact e USING (pipeline_run_id, geo_id, ts)),
last_rows AS (SELECT * EXCLUDE (rn) FROM (
  SELECT g.*, row_number() OVER (PARTITION BY g.geo_id, g.ts ORDER BY r.started_at DESC, g.pipeline_run_id DESC) AS rn
  FROM scored g JOIN runs r USING (pipeline_run_id)) WHERE rn = 1),
conformed AS (SELECT {_stored_form().replace(_dec('pm2_5_24h_avg', 'DECIMAL(12,4)'), 'stored_mean')} FROM last_rows)
SELECT * FROM conformed
UNION ALL
SELECT {STORED_VALUES} FROM gold_store g
WHERE NOT EXISTS (SELECT 1 FROM conformed c WHERE c.geo_id = g.geo_id AND c.ts = g.ts)"""

_TAKEN = ["pipeline_run_id", "raw_response_id", "city_id", "city", "country_code"]
REBUILD_ROLLING_HISTORY = f"""WITH {DEDUPED},
merged AS (
  SELECT coalesce(r.geo_id, g.geo_id) AS geo_id, coalesce(r.ts, g.ts) AS ts,
         {', '.join(f'CASE WHEN r.geo_id IS NOT NULL THEN r.{c} ELSE g.{c} END AS {c}' for c in _TAKEN)},
         CASE WHEN r.geo_id IS NOT NULL THEN {_dec('r.lat', 'DECIMAL(9,6)')} ELSE g.lat END AS lat,
         CASE WHEN r.geo_id IS NOT NULL THEN {_dec('r.lon', 'DECIMAL(9,6)')} ELSE g.lon END AS lon,
         CASE WHEN r.geo_id IS NOT NULL THEN r.aqi ELSE g.aqi END AS aqi,
         {', '.join(f'CASE WHEN r.geo_id IS NOT NULL THEN r.{m} ELSE CAST(g.{m} AS DOUBLE) END AS {m}' for m in MEASURES)}
  FROM gold_store g FULL OUTER JOIN dedup r ON g.geo_id = r.geo_id AND g.ts = r.ts)
SELECT geo_id, ts, pipeline_run_id, raw_response_id, city_id, city, country_code, lat, lon, aqi,
       {', '.join(_dec(m, 'DECIMAL(12,4)') + ' AS ' + m for m in MEASURES)},
       {_rolling_stored('geo_id')} AS pm2_5_24h_avg, {_category()} AS aqi_category,
       {_dec(_risk(), 'DECIMAL(12,4)')} AS risk_score
FROM merged"""

STREAM_SNAPSHOT = f"""SELECT {READ_SIDE} FROM ({REBUILD_ROLLING_HISTORY})
QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY ts DESC) = 1"""

SUSPECT_READINGS = f"""WITH measured AS (
  UNPIVOT (SELECT gold_id, geo_id, ts, {', '.join(f'CAST({m} * 10000 AS BIGINT) AS {m}' for m in MEASURES)} FROM gold_store)
  ON {', '.join(MEASURES)} INTO NAME measure VALUE v),
near AS (
  SELECT a.gold_id, a.geo_id, a.ts, a.measure, a.v, median(b.v) AS usual, list(b.v) AS others
  FROM measured a JOIN measured b ON a.geo_id = b.geo_id AND a.measure = b.measure AND a.ts <> b.ts
   AND b.ts BETWEEN a.ts - INTERVAL 12 HOUR AND a.ts + INTERVAL 12 HOUR
  GROUP BY ALL HAVING count(*) >= 12),
judged AS (SELECT *, list_aggregate(list_transform(others, lambda x: abs(x - usual)), 'median') AS spread FROM near)
SELECT geo_id, ts, measure, CAST(v / 10000 AS DECIMAL(12,4)) AS value, usual / 10000 AS usual, spread / 10000 AS spread
FROM judged WHERE spread > 0 AND abs(v - usual) > 10 * spread"""

PM25_TREND = f"""WITH units AS (
  SELECT geo_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(pm2_5 * 10000 AS BIGINT) AS u
  FROM ({REBUILD_ROLLING_HISTORY}) WHERE pm2_5 IS NOT NULL),
levels AS (
  SELECT geo_id, day, sign(sum(u)) * ((2 * abs(sum(u)) + count(*)) // (2 * count(*))) AS level FROM units GROUP BY ALL)
SELECT a.geo_id, CAST(count(DISTINCT a.day) + 1 AS INTEGER) AS days, min(a.day) AS first_day, max(b.day) AS last_day,
       median((b.level - a.level) / ((b.day - a.day) * 10000.0::DOUBLE)) AS trend_per_day,
       avg(CASE WHEN b.level > a.level THEN 1 WHEN b.level = a.level THEN 0.5 ELSE 0 END) AS rising_share
FROM levels a JOIN levels b ON a.geo_id = b.geo_id AND a.day < b.day GROUP BY a.geo_id"""

UNIFY_LOCATIONS = f"""WITH hist AS ({REBUILD_ROLLING_HISTORY}),
coords AS ({REFRESH_GEOCODES}),
last_row AS (SELECT city_id, city, country_code, lat, lon, geo_id FROM hist
             QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ts DESC, geo_id) = 1),
next_run AS (SELECT city_id, r.city, r.country_code, c.lat, c.lon,
                    {_key('r.city', 'r.country_code', 'c.lat', 'c.lon')} AS geo_id
             FROM coords c JOIN city_registry r USING (city_id) WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL),
places AS (SELECT * FROM next_run UNION ALL SELECT * FROM last_row WHERE city_id NOT IN (SELECT city_id FROM next_run)),
fetched AS (SELECT geo_id, ts FROM ({DEDUPE_OBSERVATIONS})),
moved AS (SELECT p.geo_id, h.ts, h.pipeline_run_id, h.raw_response_id, h.city_id, p.city, p.country_code, p.lat, p.lon,
                 {', '.join(f'h.{c}' for c in ['aqi', *MEASURES, 'aqi_category', 'risk_score'])}
          FROM hist h JOIN places p USING (city_id) LEFT JOIN fetched f ON f.geo_id = h.geo_id AND f.ts = h.ts
          QUALIFY row_number() OVER (PARTITION BY p.geo_id, h.ts ORDER BY f.geo_id IS NULL, h.raw_response_id DESC NULLS LAST, h.geo_id) = 1)
SELECT geo_id, ts, pipeline_run_id, raw_response_id, city_id, city, country_code, lat, lon, aqi, {', '.join(MEASURES)},
       {_rolling_stored('geo_id')} AS pm2_5_24h_avg, aqi_category, risk_score
FROM moved"""

PM25_MAP = """WITH cells AS (SELECT a.range + 0.5 AS cell_lat, o.range + 0.5 AS cell_lon FROM range(-90, 90) a, range(-180, 180) o),
places AS (SELECT DISTINCT lat, lon FROM gold_store),
away AS (SELECT lat, lon, cell_lat, cell_lon, 2 * 6371 * asin(sqrt(least(1, sin(radians(cell_lat - lat) / 2) ** 2
                + cos(radians(lat)) * cos(radians(cell_lat)) * sin(radians(cell_lon - lon) / 2) ** 2))) AS km
         FROM places, cells WHERE abs(cell_lat - lat) < 2)
SELECT CAST(cell_lat AS DECIMAL(4,1)) AS cell_lat, CAST(cell_lon AS DECIMAL(4,1)) AS cell_lon, ts, count(*) AS readings,
       sum(CAST(pm2_5 AS DOUBLE) / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS pm2_5_estimate
FROM gold_store JOIN away USING (lat, lon) WHERE km <= 200 AND pm2_5 IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL"""

_ALL = {
    "read_city_csv": READ_CITY_CSV, "normalize_text": NORMALIZE_TEXT, "valid_cities": VALID_CITIES,
    "distinct_cities": DISTINCT_CITIES, "seed_report": SEED_REPORT, "seed_cities": SEED_CITIES,
    "active_cities": ACTIVE_CITIES, "resolve_city_ids": RESOLVE_CITY_IDS, "read_table": READ_TABLE,
    
     "refresh_geocodes": REFRESH_GEOCODES,
    "geo_id": GEO_ID, "record_count": RECORD_COUNT, "to_utc": TO_UTC, "ingest_responses": INGEST_RESPONSES,
    "raw_records": RAW_RECORDS, "flatten_observations": FLATTEN_OBSERVATIONS,
    "quarantine_payloads": QUARANTINE_PAYLOADS, "duplicate_landings": DUPLICATE_LANDINGS,
    "dedupe_observations": DEDUPE_OBSERVATIONS, "rolling_pm25": ROLLING_PM25, "aqi_category": AQI_CATEGORY,
    "risk_score": RISK_SCORE, "build_gold": BUILD_GOLD, "stamp_run": STAMP_RUN, "conform_gold": CONFORM_GOLD,
    "export_parquet": CONFORM_GOLD, "run_ledger": RUN_LEDGER, "open_runs": OPEN_RUNS,
    "plan_requests": PLAN_REQUESTS, "reuse_report": REUSE_REPORT, "run_metrics": RUN_METRICS,
    "recent_records": RECENT_RECORDS, "table_counts": TABLE_COUNTS, "audit_integrity": AUDIT_INTEGRITY,
    "cascade_delete": CASCADE_DELETE, "observations": OBSERVATIONS, "latest_by_city": LATEST_BY_CITY,
    "summary": SUMMARY, "city_trend": CITY_TREND, "city_snapshot": CITY_SNAPSHOT, "city_ranks": CITY_RANKS,
    "recent_observations": RECENT_OBSERVATIONS, "highest_risk_city": HIGHEST_RISK_CITY,
    "worst_pm25_city": WORST_PM25_CITY, "compare_cities": COMPARE_CITIES, "top_risk_cities": TOP_RISK_CITIES,
    "hourly_gaps": HOURLY_GAPS, "stale_cities": STALE_CITIES, "stale_scores": STALE_SCORES,
    "split_locations": SPLIT_LOCATIONS, "revised_readings": REVISED_READINGS,
    "pm25_daily_rollup": PM25_DAILY_ROLLUP, "normalize_output": NORMALIZE_OUTPUT,
    "process_run": PROCESS_RUN,
    
    "stream_snapshot": STREAM_SNAPSHOT, "suspect_readings": SUSPECT_READINGS, "pm25_trend": PM25_TREND,
    "pm25_map": PM25_MAP,
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return dict(_ALL)
