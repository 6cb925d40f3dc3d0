"""From stored responses to hourly observations: flatten, deduplicate, roll, score.

A run's gold batch is every stored response with exactly the run's request
window. The batch is flattened, one reading is kept per location and hour,
and the rolling PM2.5 mean, AQI category and risk score are added, all within
the batch. Batches are built for every run at once; the per-run steps are
keyed by ``pipeline_run_id`` so they run side by side on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.payload import with_payload
from airshed.functions.scoring import aqi_category, risk_score, stored_decimal
from airshed.operators.common import first_by, last_by, require_columns
from airshed.operators.series import along_series
from airshed.schemas import COORD, GOLD_BATCH, GOLD_CONFORMED, MEASURES, REQUIRED_GOLD_COLUMNS, STORED_MEASURE

PARENT = ["raw_response_id", "pipeline_run_id", "city_id", "city", "country_code", "lat", "lon", "geo_id"]
FLAT = ["raw_response_id", "pos", "pipeline_run_id", "city_id", "city", "country_code", "lat", "lon",
        "geo_id", "ts", "aqi", *MEASURES]
ROLLING_ROWS = 24


def _items(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per list element with its 0-based position and parsed leaves."""
    parsed = with_payload(records.select(*keep, "payload_json")).select(*keep, "_p")
    # Outer: for a plain explode Spark adds a filter on the list's size, which parses every document a second time.
    return (parsed.select(*keep, "_p.valid", F.posexplode_outer("_p.list").alias("pos", "_item"))
            .filter(F.col("pos").isNotNull()))


def _dt_seconds(item: Column) -> Column:
    """``dt`` as whole epoch seconds, the fraction dropped toward zero; null when unusable or outside years 1 to 9999."""
    seconds = item["dt"].try_cast("long")
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)


def flatten_tagged(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every list element of every record with its readings and ``reason``: null, or ``missing_dt``.

    ``keep`` names further columns of the records to keep."""
    items = _items(records, [*PARENT, *keep])
    dt = _dt_seconds(F.col("_item"))
    aqi = F.col("_item.main.aqi").try_cast("int")
    measures = [F.col(f"_item.components.{m}").alias(m) for m in MEASURES]
    return (items.withColumn("_dt", dt)
            .select("raw_response_id", F.col("pos").cast("int").alias("pos"), "pipeline_run_id", "city_id",
                    "city", "country_code", "lat", "lon", "geo_id",
                    F.timestamp_seconds("_dt").alias("ts"), aqi.alias("aqi"), *measures, *keep,
                    F.when(F.col("_dt").isNull(), F.lit("missing_dt")).alias("reason")))


def flatten_observations(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per reading of every record: time, AQI and the eight concentrations.

    Elements without a usable ``dt`` are left out (see :func:`flatten_tagged`
    and :func:`payload_quarantine`).
    """
    return flatten_tagged(records, keep).filter(F.col("reason").isNull()).drop("reason")


def payload_quarantine(landed: DataFrame) -> DataFrame:
    """Envelopes and elements that cannot be flattened, with the reason.

    Invalid documents give one row with a null position; elements of a valid
    document whose ``dt`` is absent, null or not numeric give one row each.
    """
    envelopes = landed.select("envelope_id", "payload_json").dropDuplicates(["envelope_id"])
    parsed = with_payload(envelopes).select("envelope_id", "_p")
    invalid = parsed.filter(~F.col("_p.valid")).select(
        "envelope_id", F.lit(None).cast("int").alias("pos"), F.lit("invalid_json").alias("reason"))
    items = parsed.filter(F.col("_p.valid")).select(
        "envelope_id", F.posexplode("_p.list").alias("pos", "_item"))
    missing = items.filter(_dt_seconds(F.col("_item")).isNull()).select(
        "envelope_id", F.col("pos").cast("int").alias("pos"), F.lit("missing_dt").alias("reason"))
    return invalid.unionByName(missing)


def dedupe_observations(flat: DataFrame, keys: Sequence[str] = ("geo_id", "ts")) -> DataFrame:
    """One reading per key: the whole row of the highest ``raw_response_id``, then ``pos``."""
    cols = [c for c in flat.columns if c not in keys]
    out = last_by(flat, list(keys), ["raw_response_id", "pos"], cols)
    return out.select(*flat.columns)


def rolling_pm25_sums(df: DataFrame, partition: Sequence[str] = ("geo_id",),
                      rows: int = ROLLING_ROWS, split: bool = True) -> DataFrame:
    """Add ``_pm_sum`` (exact decimal) and ``_pm_n`` over each reading and the ``rows - 1`` before it.

    Each PM2.5 value enters at its stored 4 decimals, so the mean is exact and
    independent of summation order. Nulls take a slot but are not counted.
    With ``split`` the series are cut into bounded chunks (see
    :mod:`airshed.operators.series`), for whole histories where one location
    can hold a large share of the rows; without it one window runs per
    partition key, for series already bounded such as one run's batch.
    """
    pm = F.col("pm2_5").cast(STORED_MEASURE)
    if split:
        return along_series(df, partition, rows - 1, {
            "_pm_sum": lambda w: F.sum(pm).over(w.rowsBetween(-(rows - 1), 0)),
            "_pm_n": lambda w: F.count(pm).over(w.rowsBetween(-(rows - 1), 0)),
        })
    w = Window.partitionBy(*partition).orderBy("ts").rowsBetween(-(rows - 1), 0)
    return df.withColumn("_pm_sum", F.sum(pm).over(w)).withColumn("_pm_n", F.count(pm).over(w))


def mean_as_double() -> Column:
    return F.when(F.col("_pm_n") > 0, F.col("_pm_sum").cast("double") / F.col("_pm_n"))


def mean_as_stored() -> Column:
    """The exact mean rounded half away from zero to 4 decimals."""
    return F.when(F.col("_pm_n") > 0, (F.col("_pm_sum") / F.col("_pm_n")).cast(STORED_MEASURE))


def rolling_pm25(df: DataFrame, partition: Sequence[str] = ("geo_id",), rows: int = ROLLING_ROWS,
                 split: bool = True) -> DataFrame:
    """Add ``pm2_5_24h_avg``: the mean non-null PM2.5 of the last ``rows`` readings (rows, not hours)."""
    return (rolling_pm25_sums(df, partition, rows, split)
            .withColumn("pm2_5_24h_avg", mean_as_double()).drop("_pm_sum", "_pm_n"))


def with_scores(df: DataFrame) -> DataFrame:
    """Add ``aqi_category`` and ``risk_score``."""
    return df.withColumn("aqi_category", aqi_category("aqi")).withColumn("risk_score", risk_score())


def observations_all(records: DataFrame) -> DataFrame:
    """Every stored reading deduplicated over all records, keyed by (geo_id, ts)."""
    return dedupe_observations(flatten_observations(records))


def run_windows(ledger_creates: DataFrame) -> DataFrame:
    """Per created run, the request window of its first create event.

    ``ledger_creates`` is the run events table; only ``create`` rows are read.
    """
    creates = ledger_creates.filter(F.col("event_type") == "create").filter(F.col("pipeline_run_id").isNotNull())
    first = first_by(creates, ["pipeline_run_id"], ["event_at", "event_id"],
                     ["window_start_utc", "window_end_utc", "event_at", "event_id", "run_id"])
    return first.select("pipeline_run_id", "run_id", "window_start_utc", "window_end_utc",
                        F.col("event_at").alias("started_at"), F.col("event_id").alias("create_event_id"))


def batch_records(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Every stored record paired with each run whose window equals its request window.

    ``pipeline_run_id`` becomes the batch's run; ``fetched_run_id`` keeps the
    run that fetched the response. The runs side is one row per run, so the
    planner broadcasts it when its measured size allows; otherwise the join
    is a sort-merge join whose skewed windows AQE splits.
    """
    r = runs.select(F.col("pipeline_run_id").alias("batch_run_id"), "window_start_utc", "window_end_utc")
    joined = records.join(
        r, (records.request_start_utc == r.window_start_utc) & (records.request_end_utc == r.window_end_utc))
    return (joined.withColumnRenamed("pipeline_run_id", "fetched_run_id")
            .withColumnRenamed("batch_run_id", "pipeline_run_id")
            .drop("window_start_utc", "window_end_utc"))


def batch_readings(records: DataFrame, runs: DataFrame) -> DataFrame:
    """The readings of every run's batch, repeated ones included, with the run as ``pipeline_run_id``.

    Each document that some run uses is parsed once, and its readings are then given to all runs of its window.
    """
    windows = runs.select(F.col("window_start_utc").alias("request_start_utc"), F.col("window_end_utc").alias("request_end_utc")).distinct()
    used = records.join(windows, ["request_start_utc", "request_end_utc"], "left_semi")
    flat = flatten_observations(used, ["request_start_utc", "request_end_utc"])
    return batch_records(flat, runs).drop("request_start_utc", "request_end_utc")


def build_gold(records: DataFrame, runs: DataFrame, keep_fetched_run: bool = False,
               exact_mean: bool = False) -> DataFrame:
    """Every run's gold batch: 21 columns, one row per (pipeline_run_id, geo_id, ts).

    The batch's readings are hash-partitioned once on (run, location); the
    deduplication and the rolling window both reuse that partitioning.
    With ``exact_mean`` the exact mean in stored form is kept as
    ``pm2_5_24h_avg_exact``, for merging into the stored table.
    """
    clustered = batch_readings(records, runs).repartition("pipeline_run_id", "geo_id")
    deduped = dedupe_observations(clustered, ("pipeline_run_id", "geo_id", "ts"))
    rolled = (rolling_pm25_sums(deduped, ("pipeline_run_id", "geo_id"), split=False)
              .withColumn("pm2_5_24h_avg", mean_as_double()))
    cols = GOLD_BATCH + (["fetched_run_id"] if keep_fetched_run else [])
    if exact_mean:
        rolled = rolled.withColumn("pm2_5_24h_avg_exact", mean_as_stored())
        cols.append("pm2_5_24h_avg_exact")
    return with_scores(rolled).select(*cols)


def conform_gold(batch: DataFrame) -> DataFrame:
    """A gold batch in stored types: NaN as null, measures at 4 decimals and coordinates at 6.

    Fails naming the missing required columns, sorted, even for an empty batch.
    A value too large for the stored precision fails the job. Optional columns
    the batch lacks stay absent, so a merge leaves their stored values alone.
    """
    require_columns(batch, REQUIRED_GOLD_COLUMNS, "gold batch")
    decimals = [*MEASURES, "pm2_5_24h_avg", "risk_score"]
    out = []
    for c in [c for c in GOLD_CONFORMED if c in batch.columns]:
        if c in decimals:
            out.append(stored_decimal(c).alias(c))
        elif c in ("lat", "lon"):
            out.append(F.when(~F.isnan(F.col(c).cast("double")), F.col(c)).cast(COORD).alias(c))
        else:
            out.append(F.col(c))
    return batch.select(*out)
