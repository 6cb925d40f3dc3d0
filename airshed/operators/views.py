"""The dashboard's read side: observations, latest rows, summary, rankings and trends.

Every view is a lazy query over the stored gold table, so filters and limits
run on the cluster before any row leaves it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.timeutil import iso_utc
from airshed.operators.common import global_positions, last_by
from airshed.schemas import MEASURES, READ_SIDE

METRICS = ("aqi", "pm2_5", "pm10", "risk_score")
TIE_BREAK = ["city", "country_code", "geo_id"]


def _check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; use one of {', '.join(METRICS)}")
    return metric


def _tie() -> list[Column]:
    return [F.col(c).asc() for c in TIE_BREAK]


def observations(gold: DataFrame) -> DataFrame:
    """The 18 read-side columns of every row with a time; the intended order is (geo_id, ts)."""
    return gold.filter(F.col("ts").isNotNull()).select(*READ_SIDE)


def latest_by_city(gold: DataFrame) -> DataFrame:
    """The whole newest row of every location, nulls kept; the intended order is (city, country_code)."""
    rows = observations(gold)
    latest = last_by(rows, ["geo_id"], ["ts"], [c for c in READ_SIDE if c != "geo_id"])
    return latest.select(*READ_SIDE)


def _top_row_key(metric: str) -> Column:
    """Sort key for 'greatest value first, nulls last, then the tie break' as an ascending struct."""
    m = F.col(metric)
    return F.struct(m.isNull().alias("_null"), (-m).alias("_neg"), *[F.col(c) for c in TIE_BREAK])


def summary(gold: DataFrame) -> DataFrame:
    """One row: row count and latest time over all rows; location count, mean AQI and leaders over latest rows."""
    rows = observations(gold)
    overall = rows.agg(F.count(F.lit(1)).cast("long").alias("row_count"), F.max("ts").alias("latest_timestamp"))
    latest = latest_by_city(gold)
    per_location = latest.agg(
        F.count_distinct("geo_id").cast("long").alias("cities_count"),
        F.avg(F.col("aqi").cast("double")).alias("average_aqi"),
        F.min_by("geo_id", _top_row_key("risk_score")).alias("highest_risk_geo_id"),
        F.min_by("geo_id", _top_row_key("pm2_5")).alias("worst_pm25_geo_id"),
    )
    return overall.crossJoin(per_location)


def approx_summary(gold: DataFrame, rsd: float = 0.02) -> DataFrame:
    """The summary figures with an approximate location count (HyperLogLog++, relative sd ``rsd``).

    Row count, latest time and the mean latest AQI stay exact.
    """
    rows = observations(gold)
    overall = rows.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"), F.max("ts").alias("latest_timestamp"),
        F.approx_count_distinct("geo_id", rsd).cast("long").alias("cities_count"),
    )
    avg = latest_by_city(gold).agg(F.avg(F.col("aqi").cast("double")).alias("average_aqi"))
    return overall.crossJoin(avg)


def city_trend(gold: DataFrame, geo_id: str, metric: str = "aqi") -> DataFrame:
    """One location's whole stored series of one metric, as (ts, value); intended order ts."""
    m = _check_metric(metric)
    return (gold.filter((F.col("geo_id") == F.lit(geo_id)) & F.col("ts").isNotNull())
            .select("ts", F.col(m).cast("double").alias("value")))


def city_snapshot(gold: DataFrame, geo_id: str | None) -> DataFrame:
    """The latest row of the chosen location, else the first location by the tie break; at most one row."""
    chosen = F.coalesce(F.col("geo_id") == F.lit(geo_id), F.lit(False))
    return latest_by_city(gold).orderBy(chosen.desc(), *_tie()).limit(1)


def _leader(gold: DataFrame, metric: str) -> DataFrame:
    return latest_by_city(gold).orderBy(F.col(metric).desc_nulls_last(), *_tie()).limit(1)


def highest_risk_city(gold: DataFrame) -> DataFrame:
    """The whole latest row of the location with the greatest risk score, nulls last."""
    return _leader(gold, "risk_score")


def worst_pm25_city(gold: DataFrame) -> DataFrame:
    """The whole latest row of the location with the greatest PM2.5, nulls last."""
    return _leader(gold, "pm2_5")


def _metric_order(metric: str) -> list[Column]:
    return [F.coalesce(F.col(metric).cast("double"), F.lit(0.0)).desc(), *_tie()]


def compare_cities(gold: DataFrame, metric: str = "risk_score") -> DataFrame:
    """Latest rows ordered by a metric, highest first, null as 0, with 1-based positions."""
    m = _check_metric(metric)
    latest = latest_by_city(gold).select(*TIE_BREAK, F.col(m).cast("double").alias("value"))
    ranked = global_positions(latest.withColumnRenamed("value", m), _metric_order(m))
    return ranked.select("position", "geo_id", "city", "country_code", F.col(m).alias("value"))


def top_risk_cities(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` locations with the highest latest risk score (null as 0), with their rolling PM2.5."""
    latest = latest_by_city(gold).select(*TIE_BREAK, "risk_score", "pm2_5_24h_avg")
    top = latest.orderBy(*_metric_order("risk_score")).limit(k)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*_metric_order("risk_score"))))
    return numbered.select(F.col("position").cast("int"), "geo_id", "city", "country_code", "risk_score",
                           "pm2_5_24h_avg")


def city_ranks(gold: DataFrame) -> DataFrame:
    """Every location's 1-based position by risk score and by PM10, null as 0, ties by the tie break."""
    latest = latest_by_city(gold).select(*TIE_BREAK, "risk_score", "pm10")
    by_risk = global_positions(latest, _metric_order("risk_score"), "risk_rank")
    by_pm10 = global_positions(latest, _metric_order("pm10"), "pm10_rank").select("geo_id", "pm10_rank")
    return by_risk.join(by_pm10, "geo_id").select("geo_id", "risk_rank", "pm10_rank")


def risk_movers(gold: DataFrame, hours: int = 24) -> DataFrame:
    """Every location's latest risk score beside that of exactly ``hours`` earlier, largest rises first.

    A missing hour gives null, never a neighbour's score, and a null score is no 0; null changes come last. If a
    location's earlier hour is stored twice, the row with the highest id counts.
    """
    latest = latest_by_city(gold).select(*TIE_BREAK, "ts", "risk_score")
    wanted = latest.select("geo_id", (F.col("ts") - F.make_dt_interval(F.lit(0), F.lit(hours))).alias("ts"))
    earlier = (gold.select("geo_id", "ts", "gold_id", "risk_score").join(wanted, ["geo_id", "ts"])
               .groupBy("geo_id").agg(F.max_by("risk_score", "gold_id").alias("previous_risk_score")))
    moved = latest.join(earlier, "geo_id", "left").withColumn("change", F.col("risk_score") - F.col("previous_risk_score"))
    return global_positions(moved, [F.col("change").desc_nulls_last(), *_tie()]).select(
        "position", "geo_id", "city", "country_code", "ts", "risk_score", "previous_risk_score", "change")


def recent_observations(gold: DataFrame, n: int = 8) -> DataFrame:
    """Every location's ``n`` newest rows, newest first, numbered from 1.

    The window's rank filter lets Spark keep only ``n`` rows per location in
    each task before the shuffle.
    """
    w = Window.partitionBy("geo_id").orderBy(F.col("ts").desc())
    ranked = gold.filter(F.col("ts").isNotNull()).withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= n).select(
        "geo_id", F.col("position").cast("int"), "ts", "aqi", "aqi_category", "pm2_5", "pm10", "risk_score")


def normalize_output(gold: DataFrame) -> DataFrame:
    """Every row as the dashboard serves it: numbers to 3 decimals as doubles, time as ISO 8601 text."""
    def r3(c: str) -> Column:
        v = F.col(c)
        return F.when(F.isnan(v.cast("double")), F.lit(None)).otherwise(F.round(v, 3).cast("double")).alias(c)

    return observations(gold).select(
        "geo_id", "ts", iso_utc("ts").alias("ts_text"), "city", "country_code", r3("lat"), r3("lon"), "aqi",
        *[r3(m) for m in MEASURES], r3("pm2_5_24h_avg"), "aqi_category", r3("risk_score"),
    )


def pm25_daily_rollup(gold: DataFrame) -> DataFrame:
    """Per location and UTC day: readings, PM2.5 readings, mean, min and max PM2.5, and hours without a reading.

    One aggregation keyed by (location, day), combined map-side before the shuffle.
    """
    from airshed.functions.timeutil import utc_date, utc_wall_clock

    rows = gold.filter(F.col("ts").isNotNull()).select(
        "geo_id", utc_date("ts").alias("day"), F.hour(utc_wall_clock("ts")).alias("_hour"), "pm2_5")
    daily = rows.groupBy("geo_id", "day").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count("pm2_5").cast("long").alias("pm25_readings"),
        F.when(F.count("pm2_5") > 0, F.sum("pm2_5").cast("double") / F.count("pm2_5")).alias("pm2_5_mean"),
        F.min("pm2_5").alias("pm2_5_min"),
        F.max("pm2_5").alias("pm2_5_max"),
        F.count_distinct("_hour").alias("_hours"),
    )
    return daily.select("geo_id", "day", "readings", "pm25_readings", "pm2_5_mean", "pm2_5_min", "pm2_5_max",
                        (F.lit(24) - F.col("_hours")).cast("int").alias("missing_hours"))
