"""PM2.5 forecasts from a level and an hourly pattern per location, fitted by aggregation alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
#: A reading counts half as much for the level as one this many hours later.
HALF_LIFE_HOURS = 18
#: The hourly pattern is drawn towards none, as if so many more days had shown none.
PRIOR_DAYS = 2


def _hour(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / HOUR)


def pm25_forecast(history: DataFrame, as_of: Column, hours: int = 168) -> DataFrame:
    """Forecast PM2.5 for the ``hours`` whole UTC hours after ``as_of``, for each location measured until then.

    Works on ``log(1 + pm2_5)``. An hour of the day deviates from its days' means by what it did on average. The level
    is the mean of all readings without their hour's deviation, recent ones weighing most. ``history`` holds ``geo_id,
    ts, pm2_5``; readings after ``as_of`` and null ones are not used. Returns ``geo_id, ts, pm2_5_forecast``, never
    null or negative. Everything a location needs is summed up in 24 rows, however long its history.
    """
    known = history.where((F.col("ts") <= as_of) & F.col("pm2_5").isNotNull())
    known = known.select("geo_id", _hour(F.col("ts")).alias("hour"), F.log1p(F.greatest(F.col("pm2_5").cast("double"), F.lit(0.0))).alias("value"))
    newest = known.groupBy("geo_id").agg(F.max("hour").alias("newest"))
    days = Window.partitionBy("geo_id", F.floor(F.col("hour") / 24))
    known = known.withColumn("off", F.col("value") - F.avg("value").over(days)).join(newest, "geo_id")
    weight = F.pow(F.lit(0.5), (F.col("newest") - F.col("hour")) / HALF_LIFE_HOURS)
    hourly = known.groupBy("geo_id", F.pmod("hour", F.lit(24)).alias("hour_of_day")).agg(
        (F.sum("off") / (F.count("off") + PRIOR_DAYS)).alias("off"), F.sum(weight * F.col("value")).alias("total"), F.sum(weight).alias("weight"))
    fitted = hourly.groupBy("geo_id").agg(
        (F.sum(F.col("total") - F.col("off") * F.col("weight")) / F.sum("weight")).alias("level"),
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "off"))).alias("pattern"))
    ahead = fitted.withColumn("hour", F.explode(F.sequence(_hour(as_of) + 1, _hour(as_of) + hours)))
    off = F.coalesce(F.try_element_at("pattern", F.pmod("hour", F.lit(24))), F.lit(0.0))
    return ahead.select("geo_id", F.timestamp_micros(F.col("hour") * HOUR).alias("ts"), F.greatest(F.expm1(F.col("level") + off), F.lit(0.0)).alias("pm2_5_forecast"))


def forecast_errors(forecast: DataFrame, history: DataFrame, as_of: Column, readings: int = 24) -> DataFrame:
    """One row: hours with a later reading, and the mean absolute errors of the forecast and of repeating the mean of
    each location's last ``readings`` readings. Errors are null while nothing later was measured."""
    measured = history.where(F.col("pm2_5").isNotNull())
    newest = Window.partitionBy("geo_id").orderBy(F.col("ts").desc())
    last = (measured.where(F.col("ts") <= as_of).withColumn("n", F.row_number().over(newest)).where(F.col("n") <= readings)
            .groupBy("geo_id").agg(F.avg(F.col("pm2_5").cast("double")).alias("recent_mean")))
    compared = forecast.join(measured.select("geo_id", "ts", F.col("pm2_5").cast("double").alias("actual")), ["geo_id", "ts"]).join(last, "geo_id")
    return compared.agg(F.count(F.lit(1)).alias("hours"), F.avg(F.abs(F.col("actual") - F.col("pm2_5_forecast"))).alias("forecast_error"),
                        F.avg(F.abs(F.col("actual") - F.col("recent_mean"))).alias("recent_mean_error"))
