"""Whether a location's air gets better or worse, by the median slope between all pairs of its days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.timeutil import utc_date
from airshed.operators.observations import mean_as_stored

UNITS = 10_000


def median_slope(days: np.ndarray, levels: np.ndarray) -> tuple[float, float]:
    """The median slope over all pairs of days, and the share of pairs that rise, equal levels counting half.

    ``days`` are distinct day numbers in ascending order, at least two; ``levels`` are whole ten-thousandths.
    """
    pairs = len(days) * (len(days) - 1) // 2
    slopes, filled, rising = np.empty(pairs), 0, 0.0
    for i in range(len(days) - 1):
        change = levels[i + 1:] - levels[i]
        slopes[filled:filled + len(change)] = change / ((days[i + 1:] - days[i]) * float(UNITS))
        filled += len(change)
        rising += np.count_nonzero(change > 0) + np.count_nonzero(change == 0) / 2
    return float(np.median(slopes, overwrite_input=True)), rising / pairs


def pm25_trend(history: DataFrame) -> DataFrame:
    """Per location with PM2.5 on two days or more: its days, and how its daily mean changes a day.

    ``history`` holds ``geo_id, ts, pm2_5``, with PM2.5 in stored form. Readings are averaged by UTC day in Spark, so a task
    gets one number for each day of a location. Its pairs take 8 bytes each: 53 MB for ten years.
    """
    daily = (history.where(F.col("pm2_5").isNotNull() & F.col("ts").isNotNull()).groupBy("geo_id", utc_date("ts").alias("day"))
             .agg(F.sum("pm2_5").alias("_pm_sum"), F.count("pm2_5").alias("_pm_n")))
    levels = daily.select("geo_id", F.unix_date("day").alias("day"), (mean_as_stored() * UNITS).cast("long").alias("level"))

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day")
        days = group["day"].to_numpy(np.int64)
        found = [(group["geo_id"].iloc[0], len(days), days[0], days[-1], *median_slope(days, group["level"].to_numpy()))] if len(days) > 1 else []
        return pd.DataFrame(found, columns=["geo_id", "days", "first", "last", "trend_per_day", "rising_share"])

    trends = levels.groupBy("geo_id").applyInPandas(
        fitted, "geo_id string, days int, first int, last int, trend_per_day double, rising_share double")
    return trends.select("geo_id", "days", F.date_from_unix_date("first").alias("first_day"),
                         F.date_from_unix_date("last").alias("last_day"), "trend_per_day", "rising_share")
