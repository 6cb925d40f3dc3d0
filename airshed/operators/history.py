"""Every version that a gold row has had, with the time it was served from and until."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.merge import KEY, run_order
from airshed.operators.observations import conform_gold
from airshed.schemas import MEASURES

SERVED = ["aqi", *MEASURES, "pm2_5_24h_avg", "aqi_category", "risk_score"]
VERSION = [*KEY, "version", "valid_from", "valid_to", "pipeline_run_id", *SERVED]


def stored_versions(gold: DataFrame) -> DataFrame:
    """The stored table as first versions, valid from an unknown time on."""
    never = F.lit(None).cast("timestamp")
    return gold.select(*KEY, F.lit(1).alias("version"), never.alias("valid_from"), never.alias("valid_to"), "pipeline_run_id", *SERVED)


def add_versions(history: DataFrame, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """The history after applying further runs' batches in run order, each from its run's first create on.

    ``batches`` are gold batches with exact means, of runs later than those in ``history``. A batch adds a version to
    each of its keys whose served values (AQI, measures, mean, category, score) it changes, nulls included, and to
    each new key; other rows add nothing. Adding batches at once or one after another gives the same history.

    A key's window holds one row per version and per batch that covers its hour, never a location's whole series.
    """
    stored = conform_gold(batches.withColumn("pm2_5_24h_avg", F.col("pm2_5_24h_avg_exact")))
    none = F.lit(None).cast("timestamp")
    fresh = stored.join(run_order(runs), "pipeline_run_id").select(
        *KEY, F.col("_order.started_at").alias("valid_from"), none.alias("valid_to"), "pipeline_run_id", *SERVED,
        F.lit(None).cast("int").alias("version"))
    order = Window.partitionBy(*KEY).orderBy(F.col("version").asc_nulls_last(), "valid_from", "pipeline_run_id")
    served = F.struct(*SERVED)
    changes = F.col("version").isNotNull() | F.lag(F.lit(True)).over(order).isNull() | ~served.eqNullSafe(F.lag(served).over(order))
    kept = history.select(*VERSION).unionByName(fresh).withColumn("_changes", changes).where("_changes")
    return (kept.withColumn("_number", F.row_number().over(order)).withColumn("valid_to", F.lead("valid_from").over(order))
            .withColumn("version", F.col("_number")).select(*VERSION))
