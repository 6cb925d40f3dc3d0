"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.session import fresh_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared work folder and go on from the written table.

    Like a checkpoint it outlives lost executors and cuts the lineage. It also gives the planner true sizes, which
    loops need: sizes that are estimated from earlier rounds multiply from round to round.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
