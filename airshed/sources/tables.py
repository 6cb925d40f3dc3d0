"""Read the stored tables with their declared schemas, inferring nothing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas


# Tables whose rows carry heavy per-row work (JSON documents).
SPREAD = {"landed_responses"}


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer partitions than there are cores.

    A large input already splits into many partitions and is returned as it
    is; a small file with a single row group would otherwise be parsed by one
    task. Column pruning and filters still reach the scan below the exchange.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if parts < cores else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` (``{folder}/{name}.parquet``) under its declared schema."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if name in SPREAD else df


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
