"""Shared DataFrame patterns: keyed winners, identity joins and positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import cut_lineage

IDENTITY = ["city", "country_code", "state"]


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            columns: Sequence[str] | None = None) -> DataFrame:
    """The whole row with the greatest ``order`` per ``keys``, as one aggregation.

    ``max_by`` is a declarative aggregate, so Spark combines map-side before
    the shuffle: a key holding a large share of the rows is reduced on every
    executor first instead of being sorted in one task, as a window would be.
    ``order`` must be unique within a key for a deterministic winner.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order_cols)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns])


def identity_join(left: DataFrame, right: DataFrame, how: str, cols: Sequence[str] = IDENTITY) -> DataFrame:
    """Join on a city identity, case-sensitive, a null state equal to a null state."""
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return left.join(right, cond, how)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Number rows 1..N in ``order`` (which must be a total order) without a single-task sort.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the row counts of the ranges before them. Only one count per
    range partition, a table bounded by the partition count, is broadcast.
    The numbered rows are checkpointed, so both uses see the same partition
    numbering; this makes the call run one job eagerly.
    """
    ranged = cut_lineage(df.repartitionByRange(*order)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))))
    counts = ranged.groupBy("_part").agg(F.max("_local").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast(kind))
            .drop("_part", "_local", "_offset"))


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    """Fail naming the missing columns, sorted."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             columns: Sequence[str] | None = None) -> DataFrame:
    """The whole row with the smallest ``order`` per ``keys``; see :func:`last_by`."""
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    winner = F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order_cols)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns])


def with_new_ids(df: DataFrame, key: Sequence[str], top: DataFrame, name: str) -> DataFrame:
    """Give every row a new id above ``top._top`` (a one-row frame), unique and deterministic.

    Rows are hashed on ``key`` (unique per row) into as many buckets as there
    are shuffle partitions, numbered by key inside each bucket, and shifted by
    the counts of the buckets before. Unlike a range partitioning this needs
    no sampling pass over the input; the offsets table has one row per bucket.
    """
    setting = str(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = int(setting) if setting.isdigit() else df.sparkSession.sparkContext.defaultParallelism
    numbered = (df.withColumn("_b", F.pmod(F.xxhash64(*key), F.lit(buckets)))
                .withColumn("_local", F.row_number().over(Window.partitionBy("_b").orderBy(*key))))
    counts = numbered.groupBy("_b").agg(F.max("_local").alias("_n"))
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return (numbered.join(F.broadcast(offsets), "_b").crossJoin(F.broadcast(top))
            .withColumn(name, (F.col("_top") + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_b", "_local", "_offset", "_top"))
