"""Measured values far outside what their location shows in the surrounding hours."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.schemas import MEASURES

HOUR = 3_600_000_000
UNITS = 10_000
BLOCK_HOURS = 24 * 7


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _twice_median(values: Column) -> Column:
    """Twice the median of an array of whole numbers, as a whole number: the middle two added up."""
    n = F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return _with(F.sort_array(values), lambda x: F.get(x, low) + F.get(x, high))


def suspect_readings(gold: DataFrame, limit: int = 10, hours: int = 12, least: int = 12) -> DataFrame:
    """Every value that differs from its neighbours' median by more than ``limit`` times their spread.

    Neighbours are the non-null values of one measure at other times of the location, up to ``hours`` before or after;
    the spread is the median of their distances from their own median (``usual``). Values with fewer than ``least``
    neighbours, or with neighbours of no spread, are not judged. All comparisons are made in whole ten-thousandths.

    A location's time line is cut into weekly blocks, each with copies of the rows up to ``hours`` beyond its borders.
    So no task needs a location's whole history, and every value still sees all its neighbours.
    """
    block, reach = BLOCK_HOURS * HOUR, hours * HOUR
    if reach >= block:
        raise ValueError(f"hours must be below {BLOCK_HOURS}")
    rows = gold.where(F.col("ts").isNotNull()).select(
        "geo_id", "ts", F.unix_micros("ts").alias("at"), *[(F.col(m) * UNITS).cast("long").alias(m) for m in MEASURES])
    # A row is needed in the blocks of the earliest and the latest time that it is a neighbour to.
    first, last = F.floor((F.col("at") - reach) / block), F.floor((F.col("at") + reach) / block)
    rows = rows.withColumn("block", F.explode(F.sequence(first, last)))
    around = Window.partitionBy("geo_id", "block").orderBy("at").rangeBetween(-reach, reach)
    seen = rows.withColumn("near", F.collect_list(F.struct("at", *MEASURES)).over(around))
    seen = seen.where(F.floor(F.col("at") / block) == F.col("block"))

    def judged_by_others(measure: str) -> Column:
        apart = F.filter("near", lambda x: (x["at"] != F.col("at")) & x[measure].isNotNull())
        return _with(F.transform(apart, lambda x: x[measure]), lambda others: _with(_twice_median(others), lambda usual2: F.struct(
            F.lit(measure).alias("measure"), F.col(measure).alias("value"), F.size(others).alias("n"), usual2.alias("usual2"),
            _twice_median(F.transform(others, lambda x: F.abs(2 * x - usual2))).alias("spread4"))))

    judged = seen.select("geo_id", "ts", F.explode(F.array(*[judged_by_others(m) for m in MEASURES])).alias("m")).select("geo_id", "ts", "m.*")
    far = 2 * F.abs(2 * F.col("value") - F.col("usual2")) > limit * F.col("spread4")
    return judged.where((F.col("n") >= least) & (F.col("spread4") > 0) & far).select(
        "geo_id", "ts", "measure", (F.col("value").cast("decimal(18,0)") / UNITS).cast("decimal(12,4)").alias("value"),
        (F.col("usual2") / (2.0 * UNITS)).alias("usual"), (F.col("spread4") / (4.0 * UNITS)).alias("spread"))
