"""Window functions along each location's time series, split so no task holds a whole series.

A per-location window puts every reading of a location into one task. When a
single location holds a large share of the rows, that task becomes the job.
Here each reading first gets its position in its series from per-day counts
(a small aggregate) and a row number within its day; the series is then cut
into chunks of a fixed number of rows, and the last rows of each chunk are
copied (by an explode, in the same pass) into the next one as context. A window that looks at most ``rows_back``
rows back then gives exactly the same values as one window over the whole
series, with every window partition bounded by ``chunk + rows_back`` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

CHUNK_ROWS = 4096
_DAY_MICROS = 86_400_000_000


def series_positions(df: DataFrame, key: Sequence[str], order: Sequence[str] = ("ts",)) -> DataFrame:
    """Add ``_idx``: the 1-based position of each row in its key's series, ordered by ``order``.

    ``order`` starts with the timestamp; further columns break ties.
    """
    key = list(key)
    day = F.floor(F.unix_micros(order[0]) / F.lit(_DAY_MICROS))
    within = (df.withColumn("_day", day)
              .withColumn("_r", F.row_number().over(Window.partitionBy(*key, "_day").orderBy(*order))))
    # The day counts come from the numbered rows themselves, so both sides of the
    # join share one plan (and one exchange) and the input is computed once.
    counts = within.groupBy(*key, "_day").agg(F.max("_r").alias("_n"))
    before = counts.select(*key, "_day", F.coalesce(
        F.sum("_n").over(Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    return (within.join(before, [*key, "_day"])
            .withColumn("_idx", F.col("_before") + F.col("_r")).drop("_day", "_before", "_r"))


def along_series(df: DataFrame, key: Sequence[str], rows_back: int,
                 columns: dict[str, Callable[[WindowSpec], Column]], order: Sequence[str] = ("ts",),
                 chunk: int = CHUNK_ROWS) -> DataFrame:
    """Add window columns that look at most ``rows_back`` rows back along each key's series.

    Each builder receives the window (partitioned and ordered; add a frame as
    needed) and returns the column.
    """
    if chunk <= rows_back:
        raise ValueError("chunk must be longer than rows_back")
    key = list(key)
    placed = series_positions(df, key, order)
    tail = F.pmod(F.col("_idx") - 1, F.lit(chunk)) >= F.lit(chunk - rows_back)
    copies = F.when(tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = (placed.withColumn("_copy", F.explode(copies))
            .withColumn("_chunk", F.floor((F.col("_idx") - 1) / F.lit(chunk)) + F.col("_copy"))
            .withColumn("_context", F.col("_copy") == 1).drop("_copy"))
    w = Window.partitionBy(*key, "_chunk").orderBy("_idx")
    for name, build in columns.items():
        rows = rows.withColumn(name, build(w))
    return rows.filter(~F.col("_context")).drop("_idx", "_chunk", "_context")
