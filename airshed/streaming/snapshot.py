"""Every location's latest reading and rolling PM2.5 mean, kept current while responses stream in.

The snapshot has one row per location: its newest reading, ready to serve, and beside it the times and PM2.5 values of
its newest 24 readings. These are all that a later batch needs to bring the row up to date, so no batch reads the
history. Readings are never removed, so one that has left the newest 24 can't return to them.

Rows are stored in buckets by location. A batch replaces the buckets of its own locations only, and merging a batch
twice changes nothing, so a stopped stream resumes with the batch that it was in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import schemas
from airshed.functions.scoring import aqi_category, risk_score, stored_decimal
from airshed.operators.observations import ROLLING_ROWS, mean_as_stored
from airshed.plans.jobs import Workspace
from airshed.schemas import COORD, MEASURES, READ_SIDE, STORED_MEASURE
from airshed.session import cut_lineage, fresh_folder
from airshed.sources.replacement import finish, last_note, replace
from airshed.sources.tables import read_table
from airshed.streaming.continuous import best_readings, landing_folder, landing_stream, new_responses

BUCKETS = 64
BUCKET = "bucket"
#: What decides between readings; the first differs within a location, the others between readings of one hour.
ORDER = ["ts", "raw_response_id", "pos"]
LATEST = [*ORDER, *[c for c in READ_SIDE if c not in ("ts", "geo_id", "pm2_5_24h_avg")]]
_TYPES = {f.name: f.dataType for f in schemas.GOLD_STORE.fields} | {"pos": T.IntegerType()}
_RECENT = T.ArrayType(T.StructType([T.StructField(c, _TYPES[c]) for c in (*ORDER, "pm2_5")]))
LAYOUT = T.StructType([
    *[T.StructField(c, _TYPES[c]) for c in ("geo_id", *LATEST, "pm2_5_24h_avg")],
    T.StructField("recent", _RECENT), T.StructField(BUCKET, T.IntegerType()),
])


def _path(ws: Workspace) -> str:
    return f"{ws.root}/snapshot"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("geo_id"), F.lit(BUCKETS)).cast("int")


def newest_readings(readings: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """One row per location: its ``latest`` reading as served, and the newest ``rows`` ones as ``recent``.

    ``readings`` must hold each hour of a location once. Each task first drops what can't be among its locations'
    newest readings, so a location with most of the rows does not reach one task whole.
    """
    served = readings.select(
        "geo_id", "ts", F.col("raw_response_id").cast("long").alias("raw_response_id"), F.col("pos").cast("int").alias("pos"),
        "city", "country_code", F.col("lat").cast(COORD).alias("lat"), F.col("lon").cast(COORD).alias("lon"), "aqi",
        *[stored_decimal(m).alias(m) for m in MEASURES],
        aqi_category("aqi").alias("aqi_category"), stored_decimal(risk_score()).alias("risk_score"))
    newest_first = Window.partitionBy("geo_id").orderBy(F.desc("ts"))
    newest = served.withColumn("_place", F.row_number().over(newest_first)).filter(F.col("_place") <= rows)
    return newest.groupBy("geo_id").agg(F.max(F.struct(*LATEST)).alias("latest"),
                                        F.collect_list(F.struct(*ORDER, "pm2_5")).alias("recent"))


def combine(parts: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """The snapshot of several ``newest_readings`` of the same locations, as if made of all their readings at once.

    Of several readings of one hour, the one from the latest response counts; any response outranks stored gold.
    """
    both = parts.groupBy("geo_id").agg(F.max("latest").alias("latest"),
                                       F.sort_array(F.flatten(F.collect_list("recent")), asc=False).alias("_all"))
    hours = F.filter("_all", lambda x, i: (i == 0) | (x["ts"] != F.get("_all", i - 1)["ts"]))
    kept = both.withColumn("recent", F.slice(hours, 1, rows)).drop("_all")
    known = F.filter(F.transform("recent", lambda x: x["pm2_5"]), lambda x: x.isNotNull())
    zero = F.lit(0).cast("decimal(22,4)")
    summed = (kept.withColumn("_pm_sum", F.aggregate(known, zero, lambda s, x: (s + x).cast("decimal(22,4)")))
              .withColumn("_pm_n", F.size(known).cast("long")))
    return summed.select("geo_id", "latest.*", mean_as_stored().alias("pm2_5_24h_avg"), "recent", _bucket().alias(BUCKET))


def _put(spark: SparkSession, ws: Workspace, rows: DataFrame, whole: bool) -> None:
    staged = fresh_folder(spark, "snapshot-stage")
    rows.repartition(BUCKET).write.partitionBy(BUCKET).parquet(staged)
    replace(spark, _path(ws), staged, LAYOUT, BUCKET, whole)


def start_snapshot(spark: SparkSession, gold_store: DataFrame, ws: Workspace) -> None:
    """Begin the snapshot with the newest rows of stored gold; does nothing if it was begun before."""
    if last_note(spark, _path(ws))["number"]:
        return
    doubles = {m: F.col(m).cast("double") for m in MEASURES}
    readings = gold_store.withColumns(doubles | {"raw_response_id": F.lit(None), "pos": F.lit(None)})
    _put(spark, ws, combine(newest_readings(readings)), whole=True)


def update_snapshot(spark: SparkSession, ws: Workspace, readings: DataFrame) -> None:
    """Bring the snapshot up to date with new readings; only the buckets of their locations are read and replaced."""
    finish(spark, _path(ws), LAYOUT, BUCKET)
    news = cut_lineage(newest_readings(readings))
    buckets = [r[0] for r in news.select(_bucket()).distinct().collect()]
    if not buckets:
        return
    stored = spark.read.schema(LAYOUT).parquet(_path(ws)).filter(F.col(BUCKET).isin(buckets))
    stored = stored.select("geo_id", F.struct(*LATEST).alias("latest"), "recent")
    _put(spark, ws, combine(stored.unionByName(news)), whole=False)


def read_snapshot(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The snapshot as the dashboard reads it: one row per location with the read-side columns."""
    return spark.read.schema(LAYOUT).parquet(_path(ws)).select(*READ_SIDE)


def stream_snapshot(spark: SparkSession, source: str, tables_folder: str, ws: Workspace,
                    files_per_batch: int | None = None, name_glob: str | None = None):
    """Start the snapshot stream; it runs until everything available is read."""
    registry = read_table(spark, tables_folder, "city_registry")
    start_snapshot(spark, read_table(spark, tables_folder, "gold_store"), ws)

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = new_responses(spark, batch, epoch, registry, ws)
        update_snapshot(spark, ws, best_readings(fresh, registry))
        # Last: until a window is stored, a replay of its batch applies it again.
        fresh.write.mode("append").parquet(ws.raw)

    return (landing_stream(spark, source, files_per_batch, name_glob).writeStream
            .foreachBatch(handle)
            .option("checkpointLocation", f"{ws.root}/_checkpoints/snapshot")
            .trigger(availableNow=True).start())


def stream_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing zone of ``folder`` into a snapshot started from its stored gold."""
    ws = Workspace(fresh_folder(spark, "stream-snapshot"))
    stream_snapshot(spark, tables_folder=folder, ws=ws, **landing_folder(spark, folder)).awaitTermination()
    return read_snapshot(spark, ws)
