"""The city registry: reading the cities file, cleaning, validating and seeding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.text import normalize_text
from airshed.operators.common import IDENTITY, global_positions, identity_join, require_columns

LINE_COLUMNS = ["line_no", "city", "country_code", "state"]


def read_city_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered cities CSV as text, one row per record, with ``line_no`` in file order.

    ``city`` and ``country_code`` are required, ``state`` is optional and other
    columns are dropped. Nothing is trimmed and ``NA`` stays text.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("inferSchema", False)
           .option("nullValue", None).option("emptyValue", "").csv(path))
    header = [c for c in raw.columns]
    typed = raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in header])
    typed = typed.withColumn("line_no", F.monotonically_increasing_id() + F.lit(2))
    return city_lines(typed)


def city_lines(rows: DataFrame) -> DataFrame:
    """The cities file as ``line_no, city, country_code, state``; a missing state column means null states."""
    require_columns(rows, ["city", "country_code"], "cities file")
    state = F.col("state") if "state" in rows.columns else F.lit(None).cast(T.StringType())
    line = F.col("line_no") if "line_no" in rows.columns else F.monotonically_increasing_id()
    return rows.select(line.cast("long").alias("line_no"), "city", "country_code", state.alias("state"))


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Trim every text value of each line; blanks become null."""
    return lines.select("line_no", *[normalize_text(c).alias(c) for c in IDENTITY])


def split_valid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalised lines split into (valid, rejects); a reject names its missing fields."""
    norm = normalize_lines(lines)
    ok = F.col("city").isNotNull() & F.col("country_code").isNotNull()
    missing = F.concat_ws(",", F.when(F.col("city").isNull(), F.lit("city")),
                          F.when(F.col("country_code").isNull(), F.lit("country_code")))
    return norm.filter(ok), norm.filter(~ok).withColumn("missing", missing)


def valid_cities(lines: DataFrame) -> DataFrame:
    """Lines with both a city and a country after normalising."""
    return split_valid(lines)[0]


def distinct_cities(lines: DataFrame) -> DataFrame:
    """Each valid identity once, with the first line that carries it."""
    return valid_cities(lines).groupBy(*IDENTITY).agg(F.min("line_no").alias("first_line"))


def seed_report(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """What seeding would insert, skip as existing and skip as invalid (one row)."""
    valid, rejects = split_valid(lines)
    identities = valid.groupBy(*IDENTITY).agg(F.min("line_no").alias("first_line"))
    known = registry.select(*IDENTITY).distinct()
    matched = identity_join(identities.alias("f"), known.alias("r"), "left")
    flagged = matched.select(F.col("r.city").isNotNull().alias("exists"))
    counts = flagged.agg(
        F.count_if(~F.col("exists")).cast("long").alias("inserted"),
        F.count_if(F.col("exists")).cast("long").alias("skipped_existing"),
    )
    invalid = rejects.agg(F.count(F.lit(1)).cast("long").alias("skipped_invalid"))
    return counts.crossJoin(invalid)


def new_identities(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid file identities not yet in the registry, with their first line."""
    identities = distinct_cities(lines)
    return identity_join(identities.alias("f"), registry.select(*IDENTITY).alias("r"), "left_anti")


def seed_cities(lines: DataFrame, registry: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The whole registry after seeding: existing rows unchanged plus unseen identities as active cities.

    New ids continue after the largest existing id, in first-line order. New rows are created and updated ``as_of``, now by
    default, where the registry keeps these times.
    """
    stamp = F.current_timestamp() if as_of is None else as_of
    fresh = new_identities(lines, registry)
    top = registry.agg(F.coalesce(F.max("city_id"), F.lit(0)).alias("_top"))
    numbered = global_positions(fresh, [F.col("first_line").asc()], "_seq")
    added = numbered.crossJoin(top).select(
        (F.col("_top") + F.col("_seq")).cast("long").alias("city_id"), *IDENTITY,
        F.lit(True).alias("is_active"), stamp.alias("created_at"), stamp.alias("updated_at"),
    )
    stored = [c for c in added.columns if c in registry.columns]
    return registry.select(*stored).unionByName(added.select(*stored))


def active_cities(registry: DataFrame) -> DataFrame:
    """Identity columns of active cities; the order of use is ascending ``city_id``."""
    return registry.filter(F.col("is_active")).select("city_id", *IDENTITY)


def resolve_city_ids(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """The lowest registry id of each distinct file identity, or null when none exists."""
    ids = registry.groupBy(*IDENTITY).agg(F.min("city_id").alias("city_id"))
    joined = identity_join(distinct_cities(lines).alias("f"), ids.alias("r"), "left")
    return joined.select(*[F.col(f"f.{c}").alias(c) for c in IDENTITY], F.col("r.city_id"))


def cities_to_process(source: str, registry: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """The city identities a run processes, from the registry (``table``) or the cities file (``file``).

    With ``file``, each distinct file identity takes its lowest registry id; an
    identity missing from the registry fails the job, naming it.
    """
    if source == "table":
        return active_cities(registry)
    if source != "file":
        raise ValueError(f"unknown city source {source!r}; use 'table' or 'file'")
    resolved = resolve_city_ids(lines, registry)
    unknown = F.concat_ws(",", "city", F.coalesce("state", F.lit("")), "country_code")
    checked = resolved.withColumn(
        "city_id",
        F.when(F.col("city_id").isNull(), F.raise_error(F.concat(F.lit("city not in the registry: "), unknown)))
        .otherwise(F.col("city_id")).cast("long"),
    )
    return checked.groupBy("city_id").agg(*[F.first(c).alias(c) for c in IDENTITY]).select("city_id", *IDENTITY)
