"""File sinks: the Parquet export, its object-store copy and the JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

DEFAULT_TABLE = "air_pollution_gold"
DEFAULT_OBJECT_TEMPLATE = "exports/{table_name}.parquet"


def export_parquet(df: DataFrame, folder: str, table_name: str = DEFAULT_TABLE) -> tuple[str, int]:
    """Overwrite ``{folder}/{table_name}.parquet`` with ``df`` alone; returns (path, rows written).

    The row count is observed while writing, so no second pass is made.
    An empty frame still writes a file with the full schema.
    """
    path = f"{folder.rstrip('/')}/{table_name}.parquet"
    return path, _write_counted(df, path)


def object_path(base: str, template: str | None = DEFAULT_OBJECT_TEMPLATE, table_name: str = DEFAULT_TABLE) -> str:
    """``base`` joined with the template, ``{table_name}`` filled in; a blank template means ``{table_name}.parquet``."""
    tpl = template if template is not None and template.strip() else "{table_name}.parquet"
    return f"{base.rstrip('/')}/{tpl.replace('{table_name}', table_name).lstrip('/')}"


def export_object_store(df: DataFrame, base: str, template: str | None = DEFAULT_OBJECT_TEMPLATE,
                        table_name: str = DEFAULT_TABLE) -> tuple[str, int]:
    """Write ``df`` as Parquet at the templated path under ``base`` (any Hadoop filesystem URI)."""
    target = object_path(base, template, table_name)
    return target, _write_counted(df, target)


def _write_counted(df: DataFrame, path: str) -> int:
    seen = Observation("written")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get.get("rows", 0))


def export_json(documents: dict[str, DataFrame], folder: str) -> dict[str, tuple[str, int]]:
    """Write each frame as JSON lines under ``{folder}/{name}``, keeping explicit nulls; returns the paths and row counts."""
    out = {}
    for name, df in documents.items():
        path = f"{folder.rstrip('/')}/{name}"
        seen = Observation("written")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("ignoreNullFields", False).json(path)
        out[name] = path, int(seen.get.get("rows", 0))
    return out
