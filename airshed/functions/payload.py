"""Reading pollution and geocoding documents kept as JSON text.

Documents are the bulk of the data, so each is parsed once: the parse is
added as its own column in one projection and read from there, which keeps
Spark from evaluating the parse again inside conditional branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed import schemas

# A decimal number written as text: optional sign, digits with an optional
# fraction, and an optional exponent.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_CORRUPT = {"columnNameOfCorruptRecord": "_corrupt"}
_STRICT = {**_CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_COUNT_SCHEMA = "struct<list: array<struct<dt: string>>, _corrupt: string>"


def numeric_leaf(text: Column) -> Column:
    """The double held by a JSON leaf read as text, or null when it is not a number."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def is_valid_json(doc: Column) -> Column:
    """True when the whole text is one JSON document; single quotes and ``NaN`` are not JSON.

    Parsers stop at the end of the first value, so the text is read as an array's only element and as an object's only
    field: what follows a document can close one of them, but not both. The field is skipped, not kept.
    """
    alone = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    field = F.from_json(F.concat(F.lit('{"document":'), doc, F.lit("}")), "_other string, _corrupt string", _STRICT)
    return F.coalesce(alone & field["_corrupt"].isNull(), F.lit(False))


def _numbers(item: Column) -> Column:
    """A list element read as text, with its values as doubles."""
    return F.struct(
        numeric_leaf(item["dt"]).alias("dt"), F.struct(numeric_leaf(item["main"]["aqi"]).alias("aqi")).alias("main"),
        F.struct(*[numeric_leaf(item["components"][m]).alias(m) for m in schemas.MEASURES]).alias("components"))


def with_payload(df: DataFrame, doc: str = "payload_json", name: str = "_p") -> DataFrame:
    """Add ``name``: the parsed response as ``struct<valid, list>``, with the readings' values as doubles.

    The list is parsed in one pass with a typed schema, which reads numbers as
    such. A document the typed parse refuses (with a number in quotes or a list
    element that is not an object, for instance) is parsed again element by
    element, its values as text, so one odd element does not hide the rest;
    only those rare documents pay for the second pass.
    """
    typed = df.withColumn("_typed", F.from_json(F.col(doc), schemas.PAYLOAD, _STRICT))
    clean = F.col("_typed._corrupt").isNull()
    checked = typed.withColumn("_valid", F.col(doc).isNull() | is_valid_json(F.col(doc)))
    per_element = F.transform(
        F.from_json(F.col(doc), schemas.PAYLOAD_LIST_AS_TEXT)["list"],
        lambda e: F.from_json(e, schemas.PAYLOAD_ITEM),
    )
    # Elements are converted in a second step: within one, each value would parse its element again.
    items = F.when(F.col("_valid") & clean, F.col("_typed.list")).when(F.col("_valid"), F.transform(per_element, _numbers))
    return checked.withColumn(name, F.struct(F.col("_valid").alias("valid"), items.alias("list"))).drop("_typed", "_valid")


def with_record_count(df: DataFrame, doc: str = "payload_json", name: str = "record_count") -> DataFrame:
    """Add ``name``: elements of the top-level ``list``; 0 when absent, null or empty; null for invalid JSON."""
    counted = df.withColumn("_counted", F.from_json(F.col(doc), _COUNT_SCHEMA, _CORRUPT))
    fallback = F.coalesce(F.json_array_length(F.get_json_object(F.col(doc), "$.list")), F.lit(0))
    valid = F.col(doc).isNull() | is_valid_json(F.col(doc))
    n = (F.when(valid & F.col("_counted._corrupt").isNull(), F.coalesce(F.size("_counted.list"), F.lit(0)))
         .when(valid, fallback))
    return counted.withColumn(name, n.cast("int")).drop("_counted")


def first_candidate(body: Column) -> Column:
    """The first element of a geocoding reply (a JSON array), or null."""
    parsed = F.from_json(body, "array<string>")
    first = F.when(F.size(parsed) > 0, F.get(parsed, 0))
    return F.from_json(first, schemas.GEOCODE_CANDIDATE)
