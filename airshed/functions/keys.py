"""The location key ``city,CC:lat,lon`` and coordinate rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.schemas import COORD


def round_coord(col: Column | str) -> Column:
    """A coordinate rounded half away from zero to 6 decimals, from its shortest decimal text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(COORD)


def _four_decimals(coord6: Column) -> Column:
    """Print the double nearest to a 6-decimal coordinate with exactly 4 decimals.

    The digits are the correctly rounded value of the double's exact binary
    value, ties to even, and a negative value keeps its sign even when it
    prints as zero. ``format_number`` does this except for the two values
    +-0.00005, whose doubles lie just above the tie, and it adds grouping commas.
    """
    d = coord6.cast("double")
    text = F.regexp_replace(F.format_number(d, 4), ",", "")
    text = F.when(F.abs(coord6) == F.lit(0.00005).cast(COORD),
                  F.when(d < 0, F.lit("-0.0001")).otherwise(F.lit("0.0001"))).otherwise(text)
    return F.when((d < 0) & ~text.startswith("-"), F.concat(F.lit("-"), text)).otherwise(text)


def geo_id(city: Column | str, country_code: Column | str, lat6: Column | str, lon6: Column | str) -> Column:
    """``city,CC:LAT,LON`` with spaces turned to ``_``; lat and lon are 6-decimal coordinates."""
    city, cc, lat, lon = (F.col(c) if isinstance(c, str) else c for c in (city, country_code, lat6, lon6))
    key = F.concat(city, F.lit(","), cc, F.lit(":"), _four_decimals(lat), F.lit(","), _four_decimals(lon))
    return F.translate(key, " ", "_")
