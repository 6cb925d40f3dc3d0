"""AQI categories, the risk score and the stored decimal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.schemas import STORED_MEASURE

# Category names of the provider's AQI scale, 1 to 5.
AQI_LABELS = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}
UNKNOWN = "Unknown"

# Risk score weights: 10*aqi + 0.8*pm2_5 + 0.3*pm10 + 0.05*o3 + 0.05*no2.
RISK_WEIGHTS = (("aqi", 10.0), ("pm2_5", 0.8), ("pm10", 0.3), ("o3", 0.05), ("no2", 0.05))


def aqi_category(aqi: Column | str) -> Column:
    """The category name of an AQI value; null or anything outside 1..5 is ``Unknown``."""
    c = F.col(aqi) if isinstance(aqi, str) else aqi
    labels = F.create_map(*[x for k, v in AQI_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(labels, c.cast("int")), F.lit(UNKNOWN))


def risk_score(weights=RISK_WEIGHTS, **cols: Column) -> Column:
    """The weighted sum in double precision, nulls as 0, rounded to 3 decimals half to even.

    Terms are added left to right in the order of ``weights``; rounding scales by
    1000, rounds to the nearest integer with ties to even, and scales back.
    """
    total = None
    for name, weight in weights:
        c = cols.get(name, F.col(name))
        term = F.coalesce(c.cast("double"), F.lit(0.0)) * F.lit(weight)
        total = term if total is None else total + term
    return F.rint(total * F.lit(1000.0)) / F.lit(1000.0)


def stored_decimal(col: Column | str) -> Column:
    """A measure in its stored form: NaN as null, rounded half away from zero to 4 decimals."""
    c = F.col(col) if isinstance(col, str) else col
    if_double = F.when(F.isnan(c.cast("double")), F.lit(None)).otherwise(c)
    return if_double.cast(STORED_MEASURE)
