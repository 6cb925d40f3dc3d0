"""Column expressions. All are built-in Spark functions, so they stay in codegen."""

from airshed.functions.keys import geo_id, round_coord
from airshed.functions.scoring import aqi_category, risk_score, stored_decimal
from airshed.functions.text import geocode_query, normalize_text

__all__ = [
    "aqi_category", "geo_id", "normalize_text", "risk_score", "round_coord", "stored_decimal",
]
