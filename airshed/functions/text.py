"""Text cleanup for city identities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs, CR, LF, no-break and ideographic spaces included) and
# the four ASCII separators that Python's str.strip also removes.
_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_EDGES = rf"^{_SPACE}+|{_SPACE}+$"


def normalize_text(col: Column | str) -> Column:
    """Strip surrounding white space; blank or missing becomes null. Case and inner spaces are kept."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, _EDGES, "")
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def geocode_query(city: Column | str, country_code: Column | str, state: Column | str) -> Column:
    """``city,CC``, or ``city,state,CC`` when the state is non-empty. Values are used unchanged."""
    city, cc, st = (F.col(c) if isinstance(c, str) else c for c in (city, country_code, state))
    return F.when(st.isNull() | (st == ""), F.concat_ws(",", city, cc)).otherwise(F.concat_ws(",", city, st, cc))
