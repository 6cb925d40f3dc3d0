"""UTC conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp as its UTC wall-clock time (``TIMESTAMP_NTZ``)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z, the fraction dropped toward zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000)).cast("long")


def iso_utc(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00``, with ``.ffffff`` only when the microseconds are non-zero."""
    wall = utc_wall_clock(ts)
    c = F.col(ts) if isinstance(ts, str) else ts
    has_fraction = (F.unix_micros(c) % 1_000_000) != 0
    fmt_plain = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    fmt_frac = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.when(has_fraction, fmt_frac).otherwise(fmt_plain), F.lit("+00:00"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000)).cast("long")


def run_id_text(ts: Column | str) -> Column:
    """A run id, the UTC time as ``yyyyMMddTHHmmssZ``."""
    return F.date_format(utc_wall_clock(ts), "yyyyMMdd'T'HHmmss'Z'")


def request_window(as_of: Column, history_hours: Column | int = 72) -> tuple[Column, Column]:
    """The history a run requests: (``as_of`` minus ``history_hours`` hours, ``as_of``)."""
    hours = history_hours if isinstance(history_hours, Column) else F.lit(history_hours)
    return as_of - F.make_dt_interval(F.lit(0), hours), as_of
