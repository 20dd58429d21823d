"""UTC time buckets and ``as_of`` literals.

Buckets are computed with integer arithmetic on epoch microseconds, so they
are UTC whatever the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR

# Weekday labels, Monday first, as shown on the dashboard.
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_us(ts) -> Column:
    return F.unix_micros(_col(ts))


def day_number(ts) -> Column:
    """Days since 1970-01-01 (UTC)."""
    return F.floor(epoch_us(ts) / F.lit(US_PER_DAY)).cast("int")


def dt_of(ts) -> Column:
    """UTC date as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(day_number(ts)).cast("string")


def hour_of(ts) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(epoch_us(ts) / F.lit(US_PER_HOUR)), F.lit(24)).cast("int")


def minute_of(ts) -> Column:
    """UTC minute of hour, 0-59."""
    return F.pmod(F.floor(epoch_us(ts) / F.lit(US_PER_MINUTE)), F.lit(60)).cast("int")


def truncate(ts, unit_us: int) -> Column:
    """Start of the UTC bucket of ``unit_us`` microseconds holding ``ts``."""
    us = epoch_us(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def time_buckets(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``dt``, ``hours`` and ``minutes`` of ``ts`` in UTC."""
    return df.withColumns({"dt": dt_of(ts), "hours": hour_of(ts), "minutes": minute_of(ts)})


def parse_as_of(as_of) -> int:
    """Epoch microseconds of an ``as_of`` given as text (UTC) or a datetime."""
    if isinstance(as_of, (int,)):
        return int(as_of)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.strip().replace("T", " "))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    delta = as_of - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * US_PER_SECOND + delta.microseconds


def floor_us(us: int, unit_us: int) -> int:
    return us - (us % unit_us)


def ts_literal(us: int) -> Column:
    """A TIMESTAMP literal for epoch microseconds, folded to a constant."""
    return F.timestamp_micros(F.lit(int(us)))


def dt_text(us: int) -> str:
    """UTC ``yyyy-MM-dd`` of epoch microseconds, computed on the driver for literals."""
    return datetime.fromtimestamp(us // US_PER_SECOND, tz=timezone.utc).strftime("%Y-%m-%d")


def hour_text(us: int) -> str:
    """UTC ``yyyy-MM-dd HH:mm:ss`` of epoch microseconds."""
    return datetime.fromtimestamp(us // US_PER_SECOND, tz=timezone.utc).strftime("%Y-%m-%d %H:%M:%S")

