"""Epoch seconds and timestamps as text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


# Epoch seconds of the years 1 to 9999, which timestamps and their text can hold.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def representable(seconds: Column | str) -> Column:
    """Epoch seconds, or null outside the years 1 to 9999."""
    s = _col(seconds)
    return F.when(s.between(FIRST_SECOND, LAST_SECOND), s)


def epoch_wall_clock(seconds: Column | str, zone: str = "UTC") -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an epoch-seconds instant in ``zone``.

    Seconds are added to the zone-free epoch, so the session zone plays no
    part; times outside the years 1 to 9999 are null. ``convert_timezone`` then applies the zone's offset and daylight
    saving for that instant.
    """
    utc = F.timestamp_add("SECOND", representable(seconds), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    if zone.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def epoch_text(seconds: Column | str, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of epoch seconds in ``zone`` (default UTC)."""
    return F.date_format(epoch_wall_clock(seconds, zone), TEXT_FORMAT)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.unix_seconds(_col(ts))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-wide window holding ``ts``, windows aligned to the epoch."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def floor_epoch(seconds_col: Column | str, width: int) -> Column:
    """Start (as a timestamp) of the ``width``-second window holding epoch seconds."""
    s = representable(seconds_col)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(width)))


def utc_epoch_seconds(text: str) -> int:
    """Epoch seconds of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC (whatever the session zone)."""
    from datetime import datetime, timezone

    parsed = datetime.fromisoformat(text.strip().replace("T", " ").rstrip("Z"))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return int(parsed.timestamp() // 1)
