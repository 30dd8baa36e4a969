"""Time helpers that do not depend on the session time zone where it matters.

Epoch arithmetic gives UTC hours and dates directly; file-name stamps
(``yyyyMMdd_HHmmss``, UTC) are assembled with ``make_timestamp(..., 'UTC')``.
Stamps shown "as Asia/Kolkata wall-clock time" are the UTC instant shifted by
the zone offset, which reads as local time in a UTC session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone whose wall-clock time the processing stamps show.
IST_ZONE = "Asia/Kolkata"

STAMP_PATTERN = r"(\d{8})_(\d{6})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_epoch_seconds(instant) -> int:
    """Normalise a run instant (epoch seconds, aware/naive-UTC datetime, or
    'yyyy-MM-dd HH:mm:ss' UTC text) to epoch seconds."""
    if isinstance(instant, (int, float)):
        return int(instant)
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("T", " ").rstrip("Z"))
    if isinstance(instant, dt.datetime):
        if instant.tzinfo is None:
            instant = instant.replace(tzinfo=dt.timezone.utc)
        return int(instant.timestamp())
    raise TypeError(f"unsupported instant: {instant!r}")


def instant(epoch_seconds: int) -> Column:
    """A timestamp literal for an epoch instant."""
    return F.timestamp_seconds(F.lit(int(epoch_seconds)))


def wall_clock(ts, zone: str = IST_ZONE) -> Column:
    """The instant shown as wall-clock time of ``zone``."""
    return F.from_utc_timestamp(_col(ts), zone)


def utc_date(epoch_seconds: int) -> Column:
    """UTC calendar date of an epoch instant, as a date literal."""
    day = dt.datetime.fromtimestamp(int(epoch_seconds), dt.timezone.utc).date()
    return F.lit(day)


def utc_date_of_epoch(epoch_col) -> Column:
    """UTC calendar date of an epoch-seconds column (null stays null)."""
    return F.date_from_unix_date(F.floor(_col(epoch_col) / 86400).cast("int"))


def epoch_hour(epoch_col) -> Column:
    """Epoch seconds of the start of the UTC hour holding the instant."""
    return (F.floor(_col(epoch_col) / 3600) * 3600).cast("long")


def hour_start(epoch_col) -> Column:
    """Start of the UTC hour holding an epoch-seconds instant, as a timestamp."""
    return F.timestamp_seconds(epoch_hour(epoch_col))


def name_stamp(name_col) -> Column:
    """UTC instant encoded as ``yyyyMMdd_HHmmss`` in a landed file name; null if absent."""
    name = _col(name_col)
    d = F.regexp_extract(name, STAMP_PATTERN, 1)
    t = F.regexp_extract(name, STAMP_PATTERN, 2)
    ts = F.make_timestamp(
        F.substring(d, 1, 4).cast("int"),
        F.substring(d, 5, 2).cast("int"),
        F.substring(d, 7, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 3, 2).cast("int"),
        F.substring(t, 5, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(d != "", ts)
