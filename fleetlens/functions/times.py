"""Time handling: strict ISO-8601 parsing, trailing ranges and time buckets.

Everything here is independent of the session time zone: instants are parsed
from their explicit offsets, and buckets are computed on epoch microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shape a document time must have: date, 'T', time to the second, an
# optional fraction of 1 to 6 digits, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


# The dashboard's trailing ranges; an unknown label means 15 minutes.
RANGES: dict[str, dt.timedelta] = {
    "15m": dt.timedelta(minutes=15),
    "1h": dt.timedelta(hours=1),
    "6h": dt.timedelta(hours=6),
    "24h": dt.timedelta(hours=24),
}
DEFAULT_RANGE = "15m"

_MINUTE_US = 60 * 1_000_000
_HOUR_US = 60 * _MINUTE_US


def parse_iso_instant(text: Column | str) -> Column:
    """The instant named by ISO-8601 text, or null when the text is not valid.

    Valid text has exactly the ``ISO_INSTANT_SHAPE`` and names a real calendar
    instant; the result keeps the fraction to the microsecond. Within that
    shape Spark's string-to-timestamp cast reads the offset and rejects
    impossible dates such as February 30 or hour 25, and it is cheaper than
    a pattern-based parse.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_INSTANT_SHAPE), c.try_cast("timestamp"))


def epoch_micros(value: str | dt.datetime) -> int:
    """Microseconds since the epoch of ISO text with an offset, or a datetime.

    A naive datetime is taken as UTC.
    """
    if isinstance(value, str):
        when = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    else:
        when = value
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return (when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for ``now``."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def range_length(label: str | dt.timedelta) -> dt.timedelta:
    """Length of a trailing range given by label ('15m', '1h', '6h', '24h')."""
    if isinstance(label, dt.timedelta):
        return label
    return RANGES.get(label, RANGES[DEFAULT_RANGE])


def window_start(now: str | dt.datetime, label: str | dt.timedelta) -> Column:
    """Lower bound of the trailing range ending at ``now``."""
    length = range_length(label) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(epoch_micros(now) - length))


def in_range(ts: Column | str, now: str | dt.datetime, label: str | dt.timedelta) -> Column:
    """``now - range <= ts <= now`` as two plain comparisons.

    On a stored timestamp column Parquet evaluates these against row-group
    statistics and skips row groups outside the range.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= window_start(now, label)) & (c <= instant(now))


def in_window(ts: Column | str, now: str | dt.datetime, label: str | dt.timedelta) -> Column:
    """``now - range <= ts <= now``, false for a null time, naming ``ts`` once.

    Written as one distance test from the middle of the range: when ``ts``
    is computed in the same plan (parsed from document text), Spark then
    evaluates the parse once for the whole test instead of once per bound.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    end = epoch_micros(now)
    length = range_length(label) // dt.timedelta(microseconds=1)
    start = end - length
    distance = F.abs(F.unix_micros(c) * F.lit(2) - F.lit(start + end))
    return F.coalesce(distance <= F.lit(length), F.lit(False))


def _floor_to(ts: Column | str, unit_us: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def minute_bucket(ts: Column | str = "ts") -> Column:
    """The timestamp floored to its UTC minute."""
    return _floor_to(ts, _MINUTE_US)


def hour_bucket(ts: Column | str = "ts") -> Column:
    """The timestamp floored to its UTC hour."""
    return _floor_to(ts, _HOUR_US)


def time_cell(ts: Column | str, length: dt.timedelta) -> Column:
    """The start of the cell of ``length`` that holds a timestamp; cells count from the epoch."""
    return _floor_to(ts, length // dt.timedelta(microseconds=1))


def utc_day(ts: Column | str = "ts") -> Column:
    """The UTC calendar day of a timestamp, used to partition written tables."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
