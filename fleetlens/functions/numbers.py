"""Number and time formatting for the health board."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_percent(fraction: Column | str) -> Column:
    """A fraction as a percent with one decimal, null shown as 0.

    Rounds half to even on the scaled value (12.25 gives 12.2), the same
    arithmetic as scaling by 10, rounding to the nearest integer and dividing.
    """
    c = F.col(fraction) if isinstance(fraction, str) else fraction
    pct = F.coalesce(c * F.lit(100.0), F.lit(0.0))
    return F.rint(pct * F.lit(10.0)) / F.lit(10.0)


def format_last_seen(ts: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session zone; 'N/A' for a null one."""
    c = F.col(ts) if isinstance(ts, str) else ts
    utc_wall = F.to_utc_timestamp(c, F.current_timezone())
    return F.coalesce(F.date_format(utc_wall, "yyyy-MM-dd HH:mm:ss"), F.lit("N/A"))
