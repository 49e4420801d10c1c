"""Column expressions shared by the operators; all run inside the JVM."""

from fleetlens.functions.numbers import format_last_seen, to_percent
from fleetlens.functions.text import (
    contains_ci,
    failed_password,
    accepted_login,
    normalize_ip,
    search_regex,
)
from fleetlens.functions.times import (
    RANGES,
    epoch_micros,
    hour_bucket,
    in_range,
    in_window,
    instant,
    minute_bucket,
    parse_iso_instant,
    range_length,
    utc_day,
    window_start,
)

__all__ = [
    "RANGES",
    "accepted_login",
    "contains_ci",
    "epoch_micros",
    "failed_password",
    "format_last_seen",
    "hour_bucket",
    "in_range",
    "in_window",
    "instant",
    "minute_bucket",
    "normalize_ip",
    "parse_iso_instant",
    "range_length",
    "search_regex",
    "to_percent",
    "utc_day",
    "window_start",
]
