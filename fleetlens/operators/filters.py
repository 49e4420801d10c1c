"""Row filters of the dashboard: time window, severity, hosts and searches.

A filter given as ``None`` (or, where noted, empty) is not applied, so the
plan carries no predicate for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import search_regex
from fleetlens.functions.times import in_range, in_window

# Severity presets: syslog codes 0 (Emergency) to 7 (Debug), lower is more
# severe. 'critical' and 'errors' are the same set under two names.
SEVERITY_PRESETS: dict[str, list[int] | None] = {
    "all": None,
    "critical": [0, 1, 2, 3],
    "errors": [0, 1, 2, 3],
    "warning": [0, 1, 2, 3, 4],
    "notice": [0, 1, 2, 3, 4, 5],
}

# The eight standard severity names, most severe first.
SEVERITY_NAMES = [
    "Emergency",
    "Alert",
    "Critical",
    "Error",
    "Warning",
    "Notice",
    "Informational",
    "Debug",
]

ERROR_MAX_CODE = 3


def severity_codes(preset: str | Sequence[int] | None) -> list[int] | None:
    """Codes of a preset name, or the codes given; None means no filter."""
    if preset is None:
        return None
    if isinstance(preset, str):
        if preset not in SEVERITY_PRESETS:
            raise ValueError(f"unknown severity preset {preset!r}; one of {sorted(SEVERITY_PRESETS)}")
        return SEVERITY_PRESETS[preset]
    return list(preset)


def time_window(
    df: DataFrame,
    now: str | dt.datetime,
    range_label: str | dt.timedelta = "24h",
    col: str = "ts",
    parsed: bool = False,
) -> DataFrame:
    """Rows with ``now - range <= ts <= now``; later rows and null times drop out.

    For a stored timestamp the test is two comparisons Parquet can push
    down. Pass ``parsed=True`` when ``ts`` is parsed from document text in
    the same plan, so the parse runs once per row for the whole test.
    """
    test = in_window(col, now, range_label) if parsed else in_range(col, now, range_label)
    return df.where(test)


def severity_in(df: DataFrame, preset: str | Sequence[int] | None) -> DataFrame:
    """Rows whose severity code is in the preset; empty or None keeps all."""
    codes = severity_codes(preset)
    if not codes:
        return df
    return df.where(F.col("severity_code").isin(codes))


def is_error(code_col: str = "severity_code") -> F.Column:
    """Severity code 0 to 3; a null code is not an error."""
    return F.coalesce(F.col(code_col) <= ERROR_MAX_CODE, F.lit(False))


def host_in(df: DataFrame, hosts: Sequence[str] | None, empty_means_all: bool = True) -> DataFrame:
    """Rows of the chosen hosts, compared exactly.

    ``None`` keeps all hosts. An empty choice keeps all hosts when
    ``empty_means_all`` (the syslog page) and none otherwise (the trend charts).
    """
    if hosts is None:
        return df
    hosts = list(hosts)
    if not hosts:
        return df if empty_means_all else df.where(F.lit(False))
    return df.where(F.col("hostname").isin(hosts))


def message_search(df: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose message matches the pattern, ignoring case; blank keeps all."""
    if not pattern:
        return df
    return df.where(search_regex("message", pattern))


def hostname_search(df: DataFrame, keyword: str | None) -> DataFrame:
    """Rows whose hostname matches the keyword, ignoring case; blank keeps all."""
    if not keyword:
        return df
    return df.where(search_regex("hostname", keyword))


def root_mount(df: DataFrame) -> DataFrame:
    """Samples of the root filesystem: mount point exactly '/'."""
    return df.where(F.col("fs_mount") == "/")
