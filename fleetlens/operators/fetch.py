"""The dashboard's fetch: the rows a page asks the store for.

A page fetches the rows of a trailing range, optionally only some severity
codes, optionally capped to the newest ``limit``. Filters chosen on the page
afterwards (hosts, keyword, message, mount) run on the fetched rows, so with
a cap they see only the newest rows; without a cap (the default) they see
the whole range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlens.operators.filters import severity_in, time_window
from fleetlens.operators.ranking import newest


def fetch_syslog(
    rows: DataFrame,
    now: str | dt.datetime,
    range_label: str | dt.timedelta = "15m",
    severity: str | Sequence[int] | None = None,
    limit: int | None = None,
    parsed: bool = False,
) -> DataFrame:
    """Syslog rows of the range and severity preset, capped to the newest ``limit``.

    ``parsed`` as in ``filters.time_window``.
    """
    fetched = severity_in(time_window(rows, now, range_label, parsed=parsed), severity)
    return fetched if limit is None else newest(fetched, limit).drop("rk")


def fetch_metrics(
    rows: DataFrame,
    now: str | dt.datetime,
    range_label: str | dt.timedelta = "15m",
    limit: int | None = None,
    parsed: bool = False,
) -> DataFrame:
    """Metric samples of the range, capped to the newest ``limit``."""
    fetched = time_window(rows, now, range_label, parsed=parsed)
    return fetched if limit is None else newest(fetched, limit).drop("rk")
