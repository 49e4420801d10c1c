"""Network-device page reports: hosts whose name matches a keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import devices, syslog as page
from fleetlens.operators.devices import DEVICE_KEYWORD, device_rows
from fleetlens.operators.filters import SEVERITY_NAMES, message_search, severity_in
from fleetlens.operators.ranking import newest
from fleetlens.plans.common import DEFAULT_RANGE, REPORT_NOW, sql_window, syslog, syslog_window, with_syslog

SYSLOG_CAP = 2000
ERROR_PATTERN = "link down|bgp"
LINK_DOWN = "link down"


def _devices(spark, tables, now, range_label, keyword):
    return device_rows(syslog_window(spark, tables, now, range_label), keyword)


def device_counts(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, keyword=DEVICE_KEYWORD
) -> DataFrame:
    """Device events and distinct device hosts in the range."""
    return devices.device_counts(_devices(spark, tables, now, range_label, keyword))


def device_counts_capped(
    spark: SparkSession,
    tables: str,
    now=REPORT_NOW,
    range_label=DEFAULT_RANGE,
    keyword=DEVICE_KEYWORD,
    cap: int = SYSLOG_CAP,
) -> DataFrame:
    """Device counts over only the newest ``cap`` rows, keyword applied after."""
    capped = newest(syslog_window(spark, tables, now, range_label), cap)
    return devices.device_counts(device_rows(capped, keyword))


def device_firewall_hits(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, keyword=DEVICE_KEYWORD
) -> DataFrame:
    """Packets that device firewalls logged, per source address, protocol and destination port."""
    return devices.firewall_hits(_devices(spark, tables, now, range_label, keyword))


def device_severity_by_minute(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, keyword=DEVICE_KEYWORD
) -> DataFrame:
    """Device events per minute and severity name."""
    return page.severity_by_minute(_devices(spark, tables, now, range_label, keyword))


def device_severity_pivot(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, keyword=DEVICE_KEYWORD
) -> DataFrame:
    """Device events per minute with one column per standard severity name."""
    return page.severity_pivot(_devices(spark, tables, now, range_label, keyword), SEVERITY_NAMES)


def device_severity_mix(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, keyword=DEVICE_KEYWORD
) -> DataFrame:
    """Device events and share per severity name."""
    return page.severity_mix(_devices(spark, tables, now, range_label, keyword))


def device_event_details(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, keyword=DEVICE_KEYWORD
) -> DataFrame:
    """Device events, newest first and numbered."""
    return page.event_details(_devices(spark, tables, now, range_label, keyword))


def device_error_search(
    spark: SparkSession,
    tables: str,
    now=REPORT_NOW,
    range_label=DEFAULT_RANGE,
    keyword=DEVICE_KEYWORD,
    preset="errors",
    pattern: str = ERROR_PATTERN,
) -> DataFrame:
    """Device events of a severity preset matching a message search."""
    rows = message_search(severity_in(_devices(spark, tables, now, range_label, keyword), preset), pattern)
    return devices.errors_by_device_and_severity(rows)


def device_events_by_host(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, keyword=DEVICE_KEYWORD
) -> DataFrame:
    """Per device: events, error events and share of all device events."""
    return devices.events_by_device(_devices(spark, tables, now, range_label, keyword))


def device_link_down_by_host(spark: SparkSession, tables: str, keyword=DEVICE_KEYWORD) -> DataFrame:
    """Per device over the whole stored span: link-down events, first and last."""
    return devices.link_down_by_device(device_rows(syslog(spark, tables), keyword), LINK_DOWN)


def device_link_flaps(spark: SparkSession, tables: str, keyword=DEVICE_KEYWORD) -> DataFrame:
    """Per device, interface and hour over the whole stored span: link downs,
    link ups and complete down/up cycles, to rank flapping links."""
    return devices.link_flaps(device_rows(syslog(spark, tables), keyword))


# Reference SQL (DuckDB) over the stored tables, for the reports above.

_DEV = f"{sql_window()} AND regexp_matches(hostname, '{DEVICE_KEYWORD}', 'i')"

DEVICE_COUNTS_SQL = with_syslog(f"SELECT count(*) AS events, count(DISTINCT hostname) AS hosts FROM s WHERE {_DEV}")

DEVICE_COUNTS_CAPPED_SQL = with_syslog(f"""
SELECT count(*) AS events, count(DISTINCT hostname) AS hosts
FROM (SELECT * FROM s WHERE {sql_window()} ORDER BY ts DESC, doc_id DESC, index_name DESC LIMIT {SYSLOG_CAP})
WHERE regexp_matches(hostname, '{DEVICE_KEYWORD}', 'i')""")

DEVICE_SEVERITY_BY_MINUTE_SQL = with_syslog(f"""
SELECT date_trunc('minute', ts) AS time_bucket, severity_name, count(*) AS events
FROM s WHERE {_DEV} AND severity_name IS NOT NULL GROUP BY 1, 2""")

DEVICE_SEVERITY_PIVOT_SQL = with_syslog(
    "SELECT date_trunc('minute', ts) AS time_bucket, "
    + ", ".join(f"count_if(severity_name = '{n}') AS \"{n}\"" for n in SEVERITY_NAMES)
    + f" FROM s WHERE {_DEV} AND severity_name IS NOT NULL GROUP BY 1"
)

DEVICE_SEVERITY_MIX_SQL = with_syslog(f"""
SELECT severity_name, events, events / sum(events) OVER () AS share
FROM (SELECT severity_name, count(*) AS events FROM s WHERE {_DEV} AND severity_name IS NOT NULL GROUP BY 1)""")

DEVICE_EVENT_DETAILS_SQL = with_syslog(f"""
SELECT row_number() OVER (ORDER BY ts DESC, doc_id DESC, index_name DESC) AS rk,
       ts, hostname, severity_name, message, doc_id
FROM s WHERE {_DEV}""")

DEVICE_ERROR_SEARCH_SQL = with_syslog(f"""
SELECT hostname, severity_name, count(*) AS events FROM s
WHERE {_DEV} AND severity_code IN (0, 1, 2, 3) AND regexp_matches(message, '{ERROR_PATTERN}', 'i')
GROUP BY 1, 2""")

DEVICE_EVENTS_BY_HOST_SQL = with_syslog(f"""
SELECT hostname, events, errors, events / sum(events) OVER () AS share
FROM (SELECT hostname, count(*) AS events, count_if(coalesce(severity_code <= 3, false)) AS errors
      FROM s WHERE {_DEV} GROUP BY 1)""")

DEVICE_LINK_DOWN_BY_HOST_SQL = with_syslog(f"""
SELECT hostname, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts FROM s
WHERE regexp_matches(hostname, '{DEVICE_KEYWORD}', 'i') AND regexp_matches(message, '{LINK_DOWN}', 'i')
GROUP BY 1""")

DEVICE_LINK_FLAPS_SQL = with_syslog(f"""
, links AS (
  SELECT hostname, lower(regexp_extract(message, '(?i)\\b(eth[0-9]+)\\b', 1)) AS interface,
         ts, doc_id, index_name, regexp_matches(message, 'link down', 'i') AS down
  FROM s
  WHERE regexp_matches(hostname, '{DEVICE_KEYWORD}', 'i') AND regexp_matches(message, 'link (down|up)', 'i')),
ordered AS (
  SELECT *, lag(down, 1, false) OVER (PARTITION BY hostname, interface ORDER BY ts, doc_id, index_name) AS after_down
  FROM links WHERE interface <> '')
SELECT hostname, interface, date_trunc('hour', ts) AS hour, count_if(down) AS downs, count_if(NOT down) AS ups,
       count_if(NOT down AND after_down) AS flaps
FROM ordered GROUP BY 1, 2, 3""")


def _field_sql(name: str) -> str:
    words = "regexp_split_to_array(message, '[ \\t\\r\\n]')"
    return f"nullif(substr(list_filter({words}, lambda w: starts_with(w, '{name}='))[1], {len(name) + 2}), '')"


DEVICE_FIREWALL_HITS_SQL = with_syslog(f"""
, h AS (SELECT {_field_sql('SRC')} AS source, {_field_sql('PROTO')} AS protocol, {_field_sql('DPT')} AS dpt, hostname, ts
        FROM s WHERE {sql_window()} AND regexp_matches(hostname, 'vyos', 'i'))
SELECT source, protocol, CASE WHEN regexp_full_match(dpt, '[0-9]+') AND try_cast(dpt AS HUGEINT) <= 65535 THEN CAST(dpt AS INTEGER) END AS port,
       count(*) AS packets, count(DISTINCT hostname) AS devices, min(ts) AS first_ts, max(ts) AS last_ts
FROM h WHERE source IS NOT NULL GROUP BY 1, 2, 3""")
