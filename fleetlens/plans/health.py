"""Health page reports: the host board, its statistics and the trend series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import health, spans, syslog as page, trends
from fleetlens.operators.ranking import newest
from fleetlens.plans.common import DEFAULT_RANGE, REPORT_NOW, SQL_NOW, metrics, metrics_window, sql_window, with_metrics
from fleetlens.plans.outputs import write_table
from fleetlens.session import scratch_path

METRICS_CAP = 3000
THRESHOLD = 75.0
CHOSEN_HOSTS = ["edge-vyos-01", "db-01", "mail-01.corp.example"]


def host_health(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, threshold: float = THRESHOLD
) -> DataFrame:
    """The per-host health board with over-threshold flags."""
    return health.host_health(metrics_window(spark, tables, now, range_label), threshold)


def metrics_newest_n(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, n: int = METRICS_CAP
) -> DataFrame:
    """The newest ``n`` samples of the range: the health page's row cap."""
    rows = newest(metrics_window(spark, tables, now, range_label), n)
    return rows.select(
        F.col("rk").cast("int").alias("rk"),
        "doc_id",
        "ts",
        "hostname",
        "host_ip",
        "cpu_pct",
        "mem_used_pct",
        "fs_used_pct",
        "fs_mount",
    )


def host_health_capped(
    spark: SparkSession,
    tables: str,
    now=REPORT_NOW,
    range_label=DEFAULT_RANGE,
    cap: int = METRICS_CAP,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The health board over only the newest ``cap`` samples, as the dashboard shows it."""
    capped = newest(metrics_window(spark, tables, now, range_label), cap)
    return health.host_health(capped, threshold)


def host_stats(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Raw per-host statistics behind the board, missing means kept null."""
    return health.host_stats(metrics_window(spark, tables, now, range_label))


def latest_root_disk(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Per host, the newest root-filesystem sample and its use."""
    return health.latest_root_disk(metrics_window(spark, tables, now, range_label))


def health_flag_summary(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, threshold: float = THRESHOLD
) -> DataFrame:
    """Hosts on the board and how many are flagged for CPU, memory or disk."""
    return health.flag_summary(host_health(spark, tables, now, range_label, threshold))


def root_disk_forecast(spark: SparkSession, tables: str, now=REPORT_NOW, threshold: float = THRESHOLD) -> DataFrame:
    """How fast each host's root disk fills, and in how many days it is flagged and full."""
    return health.disk_forecast(metrics(spark, tables), now, threshold)


def health_alert_episodes(spark: SparkSession, tables: str, now=REPORT_NOW, threshold: float = THRESHOLD) -> DataFrame:
    """When each host's CPU, memory or root disk was over the threshold, how high it rose and when it recovered."""
    return spans.alert_episodes(metrics(spark, tables), now, threshold)


def cpu_trend(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, hosts=None) -> DataFrame:
    """Mean CPU percent per minute and host."""
    return trends.cpu_trend(metrics_window(spark, tables, now, range_label), hosts)


def memory_trend(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, hosts=None) -> DataFrame:
    """Mean memory percent per minute and host."""
    return trends.memory_trend(metrics_window(spark, tables, now, range_label), hosts)


def cpu_trend_selected_hosts(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, hosts=tuple(CHOSEN_HOSTS)
) -> DataFrame:
    """The CPU series of the chosen hosts; an empty choice shows nothing, None all hosts."""
    return trends.cpu_trend(metrics_window(spark, tables, now, range_label), hosts)


def cpu_trend_wide_all_hosts(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """The CPU series with one column per host present, as the page charts it."""
    return trends.wide_series(cpu_trend(spark, tables, now, range_label), "cpu_pct")


def resource_trends(
    spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE, hosts=None, out_dir=None
) -> DataFrame:
    """CPU and memory series in one long table, written by day and read back."""
    series = trends.resource_trends(metrics_window(spark, tables, now, range_label), hosts)
    out = out_dir or scratch_path(spark, "resource_trends")
    write_table(series, out, by_day="time_bucket")
    return spark.read.schema(series.schema).parquet(out).select(series.columns)


def metrics_host_list(spark: SparkSession, tables: str, now=REPORT_NOW, range_label=DEFAULT_RANGE) -> DataFrame:
    """Sorted distinct hosts that sent samples: the trend host picker."""
    return page.host_list(metrics_window(spark, tables, now, range_label)).select("pos", "hostname")


# Reference SQL (DuckDB) over the stored tables, for the reports above.

_W = sql_window()


def _board_sql(source: str) -> str:
    def pct(x):
        return f"round_even(coalesce({x} * 100.0, 0.0) * 10.0, 0) / 10.0"

    return f"""
SELECT hostname, host_ip, last_seen, strftime(last_seen, '%Y-%m-%d %H:%M:%S') AS last_seen_text,
       {pct('cpu')} AS cpu_pct, {pct('mem')} AS mem_used_pct, {pct('disk')} AS root_disk_pct,
       {pct('cpu')} > {THRESHOLD} AS cpu_flag, {pct('mem')} > {THRESHOLD} AS mem_flag,
       {pct('disk')} > {THRESHOLD} AS disk_flag
FROM (SELECT hostname,
             arg_max(host_ip, (ts, doc_id, index_name)) FILTER (WHERE host_ip IS NOT NULL) AS host_ip,
             max(ts) AS last_seen, avg(cpu_pct) AS cpu, avg(mem_used_pct) AS mem,
             arg_max_null(fs_used_pct, (ts, doc_id, index_name)) FILTER (WHERE fs_mount = '/') AS disk
      FROM {source} WHERE hostname IS NOT NULL GROUP BY hostname)"""


HOST_HEALTH_SQL = with_metrics(f", w AS (SELECT * FROM m WHERE {_W})" + _board_sql("w"))

_CAPPED = f"SELECT * FROM m WHERE {_W} ORDER BY ts DESC, doc_id DESC, index_name DESC LIMIT {METRICS_CAP}"

HOST_HEALTH_CAPPED_SQL = with_metrics(f", w AS ({_CAPPED})" + _board_sql("w"))

METRICS_NEWEST_N_SQL = with_metrics(f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC, doc_id DESC, index_name DESC) AS INTEGER) AS rk,
       doc_id, ts, hostname, host_ip, cpu_pct, mem_used_pct, fs_used_pct, fs_mount
FROM ({_CAPPED})""")

HOST_STATS_SQL = with_metrics(f"""
SELECT hostname, count(*) AS samples, max(ts) AS last_seen, avg(cpu_pct) AS cpu_mean, avg(mem_used_pct) AS mem_mean,
       count(cpu_pct) AS cpu_samples, count(mem_used_pct) AS mem_samples
FROM m WHERE {_W} AND hostname IS NOT NULL GROUP BY hostname""")

LATEST_ROOT_DISK_SQL = with_metrics(f"""
SELECT hostname, r.ts AS ts, r.doc_id AS doc_id, r.fs_used_pct AS fs_used_pct
FROM (SELECT hostname,
             arg_max_null({{'ts': ts, 'doc_id': doc_id, 'fs_used_pct': fs_used_pct}}, (ts, doc_id, index_name)) AS r
      FROM m WHERE {_W} AND hostname IS NOT NULL AND fs_mount = '/' GROUP BY hostname)""")

HEALTH_FLAG_SUMMARY_SQL = with_metrics(
    f", w AS (SELECT * FROM m WHERE {_W}), b AS ({_board_sql('w')})"
    + """
SELECT count(*) AS hosts, count_if(cpu_flag) AS cpu_flagged, count_if(mem_flag) AS mem_flagged,
       count_if(disk_flag) AS disk_flagged, count_if(cpu_flag OR mem_flag OR disk_flag) AS any_flagged FROM b"""
)


def _trend_sql(col: str, extra: str = "") -> str:
    return f"""
SELECT date_trunc('minute', ts) AS time_bucket, hostname, avg({col}) * 100.0 AS {col}, count(*) AS samples
FROM m WHERE {_W} AND hostname IS NOT NULL AND {col} IS NOT NULL {extra} GROUP BY 1, 2"""


CPU_TREND_SQL = with_metrics(_trend_sql("cpu_pct"))
MEMORY_TREND_SQL = with_metrics(_trend_sql("mem_used_pct"))
CPU_TREND_SELECTED_HOSTS_SQL = with_metrics(
    _trend_sql("cpu_pct", "AND hostname IN (" + ", ".join(f"'{h}'" for h in CHOSEN_HOSTS) + ")")
)

RESOURCE_TRENDS_SQL = with_metrics(f"""
SELECT time_bucket, hostname, 'cpu' AS measure, cpu_pct AS value_pct, samples FROM ({_trend_sql('cpu_pct')})
UNION ALL
SELECT time_bucket, hostname, 'memory', mem_used_pct, samples FROM ({_trend_sql('mem_used_pct')})""")

METRICS_HOST_LIST_SQL = with_metrics(f"""
SELECT CAST(row_number() OVER (ORDER BY hostname) AS INTEGER) AS pos, hostname
FROM (SELECT DISTINCT hostname FROM m WHERE {_W} AND hostname IS NOT NULL)""")

ROOT_DISK_FORECAST_SQL = with_metrics(f"""
, p AS (SELECT *, fs_used_pct * 100.0 AS pct, (epoch_us(ts) - epoch_us({SQL_NOW})) / 86400e6 AS day
        FROM m WHERE ts <= {SQL_NOW} AND hostname IS NOT NULL AND fs_mount = '/' AND fs_used_pct IS NOT NULL)
, l AS (SELECT hostname, count(*) AS samples, arg_max(pct, (ts, doc_id, index_name)) AS used_pct,
               CASE WHEN min(ts) < max(ts) THEN regr_slope(pct, day) END AS slope, avg(pct) AS y, avg(day) AS x
        FROM p GROUP BY hostname)
, n AS (SELECT *, y - slope * x AS today FROM l)
SELECT hostname, samples, used_pct, round(slope, 6) AS growth_pct_per_day,
       CASE WHEN today >= 75 THEN 0.0 WHEN slope > 0 AND (75 - today) / slope <= 365 THEN (75 - today) / slope END AS days_to_flag,
       CASE WHEN today >= 100 THEN 0.0 WHEN slope > 0 AND (100 - today) / slope <= 365 THEN (100 - today) / slope END AS days_to_full
FROM n""")

HEALTH_ALERT_EPISODES_SQL = with_metrics(f"""
, v AS (SELECT hostname, ts, 'cpu' AS measure, cpu_pct AS value FROM m UNION ALL SELECT hostname, ts, 'memory', mem_used_pct FROM m
        UNION ALL SELECT hostname, ts, 'disk', fs_used_pct FROM m WHERE fs_mount = '/')
, r AS (SELECT hostname, measure, ts, max(value) AS value, round_even(max(value) * 100.0 * 10.0, 0) / 10.0 > 75 AS over
        FROM v WHERE value IS NOT NULL AND hostname IS NOT NULL AND ts <= {SQL_NOW} GROUP BY ALL)
, n AS (SELECT *, lead(ts) OVER w AS following, row_number() OVER w - row_number() OVER (PARTITION BY hostname, measure, over ORDER BY ts) AS run
        FROM r WINDOW w AS (PARTITION BY hostname, measure ORDER BY ts))
SELECT hostname, measure, min(ts) AS started_at, max(ts) AS last_over_at, arg_max_null(following, ts) AS cleared_at,
       count(*) AS readings, max(value) * 100.0 AS peak_pct
FROM n WHERE over GROUP BY hostname, measure, run""")
