"""Every report with reference SQL equals that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from fleetlens.plans import devices, fleet, health, ingest, jobs, security, streams, syslog_page
from tests.compare import diff, duckdb_rows, same_rows, spark_rows

CASES = [
    (ingest, "syslog_ingest", "SYSLOG_INGEST_SQL"),
    (ingest, "syslog_quarantine", "SYSLOG_QUARANTINE_SQL"),
    (ingest, "metrics_ingest", "METRICS_INGEST_SQL"),
    (ingest, "metrics_quarantine", "METRICS_QUARANTINE_SQL"),
    (ingest, "feed_ingest", "FEED_INGEST_SQL"),
    (ingest, "feed_quarantine", "FEED_QUARANTINE_SQL"),
    (ingest, "syslog_upsert", "SYSLOG_UPSERT_SQL"),
    (security, "ssh_failure_count", "SSH_FAILURE_COUNT_SQL"),
    (security, "ssh_recent_failures", "SSH_RECENT_FAILURES_SQL"),
    (security, "top_failed_hosts", "TOP_FAILED_HOSTS_SQL"),
    (security, "failures_by_host", "FAILURES_BY_HOST_SQL"),
    (security, "top_failed_hosts_capped", "TOP_FAILED_HOSTS_CAPPED_SQL"),
    (security, "failures_by_minute", "FAILURES_BY_MINUTE_SQL"),
    (security, "failures_by_range", "FAILURES_BY_RANGE_SQL"),
    (security, "ssh_accepted_logins", "SSH_ACCEPTED_LOGINS_SQL"),
    (security, "ssh_attack_sources", "SSH_ATTACK_SOURCES_SQL"),
    (security, "ssh_logins_after_failures", "SSH_LOGINS_AFTER_FAILURES_SQL"),
    (security, "approx_top_failed_hosts", "APPROX_TOP_FAILED_HOSTS_SQL"),
    (syslog_page, "syslog_counts", "SYSLOG_COUNTS_SQL"),
    (syslog_page, "syslog_counts_by_range", "SYSLOG_COUNTS_BY_RANGE_SQL"),
    (syslog_page, "syslog_counts_from_flat", "SYSLOG_COUNTS_FROM_FLAT_SQL"),
    (syslog_page, "syslog_newest_n", "SYSLOG_NEWEST_N_SQL"),
    (syslog_page, "syslog_counts_capped", "SYSLOG_COUNTS_CAPPED_SQL"),
    (syslog_page, "syslog_window_scan", "SYSLOG_WINDOW_SCAN_SQL"),
    (syslog_page, "syslog_severity_by_minute", "SYSLOG_SEVERITY_BY_MINUTE_SQL"),
    (syslog_page, "syslog_severity_pivot", "SYSLOG_SEVERITY_PIVOT_SQL"),
    (syslog_page, "syslog_severity_mix", "SYSLOG_SEVERITY_MIX_SQL"),
    (syslog_page, "syslog_event_details", "SYSLOG_EVENT_DETAILS_SQL"),
    (syslog_page, "syslog_host_list", "SYSLOG_HOST_LIST_SQL"),
    (syslog_page, "syslog_message_search", "SYSLOG_MESSAGE_SEARCH_SQL"),
    (syslog_page, "syslog_unicode_search", "SYSLOG_UNICODE_SEARCH_SQL"),
    (syslog_page, "syslog_filtered_overview", "SYSLOG_FILTERED_OVERVIEW_SQL"),
    (syslog_page, "log_patterns", "LOG_PATTERNS_SQL"),
    (syslog_page, "errors_by_host", "ERRORS_BY_HOST_SQL"),
    (syslog_page, "severity_mix_by_host", "SEVERITY_MIX_BY_HOST_SQL"),
    (devices, "device_counts", "DEVICE_COUNTS_SQL"),
    (devices, "device_counts_capped", "DEVICE_COUNTS_CAPPED_SQL"),
    (devices, "device_severity_by_minute", "DEVICE_SEVERITY_BY_MINUTE_SQL"),
    (devices, "device_severity_pivot", "DEVICE_SEVERITY_PIVOT_SQL"),
    (devices, "device_severity_mix", "DEVICE_SEVERITY_MIX_SQL"),
    (devices, "device_event_details", "DEVICE_EVENT_DETAILS_SQL"),
    (devices, "device_error_search", "DEVICE_ERROR_SEARCH_SQL"),
    (devices, "device_events_by_host", "DEVICE_EVENTS_BY_HOST_SQL"),
    (devices, "device_firewall_hits", "DEVICE_FIREWALL_HITS_SQL"),
    (devices, "device_link_down_by_host", "DEVICE_LINK_DOWN_BY_HOST_SQL"),
    (devices, "device_link_flaps", "DEVICE_LINK_FLAPS_SQL"),
    (health, "host_health", "HOST_HEALTH_SQL"),
    (health, "host_health_capped", "HOST_HEALTH_CAPPED_SQL"),
    (health, "metrics_newest_n", "METRICS_NEWEST_N_SQL"),
    (health, "host_stats", "HOST_STATS_SQL"),
    (health, "latest_root_disk", "LATEST_ROOT_DISK_SQL"),
    (health, "health_flag_summary", "HEALTH_FLAG_SUMMARY_SQL"),
    (health, "root_disk_forecast", "ROOT_DISK_FORECAST_SQL"),
    (health, "health_alert_episodes", "HEALTH_ALERT_EPISODES_SQL"),
    (fleet, "host_silent_spans", "HOST_SILENT_SPANS_SQL"),
    (fleet, "error_host_state", "ERROR_HOST_STATE_SQL"),
    (fleet, "host_inventory", "HOST_INVENTORY_SQL"),
    (fleet, "intake_quality", "INTAKE_QUALITY_SQL"),
    (fleet, "error_surges", "ERROR_SURGES_SQL"),
    (fleet, "host_hourly_history", "HOST_HOURLY_HISTORY_SQL"),
    (health, "cpu_trend", "CPU_TREND_SQL"),
    (health, "memory_trend", "MEMORY_TREND_SQL"),
    (health, "cpu_trend_selected_hosts", "CPU_TREND_SELECTED_HOSTS_SQL"),
    (health, "resource_trends", "RESOURCE_TRENDS_SQL"),
    (health, "metrics_host_list", "METRICS_HOST_LIST_SQL"),
    (jobs, "ssh_failures_job", "SSH_FAILURES_JOB_SQL"),
    (jobs, "syslog_overview_job", "SYSLOG_OVERVIEW_JOB_SQL"),
    (jobs, "device_overview_job", "DEVICE_OVERVIEW_JOB_SQL"),
    (streams, "feed_stream_ingest", "FEED_STREAM_INGEST_SQL"),
    (streams, "syslog_stream_ingest", "SYSLOG_STREAM_INGEST_SQL"),
    (streams, "metrics_stream_ingest", "METRICS_STREAM_INGEST_SQL"),
    (streams, "severity_minute_stream", "SEVERITY_MINUTE_STREAM_SQL"),
    (streams, "failed_login_stream", "FAILED_LOGIN_STREAM_SQL"),
    (streams, "host_last_seen_stream", "HOST_LAST_SEEN_STREAM_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,report,sql", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, data_dir, scale, module, report, sql):
    folder = os.path.join(data_dir, scale)
    cols, rows = spark_rows(getattr(module, report)(spark, folder))
    want_cols, want_rows = duckdb_rows(getattr(module, sql), folder)
    assert cols == want_cols
    assert same_rows(rows, want_rows), diff(rows, want_rows)
