"""Page jobs write every output, also for an empty window; readers and zones."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from fleetlens.functions.numbers import format_last_seen
from fleetlens.operators import ingest
from fleetlens.plans import jobs
from fleetlens.plans.common import syslog, metrics
from fleetlens.sources.tables import read_syslog_json
from fleetlens.streaming import feed as feed_jobs
from tests.rows import syslog_doc, syslog_docs


def test_ssh_job_writes_outputs_and_empty_window_keeps_schema(spark, data_dir, workdir):
    rows = syslog(spark, os.path.join(data_dir, "sf0.001"))
    out = os.path.join(workdir, "full")
    summary = jobs.run_ssh_failures(rows, out).first()
    recent = spark.read.parquet(os.path.join(out, "recent_failures"))
    top = spark.read.parquet(os.path.join(out, "top_failed_hosts"))
    assert recent.count() == summary.failures
    assert top.orderBy("rk").first().hostname == summary.top_hostname

    empty_out = os.path.join(workdir, "empty")
    summary = jobs.run_ssh_failures(rows, empty_out, now="2030-01-01T00:00:00Z").first()
    assert (summary.failures, summary.failing_hosts, summary.top_hostname) == (0, 0, None)
    recent = spark.read.parquet(os.path.join(empty_out, "recent_failures"))
    assert recent.count() == 0 and recent.columns == ["rk", "ts", "hostname", "message", "doc_id"]
    assert spark.read.parquet(os.path.join(empty_out, "top_failed_hosts")).columns == ["rk", "hostname", "failures"]


def test_syslog_job_lists_hosts_before_filters_and_caps_first(spark, data_dir, workdir):
    rows = syslog(spark, os.path.join(data_dir, "sf0.01"))
    out = os.path.join(workdir, "s")
    summary = jobs.run_syslog_overview(rows, out, range_label="24h", hosts=["web-01"], message="timed out", limit=500).first()
    choices = spark.read.parquet(os.path.join(out, "host_choices"))
    assert choices.count() > 1
    details = spark.read.parquet(os.path.join(out, "event_details"))
    assert details.count() == summary.total
    assert details.select(F.countDistinct("hostname")).first()[0] <= 1


def test_health_job_writes_board_and_series_by_day(spark, data_dir, workdir):
    board = jobs.run_host_health(metrics(spark, os.path.join(data_dir, "sf0.01")), workdir, range_label="24h", hosts=["db-01"])
    assert board.count() > 0
    series = spark.read.parquet(os.path.join(workdir, "resource_trends"))
    assert "day" in series.columns
    assert {r.hostname for r in series.select("hostname").distinct().collect()} == {"db-01"}


def test_last_seen_text_is_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2026-03-07T23:59:58Z",)], "s string")
        text = df.select(format_last_seen(F.col("s").try_cast("timestamp")).alias("t")).first().t
        assert text == "2026-03-07 23:59:58"
        docs = syslog_docs(spark, [syslog_doc(1, "2026-03-07T23:30:10Z")])
        from fleetlens.functions.times import minute_bucket

        bucket = ingest.syslog_rows(docs).select(F.date_format(minute_bucket("ts"), "HH:mm:ss").alias("b")).first().b
        assert bucket == "15:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_json_lines_documents_read_like_stored_ones(spark, workdir):
    # Two made-up documents as a search store would hold them.
    docs = [
        {"@timestamp": "2026-03-07T23:50:01.120Z", "message": "Failed password for root",
         "host": {"hostname": "srv-4", "ip": "10.0.0.4"}, "log": {"syslog": {"severity": {"code": 3, "name": "Error"}}}},
        {"@timestamp": "2026-03-08T06:51:00+07:00", "message": "Interface eth0 link down",
         "host": {"hostname": "edge-VyOS", "ip": ["10.0.0.3", "fe80::3"]}, "log": None},
    ]
    path = os.path.join(workdir, "syslog-2026.03.07.json")
    with open(path, "w") as f:
        for d in docs:
            f.write(json.dumps(d) + "\n")
    rows = {r.hostname: r for r in ingest.syslog_rows(read_syslog_json(spark, path)).collect()}
    assert rows["srv-4"].severity_code == 3 and rows["srv-4"].index_name == "syslog-2026.03.07"
    assert rows["edge-VyOS"].host_ip == "10.0.0.3,fe80::3" and rows["edge-VyOS"].severity_name is None
    assert rows["edge-VyOS"].ts.replace(tzinfo=None).isoformat() == "2026-03-07T23:51:00"


def test_stream_without_bad_lines_reads_empty_quarantine(spark, data_dir, workdir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "syslog_feed.parquet"))
    good = ingest.parse_feed(feed).where(F.col("reason").isNull()).select(*feed.columns)
    inbox = os.path.join(workdir, "inbox")
    good.coalesce(1).write.parquet(inbox)
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    q = feed_jobs.start_feed_ingest(spark, inbox, out, ck)
    q.awaitTermination()
    assert feed_jobs.feed_ingest_quarantine(spark, out).count() == 0
    assert feed_jobs.feed_ingest_rows(spark, out).count() == good.count()


def test_one_pass_ingest_splits_rows_and_quarantine(spark, data_dir, workdir):
    from fleetlens.plans import ingest as jobs_ingest
    from fleetlens.sources.tables import read_metric_docs, read_syslog_docs, read_syslog_feed, table_path

    folder = os.path.join(data_dir, "odd")
    from tests.compare import same_rows

    docs = read_syslog_docs(spark, table_path(folder, "syslog_docs"))
    paths = jobs_ingest.ingest_syslog(spark, table_path(folder, "syslog_docs"), os.path.join(workdir, "s"))
    rows, bad = jobs_ingest.read_ingested_syslog(spark, paths), jobs_ingest.read_quarantined(spark, paths)
    assert same_rows(rows.collect(), ingest.syslog_rows(docs).collect())
    assert same_rows(bad.collect(), ingest.quarantine(docs).collect())
    assert rows.count() + bad.count() == docs.count()

    samples = read_metric_docs(spark, table_path(folder, "metric_docs"))
    paths = jobs_ingest.ingest_metrics(spark, table_path(folder, "metric_docs"), os.path.join(workdir, "m"))
    assert same_rows(jobs_ingest.read_quarantined(spark, paths).collect(), ingest.quarantine(samples).collect())
    assert same_rows(jobs_ingest.read_ingested_metrics(spark, paths).collect(), ingest.metric_rows(samples).collect())

    parsed = ingest.parse_feed(read_syslog_feed(spark, table_path(folder, "syslog_feed")))
    paths = jobs_ingest.ingest_feed(spark, table_path(folder, "syslog_feed"), os.path.join(workdir, "f"))
    assert same_rows(jobs_ingest.read_feed_quarantine(spark, paths).collect(), ingest.feed_quarantine(parsed).collect())
    assert same_rows(jobs_ingest.read_ingested_feed(spark, paths).collect(), ingest.feed_rows(parsed).collect())


def test_apply_changes_equals_full_merge(spark):
    import datetime as dt

    from fleetlens.operators import upsert
    from tests.compare import same_rows

    t0 = dt.datetime(2026, 3, 7, 12)
    cols = "doc_id long, index_name string, ts timestamp, hostname string, host_ip string, severity_code int, " \
        "severity_name string, message string, arrival timestamp, source_rank int, line_id long"

    def version(doc, minute, rank, line=None, msg="m"):
        return (doc, "syslog-x", t0, "h", None, 6, "Informational", msg, t0 + dt.timedelta(minutes=minute), rank, line)

    stored = spark.createDataFrame(
        [version(1, 0, 0), version(2, 0, 0), version(3, 5, 0), version(None, 0, 0, msg="null id"), version(4, 1, 0)], cols
    )
    changes = spark.createDataFrame(
        [version(1, 1, 1, 10, "newer"), version(3, 1, 1, 11, "older"), version(None, 9, 1, 12, "null newer"),
         version(5, 2, 1, 13, "new doc"), version(4, 1, 1, 14, "tie feed wins")], cols
    )
    base = upsert.latest_versions(stored)
    got = upsert.apply_changes(base, upsert.latest_versions(changes)).select(*upsert.UPSERT_COLUMNS).collect()
    want = upsert.upsert(stored.unionByName(changes)).collect()
    assert same_rows(got, want)
    messages = {r.doc_id: r.message for r in got}
    assert messages == {1: "newer", 2: "m", 3: "m", None: "null newer", 4: "tie feed wins", 5: "new doc"}

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for setting in ("-1", "100MB"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
            merged = upsert.apply_changes(base, upsert.latest_versions(changes))
            assert same_rows(merged.select(*upsert.UPSERT_COLUMNS).collect(), want)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_upsert_job_rerun_changes_nothing(spark, data_dir, workdir):
    from fleetlens.operators import upsert
    from fleetlens.plans import ingest as jobs_ingest
    from fleetlens.plans.outputs import read_table
    from fleetlens.sources.tables import table_path
    from tests.compare import same_rows

    folder = os.path.join(data_dir, "odd")
    out = os.path.join(workdir, "current")
    docs, feed = table_path(folder, "syslog_docs"), table_path(folder, "syslog_feed")
    first = read_table(spark, jobs_ingest.upsert_syslog(spark, docs, feed, out), upsert.UPSERT_COLUMNS).collect()
    second = read_table(spark, jobs_ingest.upsert_syslog(spark, docs, feed, out), upsert.UPSERT_COLUMNS).collect()
    assert same_rows(first, second)
    ids = [r.doc_id for r in second]
    assert len(ids) == len(set(ids))
