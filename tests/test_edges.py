"""Edge cases of the dashboard semantics, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.numbers import to_percent
from fleetlens.functions.times import range_length
from fleetlens.operators import health, ingest, security, syslog as page, trends
from fleetlens.operators.devices import device_rows
from fleetlens.operators.filters import host_in, message_search, severity_in, time_window
from fleetlens.operators.ranking import newest
from tests.rows import NOW, iso, metric_doc, metric_docs, syslog_doc, syslog_docs

H = dt.timedelta(hours=1)
S = dt.timedelta(seconds=1)


def flat(spark, rows):
    return ingest.syslog_rows(syslog_docs(spark, rows))


def test_window_keeps_both_bounds_and_drops_future(spark):
    rows = flat(
        spark,
        [
            syslog_doc(1, iso(-24 * H)),
            syslog_doc(2, iso(dt.timedelta(0))),
            syslog_doc(3, iso(-24 * H - S)),
            syslog_doc(4, iso(S)),
        ],
    )
    kept = sorted(r.doc_id for r in time_window(rows, NOW, "24h").collect())
    assert kept == [1, 2]


def test_unknown_range_label_means_fifteen_minutes():
    assert range_length("2d") == dt.timedelta(minutes=15)
    assert range_length("6h") == dt.timedelta(hours=6)


def test_empty_severity_set_applies_no_filter(spark):
    rows = flat(spark, [syslog_doc(1, iso(-H), code=7), syslog_doc(2, iso(-H), code=None)])
    assert severity_in(rows, []).count() == 2
    assert severity_in(rows, None).count() == 2
    assert severity_in(rows, "critical").count() == 0


def test_cap_applies_before_message_match(spark):
    rows = flat(
        spark,
        [syslog_doc(1, iso(-4 * S), message="Failed password for root")]
        + [syslog_doc(i, iso(-i * S)) for i in (1, 2, 3)],
    )
    capped = newest(rows, 3).drop("rk")
    assert security.failure_count(capped).first().failures == 0
    assert security.failure_count(rows).first().failures == 1


def test_top_hosts_ties_break_by_hostname(spark):
    rows = flat(
        spark,
        [syslog_doc(i, iso(-H), host=f"h{i:02d}", message="Failed password") for i in range(11, 0, -1)],
    )
    top = security.top_failed_hosts(rows, 10).orderBy("rk").collect()
    assert [r.hostname for r in top] == [f"h{i:02d}" for i in range(1, 11)]
    assert [r.rk for r in top] == list(range(1, 11))


def test_failure_rule_near_misses(spark):
    messages = [
        "Failed password for root",
        "FAILED PASSWORD for admin",
        "Failed  password for x",
        "Failed_password reset",
        "Failed publickey for y",
        None,
    ]
    rows = flat(spark, [syslog_doc(i, iso(-H), message=m) for i, m in enumerate(messages)])
    assert security.failure_count(rows).first().failures == 2


def test_newest_ip_skips_nulls_but_root_disk_does_not(spark):
    docs = metric_docs(
        spark,
        [
            metric_doc(1, iso(-2 * H), ip="10.0.0.1", fs=0.5, mount="/"),
            metric_doc(2, iso(-H), ip=None, fs=None, mount="/"),
            metric_doc(3, iso(-H / 2), ip=None, cpu=0.1225),
        ],
    )
    board = health.host_health(time_window(ingest.metric_rows(docs), NOW, "24h")).first()
    assert board.host_ip == "10.0.0.1"
    assert board.root_disk_pct == 0.0
    assert board.cpu_pct == 12.2
    assert board.mem_used_pct == 0.0 and board.mem_flag is False


def test_null_keys_count_in_total_not_in_breakdowns(spark):
    rows = flat(
        spark,
        [
            syslog_doc(1, iso(-H), host=None, name=None, code=None),
            syslog_doc(2, iso(-H), name="Error", code=3),
            syslog_doc(3, iso(-H), log_null=True),
        ],
    )
    c = page.counts(rows).first()
    assert (c.total, c.errors) == (3, 1)
    assert page.severity_mix(rows).collect()[0].events == 1
    assert page.errors_by_host(rows).first().events == 2


@pytest.mark.parametrize("fraction,expected", [(0.1225, 12.2), (0.1235, 12.4), (None, 0.0), (0.75, 75.0)])
def test_percent_rounds_half_to_even(spark, fraction, expected):
    df = spark.createDataFrame([(fraction,)], "x double")
    assert df.select(to_percent("x").alias("p")).first().p == expected


def test_flags_use_rounded_value(spark):
    docs = metric_docs(
        spark,
        [
            metric_doc(1, iso(-H), host="a", cpu=0.75),
            metric_doc(2, iso(-H), host="b", cpu=0.7504),
            metric_doc(3, iso(-H), host="c", cpu=0.751),
        ],
    )
    board = {r.hostname: r.cpu_flag for r in health.host_health(ingest.metric_rows(docs)).collect()}
    assert board == {"a": False, "b": False, "c": True}


def test_unicode_and_regex_search(spark):
    # Vietnamese "error" in capitals, made up for the test.
    rows = flat(
        spark,
        [
            syslog_doc(1, iso(-H), message="LỖI kết nối"),
            syslog_doc(2, iso(-H), message="ETH1 link down"),
            syslog_doc(3, iso(-H), message=None),
            syslog_doc(4, iso(-H), message="loi ket noi"),
        ],
    )
    assert [r.doc_id for r in message_search(rows, "lỗi").collect()] == [1]
    assert [r.doc_id for r in message_search(rows, "eth[01]").collect()] == [2]
    assert message_search(rows, "").count() == 4


def test_empty_host_choice(spark):
    rows = flat(spark, [syslog_doc(1, iso(-H), host="a"), syslog_doc(2, iso(-H), host="b")])
    assert host_in(rows, [], empty_means_all=True).count() == 2
    assert host_in(rows, [], empty_means_all=False).count() == 0
    docs = metric_docs(spark, [metric_doc(1, iso(-H), cpu=0.5)])
    assert trends.cpu_trend(ingest.metric_rows(docs), []).count() == 0
    assert trends.cpu_trend(ingest.metric_rows(docs), None).count() == 1


def test_series_skip_empty_minutes_and_hosts_without_samples(spark):
    docs = metric_docs(
        spark,
        [
            metric_doc(1, iso(-10 * dt.timedelta(minutes=1)), host="a", cpu=0.5),
            metric_doc(2, iso(-8 * dt.timedelta(minutes=1)), host="a", cpu=0.25),
            metric_doc(3, iso(-8 * dt.timedelta(minutes=1)), host="b", mem=0.5),
        ],
    )
    series = trends.cpu_trend(ingest.metric_rows(docs)).collect()
    assert sorted((r.hostname, r.cpu_pct) for r in series) == [("a", 25.0), ("a", 50.0)]
    wide = trends.wide_series(trends.cpu_trend(ingest.metric_rows(docs)), "cpu_pct")
    assert wide.columns == ["time_bucket", "a"]


def test_ip_string_and_list(spark):
    rows = flat(
        spark,
        [
            syslog_doc(1, iso(-H), ip="10.0.0.3"),
            syslog_doc(2, iso(-H), ip='["10.0.0.3", "fe80::3"]'),
            syslog_doc(3, iso(-H), ip=None),
        ],
    )
    got = {r.doc_id: r.host_ip for r in rows.collect()}
    assert got == {1: "10.0.0.3", 2: "10.0.0.3,fe80::3", 3: None}


def test_time_parsing_rules(spark):
    texts = {
        1: "2026-03-07T23:00:00Z",
        2: "2026-03-07T23:00:00.5Z",
        3: "2026-03-07T23:00:00.123456Z",
        4: "2026-03-08T06:00:00+07:00",
        5: "2026-03-07T18:00:00-05:00",
        6: "2026-02-30T25:61:00Z",
        7: "N/A",
        8: "",
        9: None,
        10: "1772798400",
        11: "Mar  6 12:00:01",
        12: "2026-03-07T23:00:00.1234567Z",
        13: "2026-03-07 23:00:00Z",
        14: "2026-03-07T23:00:00z",
    }
    docs = syslog_docs(spark, [syslog_doc(i, t) for i, t in texts.items()])
    parsed = {r.doc_id: r.ts for r in ingest.syslog_rows(docs).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 5]
    as_utc = {i: t.replace(tzinfo=None) for i, t in parsed.items()}
    assert as_utc[4] == dt.datetime(2026, 3, 7, 23, 0)
    assert as_utc[5] == dt.datetime(2026, 3, 7, 23, 0)
    assert as_utc[2].microsecond == 500000 and as_utc[3].microsecond == 123456
    quarantined = sorted(r.doc_id for r in ingest.quarantine(docs).collect())
    assert quarantined == list(range(6, 15))


def test_null_log_and_empty_source(spark):
    rows = flat(spark, [syslog_doc(1, iso(-H), log_null=True), syslog_doc(2, iso(-H), host_null=True)])
    got = {r.doc_id: r for r in rows.collect()}
    assert got[1].severity_code is None and got[1].severity_name is None
    assert got[2].hostname is None and got[2].host_ip is None
    empty = flat(spark, [])
    assert empty.count() == 0
    details = page.event_details(empty)
    assert details.count() == 0 and details.columns == page.DETAIL_COLUMNS
    summary = security.security_summary(empty).first()
    assert (summary.failures, summary.failing_hosts, summary.top_hostname) == (0, 0, None)


def test_device_keyword_is_case_insensitive_regex(spark):
    rows = flat(
        spark,
        [
            syslog_doc(1, iso(-H), host="EDGE-VYOS-01"),
            syslog_doc(2, iso(-H), host="VyOS-core-02"),
            syslog_doc(3, iso(-H), host=None),
            syslog_doc(4, iso(-H), host="web-01"),
        ],
    )
    assert sorted(r.doc_id for r in device_rows(rows).collect()) == [1, 2]


def test_pivot_counts_only_exact_names(spark):
    rows = flat(
        spark,
        [
            syslog_doc(1, iso(-H), name="Error"),
            syslog_doc(2, iso(-H), name="error"),
            syslog_doc(3, iso(-2 * H), name="error"),
        ],
    )
    pivot = page.severity_pivot(rows).orderBy("time_bucket").collect()
    assert len(pivot) == 2
    assert [r.Error for r in pivot] == [0, 1]
    assert all(r.Debug == 0 for r in pivot)
    assert set(page.severity_pivot_all_names(rows).columns) == {"time_bucket", "Error", "error_2"}


def test_share_columns_add_up(spark):
    rows = flat(spark, [syslog_doc(i, iso(-H), name=n) for i, n in enumerate(["Error", "Error", "Debug", None])])
    mix = page.severity_mix(rows).collect()
    assert abs(sum(r.share for r in mix) - 1.0) < 1e-12
    assert sum(r.events for r in mix) == 3


def test_accepted_logins(spark):
    rows = flat(
        spark,
        [
            syslog_doc(1, iso(-H), message="Accepted password for deploy"),
            syslog_doc(2, iso(-H), message="accepted publickey for ops"),
            syslog_doc(3, iso(-H), host=None, message="Accepted password for x"),
            syslog_doc(4, iso(-H), message="Accepted keyboard-interactive"),
        ],
    )
    assert [(r.hostname, r.accepted) for r in security.accepted_logins_by_host(rows).collect()] == [("srv-1", 2)]


def test_ranges_never_decrease(spark):
    rows = flat(spark, [syslog_doc(i, iso(-i * 10 * dt.timedelta(minutes=1)), code=i % 8) for i in range(1, 150)])
    got = {r.range_label: (r.total, r.errors) for r in page.counts_by_range(rows, NOW).collect()}
    assert list(got) == ["15m", "1h", "6h", "24h"]
    totals = [got[k][0] for k in ("15m", "1h", "6h", "24h")]
    assert totals == sorted(totals) and totals[0] == 1 and totals[-1] == 144


def test_failure_ranges_count_hosts_by_newest_failure(spark):
    rows = flat(
        spark,
        [
            syslog_doc(1, iso(-5 * dt.timedelta(minutes=1)), host="a", message="Failed password"),
            syslog_doc(2, iso(-3 * H), host="a", message="Failed password"),
            syslog_doc(3, iso(-3 * H), host="b", message="Failed password"),
            syslog_doc(4, iso(-30 * H), host="c", message="Failed password"),
            syslog_doc(5, iso(-2 * H), host=None, message="Failed password"),
        ],
    )
    got = {r.range_label: (r.failures, r.hosts) for r in security.failures_by_range(rows, NOW).collect()}
    assert got == {"15m": (1, 1), "1h": (1, 1), "6h": (4, 2), "24h": (4, 2)}


def test_security_summary_picks_top_host(spark):
    rows = flat(
        spark,
        [syslog_doc(i, iso(-H), host=h, message="Failed password") for i, h in enumerate(["b", "a", "b", "a", None, None, None])],
    )
    s = security.security_summary(rows).first()
    assert (s.failures, s.failing_hosts, s.top_hostname, s.top_failures) == (7, 2, "a", 2)


def test_latest_root_disk_ignores_other_mounts(spark):
    docs = metric_docs(
        spark,
        [
            metric_doc(1, iso(-2 * H), fs=0.3, mount="/"),
            metric_doc(2, iso(-H), fs=0.9, mount="/ "),
            metric_doc(3, iso(-H), fs=0.8, mount="/var"),
            metric_doc(4, iso(-2 * H), host="x", fs=0.1, mount="/data"),
        ],
    )
    got = [(r.hostname, r.doc_id, r.fs_used_pct) for r in health.latest_root_disk(ingest.metric_rows(docs)).collect()]
    assert got == [("srv-1", 1, 0.3)]
    summary = health.flag_summary(health.host_health(ingest.metric_rows(docs).where(F.lit(False)))).first()
    assert tuple(summary) == (0, 0, 0, 0, 0)


def test_link_flaps_follow_the_order_of_events(spark):
    from fleetlens.operators.devices import link_flaps

    down, up = "Interface %s link down", "%s: Link Up, 1000Mbps, full-duplex"
    events = [
        # eth0: up then down is no cycle.
        (1, -50, up % "eth0"),
        (2, -40, down % "eth0"),
        # eth1: three downs, then three ups are one cycle.
        *((10 + i, -50 + i, down % "ETH1") for i in range(3)),
        *((13 + i, -40 + i, up % "eth1") for i in range(3)),
        # eth2: a cycle over the full hour counts in the hour of the up.
        (20, -65, down % "eth2"),
        (21, -55, up % "eth2"),
        (22, -54, down % "eth2"),
        (23, -53, up % "eth2"),
        # eth3: copies of both events, and a document of the same instant.
        *[(30, -30, down % "eth3"), (31, -30, up % "eth3")] * 2,
        # No interface, or another wording: not counted.
        (40, -10, "link down somewhere"),
        (41, -10, "bond0: link status definitely down for interface eth1"),
    ]
    docs = [syslog_doc(i, iso(dt.timedelta(minutes=m)), host="edge-vyos-01", message=text) for i, m, text in events]
    got = sorted((r.interface, r.hour.hour, r.downs, r.ups, r.flaps) for r in link_flaps(flat(spark, docs)).collect())
    assert got == [("eth0", 23, 1, 1, 0), ("eth1", 23, 3, 3, 1), ("eth2", 22, 1, 0, 0), ("eth2", 23, 1, 2, 2), ("eth3", 23, 2, 2, 1)]


def test_device_counts_and_shares(spark):
    from fleetlens.operators import devices

    rows = flat(
        spark,
        [
            syslog_doc(1, iso(-H), host="vyos-a", code=3, name="Error", message="eth0 Link Down"),
            syslog_doc(2, iso(-2 * H), host="vyos-a", message="eth0 link down"),
            syslog_doc(3, iso(-H), host="vyos-a"),
            syslog_doc(4, iso(-H), host="VyOS-b", code=0, name="Emergency"),
            syslog_doc(5, iso(-H), host="srv-1", code=0),
        ],
    )
    found = devices.device_rows(rows)
    assert tuple(devices.device_counts(found).first()) == (4, 2)
    assert sorted(map(tuple, devices.events_by_device(found).collect())) == [("VyOS-b", 1, 1, 0.25), ("vyos-a", 3, 1, 0.75)]
    down = devices.link_down_by_device(found).first()
    assert (down.hostname, down.events, (down.last_ts - down.first_ts)) == ("vyos-a", 2, H)
    assert devices.events_by_device(found.where("false")).collect() == []


def test_index_wildcard_keeps_only_matching_indices(spark, workdir):
    import os

    from fleetlens.sources.tables import read_syslog_docs

    docs = syslog_docs(
        spark,
        [
            syslog_doc(1, iso(-H), index="syslog-2026.03.07"),
            syslog_doc(2, iso(-H), index="syslog-reindex-2026.03"),
            syslog_doc(3, iso(-H), index="metricbeat-2026.03.07"),
            syslog_doc(4, iso(-H), index="syslog_2026.03.07"),
            syslog_doc(5, iso(-H), index="old-syslog-2026.03.07"),
        ],
    )
    path = os.path.join(workdir, "syslog_docs.parquet")
    docs.write.parquet(path)
    kept = sorted(r.doc_id for r in read_syslog_docs(spark, path).collect())
    assert kept == [1, 2]
    assert read_syslog_docs(spark, path, indices=None).count() == 5


def test_feed_bodies_follow_the_rules_of_json(spark):
    # Made-up bodies, some of them broken on purpose.
    time = '"@timestamp":"2026-03-07T00:00:00Z"'
    wanted = {
        "{%s}" % time: None,
        '{%s,"a":1,"a":2}' % time: None,
        "{'@timestamp':'2026-03-07T00:00:00Z'}": "malformed",
        "{%s}] junk" % time: "malformed",
        '{%s,"message":"a\tb"}' % time: "malformed",
        "{%s},{}" % time: "malformed",
        '{"@timestamp":"2026-03-07T00:00:00Z\\n"}': "bad_time",
    }
    lines = spark.createDataFrame([(b,) for b in wanted], "body string").selectExpr(
        "1L line_id", "timestamp'2026-03-07' received_at", "1L doc_id", "'syslog-x' index_name", "body"
    )
    assert {r.body: r.reason for r in ingest.parse_feed(lines).collect()} == wanted
