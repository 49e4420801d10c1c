"""Logins, spans and histories on hand-written rows with their odd cases."""

from __future__ import annotations

import datetime as dt

from fleetlens.functions.text import login_part, named_field, wording
from fleetlens.operators import devices, health, history, logins, spans, syslog
from fleetlens.operators.ingest import metric_rows, syslog_rows
from fleetlens.plans.outputs import replace_days
from tests.rows import NOW, NOW_DT, iso, metric_doc, metric_docs, syslog_doc, syslog_docs

MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)


def logs(spark, rows):
    return syslog_rows(syslog_docs(spark, [syslog_doc(i, iso(-ago), **values) for i, (ago, values) in enumerate(rows)]))


def samples(spark, rows):
    return metric_rows(metric_docs(spark, [metric_doc(i, iso(-ago), **values) for i, (ago, values) in enumerate(rows)]))


def when(ago: dt.timedelta) -> dt.datetime:
    return (NOW_DT - ago).replace(tzinfo=None)


def test_users_and_sources_of_login_messages(spark):
    cases = {
        "sshd: Failed password for root from 10.0.0.9 port 22 ssh2": ("root", "10.0.0.9"),
        "FAILED PASSWORD FOR INVALID USER Bob FROM 10.0.0.9": ("Bob", "10.0.0.9"),
        "Failed password for a from b from 10.0.0.9\tport": ("a from b", "10.0.0.9"),
        "Failed password for invalid user  from 10.0.0.9": ("", "10.0.0.9"),
        "Failed password for from 10.0.0.9": (None, None),
        "Failed password for invalid user from 10.0.0.9": (None, None),
        "Failed password for x from 1.1.1.1 from ": (None, None),
        "Failed password": (None, None),
        "x from y; failed password for z": (None, None),
    }
    table = spark.createDataFrame([(m,) for m in cases], "message string")
    got = {r[0]: (r[1], r[2]) for r in table.select("message", *login_part("message", logins.FAILED)).collect()}
    assert got == cases


def test_fields_and_wordings_of_messages(spark):
    table = spark.createDataFrame([("IN=eth0 SRC=1.2.3.4\tDPT= DPT=80 XSRC=9",), ("  a  b2\r\nc\t9 Lỗi ",), ("\t",)], "message string")
    got = table.select(named_field("message", "SRC"), named_field("message", "DPT"), wording("message")).collect()
    assert [tuple(r) for r in got] == [("1.2.3.4", None, "# # DPT= # #"), (None, None, "a # c # Lỗi"), (None, None, "")]


def test_a_login_meets_failures_of_the_hour_before_it(spark):
    failed = {"message": "Failed password for ann from 10.0.0.9"}
    rows = [
        (HOUR, {"message": "Accepted password for ann from 10.0.0.9 port 1"}),
        (HOUR, {"message": "Accepted password for ann from 10.0.0.9 port 2"}),
        (2 * HOUR, failed),
        (2 * HOUR + MINUTE, failed),
        (HOUR, failed),
        (HOUR + MINUTE, {"message": "Failed password for ann from 10.0.0.7"}),
        (HOUR + MINUTE, {"message": "Failed password for bob from 10.0.0.9"}),
        (HOUR + MINUTE, {**failed, "host": "SRV-1"}),
        (-MINUTE, {"message": "Accepted password for ann from 10.0.0.9"}),
        (MINUTE, {"message": "Accepted publickey for ann from 10.0.0.9"}),
    ]
    got = logins.logins_after_failures(logs(spark, rows).union(logs(spark, rows)), NOW).collect()
    assert [tuple(r) for r in got] == [("srv-1", "ann", "10.0.0.9", when(HOUR), 2, 1, when(HOUR + MINUTE))]


def test_episodes_go_on_over_days_and_end_with_the_next_reading(spark):
    # Made-up CPU shares by minutes before now: two runs, one of them over three days; 0.7505 is not over.
    shares = [(3 * DAY, 0.5), (2 * DAY + HOUR, 0.9), (2 * DAY, 0.8), (DAY, 0.95), (DAY - HOUR, 0.7506), (DAY - 2 * HOUR, 0.7505), (3 * MINUTE, 0.76), (2 * MINUTE, 0.1), (MINUTE, 0.99)]
    rows = [(ago, {"cpu": share}) for ago, share in shares] + [(2 * MINUTE, {"cpu": 0.2}), (MINUTE, {"fs": 0.9, "mount": "/var"}), (-MINUTE, {"cpu": 0.1})]
    got = {tuple(r) for r in spans.alert_episodes(samples(spark, rows), NOW).collect()}
    long = ("srv-1", "cpu", when(2 * DAY + HOUR), when(DAY - HOUR), when(DAY - 2 * HOUR), 4, 95.0)
    assert got == {long, ("srv-1", "cpu", when(3 * MINUTE), when(3 * MINUTE), when(2 * MINUTE), 1, 76.0), ("srv-1", "cpu", when(MINUTE), when(MINUTE), None, 1, 99.0)}


def test_runs_equal_a_plain_walk(spark):
    import random

    pick = random.Random(6)
    times = sorted(pick.sample(range(0, 6 * 86400, 600), 300))
    rows = [("k", dt.datetime(2026, 1, 1) + dt.timedelta(seconds=t), pick.random() < 0.8, float(i)) for i, t in enumerate(times)]
    want, start = set(), 0
    for i in range(1, len(rows) + 1):
        if i == len(rows) or rows[i][2] != rows[start][2]:
            want.add(("k", rows[start][2], rows[start][1], rows[i - 1][1], rows[i][1] if i < len(rows) else None, i - start, float(i - 1)))
            start = i
    got = spans.runs(spark.createDataFrame(rows, "k string, ts timestamp, on boolean, v double"), ["k"], "on", "v")
    assert {tuple(r) for r in got.collect()} == want


def test_only_silence_of_over_fifteen_minutes_counts(spark):
    signs = [(100 * MINUTE, {}), (85 * MINUTE, {}), (69 * MINUTE, {}), (69 * MINUTE, {}), (10 * MINUTE, {"host": "b"}), (-MINUTE, {})]
    got = {tuple(r) for r in spans.silent_spans(logs(spark, signs).select("hostname", "ts"), NOW).collect()}
    assert got == {("srv-1", when(85 * MINUTE), when(69 * MINUTE), 960.0), ("srv-1", when(69 * MINUTE), None, 4140.0)}


def test_a_day_written_again_replaces_its_rows(spark, workdir):
    out = f"{workdir}/history"
    early, late = logs(spark, [(2 * DAY, {}), (HOUR, {})]), logs(spark, [(HOUR, {}), (HOUR, {"code": 2})])
    none = samples(spark, [(HOUR, {"host": "only-metrics", "cpu": 0.5})])
    replace_days(history.hourly_history(early, none), out, "hour")
    replace_days(history.hourly_history(late, none), out, "hour")
    got = {(r.hour, r.hostname): (r.events, r.errors, r.samples, r.cpu_pct) for r in spark.read.parquet(out).collect()}
    assert got == {(when(2 * DAY), "srv-1"): (1, 0, 0, None), (when(HOUR), "srv-1"): (2, 1, 0, None), (when(HOUR), "only-metrics"): (0, 0, 1, 50.0)}


def test_the_disk_line_reaches_its_limits(spark):
    disk = lambda host, *use: [(DAY * ago, {"host": host, "fs": share, "mount": "/"}) for ago, share in use]
    rows = disk("fills", (2, 0.5), (1, 0.6), (0, 0.7)) + disk("falls", (2, 0.5), (1, 0.4)) + disk("one", (1, 0.9), (1, 0.8)) + disk("full", (1, 0.8), (0, 0.9)) + disk("slow", (2, 0.5), (0, 0.5001))
    got = {r.hostname: tuple(None if v is None else round(v, 6) for v in r[1:]) for r in health.disk_forecast(samples(spark, rows), NOW).collect()}
    assert got == {
        "fills": (3, 70.0, 10.0, 0.5, 3.0),
        "falls": (2, 40.0, -10.0, None, None),
        "one": (2, 80.0, None, None, None),
        "full": (2, 90.0, 10.0, 0.0, 1.0),
        "slow": (2, 50.01, 0.005, None, None),
    }


def test_firewall_ports_are_numbers(spark):
    message = "kernel: SRC=1.1.1.1 PROTO=TCP DPT={}".format
    rows = logs(spark, [(MINUTE, {"message": message(p)}) for p in ("80", "080", "65536", "9" * 30, "8o", "")] + [(MINUTE, {"message": "PROTO=UDP"})])
    assert {(r.port, r.packets) for r in devices.firewall_hits(rows).collect()} == {(80, 2), (None, 4)}


def test_one_wording_of_many_hosts(spark):
    rows = logs(spark, [(i * MINUTE, {"host": f"h{i % 7}" if i % 2 else None, "message": f"took {i} ms", "code": 3}) for i in range(1, 40)] + [(2 * DAY, {"message": "old 1"})])
    got = {r.pattern: (r.events, r.errors, r.hosts, r.is_new) for r in syslog.patterns(rows, NOW).collect()}
    assert got == {"took # ms": (39, 39, 7, True), "old #": (1, 0, 1, False)}


def test_surges_stand_out_of_the_day_before(spark):
    noisy = [(2 * HOUR + MINUTE * i, {"code": 3, "host": "new"}) for i in range(1, 6)] + [(MINUTE * 150, {"code": 4, "host": "new"})]
    steady = [(HOUR * k + MINUTE * i, {"code": 3, "host": "steady"}) for k in range(1, 30) for i in range(1, 5)]
    rows = logs(spark, noisy + steady)
    got = {(r.hostname, r.hour): (r.errors, r.usual, r.is_surge) for r in history.error_surges(rows.union(rows), NOW).collect()}
    assert got["new", when(3 * HOUR)] == (5, 0.0, True)
    assert got["steady", when(3 * HOUR)] == (4, 4.0, False)
    assert min(hour for _, hour in got) == when(DAY) and ("new", when(2 * HOUR)) not in got
