"""Run one report or job from the command line and write its result.

    python -m fleetlens security.top_failed_hosts --tables DIR --out DIR
        [--now 2026-03-08T00:00:00Z] [--range 24h] [--master local[8]]
    python -m fleetlens refresh.dashboard_refresh_job --tables DIR --out DIR
        [--ranges 1h,24h] [--severity errors] [--host web-01 --host web-02]
        [--keyword vyos] [--message 'link (down|up)']

The first argument names a function in ``fleetlens.plans`` as
``module.function``; it is called with the session, the tables folder and the
options given, which it must take. Its result is written as Parquet to
``--out``; a job writes all of its tables under ``--out`` instead.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from fleetlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="module.function under fleetlens.plans, e.g. health.host_health")
    parser.add_argument("--tables", required=True, help="folder holding syslog_docs, metric_docs, syslog_feed")
    parser.add_argument("--out", required=True, help="where to write the result as Parquet")
    parser.add_argument("--now", help="evaluation instant, ISO-8601 with offset")
    parser.add_argument("--range", dest="range_label", help="trailing range: 15m, 1h, 6h or 24h")
    parser.add_argument("--ranges", type=lambda text: text.split(","), help="trailing ranges of a refresh, parted by commas")
    parser.add_argument("--severity", dest="preset", help="severity preset: all, critical, errors, warning or notice")
    parser.add_argument("--host", dest="hosts", action="append", help="a host to show; may be given several times")
    parser.add_argument("--keyword", help="regular expression that names of network devices match")
    parser.add_argument("--message", help="regular expression that messages match")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.report.rpartition(".")
    report = getattr(importlib.import_module(f"fleetlens.plans.{module_name}"), func_name)
    spark = build_session(args.master)
    accepted = inspect.signature(report).parameters
    options = ("now", "range_label", "ranges", "preset", "hosts", "keyword", "message")
    kwargs = {name: value for name in options if (value := getattr(args, name))}
    ignored = [name for name in kwargs if name not in accepted]
    if ignored:
        parser.error(f"{args.report} takes no {', '.join(ignored)}")
    if "out_dir" in accepted:
        # A job writes its own tables.
        report(spark, args.tables, out_dir=args.out, **kwargs)
    else:
        report(spark, args.tables, **kwargs).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
