"""Streaming jobs: batch sizes, stops, restarts and replays change nothing."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from fleetlens.operators import ingest
from fleetlens.sources.tables import read_metric_docs, read_syslog_docs, read_syslog_feed, table_path
from fleetlens.streaming import feed as feed_jobs
from fleetlens.streaming import rollups
from fleetlens.streaming.batches import latest_fold
from tests.compare import same_rows


def _split_feed(spark, data_dir, workdir, parts=4):
    """Write the feed as several files in arrival order, one folder each step."""
    feed = read_syslog_feed(spark, table_path(os.path.join(data_dir, "sf0.01"), "syslog_feed"))
    bounds = feed.select(F.min("line_id"), F.max("line_id")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    pieces = []
    for i in range(parts):
        piece = feed.where((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step))
        path = os.path.join(workdir, f"piece-{i}")
        piece.coalesce(1).write.parquet(path)
        pieces.append(path)
    return feed, pieces


def _land(spark, piece, inbox, i):
    """Copy one piece's data file into the watched folder (a new arrival)."""
    files = [f for f in os.listdir(piece) if f.endswith(".parquet")]
    for f in files:
        shutil.copyfile(os.path.join(piece, f), os.path.join(inbox, f"part-{i:03d}.parquet"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _drop_last_commit(checkpoint):
    """Forget the last committed batch, as if the job died right after writing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_feed_ingest_resumes_without_loss_or_repeats(spark, data_dir, workdir):
    feed, pieces = _split_feed(spark, data_dir, workdir)
    inbox, out, ck = (os.path.join(workdir, d) for d in ("inbox", "out", "ck"))
    os.makedirs(inbox)
    _land(spark, pieces[0], inbox, 0)
    _land(spark, pieces[1], inbox, 1)
    _run(feed_jobs.start_feed_ingest(spark, inbox, out, ck, max_files=1))
    _drop_last_commit(ck)
    _land(spark, pieces[2], inbox, 2)
    _run(feed_jobs.start_feed_ingest(spark, inbox, out, ck, max_files=1))
    _land(spark, pieces[3], inbox, 3)
    _run(feed_jobs.start_feed_ingest(spark, inbox, out, ck, max_files=2))
    _run(feed_jobs.start_feed_ingest(spark, inbox, out, ck))
    parsed = ingest.parse_feed(feed)
    got = feed_jobs.feed_ingest_rows(spark, out).collect()
    want = ingest.feed_rows(parsed).collect()
    assert same_rows(got, want)
    bad = feed_jobs.feed_ingest_quarantine(spark, out).collect()
    assert same_rows(bad, ingest.feed_quarantine(parsed).collect())
    assert len(got) + len(bad) == feed.count()


def test_severity_rollup_equals_batch_after_restart(spark, data_dir, workdir):
    feed, pieces = _split_feed(spark, data_dir, workdir, parts=3)
    inbox, out, ck = (os.path.join(workdir, d) for d in ("inbox", "out", "ck"))
    os.makedirs(inbox)
    rollup = rollups.SEVERITY_BY_MINUTE
    for i, piece in enumerate(pieces):
        _land(spark, piece, inbox, i)
        _run(rollups.start_feed_rollup(spark, rollup, inbox, out, ck, max_files=1, fold_every=2))
        if i == 1:
            _drop_last_commit(ck)
    got = rollups.read_rollup(spark, rollup, out).collect()
    batch = rollup.fold(rollup.partial(ingest.feed_rows(ingest.parse_feed(feed)))).collect()
    assert same_rows(got, batch)
    assert latest_fold(spark, out) is not None


def test_upsert_stream_equals_batch_merge(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.01")
    feed, pieces = _split_feed(spark, data_dir, workdir, parts=3)
    inbox, out, ck = (os.path.join(workdir, d) for d in ("inbox", "out", "ck"))
    os.makedirs(inbox)
    docs = table_path(folder, "syslog_docs")
    for i, piece in enumerate(pieces):
        _land(spark, piece, inbox, i)
        _run(feed_jobs.start_feed_upsert(spark, docs, inbox, out, ck, max_files=1, fold_every=2))
        if i == 0:
            _drop_last_commit(ck)
    assert latest_fold(spark, os.path.join(out, "versions")) == 1
    got = feed_jobs.current_table(spark, out).collect()
    from fleetlens.operators import upsert

    stored = ingest.syslog_rows(read_syslog_docs(spark, docs), ("ingested_at",))
    lines = ingest.feed_rows(ingest.parse_feed(feed))
    want = upsert.upsert(upsert.stored_versions(stored).unionByName(upsert.feed_versions(lines))).collect()
    assert same_rows(got, want)


def test_metric_rollups_equal_batch(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "odd")
    rows = ingest.metric_rows(read_metric_docs(spark, table_path(folder, "metric_docs")))
    for name, rollup in [("cpu", rollups.minute_mean("cpu_pct")), ("last", rollups.HOST_LAST_SEEN)]:
        out, ck = os.path.join(workdir, name, "t"), os.path.join(workdir, name, "c")
        _run(rollups.start_metrics_rollup(spark, rollup, table_path(folder, "metric_docs"), out, ck))
        _run(rollups.start_metrics_rollup(spark, rollup, table_path(folder, "metric_docs"), out, ck))
        got = rollups.read_rollup(spark, rollup, out).collect()
        assert same_rows(got, rollup.fold(rollup.partial(rows)).collect())


def test_fold_equals_unfolded_read(spark, workdir):
    from fleetlens.streaming.batches import fold_batches, read_batches, write_batch

    rollup = rollups.FAILED_LOGINS
    path = os.path.join(workdir, "t")
    import datetime as dt

    base = dt.datetime(2026, 3, 7)
    for b in range(5):
        rows = [(f"h{i % 3}", 1 + b, base + dt.timedelta(minutes=b * 10 + i)) for i in range(4)]
        write_batch(spark.createDataFrame(rows, rollup.schema), path, b)
    before = rollup.fold(read_batches(spark, path, rollup.schema)).collect()
    fold_batches(spark, path, rollup.schema, rollup.merge, 2)
    fold_batches(spark, path, rollup.schema, rollup.merge, 2)
    assert latest_fold(spark, path) == 2
    assert same_rows(rollup.fold(read_batches(spark, path, rollup.schema)).collect(), before)
    fold_batches(spark, path, rollup.schema, rollup.merge, 4)
    assert same_rows(rollup.fold(read_batches(spark, path, rollup.schema)).collect(), before)
    assert read_batches(spark, path, rollup.schema).count() == 3


def test_running_rollup_picks_up_new_files(spark, data_dir, workdir):
    feed, pieces = _split_feed(spark, data_dir, workdir, parts=2)
    inbox, out, ck = (os.path.join(workdir, d) for d in ("inbox", "out", "ck"))
    os.makedirs(inbox)
    rollup = rollups.FAILED_LOGINS
    _land(spark, pieces[0], inbox, 0)
    query = rollups.start_feed_rollup(spark, rollup, inbox, out, ck, available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        _land(spark, pieces[1], inbox, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = rollups.read_rollup(spark, rollup, out).collect()
    assert same_rows(got, rollup.fold(rollup.partial(ingest.feed_rows(ingest.parse_feed(feed)))).collect())


def test_document_ingest_stream_equals_batch_split(spark, data_dir, workdir):
    from fleetlens.streaming import documents

    folder = os.path.join(data_dir, "odd")
    docs = read_syslog_docs(spark, table_path(folder, "syslog_docs"))
    inbox, out, ck = (os.path.join(workdir, d) for d in ("inbox", "out", "ck"))
    docs.repartition(3).write.parquet(inbox)
    _run(documents.start_syslog_ingest(spark, inbox, out, ck, max_files=1))
    _drop_last_commit(ck)
    _run(documents.start_syslog_ingest(spark, inbox, out, ck, max_files=1))
    assert same_rows(documents.ingested_syslog(spark, out).collect(), ingest.syslog_rows(docs).collect())
    assert same_rows(documents.quarantined(spark, out).collect(), ingest.quarantine(docs).collect())

    samples = read_metric_docs(spark, table_path(folder, "metric_docs"))
    out, ck = os.path.join(workdir, "m_out"), os.path.join(workdir, "m_ck")
    _run(documents.start_metrics_ingest(spark, table_path(folder, "metric_docs"), out, ck))
    assert same_rows(documents.ingested_metrics(spark, out).collect(), ingest.metric_rows(samples).collect())
    assert same_rows(documents.quarantined(spark, out).collect(), ingest.quarantine(samples).collect())


def test_json_document_stream_equals_batch_json_read(spark, data_dir, workdir):
    import json

    from fleetlens.sources.tables import read_syslog_json
    from fleetlens.streaming import documents

    # Documents rebuilt from the stored test table as JSON lines, split over two files.
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_syslog_docs(spark, table_path(folder, "syslog_docs"), indices=None).collect()
    inbox = os.path.join(workdir, "json")
    os.makedirs(inbox)
    for part in range(2):
        with open(os.path.join(inbox, f"syslog-part{part}.json"), "w") as f:
            for row in docs[part::2]:
                d = row.asDict(recursive=True)
                body = {"@timestamp": d["at_timestamp"], "message": d["message"], "host": d["host"], "log": d["log"]}
                f.write(json.dumps(body) + "\n")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    _run(documents.start_syslog_ingest(spark, inbox, out, ck, max_files=1, source="json"))
    want = ingest.syslog_rows(read_syslog_json(spark, inbox)).collect()
    assert same_rows(documents.ingested_syslog(spark, out).collect(), want)
    assert len(want) + documents.quarantined(spark, out).count() == len(docs)


def test_stream_reports_accept_tables_stored_as_folders(spark, data_dir, workdir):
    from fleetlens.plans import streams

    folder = os.path.join(data_dir, "sf0.001")
    tables = os.path.join(workdir, "tables")
    for name in ("syslog_feed", "metric_docs"):
        spark.read.parquet(table_path(folder, name)).repartition(3).write.parquet(table_path(tables, name))
    assert same_rows(
        streams.feed_stream_ingest(spark, tables).collect(), streams.feed_stream_ingest(spark, folder).collect()
    )
    assert same_rows(
        streams.host_last_seen_stream(spark, tables).collect(), streams.host_last_seen_stream(spark, folder).collect()
    )


def test_json_metric_stream_equals_batch_json_read(spark, data_dir, workdir):
    import json

    from fleetlens.sources.tables import read_metric_json
    from fleetlens.streaming import documents

    # Samples rebuilt from the stored test table as JSON lines.
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_metric_docs(spark, table_path(folder, "metric_docs"), indices=None).collect()
    inbox = os.path.join(workdir, "json")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "metricbeat-sample.json"), "w") as f:
        for row in docs:
            d = row.asDict(recursive=True)
            f.write(json.dumps({"@timestamp": d["at_timestamp"], "host": d["host"], "system": d["system"]}) + "\n")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    _run(documents.start_metrics_ingest(spark, inbox, out, ck, source="json"))
    want = ingest.metric_rows(read_metric_json(spark, inbox)).collect()
    assert same_rows(documents.ingested_metrics(spark, out).collect(), want)
    assert len(want) + documents.quarantined(spark, out).count() == len(docs)
