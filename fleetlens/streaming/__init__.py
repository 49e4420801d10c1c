"""Structured Streaming jobs that keep the flat and rollup tables current.

Every job reads its source as a stream with an explicit schema and writes
each micro-batch with ``foreachBatch`` into a folder keyed by the batch id,
replacing that folder if the batch is replayed. Offsets are kept in the
query's checkpoint, so a job stopped at any point resumes where it left off
and a replayed batch rewrites the same rows: nothing is lost or counted
twice. Rollups store per-batch partial aggregates, so no state store grows
with time and lines arriving days late still count in their own minute;
every N batches the batches so far are folded into one set, so reading a
table costs one fold plus the recent batches.

Modules: ``documents`` (newly stored documents into flat rows and
quarantine), ``feed`` (the raw feed into rows and quarantine, and the
upsert by document id), ``rollups`` (per-minute and per-host aggregates)
and ``batches`` (the per-batch table layout they share).
"""
