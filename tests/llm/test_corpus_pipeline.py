"""The stages from documents to packed sequences, on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
from fleetlens.llm.tables import read


def test_each_stage_keeps_clean_documents_and_drops_its_own(spark, workdir):
    pick = random.Random(8)
    words = ["".join(pick.choices("abcdefghilmnoprstu", k=pick.randint(2, 9))) for _ in range(200)]

    def prose(n: int) -> str:
        return " ".join(pick.choices(words, k=n))

    item = prose(40)
    clean = {i: prose(120) for i in range(30)}
    texts = {**clean, 100: clean[3] + " end", 101: f"{prose(60)} {item} {prose(60)}", 102: "too short", 103: None, 104: ""}
    # No other columns than these: a table may lack n_chars, and have one of any name.
    documents = [(i, t, "clash") for i, t in texts.items()] + [(None, prose(90), None), (None, None, None)]
    spark.createDataFrame(documents, "doc_id long, text string, row string").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")

    docs, left = read(spark, workdir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, workdir), "stage")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert left["quality rules"] == left["line dedup"] == {*clean, 100, 101, None}
    # Of the near copy no line is left; the empty document stays.
    assert left["benchmark decontamination"] == {*clean, 100, None} == left["packing"]
    assert corpus_pipeline.run(spark, workdir).count() == docs.count()
