"""Equal texts found through the digest index, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from fleetlens.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string, row string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, one text in a third of all rows, null, empty and repeated ones, and rows without an id."""
    pick = random.Random(4)
    texts = ["Hot TEXT", "hot text", None, "", "É", "é", *(f"text {i}" for i in range(60)), *(f"TEXT {i}" for i in range(20))]
    out = [(i, pick.choice(texts) if i % 3 else "hot Text", "clash", None) for i in range(300)]
    return out + [out[299], out[12], (None, "text 3", None, None), (None, "nothing else", None, None), (None, "nothing else", None, None)]


def digest(text: str | None) -> bytes:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return hashlib.sha256(lower.encode()).digest()


@pytest.mark.parametrize("batches", [1, 4])
def test_the_largest_id_of_equal_texts_stays(spark, rows, batches):
    got = exact_dedup.duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), batches=batches).collect()
    ids = defaultdict(list)
    for i, text, *_ in rows:
        ids[digest(text)].append(i)
    want = Counter((i, max((k for k in ids[digest(t)] if k is not None), default=None), len(ids[digest(t)]), digest(t)) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(ids) == len({bytes(r.digest) for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_an_index_remembers_earlier_documents(spark, workdir):
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "B")], "doc_id long, text string")
    later = spark.createDataFrame([(3, "A"), (4, "c")], "doc_id long, text string")
    exact_dedup.duplicates(first, exact_dedup.DigestIndex(spark, f"{workdir}/index", buckets=4))
    index = exact_dedup.DigestIndex(spark, f"{workdir}/index", buckets=4)
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.duplicates(later, index).collect()}
    assert found == {3: (1, False), 4: (4, True)}
    again = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.duplicates(later, index).collect()}
    assert again == found and index.entries().count() == 3


def test_the_index_is_not_shuffled(spark, workdir):
    index = exact_dedup.DigestIndex(spark, f"{workdir}/index", buckets=8)
    index.add(exact_dedup.digests(spark.range(50).selectExpr("id AS doc_id", "CAST(id AS string) AS text")))
    new = exact_dedup.digests(spark.range(60).selectExpr("id AS doc_id", "CAST(id AS string) AS text"))
    plan = new.join(index.entries().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_no_documents_have_no_duplicates(spark):
    assert exact_dedup.duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
