"""Generated inputs: rounding, address lists and numbering against plain Python."""

from __future__ import annotations

import json

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.numbers import to_percent
from fleetlens.functions.text import normalize_ip
from fleetlens.operators.ranking import number_rows

ONCE = settings(max_examples=1, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

fractions = st.one_of(
    st.none(),
    st.integers(0, 20000).map(lambda n: n / 10000),
    st.sampled_from([0.1225, 0.12245, 0.12255, 0.75, 0.7504, 0.7505, 1.25]),
)


@ONCE
@given(st.lists(fractions, min_size=300, max_size=300))
def test_percent_matches_numpy_rounding(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.p for r in df.select("i", to_percent("x").alias("p")).collect()}
    for i, v in enumerate(values):
        want = 0.0 if v is None else float(np.round(v * 100.0, 1))
        assert got[i] == want, (v, got[i], want)


addresses = st.lists(st.sampled_from(["10.0.0.1", "fe80::1", "192.168.1.20", "10.1.0.33"]), min_size=0, max_size=3)


@ONCE
@given(st.lists(st.tuples(addresses, st.booleans(), st.booleans()), min_size=200, max_size=200))
def test_address_lists_join_like_json(spark, samples):
    texts = []
    for items, as_list, spaced in samples:
        if as_list:
            texts.append(json.dumps(items, separators=(", ", ": ") if spaced else (",", ":")))
        else:
            texts.append(items[0] if items else None)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, ip string")
    got = {r.i: r.n for r in df.select("i", normalize_ip("ip").alias("n")).collect()}
    for i, t in enumerate(texts):
        want = ",".join(json.loads(t)) if t is not None and t.startswith("[") else t
        assert got[i] == want, (t, got[i])


@ONCE
@given(
    st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", "c", None])), min_size=1, max_size=400),
    st.integers(1, 9),
)
def test_numbering_is_a_sorted_permutation(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, s string").repartition(parts)
    numbered = number_rows(df, [F.col("k").desc(), F.col("s").asc_nulls_first()]).collect()
    assert sorted(r.rk for r in numbered) == list(range(1, len(rows) + 1))
    ordered = [(r.k, r.s) for r in sorted(numbered, key=lambda r: r.rk)]
    assert ordered == sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or ""))
