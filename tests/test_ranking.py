"""Distributed numbering against a brute-force numbering, under heavy skew."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators.ranking import newest, number_rows, take_first


def test_number_rows_matches_sorted_positions(spark):
    # One key holds a third of the rows; the rest are distinct or lightly repeated.
    rows = [(5, "hot")] * 400 + [(i % 97, f"k{i % 300}") for i in range(800)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    numbered = number_rows(df, [F.col("a").desc(), F.col("b").asc()]).collect()
    ranks = sorted(r.rk for r in numbered)
    assert ranks == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    got = [(r.a, r.b) for r in sorted(numbered, key=lambda r: r.rk)]
    assert got == expected


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert number_rows(df, [F.col("a")]).count() == 0


def test_take_first_is_bounded_and_numbered(spark):
    df = spark.createDataFrame([(i, f"h{i % 5}") for i in range(50)], "n int, h string")
    top = take_first(df, [F.col("n").desc()], 3).orderBy("rk").collect()
    assert [(r.rk, r.n) for r in top] == [(1, 49), (2, 48), (3, 47)]


def test_cap_above_row_count_equals_no_cap(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 7)
    df = spark.createDataFrame(
        [(i, "syslog-x", base + dt.timedelta(seconds=i)) for i in range(20)], "doc_id long, index_name string, ts timestamp"
    )
    assert newest(df, 100).count() == 20
    assert [r.doc_id for r in newest(df, 3).orderBy("rk").collect()] == [19, 18, 17]
