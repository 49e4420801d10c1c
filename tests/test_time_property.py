"""Time parsing agrees with an independent computation on generated texts."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.times import parse_iso_instant

_parts = st.tuples(
    st.integers(1, 9999),  # year
    st.integers(0, 13),  # month
    st.integers(0, 32),  # day
    st.integers(0, 25),  # hour
    st.integers(0, 61),  # minute
    st.integers(0, 61),  # second
    st.integers(0, 7),  # fraction digits
    st.integers(0, 999999),  # fraction value
    st.sampled_from(["Z", "+00:00", "+07:00", "-05:00", "+14:00", "z", "", "+0700", "+25:00"]),
    st.sampled_from(["T", " "]),
)


def _text(p) -> str:
    year, month, day, hour, minute, second, digits, frac, zone, sep = p
    fraction = "" if digits == 0 else "." + str(frac).zfill(7)[:digits]
    return f"{year:04d}-{month:02d}-{day:02d}{sep}{hour:02d}:{minute:02d}:{second:02d}{fraction}{zone}"


def _expected(p):
    year, month, day, hour, minute, second, digits, frac, zone, sep = p
    if sep != "T" or digits > 6 or zone not in ("Z", "+00:00", "+07:00", "-05:00", "+14:00"):
        return None
    if not (1 <= year <= 9999 and 1 <= month <= 12 and hour <= 23 and minute <= 59 and second <= 59):
        return None
    if not 1 <= day <= calendar.monthrange(year, month)[1]:
        return None
    micros = int((str(frac).zfill(7)[:digits] or "0").ljust(6, "0"))
    offset = dt.timedelta(0) if zone == "Z" else dt.timedelta(hours=int(zone[1:3])) * (1 if zone[0] == "+" else -1)
    local = dt.datetime(year, month, day, hour, minute, second, micros)
    return local - offset


@settings(max_examples=1, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(_parts, min_size=400, max_size=400))
def test_parse_matches_independent_rule(spark, samples):
    texts = [(i, _text(p)) for i, p in enumerate(samples)]
    df = spark.createDataFrame(texts, "i int, s string")
    got = {
        r.i: r.t
        for r in df.select("i", F.date_format(parse_iso_instant("s"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("t")).collect()
    }
    for i, p in enumerate(samples):
        want = _expected(p)
        assert got[i] == (None if want is None else want.strftime("%Y-%m-%dT%H:%M:%S.%f")), texts[i]


def test_five_digit_years_are_out_of_shape(spark):
    df = spark.createDataFrame([("10000-01-01T00:00:00Z",), ("+2026-01-01T00:00:00Z",)], "s string")
    assert df.where(parse_iso_instant("s").isNotNull()).count() == 0
