"""Column functions agree with plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.functions import columns as C

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])

number_text = st.one_of(
    st.from_regex(r"-?[0-9]{1,12}(\.[0-9]{1,3})?", fullmatch=True),
    st.text(alphabet="0123456789.-+eE ab", max_size=8),
)


def py_lenient_int(t):
    if t is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    n = int(t.split(".")[0])
    return n if -(2**31) <= n < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), number_text), min_size=1, max_size=40))
def test_lenient_int(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.lenient_int("t")).collect()]
    assert got == [py_lenient_int(t) for t in texts]


time_text = st.one_of(
    st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2099, 12, 31)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.from_regex(r"20[0-9]{2}-[01][0-9]-[0-3][0-9] [0-2][0-9]:[0-5][0-9]:[0-5][0-9]", fullmatch=True),
    st.text(max_size=12),
)


def py_time(t):
    if t is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), time_text), min_size=1, max_size=40))
def test_event_time_parsing(spark, texts):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [
        r[0] for r in df.select(C.format_event_time(C.parse_event_time("t"))).collect()
    ]
    want = [None if py_time(t) is None else py_time(t).strftime("%Y-%m-%d %H:%M:%S") for t in texts]
    assert got == want


location = st.one_of(
    st.none(),
    st.text(alphabet="AbC ,xy", max_size=10),
    st.tuples(st.text(alphabet="Abc ", max_size=6), st.text(alphabet="CA ", max_size=4)).map(
        lambda p: f"{p[0]},{p[1]}"
    ),
)


def py_state(loc):
    if loc is None or "," not in loc:
        return None
    return loc.split(",")[1].strip(" ")


@SETTINGS
@given(st.lists(location, min_size=1, max_size=40))
def test_state_code(spark, locs):
    df = spark.createDataFrame([(x,) for x in locs], "loc string")
    got = [r[0] for r in df.select(C.state_code("loc")).collect()]
    assert got == [py_state(x) for x in locs]


LABELS = {
    None: "-", 0.0: "-", 999.0: "-", 0.5: "↑ 0.50%", -0.25: "↓ 0.25%", 999.5: "↑ 999.50%", 1e6 + 0.5: "↑ 1000000.50%",
    0.125: "↑ 0.12%", 0.375: "↑ 0.38%", -0.005: "↓ 0.01%", 2.675: "↑ 2.67%", -0.001: "↓ 0.00%",  # ties go to even
}


def test_trend_labels(spark):
    df = spark.createDataFrame([(v,) for v in LABELS], "v double")
    assert {r.v: r.label for r in df.select("v", C.trend_label("v").alias("label")).collect()} == LABELS


def test_month_names_and_numbers(spark):
    df = spark.range(1, 13).select(
        F.make_timestamp(F.lit(2024), F.col("id").cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("t")
    )
    rows = df.select(C.month_name("t").alias("m")).select("m", C.month_number("m").alias("n")).collect()
    assert [(r.m, r.n) for r in rows] == [(m, i) for i, m in enumerate(C.MONTH_NAMES, start=1)]
