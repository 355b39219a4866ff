"""Behaviour after failed attempts and on input without usable rows (all rows are made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.functions.columns import lenient_int
from storelens.functions.json_lines import is_object, parse_line
from storelens.sources import views


def test_a_retried_view_build_does_not_double_rows(spark, tmp_path, monkeypatch):
    rows = spark.sql("select 'T1' transaction_id, timestamp'2024-01-02 03:04:05' timestamp")
    publish = views._publish
    monkeypatch.setattr(views, "_publish", lambda *a: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        views.build(spark, str(tmp_path), rows, rows, "f")
    monkeypatch.setattr(views, "_publish", publish)
    views.build(spark, str(tmp_path), rows, rows, "f")
    assert views.read_view(spark, str(tmp_path), ["transaction_id"]).count() == 1


def test_moving_a_value_to_the_next_column_changes_the_fingerprint(spark):
    one, other = (spark.createDataFrame([r], "a string, b string") for r in (("x", None), (None, "x")))
    assert views.dimension_fingerprint(one) != views.dimension_fingerprint(other)


def test_a_line_holds_exactly_one_object(spark):
    lines = {'{"a":1}\t': True, '{"a":1} {"a":2}': False, '{"a":1} junk}': False, "[]": False, "": False, '{"a":1}\r': True}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    got = df.select("line", is_object(parse_line("line"), F.col("line")).alias("ok")).collect()
    assert {r.line: r.ok for r in got} == lines


def test_a_number_followed_by_a_line_break_is_not_a_number(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "s string")
    assert [r[0] for r in df.select(lenient_int("s")).collect()] == [None, 12]
