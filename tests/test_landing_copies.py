"""Leaving out copies of landed rows while moving only rows that have some."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from storelens.operators import joins, landing, quality
from storelens.schemas import TRANSACTIONS
from storelens.streaming.landing import LandingTable, stored_rows, write_rows

COLUMNS = "transaction_id string, timestamp timestamp, quantity int, source_file string"


@pytest.mark.parametrize("most", [landing.MOST_REPEATED_KEYS, 0])
def test_only_rows_with_copies_are_compared(spark, monkeypatch, most):
    monkeypatch.setattr(landing, "MOST_REPEATED_KEYS", most)
    noon = datetime(2024, 1, 1, 12)
    rows = [("T1", noon, 1, "b"), ("T1", noon, 2, "a"), ("T1", None, 3, "b"), ("T1", None, 4, "b"), ("T2", None, 5, "b"), ("", noon, None, "a")]
    df = spark.createDataFrame(rows + [(f"U{i}", noon, i, "c") for i in range(50)], COLUMNS)
    kept = landing.dedup_few_copies(df, arrival=("source_file",))
    assert kept.columns == df.columns
    expected = [rows[1], rows[2], rows[4], rows[5]] + [(f"U{i}", noon, i, "c") for i in range(50)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    # single rows reach the result without a shuffle unless too many keys repeat
    assert ("Union" in kept._jdf.queryExecution().optimizedPlan().toString()) == (most > 0)


def test_only_moved_rows_are_kept_for_later_reads(spark):
    noon = datetime(2024, 1, 1, 12)
    df = spark.createDataFrame([("T1", noon, 1, "b"), ("T1", noon, 2, "a"), ("T2", noon, 3, "b")], COLUMNS)
    moved = []
    kept = landing.dedup_few_copies(df, arrival=("source_file",), keep=lambda rows: moved.append(rows) or rows)
    assert [tuple(r) for r in moved[0].collect()] == [("T1", noon, 2, "a")]
    assert kept.count() == 2


def test_keys_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    rows = [(f"T{i // 2}", f"2024-01-01 00:00:{i % 2:02d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "transaction_id string, timestamp string")
    assert joins.key_tasks(df) == 100
    reused = quality.reused_ids(df)
    assert "hashpartitioning(transaction_id, ts, 100)" in re.sub(r"#\d+", "", reused._jdf.queryExecution().executedPlan().toString())
    assert reused.count() == 500 and reused.where("times = 2").count() == 500


def test_no_task_counts_more_than_a_million_keys(spark):
    assert joins.key_tasks(spark.range(40_000_000)) == 40


def test_rows_are_computed_once_to_be_written(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    rows = spark.range(1000).selectExpr(
        "concat('T', id) transaction_id", "concat('P', id % 7) product_id", "timestamp'2024-01-01' + make_dt_interval(id % 5) timestamp",
        "1 quantity", "1 unit_price", "'W1' store_id", "'x' arrival_unit",
    )
    rows = rows.mapInPandas(counted, rows.schema).selectExpr("*", "to_date(timestamp) event_date")
    table = LandingTable(TRANSACTIONS, str(tmp_path / "sales"), "checkpoint")
    write_rows(rows, table, 0)
    assert read.value == 1000
    landed = stored_rows(spark, table, files=True).collect()
    assert len(landed) == 1000 and len({r.file for r in landed}) == 5
    for file in {r.file for r in landed}:
        products = [r.product_id for r in landed if r.file == file]
        assert products == sorted(products)


def test_a_line_is_parsed_once_to_be_set_aside(spark):
    lines = spark.createDataFrame([("transactions", "{}"), ("transactions", "{"), ("inventories", '{"inventory_id": 1}')], "feed string, line string")
    bad = quality.line_problem(lines).where("reason is not null")
    assert [r.reason for r in bad.collect()] == ["missing_id", "not_json", "bad_type"]
    # the reason is worked out in the filter and again for the rows that pass, each time from one parsed line
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < len(re.findall("parse_?json", plan, re.IGNORECASE)) <= 6
