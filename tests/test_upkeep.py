"""Merging a landed table's files and bringing late rows back (all rows are made up)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from storelens.schemas import TRANSACTION_FILE, TRANSACTIONS
from storelens.sources import storage
from storelens.streaming import landing, upkeep


@pytest.fixture()
def table(tmp_path):
    return landing.LandingTable(TRANSACTIONS, str(tmp_path / "sales"), str(tmp_path / "checkpoint"))


def batch(spark, hour: int, *sales: tuple[str, str | None]):
    rows = [(i, f"P{i[-1]}", t and f"2024-01-{t}", 1, 5, "W1", f"transactions/2024-01-02/{hour:02d}/a.json") for i, t in sales]
    schema = T.StructType([*TRANSACTION_FILE.fields, T.StructField("source_file", T.StringType())])
    return landing.file_arrival(spark.createDataFrame(rows, schema))


BATCHES = [
    [("T13", "02 01:10:00"), ("T11", "02 01:20:00"), ("T14", None)],
    [("T22", "02 02:10:00"), ("T11", "02 01:20:00"), ("T25", "01 23:00:00"), ("T25", "01 23:00:00")],  # the last two are late
    [("T31", "02 03:10:00"), ("T14", None), ("T32", "02 03:00:00"), ("T25", "01 23:00:00")],
]


def rows(spark, table):
    return sorted(map(str, landing.landed_rows(spark, table).collect()))


def files(spark, table):
    return {str(r.event_date): r.file_count for r in upkeep.day_files(spark, table).collect()}


def test_merged_days_keep_their_rows_and_stay_merged(spark, table):
    for i, sales in enumerate(BATCHES):
        landing.land_batch(batch(spark, i, *sales), i, table)
    before = rows(spark, table)
    assert len(before) == 6 and files(spark, table)["2024-01-02"] > 1
    reader = landing.landed_rows(spark, table)
    assert upkeep.compact(spark, table) == 1
    assert rows(spark, table) == before == sorted(map(str, reader.collect()))
    assert files(spark, table) == {"2024-01-02": 1, "None": 1}
    merged = landing.stored_rows(spark, table).where("event_date is not null").select("product_id").collect()
    assert [r[0] for r in merged] == sorted(r[0] for r in merged)
    version = storage.committed_version(spark, f"{table.path}/{landing.MERGES}")
    assert upkeep.compact(spark, table) == 0
    assert storage.committed_version(spark, f"{table.path}/{landing.MERGES}") == version
    landing.land_batch(batch(spark, 1, *BATCHES[1]), 1, table)  # replayed
    assert rows(spark, table) == before and files(spark, table)["2024-01-02"] == 1
    landing.land_batch(batch(spark, 3, ("T41", "02 04:00:00"), ("T31", "02 03:10:00")), 3, table)
    assert len(rows(spark, table)) == 7
    assert upkeep.compact(spark, table) == 1 and len(rows(spark, table)) == 7


def test_a_large_day_becomes_several_files_in_product_order(spark, table):
    numbers = random.Random(1).sample(range(100000, 999999), 4000)
    for i in range(3):
        landing.land_batch(batch(spark, i, *[(f"T{n}", f"02 0{i + 1}:00:00") for n in numbers[i::3]]), i, table)
    before, size = rows(spark, table), 20_000
    upkeep.compact(spark, table, size)
    day = upkeep.day_files(spark, table).first()
    assert rows(spark, table) == before
    assert 1 < day.file_count <= -(-day.bytes // size)
    spans = landing.stored_rows(spark, table, files=True).groupBy("file").agg({"product_id": "min", "transaction_id": "count"})
    assert spans.count() == day.file_count
    assert upkeep.compact(spark, table, size) == 0


def test_late_rows_come_back_once(spark, table):
    for i, sales in enumerate(BATCHES[:2]):
        landing.land_batch(batch(spark, i, *sales), i, table)
    upkeep.compact(spark, table)
    assert [r.transaction_id for r in upkeep.recover_late(spark, table).collect()] == ["T25"]
    assert upkeep.recover_late(spark, table).count() == 0
    landing.land_batch(batch(spark, 2, *BATCHES[2]), 2, table)
    assert upkeep.recover_late(spark, table).count() == 0
    upkeep.compact(spark, table)
    once = landing.LandingTable(TRANSACTIONS, f"{table.path}-once", table.checkpoint)
    landing.land_batch(batch(spark, 0, *sum(BATCHES, [])), 0, once)
    assert rows(spark, table) == rows(spark, once)


def test_a_table_without_rows(spark, table):
    assert upkeep.compact(spark, table) == 0 and upkeep.recover_late(spark, table).count() == 0
    assert landing.landed_rows(spark, table).count() == 0
