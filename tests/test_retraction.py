"""Taking back a faulty run, the stock ledger and Spark's own count of late rows (made-up rows)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.plans import retraction, sales_view
from storelens.schemas import INVENTORIES, INVENTORY_FILE, PRODUCT, STORE, TRANSACTION_FILE, TRANSACTIONS
from storelens.streaming import dedup, landing, ledger
from tests.test_history import PRODUCTS, SALES, STORES, sorted_rows

FAULTY = "arrival_unit like '%2024-01-02%'"


def arrived(spark, rows, schema, day):
    return landing.file_arrival(spark.createDataFrame(rows, schema).withColumn("source_file", F.lit(f"x/2024-01-0{day}/00/a.json")))


def test_a_retracted_run_leaves_what_other_files_brought(spark, tmp_path):
    products, stores = spark.createDataFrame(PRODUCTS, PRODUCT), spark.createDataFrame(STORES, STORE)
    first, both, wrong = SALES[0], SALES[2], ("T2", "P1", "2024-01-02 00:00:00", 9, 9, "W1")
    again = ("T1", "P1", "2024-01-05 10:00:00", 7, 7, "W2")  # an id used before, at another time
    days = {1: [first], 2: [both, wrong, again], 3: [both[:3] + (8, 8, "W2"), SALES[3]]}
    told = {day: arrived(spark, rows, TRANSACTION_FILE, day) for day, rows in days.items()}
    moves = [("IN1", "P1", "2024-01-02 00:00:00", -1, "W1")]

    def landed(name, batches):
        table = landing.LandingTable(TRANSACTIONS, str(tmp_path / name), "checkpoint", delay_seconds=None)
        for i, day in enumerate(batches):
            landing.land_batch(told[day], i, table)
        view = str(tmp_path / f"{name}-view")
        sales_view.build(spark, view, landing.landed_rows(spark, table), products, stores)
        return table, view

    table, view = landed("sales", [1, 2, 3])
    stock = landing.LandingTable(INVENTORIES, str(tmp_path / "stock"), "checkpoint", delay_seconds=None)
    landing.land_batch(arrived(spark, moves, INVENTORY_FILE, 2), 0, stock)
    delivered = [
        (table, told[1].unionByName(told[2]).unionByName(told[3])),
        (stock, arrived(spark, moves, INVENTORY_FILE, 2)),
    ]
    retract = lambda: retraction.retract_run(spark, delivered, F.expr(FAULTY), view, products, stores, str(tmp_path / "reports"))
    state = lambda: [sorted_rows(d) for d in (
        landing.landed_rows(spark, table), landing.landed_rows(spark, stock), sales_view.read(spark, view))]
    before = state()

    with pytest.MonkeyPatch.context() as m:  # lost after everything was prepared, before the switch
        m.setattr(retraction, "reduce", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retract()
    assert state() == before
    gone = {(r.fact, r.id, r.timestamp.day, r.view_rows) for r in retract().collect()}
    assert gone == {("transactions", "T2", 2, 1), ("transactions", "T1", 5, 1), ("inventories", "IN1", 2, 0)}
    other, other_view = landed("other", [1, 3])
    expected = [sorted_rows(landing.landed_rows(spark, other)), [], sorted_rows(sales_view.read(spark, other_view))]
    assert state() == expected
    assert retract().count() == 0 and state() == expected

    landing.land_batch(arrived(spark, [SALES[1]], TRANSACTION_FILE, 4), 3, table)  # the sale as it should have been
    sales = landing.landed_rows(spark, table)
    sales_view.add(spark, view, sales, sales, products, stores)
    assert sales.count() == 4 and sales_view.read(spark, view).where("transaction_id = 'T2' and quantity = 2").count() == 1


def test_tables_that_drop_late_rows_are_refused(spark, tmp_path):
    table = landing.LandingTable(TRANSACTIONS, str(tmp_path / "t"), "checkpoint")
    with pytest.raises(ValueError):
        retraction.retract_run(spark, [(table, None)], F.expr(FAULTY), "", None, None, str(tmp_path / "reports"))


def test_ledger_is_the_same_for_any_order_of_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "WHOLE_EVERY", 2)
    moves = [
        ("IN1", "P1", "2024-01-03 10:00:00", -4, "W1"), ("IN2", "P1", "2024-01-01 10:00:00", 10, "W1"),
        ("IN3", "P1", "2024-01-02 10:00:00", None, "W1"), ("IN1", "P1", "2024-01-03 10:00:00", -4, "W1"),
        ("IN4", "P1", None, 5, "W1"), ("IN5", None, "2024-01-02 10:00:00", 5, "W1"), ("IN6", "P1", "2024-01-02 11:00:00", 3, "W2"),
    ]
    expected = {("W1", 1, 10, 10), ("W1", 2, 0, 10), ("W1", 3, -4, 6), ("W2", 2, 3, 3)}
    for name, order in {"forth": moves, "back": moves[::-1]}.items():
        table = landing.LandingTable(INVENTORIES, str(tmp_path / name), "checkpoint", delay_seconds=None)
        path = str(tmp_path / f"{name}-ledger")
        assert ledger.read_ledger(spark, path).count() == 0
        for i in range(0, len(order), 3):
            for _ in range(2):  # every batch is replayed
                ledger.ledger_batch(arrived(spark, order[i : i + 3], INVENTORY_FILE, i + 1), i // 3, table, path)
        got = [(r.store_id, r.event_date.day, r.change, r.level) for r in ledger.read_ledger(spark, path).collect()]
        assert len(got) == 4 and set(got) == expected


def test_rows_dropped_by_sparks_watermark_are_counted_by_batch(spark, tmp_path):
    source, counts = str(tmp_path / "in"), str(tmp_path / "dropped")
    for i, sale in enumerate([SALES[3], SALES[4], SALES[0]]):  # the last is two days late
        spark.createDataFrame([sale], TRANSACTION_FILE).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(TRANSACTION_FILE).parquet(source)
        query = (
            dedup.watermarked_dedup(stream).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
            .trigger(availableNow=True).start(str(tmp_path / "out"))
        )
        dedup.await_counting_dropped(spark, query, counts, 1)
        assert dedup.dropped_rows(spark, counts).agg({"dropped": "sum"}).first()[0] == (i == 2)


@pytest.mark.parametrize("most", [retraction.MOST_REPEATED_KEYS, 0])
def test_other_copies_are_found_without_moving_all_rows(spark, monkeypatch, most):
    monkeypatch.setattr(retraction, "MOST_REPEATED_KEYS", most)
    rows = spark.range(50).select(F.concat(F.lit("T"), "id").alias("transaction_id"), F.expr("if(id = 3, null, timestamp'2024-01-01')").alias("timestamp"))
    keys = spark.createDataFrame([("T3", None), ("T4", None), ("T99", None)], "transaction_id string, timestamp timestamp")
    found = retraction._with_key_in(rows, keys, "transaction_id")
    assert [tuple(r) for r in found.collect()] == [("T3", None)]
    assert ("_key" in found._jdf.queryExecution().optimizedPlan().toString()) == (most > 0)
