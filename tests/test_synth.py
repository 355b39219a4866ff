"""Generated tables: shape, bounds, uniformity and independence from partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.functions import columns as C
from storelens.operators import landing, synth
from storelens.plans import reference_sql as ref
from storelens.plans import synth as jobs
from storelens.tables import read_table
from tests.conftest import assert_same_rows


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[key])


def test_products_follow_price_bands(spark, sf001):
    bands = read_table(spark, sf001, "price_bands")
    out = synth.gen_products(spark, bands, 500, 42, partitions=3)
    rows = out.collect()
    assert [r.product_id for r in sorted(rows, key=lambda r: int(r.product_id[1:]))] == [
        f"P{100 + i}" for i in range(500)
    ]
    by_cat = {}
    for b in bands.collect():
        by_cat.setdefault(b.category, []).append((b.low_price, b.high_price))
    for r in rows:
        i = int(r.product_id[1:]) - 100
        assert r.name == f"Item{i}" and r.supplier_id == f"S{100 + i}"
        assert any(lo <= r.base_price < hi for lo, hi in by_cat[r.category])
    assert set(r.category for r in rows) == set(by_cat)


def test_products_do_not_depend_on_partitioning(spark, sf001):
    bands = read_table(spark, sf001, "price_bands")
    a = synth.gen_products(spark, bands, 300, 7, partitions=1)
    b = synth.gen_products(spark, bands, 300, 7, partitions=5)
    assert _rows(a, 0) == _rows(b, 0)


def test_stores_pick_known_values(spark, odd):
    stores = read_table(spark, odd, "stores")
    out = synth.gen_stores(spark, stores, 400, 42, partitions=4)
    locs = {r[0] for r in stores.select("location").distinct().collect() if r[0] is not None}
    mgrs = {r[0] for r in stores.select("manager").distinct().collect() if r[0] is not None}
    rows = out.collect()
    assert len({r.store_id for r in rows}) == 400
    for r in rows:
        assert r.location in locs and r.manager in mgrs
        assert r.size in range(10_000, 55_001, 5_000)
    again = synth.gen_stores(spark, stores, 400, 42, partitions=1)
    assert _rows(out, 0) == _rows(again, 0)


def test_sample_is_uniform_and_whole_rows(spark, sf001):
    products = read_table(spark, sf001, "products")
    n = 100_000
    out = synth.sample_dimension(spark, products, n, 42)
    pairs = Counter((r.product_id, r.base_price) for r in out.collect())
    rows = Counter((r.product_id, r.base_price) for r in products.collect())
    assert sum(pairs.values()) == n
    assert set(pairs) <= set(rows)
    # each products row (copies separately) is one cell of the goodness-of-fit test
    m = sum(rows.values())
    expected = n / m
    stat = 0.0
    for pair, copies in rows.items():
        seen = pairs.get(pair, 0)
        stat += (seen - expected * copies) ** 2 / (expected * copies)
    df = len(rows) - 1
    z = 3.090  # upper 0.001 point of the standard normal
    critical = df * (1 - 2 / (9 * df) + z * math.sqrt(2 / (9 * df))) ** 3
    assert stat < critical


def test_sample_does_not_depend_on_partitioning(spark, sf0001):
    products = read_table(spark, sf0001, "products")
    a = synth.sample_dimension(spark, products, 5000, 3, partitions=1)
    b = synth.sample_dimension(spark, products, 5000, 3, partitions=6)
    assert _rows(a, 0) == _rows(b, 0)


@pytest.mark.parametrize("units,lo,hi", [("minutes", 300, 599), ("seconds", 5, 9)])
def test_event_times_rise_by_bounded_gaps(spark, units, lo, hi):
    start = "2024-01-01 00:00:00"
    out = synth.event_times(spark, start, 5000, units, 42, bucket_rows=700, partitions=4)
    times = [r.timestamp for r in sorted(out.collect(), key=lambda r: r.event_no)]
    import datetime as dt

    prev = dt.datetime(2024, 1, 1)
    for t in times:
        gap = (t - prev).total_seconds()
        assert lo <= gap <= hi and gap == int(gap)
        prev = t
    one_bucket = synth.event_times(spark, start, 5000, units, 42, bucket_rows=10_000, partitions=1)
    assert _rows(out, 0) == _rows(one_bucket, 0)


def test_transactions_continue_the_cursor(spark, sf001):
    out = jobs.gen_transactions(spark, sf001, n=3000, units="minutes", as_of="2024-01-10 00:00:00")
    rows = sorted(out.collect(), key=lambda r: int(r.transaction_id[1:]))
    assert rows, "the cutoff leaves some sales"
    assert [r.transaction_id for r in rows] == [f"T{1_000_000 + k}" for k in range(len(rows))]
    assert max(r.timestamp for r in rows) <= "2024-01-09 00:00:00"
    assert all(1 <= r.quantity <= 99 for r in rows)
    prices = {}
    for p in read_table(spark, sf001, "products").collect():
        prices.setdefault(p.product_id, set()).add(p.base_price)
    assert all(r.unit_price in prices[r.product_id] for r in rows)


def test_resume_matches_reference(spark, sf001):
    assert_same_rows(jobs.gen_resume(spark, sf001), sf001, ref.GEN_RESUME_SQL)


def test_resume_matches_reference_on_odd_rows(spark, odd):
    assert_same_rows(jobs.gen_resume(spark, odd), odd, ref.GEN_RESUME_SQL)


def test_fact_files_advance_the_cursor(spark, sf001):
    cursor = jobs.generate_fact_files(spark, sf001, n=2000).first()
    sales = jobs.gen_transactions(spark, sf001, n=2000)
    kept = sales.count()
    last = sales.agg(F.max("timestamp")).first()[0]
    assert cursor.transaction_id == 1_000_000 + kept
    assert cursor.inventory_id == 1_000_000 + kept
    assert cursor.last_update == last


def test_dimension_files_report_rows(spark, sf001):
    got = {r.table_name: r.row_count for r in jobs.generate_dimension_files(spark, sf001).collect()}
    assert got == {"products": 2000, "stores": 1000}


def test_two_resumed_batches_equal_one_long_batch(spark, sf0001):
    products = read_table(spark, sf0001, "products")
    stores = read_table(spark, sf0001, "stores")
    cursor = {"transaction_id": 1_000_000, "inventory_id": 1_000_000,
              "last_update": "2024-01-01 00:00:00"}
    as_of = "2030-01-01 00:00:00"
    one = synth.gen_transactions(spark, cursor, products, stores, 600, "minutes", as_of, 5)
    a = synth.gen_transactions(spark, cursor, products, stores, 250, "minutes", as_of, 5)
    moved = synth.next_cursor(cursor, a, landing.inventory_from_sales(a)).first().asDict()
    b = synth.gen_transactions(spark, moved, products, stores, 350, "minutes", as_of, 5)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, a.unionByName(b).collect()))


def test_stock_movements_cancel_units_sold(spark, odd):
    txns = read_table(spark, odd, "txns")
    moves = landing.inventory_from_sales(txns)
    stacked = txns.select("product_id", "store_id", F.col("quantity").alias("q")).unionByName(
        moves.select("product_id", "store_id", F.col("quantity_change").alias("q"))
    )
    totals = stacked.groupBy("product_id", "store_id").agg(F.sum("q").alias("net"))
    assert totals.where(F.col("net") != 0).count() == 0


def test_dedup_is_idempotent(spark, odd):
    txns = read_table(spark, odd, "txns")
    once = landing.landed(txns, extra=("source_file",))
    twice = landing.landed(once.withColumn("timestamp", C.format_event_time("timestamp")),
                           extra=("source_file",))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
