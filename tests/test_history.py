"""Reloaded dimensions: their history, and the stored view that follows them (made-up rows)."""

from __future__ import annotations

from datetime import datetime

import pytest

from storelens.operators import history as join
from storelens.operators import landing, model
from storelens.plans import sales_view
from storelens.schemas import PRODUCT, STORE, TRANSACTION_FILE
from storelens.sources import history, storage, views

PRODUCTS = [("P1", "Kettle", "Kitchen", 10, "S1"), ("P2", "Tent", "Outdoor", 90, "S1"), ("P3", None, None, None, None)]
STORES = [("W1", "Ayton, CA", 100, "Ann"), ("W2", "Beeford, NY", 200, "Bob")]
SALES = [
    ("T1", "P1", "2024-01-01 10:00:00", 1, 10, "W1"),
    ("T2", "P2", "2024-01-02 00:00:00", 2, 90, "W2"),
    ("T3", "P2", None, 3, 90, "W1"),
    ("T4", "P3", "2024-01-03 10:00:00", 4, 5, "W2"),
    ("T5", "P9", "2024-01-03 11:00:00", 4, 5, "W2"),
]
DAY = [datetime(2024, 1, d) for d in range(1, 5)]


def sorted_rows(df):
    return sorted(map(str, df.collect()))


def test_history_keeps_what_a_reload_leaves(spark, tmp_path):
    path = str(tmp_path / "products")
    load = lambda rows, day: history.record_load(spark.createDataFrame(rows, PRODUCT), path, DAY[day])
    assert load(PRODUCTS, 0)
    assert not load(PRODUCTS[::-1], 1) and storage.committed_version(spark, path) == 1
    renamed = ("P2", "Big tent", "Outdoor", 90, "S1")
    assert load([PRODUCTS[0], renamed, renamed], 1)  # P2 renamed and now twice, P3 gone
    assert load([PRODUCTS[0], renamed], 2)
    entries = history.entries(spark, path).select("name", "copies", "valid_from", "valid_to").collect()
    assert set(map(tuple, entries)) == {
        ("Kettle", 1, None, None), ("Tent", 1, None, DAY[1]), (None, 1, None, DAY[1]),
        ("Big tent", 2, DAY[1], DAY[2]), ("Big tent", 1, DAY[2], None),
    }
    with pytest.raises(ValueError):
        load(PRODUCTS, 1)
    # T2 is sold the moment the name changes, while two rows were in force; T3 has no time.
    history.record_load(spark.createDataFrame(STORES, STORE), f"{path}-stores", DAY[0])
    sales = landing.landed(spark.createDataFrame(SALES, TRANSACTION_FILE))
    sold = join.sales_as_sold(sales, history.entries(spark, path), history.entries(spark, f"{path}-stores"))
    got = sorted((r.transaction_id, r.name) for r in sold.collect())
    assert got == [("T1", "Kettle"), ("T2", "Big tent"), ("T2", "Big tent"), ("T3", "Big tent")]


def test_view_follows_a_reload_without_a_full_build(spark, tmp_path):
    root = str(tmp_path / "view")
    sales = landing.landed(spark.createDataFrame(SALES, TRANSACTION_FILE))
    frames = lambda p, s: (spark.createDataFrame(p, PRODUCT), spark.createDataFrame(s, STORE))
    sales_view.build(spark, root, sales, *frames(PRODUCTS, STORES))
    before = sales_view.read(spark, root)
    seen = sorted_rows(before)
    dearer = [(*p[:3], 1, *p[4:]) for p in PRODUCTS]  # the view has no base price
    assert not sales_view.follow_reload(spark, root, sales, *frames(dearer, STORES))
    assert views.current_manifest(spark, root)["version"] == 1
    moved = [("W1", "Ceeport, CA", 100, "Ann"), STORES[1]]
    for products, stores in ((PRODUCTS[:1], moved), (PRODUCTS[:1] * 2, moved), (PRODUCTS, STORES)):
        now = frames(products, stores)
        assert sales_view.follow_reload(spark, root, sales, *now)
        assert sorted_rows(sales_view.read(spark, root)) == sorted_rows(model.star_join(sales, *now))
        assert sorted_rows(before) == seen
    late = landing.landed(spark.createDataFrame([("T6", "P1", "2024-01-02 10:00:00", 1, 10, "W2"), SALES[0]], TRANSACTION_FILE))
    sales_view.add(spark, root, late, sales, *frames(PRODUCTS, STORES))
    assert sales_view.read(spark, root).count() == len(seen) + 1
