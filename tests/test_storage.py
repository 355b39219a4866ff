"""Stored tables: strict loads, NDJSON text, view versions and rebuilds.

Rows here are made up for the tests.
"""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from storelens.operators import landing, model
from storelens.schemas import PRODUCT, STORE, TRANSACTION_FILE
from storelens.sources import files, views

PRODUCTS = [("P1", "Señal Radio", "Gadgets", 10, "S1"), ("P2", " Pad\t", "Stationery", None, None)]
STORES = [("W1", "Alder, CA", 10000, "M0")]
SALES = [
    ("T1", "P1", "2024-01-01 10:00:00", 2, 10, "W1"),
    ("T2", "P2", "2024-01-02 10:00:00", 1, 3, "W1"),
]


def test_type_mismatch_fails_before_the_old_table_is_touched(spark, tmp_path):
    good = spark.createDataFrame(PRODUCTS, PRODUCT)
    name = files.overwrite_table(spark, good, PRODUCT, "strict_load_db", "products", str(tmp_path))
    bad = good.withColumn("base_price", F.col("base_price").cast("string"))
    with pytest.raises(TypeError):
        files.overwrite_table(spark, bad, PRODUCT, "strict_load_db", "products", str(tmp_path))
    assert spark.table(name).count() == 2


def test_ndjson_keeps_text_and_nulls(spark, tmp_path):
    path = str(tmp_path / "products")
    files.write_ndjson(spark.createDataFrame(PRODUCTS, PRODUCT), path)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{path}/part-*"))
    assert "Señal" in text and '"base_price":null' in text
    back = files.read_ndjson_typed(spark, path, PRODUCT).collect()
    assert sorted(map(tuple, back), key=str) == sorted(PRODUCTS, key=str)


def test_view_refresh_adds_rows_and_rebuilds_on_dimension_change(spark, tmp_path):
    root = str(tmp_path / "view")
    p = spark.createDataFrame(PRODUCTS, PRODUCT)
    s = spark.createDataFrame(STORES, STORE)
    first = landing.landed(spark.createDataFrame(SALES[:1], TRANSACTION_FILE))
    fp = views.dimension_fingerprint(p, s)
    views.build(spark, root, model.star_join(first, p, s), first.select("transaction_id", "timestamp"), fp)
    built = views.current_manifest(spark, root)["segments"]
    assert views.read_view(spark, root, model.SALES_COLUMNS).count() == 1

    rest = landing.landed(spark.createDataFrame(SALES, TRANSACTION_FILE))

    def new_rows(known):
        fresh = rest.join(known, ["transaction_id", "timestamp"], "left_anti")
        return model.star_join(fresh, p, s), fresh.select("transaction_id", "timestamp")

    def full_rows():
        return model.star_join(rest, p2, s), rest.select("transaction_id", "timestamp")

    p2 = p
    v2 = views.refresh(spark, root, new_rows, full_rows, fp)
    grown = views.current_manifest(spark, root)["segments"]
    assert len(built) == 1 and len(grown) == 2 and grown[0] == built[0]
    assert views.read_view(spark, root, model.SALES_COLUMNS).count() == 2

    p2 = spark.createDataFrame([("P1", "Renamed", "Gadgets", 10, "S1"), PRODUCTS[1]], PRODUCT)
    fp2 = views.dimension_fingerprint(p2, s)
    v3 = views.refresh(spark, root, new_rows, full_rows, fp2)
    assert v3 == v2 + 1
    rebuilt = views.current_manifest(spark, root)["segments"]
    assert len(rebuilt) == 1 and rebuilt[0] not in grown
    names = {r.name for r in views.read_view(spark, root, model.SALES_COLUMNS).collect()}
    assert names == {"Renamed", " Pad\t"}


def test_day_partition_replace_is_repeatable(spark, tmp_path):
    table = str(tmp_path / "landed")
    txns = spark.createDataFrame(SALES, TRANSACTION_FILE)
    files.write_day_partitioned(landing.with_event_date(landing.landed(txns)), table)
    from storelens.plans.models import replace_day

    before = sorted(map(tuple, spark.read.parquet(table).collect()))
    replace_day(spark, txns, table, "2024-01-02")
    replace_day(spark, txns, table, "2024-01-02")
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == before


def test_a_reload_leaves_what_readers_of_the_load_before_see(spark, tmp_path):
    load = lambda rows: files.overwrite_table(spark, spark.createDataFrame(rows, PRODUCT), PRODUCT, "reload_db", "products", str(tmp_path))
    before = spark.table(load(PRODUCTS))
    now = spark.table(load(PRODUCTS[:1]))
    assert (before.count(), now.count()) == (2, 1)


def test_a_view_without_rows_can_be_read(spark, tmp_path):
    p, s = spark.createDataFrame([], PRODUCT), spark.createDataFrame(STORES, STORE)
    sales = landing.landed(spark.createDataFrame(SALES, TRANSACTION_FILE))
    views.build(spark, str(tmp_path), model.star_join(sales, p, s), sales.select("transaction_id", "timestamp"), "f")
    view = views.read_view(spark, str(tmp_path), model.SALES_COLUMNS, since_day="2024-01-01")
    assert view.count() == 0 and view.schema == model.star_join(sales, p, s).schema
