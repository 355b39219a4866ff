"""Live sales totals: replays, failed attempts and restarts (all rows are made up)."""

from __future__ import annotations

from storelens.operators import landing as rules
from storelens.operators.model import star_join
from storelens.schemas import PRODUCT, STORE, TRANSACTION_FILE, TRANSACTIONS
from storelens.sources import storage
from storelens.streaming import landing, totals
from tests.test_history import PRODUCTS, SALES, STORES, sorted_rows


def test_totals_equal_those_of_all_sales_after_every_batch(spark, tmp_path, monkeypatch):
    products, stores = spark.createDataFrame(PRODUCTS, PRODUCT), spark.createDataFrame(STORES, STORE)
    table, path = landing.LandingTable(TRANSACTIONS, str(tmp_path / "sales"), "checkpoint"), str(tmp_path / "totals")
    assert totals.read_totals(spark, path).count() == 0

    def run(i: int) -> None:
        batch = spark.createDataFrame(SALES[i : i + 2], TRANSACTION_FILE)  # the second comes again
        batch = landing.file_arrival(batch.selectExpr("*", f"'transactions/2024-01-0{i + 1}/00/a.json' source_file"))
        totals.total_batch(batch, i, table, path, products, stores)

    for i in range(4):
        if i == 2:  # lost after landing, before the totals were stored
            with monkeypatch.context() as m:
                m.setattr(totals, "sales_totals", lambda sales: 1 / 0)
                try:
                    run(i)
                except ZeroDivisionError:
                    pass
            assert storage.committed_version(spark, path) == 2
        run(i)
        run(i)
        landed = rules.landed(spark.createDataFrame(SALES[: i + 2], TRANSACTION_FILE))
        expected = totals.sales_totals(star_join(landed, products, stores))
        assert sorted_rows(totals.read_totals(spark, path)) == sorted_rows(expected)
