"""Generated and live feeds: limits, failures and restarts (all rows are made up)."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from storelens.plans import feed_runs
from storelens.schemas import  TRANSACTIONS


def test_runs_continue_after_a_failure_without_skipping_ids(spark, tmp_path, data_root, monkeypatch):
    tables, root = f"{data_root}/sf0.001", str(tmp_path / "state")
    publish = feed_runs.storage.publish
    one = feed_runs.generate_and_ingest(spark, tables, ((40, "minutes"),), root=root)
    assert one.count() == 40

    def lost(df, path):
        if path.endswith("/cursor"):
            raise OSError("lost before the cursor was stored")
        return publish(df, path)

    monkeypatch.setattr(feed_runs.storage, "publish", lost)
    with pytest.raises(OSError):
        feed_runs.generate_and_ingest(spark, tables, ((7, "seconds"),), root=root)
    monkeypatch.setattr(feed_runs.storage, "publish", publish)
    view = feed_runs.generate_and_ingest(spark, tables, ((20, "seconds"),), root=root)
    sales = sorted((int(r.transaction_id[1:]), r.timestamp) for r in view.collect())
    assert [n for n, _ in sales] == list(range(1_000_000, 1_000_060))
    gaps = [(b[1] - a[1]).total_seconds() for a, b in zip(sales, sales[1:])]
    assert all(300 <= g <= 599 for g in gaps[:39]) and all(5 <= g <= 9 for g in gaps[39:])
    assert view.groupBy("name").agg(F.countDistinct("category", "unit_price").alias("n")).where("n > 1").isEmpty()
