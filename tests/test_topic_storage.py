"""How a topic folder stores its messages."""

from __future__ import annotations

import os

from storelens.schemas import TRANSACTIONS
from storelens.streaming import landing, topic


def test_topic_files_are_compressed_with_zstd_unless_told_otherwise(spark, tmp_path):
    schema = "transaction_id string, product_id string, timestamp string, quantity int, unit_price int, store_id string, source_file string"
    sale = ("T1", "P1", "2024-01-01 12:00:00", 1, 2, "W1", "transactions/2024-01-01/12/a.json")
    spark.createDataFrame([sale], schema).write.parquet(f"{tmp_path}/in")
    for name, options in (("zstd", None), ("snappy", {"compression": "snappy"})):
        stream = topic.fact_file_stream(spark, f"{tmp_path}/in", TRANSACTIONS)
        out = f"{tmp_path}/{name}"
        landing.await_all([topic.publish(stream, TRANSACTIONS, out, f"{tmp_path}/checkpoint-{name}", options=options)])
        assert spark.read.parquet(out).count() == 1
        files = [f for f in os.listdir(out) if f.endswith(".parquet")]
        assert files and all(f".{name}." in f for f in files)
