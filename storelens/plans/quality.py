"""Data-quality and fact-shaping jobs over the source tables.

Jobs that set rows aside write them to a quarantine folder under the shared
run folder and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import envelope, landing, quality
from storelens.schemas import INVENTORIES, TRANSACTIONS
from storelens.session import run_folder, use_utc
from storelens.tables import read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def _quarantine(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{run_folder(spark, 'quarantine')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_dimension_keys(
        _read(spark, tables_dir, "products"), _read(spark, tables_dir, "stores")
    )


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sales without a product or store; written to a quarantine table."""
    orphans = quality.orphan_facts(
        landing.landed(_read(spark, tables_dir, "txns")),
        _read(spark, tables_dir, "products"),
        _read(spark, tables_dir, "stores"),
    )
    return _quarantine(spark, orphans, "orphan_sales")


def reused_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reused_ids(_read(spark, tables_dir, "txns"))


def stock_net_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    movements = landing.landed(_read(spark, tables_dir, "inventories"), INVENTORIES)
    return quality.stock_net_change(movements)


def sales_stock_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = landing.landed(_read(spark, tables_dir, "txns"))
    movements = landing.landed(_read(spark, tables_dir, "inventories"), INVENTORIES)
    return quality.sales_stock_mismatches(sales, movements)


def match_sales_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and stock movements that lack their partner or disagree with it."""
    sales = landing.landed(_read(spark, tables_dir, "txns"))
    movements = landing.landed(_read(spark, tables_dir, "inventories"), INVENTORIES)
    return quality.unmatched_movements(sales, movements)


def drop_null_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.drop_null_ids(_read(spark, tables_dir, "txns"))


def drop_future_events(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = "2024-03-15 00:00:00",
    units: str = "minutes",
) -> DataFrame:
    return landing.drop_future_events(_read(spark, tables_dir, "txns"), as_of, units)


def inventory_from_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.inventory_from_sales(_read(spark, tables_dir, "txns"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed lines that break their feed's schema, with the reason."""
    bad, _clean = quality.split_bad_lines(_read(spark, tables_dir, "feed_lines"))
    return _quarantine(spark, bad, "feed_lines")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic envelopes that cannot be decoded into a complete record, with the reason."""
    bad, _clean = quality.split_bad_messages(_read(spark, tables_dir, "topic_messages"))
    return _quarantine(spark, bad, "topic_messages")


def encode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelope.encode(_read(spark, tables_dir, "txns"), TRANSACTIONS)


def encode_inventories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelope.encode(_read(spark, tables_dir, "inventories"), INVENTORIES)


def _decode(spark: SparkSession, tables_dir: str, fact) -> DataFrame:
    messages = _read(spark, tables_dir, "topic_messages").where(F.col("topic") == fact.name)
    return envelope.decode(messages, fact, keep=("message_seq",))


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decode(spark, tables_dir, TRANSACTIONS)


def decode_inventories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decode(spark, tables_dir, INVENTORIES)
