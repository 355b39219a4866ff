"""Where the source tables live: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "products",
    "stores",
    "price_bands",
    "gen_cursor",
    "txns",
    "inventories",
    "feed_lines",
    "topic_messages",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table from a folder holding ``<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
