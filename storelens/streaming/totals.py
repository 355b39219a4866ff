"""Keep a small table of sales totals current while sales stream in.

One row holds the totals of a day, location and category, which is all the dashboard's
panels need. Each batch lands its sales and then stores the totals after it as a version
of its own, so readers see whole batches only and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import revenue
from storelens.operators.model import star_join
from storelens.sources import storage
from storelens.streaming.landing import LandingTable, land_batch, start_landing, stored_rows

KEY = ["txn_date", "location", "category"]
SUMS = ["sales", "quantity", "revenue", "priced"]
_SCHEMA = "txn_date date, location string, category string, sales long, quantity long, revenue long, priced long"


def sales_totals(sales: DataFrame) -> DataFrame:
    """Totals of sales-view rows by day, location and category, NULLs a group of their own.

    Sums count NULL as 0; ``priced`` counts the rows that have a revenue.
    """
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return sales.groupBy(F.to_date("timestamp").alias("txn_date"), "location", "category").agg(
        F.count("*").alias("sales"), total(F.col("quantity").cast("long")).alias("quantity"),
        total(revenue()).alias("revenue"), F.count(revenue()).alias("priced"),
    )


def total_batch(
    batch: DataFrame, batch_id: int, table: LandingTable, path: str, products: DataFrame, stores: DataFrame
) -> None:
    """Land one micro-batch and store the totals that include it."""
    land_batch(batch, batch_id, table)
    spark, version = batch.sparkSession, storage.version_path(path, batch_id + 1)
    if storage.is_committed(spark, version):
        return
    totals = read_totals(spark, path)
    landed = stored_rows(spark, table)
    if landed is not None:
        totals = totals.unionByName(sales_totals(star_join(landed.where(F.col("batch_id") == batch_id), products, stores)))
    # What a failed attempt left of this version has no readers.
    totals.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in SUMS]).write.mode("overwrite").parquet(version)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals after the last whole batch."""
    totals = storage.newest(spark, path)
    return spark.createDataFrame([], _SCHEMA) if totals is None else totals


def start_totals(stream: DataFrame, table: LandingTable, path: str, products: DataFrame, stores: DataFrame, **kwargs):
    """Start landing a sales stream into ``table`` and its totals into ``path``."""
    write = lambda df, batch_id: total_batch(df, batch_id, table, path, products, stores)
    return start_landing(stream, table, writer=write, **kwargs)
