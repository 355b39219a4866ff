"""Ingest both raw feeds from their JSON files and account for every line.

All state lies under ``root``, so a later run goes on with the files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans import sales_view
from storelens.schemas import FACTS, TRANSACTIONS
from storelens.session import use_utc
from storelens.sources import views
from storelens.streaming import feeds, landing


def tables(root: str) -> dict[str, landing.LandingTable]:
    return {name: landing.LandingTable(fact, f"{root}/landed/{name}", f"{root}/checkpoints/{name}") for name, fact in FACTS.items()}


def ingest(spark: SparkSession, feed_root: str, products: DataFrame, stores: DataFrame, root: str) -> None:
    """Land the new files below ``feed_root/transactions`` and ``feed_root/inventories``.

    Lines that break their feed's schema are set aside under ``root/quarantine``, and the
    sales view follows the landed sales.
    """
    use_utc(spark)
    started = [
        feeds.start_feed_landing(feeds.text_lines(spark, f"{feed_root}/{name}", table.fact), table, f"{root}/quarantine/{name}")
        for name, table in tables(root).items()
    ]
    landing.await_all(started)
    sales = landing.landed_rows(spark, tables(root)[TRANSACTIONS.name]).drop("event_date")
    sales_view.add(spark, f"{root}/sales", sales, sales, products, stores)


def account(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and folder: all lines, the one outcome of each, and the view's rows from it."""
    out = None
    for name, table in tables(root).items():
        told = feeds.line_outcomes(spark, table).withColumnRenamed(table.unit, "folder")
        told = told.select(F.lit(name).alias("feed"), "folder", "lines", "no_id", "late", "duplicate", "landed")
        if name == TRANSACTIONS.name:
            told = told.join(_view_rows(spark, root, table), "folder", "left")
        else:
            told = told.withColumn("view_rows", F.lit(None).cast("long"))
        out = told if out is None else out.unionByName(told)
    return out.withColumn("view_rows", F.coalesce("view_rows", F.lit(0).cast("long"))).select(
        "feed", "folder", "lines", "no_id", "late", "duplicate", "landed", "view_rows"
    )


def _view_rows(spark: SparkSession, root: str, table: landing.LandingTable) -> DataFrame:
    """Rows of the sales view by the folder their sale arrived in."""
    held = views.read_view(spark, f"{root}/sales", sales_view.KEY).groupBy(*sales_view.KEY).agg(F.count("*").alias("n"))
    rows = landing.stored_rows(spark, table)
    if rows is None:
        return spark.createDataFrame([], "folder string, view_rows long")
    rows = rows.select(F.col("transaction_id").alias("_id"), F.col("timestamp").alias("_time"), F.col(table.unit).alias("folder"))
    same = (F.col("_id") == F.col("transaction_id")) & F.col("_time").eqNullSafe(F.col("timestamp"))
    return rows.join(held, same).groupBy("folder").agg(F.sum("n").alias("view_rows"))
