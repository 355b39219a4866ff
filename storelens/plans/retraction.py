"""Take back what a faulty run of the feeds brought in.

The run's records leave the landed tables and the sales view, but for those that other
files delivered too: of these the first other copy takes the place of the run's. Tables
and view are then as if the run had never arrived.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.landing import MOST_REPEATED_KEYS
from storelens.plans import sales_view
from storelens.schemas import TRANSACTIONS
from storelens.session import checkpoint_root
from storelens.sources import views
from storelens.streaming import upkeep
from storelens.streaming.landing import LandingTable, arrived_rows, first_copies, landed_rows, stored_rows

_REPORT = "fact string, id string, timestamp timestamp, view_rows long"


def _same_key(left: DataFrame, right: DataFrame, id_col: str) -> Column:
    return (left[id_col] == right[id_col]) & left["timestamp"].eqNullSafe(right["timestamp"])


def retract_run(
    spark: SparkSession, delivered: list[tuple[LandingTable, DataFrame]], run: Column,
    view: str, products: DataFrame, stores: DataFrame, reports: str,
) -> DataFrame:
    """Retract the arrival units that meet ``run``; returns ``fact, id, timestamp, view_rows``.

    The result has a row for each record that went, with the number of view rows that went
    with it. ``delivered`` holds each landed table with all rows of its files and their
    unit. Everything is prepared first and appears to readers in one step, when the result
    is stored below ``reports``. A retraction that failed before leaves no trace, and one of
    a run already retracted changes nothing.

    No stream may land into the tables meanwhile.

    Tables that drop late rows are refused: times of the run decided what was late.
    """
    if any(table.delay_seconds is not None for table, _ in delivered):
        raise ValueError("a run can only be retracted from tables that drop no late rows")
    checkpoint_root(spark)
    switch = f"{reports}/{uuid.uuid4().hex}"
    run = F.coalesce(run, F.lit(False))
    told = [spark.createDataFrame([], _REPORT)]
    for table, rows in delivered:
        landed, id_col = stored_rows(spark, table), table.fact.id_col
        if landed is None:
            continue
        taken = landed.where(run).drop("batch_id").checkpoint()
        copies = arrived_rows(rows.where(~run), table)
        copies = first_copies(_with_key_in(copies, taken, id_col), table).checkpoint()
        gone = taken.join(copies, _same_key(taken, copies, id_col), "left_anti").select(id_col, "timestamp")
        if table.fact is TRANSACTIONS:
            gone = _with_view_rows(gone, views.read_view(spark, view, sales_view.KEY))
            sales = landed_rows(spark, table)
            sales_view.follow_reload(spark, view, sales, products, stores)
            staying = landed.where(~run).select(*sales.columns).unionByName(copies.select(*sales.columns))
            sales_view.replace_sales(spark, view, taken.select(id_col), staying, products, stores, switch)
        else:
            gone = gone.withColumn("view_rows", F.lit(0).cast("long"))
        upkeep.exchange_rows(spark, table, run, copies, switch)
        told.append(gone.select(F.lit(table.fact.name).alias("fact"), F.col(id_col).alias("id"), "timestamp", "view_rows"))
    reduce(DataFrame.unionByName, told).write.parquet(switch)
    return spark.read.schema(_REPORT).parquet(switch)


def _with_key_in(rows: DataFrame, keys: DataFrame, id_col: str) -> DataFrame:
    """Rows that share their key with one of ``keys``.

    Every task is told the hashes of ``keys``, unless they are too many, so that hardly any
    other rows are moved.
    """
    found = rows
    if keys.count() <= MOST_REPEATED_KEYS:
        key = F.xxhash64(id_col, "timestamp").alias("_key")
        found = rows.select("*", key).join(F.broadcast(keys.select(key).distinct()), "_key", "left_semi").select(*rows.columns)
    return found.join(keys, _same_key(found, keys, id_col), "left_semi")


def _with_view_rows(gone: DataFrame, view: DataFrame) -> DataFrame:
    """Add how many rows of the view each sale has."""
    held = view.join(gone, _same_key(view, gone, "transaction_id"), "left_semi")
    held = held.groupBy(*sales_view.KEY).agg(F.count("*").alias("view_rows"))
    return gone.join(held, _same_key(gone, held, "transaction_id"), "left").select(
        gone["transaction_id"], gone["timestamp"], F.coalesce("view_rows", F.lit(0)).alias("view_rows")
    )
