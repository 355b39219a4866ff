"""Keep a daily ledger of stock levels current while stock movements stream in.

The ledger has a row for each store, product and day with movements: the day's change and
the level after it, counted from 0 as no opening stock is known. A late movement corrects
its day and all later levels.

Each batch stores only the rows it corrects. Readers take the newest row of each day, and
every ``WHOLE_EVERY`` batches the whole ledger is stored, so they read few batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources import storage
from storelens.streaming.landing import LandingTable, land_batch, start_landing, stored_rows

PAIR = ["store_id", "product_id"]
KEY = [*PAIR, "event_date"]
WHOLE_EVERY = 24
_SCHEMA = "store_id string, product_id string, event_date date, change long, level long"


def daily_changes(movements: DataFrame) -> DataFrame:
    """Change of each store and product by day; rows without one of these have no place in it."""
    change = F.coalesce(F.sum(F.col("quantity_change").cast("long")), F.lit(0)).cast("long")
    return movements.dropna(subset=KEY).groupBy(*KEY).agg(change.alias("change"))


def with_levels(changes: DataFrame) -> DataFrame:
    """Add the level after each day; a window holds one row for each day of a store's product."""
    return changes.withColumn("level", F.sum("change").over(Window.partitionBy(*PAIR).orderBy("event_date")))


def corrected(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``ledger`` that new ``changes`` add or alter, as they are afterwards."""
    since = changes.groupBy(*PAIR).agg(F.min("event_date").alias("since"))
    days = ledger.select(*KEY, "change").join(since.select(*PAIR), PAIR, "left_semi").unionByName(changes)
    days = with_levels(days.groupBy(*KEY).agg(F.sum("change").alias("change")))
    return days.join(since, PAIR).where("event_date >= since").select(*KEY, "change", "level")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger after the last batch that is stored."""
    parts = []
    for batch_id in sorted((int(n[6:]) for n in storage.list_names(spark, path) if n.startswith("batch=")), reverse=True):
        found = {
            kind: storage.committed_version(spark, folder)
            for kind in ("whole", "corrected")
            if storage.exists(spark, folder := f"{path}/batch={batch_id}/{kind}")
        }
        kind = "whole" if found.get("whole") else "corrected"
        if found.get(kind):
            parts.append(storage.version_path(f"{path}/batch={batch_id}/{kind}", found[kind]))
        if kind == "whole":
            break
    if not parts:
        return spark.createDataFrame([], _SCHEMA)
    rows = spark.read.schema(f"{_SCHEMA}, batch_id long").parquet(*parts)
    newest = rows.groupBy(*KEY).agg(F.max(F.struct("batch_id", "change", "level")).alias("newest"))
    return newest.select(*KEY, "newest.change", "newest.level")


def ledger_batch(batch: DataFrame, batch_id: int, table: LandingTable, path: str) -> None:
    """Land one micro-batch of stock movements and correct the ledger; safe to repeat."""
    land_batch(batch, batch_id, table)
    spark, folder = batch.sparkSession, f"{path}/batch={batch_id}"
    numbered = lambda rows: rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if storage.committed_version(spark, f"{folder}/corrected") is None:
        landed = stored_rows(spark, table)
        rows = spark.createDataFrame([], _SCHEMA)
        if landed is not None:
            rows = corrected(read_ledger(spark, path), daily_changes(landed.where(F.col("batch_id") == batch_id)))
        storage.publish(numbered(rows), f"{folder}/corrected")
    if (batch_id + 1) % WHOLE_EVERY == 0 and storage.committed_version(spark, f"{folder}/whole") is None:
        storage.publish(numbered(read_ledger(spark, path)), f"{folder}/whole")


def start_ledger(stream: DataFrame, table: LandingTable, path: str, **kwargs):
    """Start landing a stream of stock movements into ``table`` and its ledger into ``path``."""
    return start_landing(stream, table, writer=lambda df, batch_id: ledger_batch(df, batch_id, table, path), **kwargs)
