"""The history of a dimension over its reloads, with the time each row was in force.

An entry holds a row's columns, ``copies`` (how often the load repeated it),
``valid_from`` (inclusive) and ``valid_to`` (exclusive). ``valid_from`` is NULL for rows
of the first load, which also stand for all time before it, and ``valid_to`` is NULL
while the row is still part of the dimension.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources import storage


def entries(spark: SparkSession, path: str) -> DataFrame | None:
    """The history stored at ``path``, or None before the first load."""
    return storage.newest(spark, path)


def record_load(rows: DataFrame, path: str, loaded_at: datetime) -> bool:
    """Add a whole load of the dimension to its history; False when it changes nothing.

    A row that the load leaves as it is keeps its entry. Others end at ``loaded_at``, and
    new ones start then. Loads come in the order of their times: an earlier one raises.
    """
    spark, at = rows.sparkSession, F.lit(loaded_at).cast("timestamp")
    never = F.lit(None).cast("timestamp")
    load = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    before = entries(spark, path)
    if before is None:
        storage.publish(load.select("*", never.alias("valid_from"), never.alias("valid_to")), path)
        return True
    content = load.columns
    told = before.where("valid_to is null").select(*content, "valid_from", F.lit(1).alias("was"), F.lit(0).alias("is"))
    told = told.unionByName(load.select("*", never.alias("valid_from"), F.lit(0).alias("was"), F.lit(1).alias("is")))
    rows_now = told.groupBy(*content).agg(*[F.max(c).alias(c) for c in ("valid_from", "was", "is")])
    if rows_now.where("was != is").isEmpty():
        return False
    latest = before.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest is not None and latest >= loaded_at:
        raise ValueError(f"the history already reaches {latest}, beyond the load of {loaded_at}")
    rows_now = rows_now.select(
        *content,
        F.when(F.col("was") == 1, F.col("valid_from")).otherwise(at).alias("valid_from"),
        F.when(F.col("is") == 0, at).alias("valid_to"),
    )
    storage.publish(before.where("valid_to is not null").unionByName(rows_now), path)
    return True
