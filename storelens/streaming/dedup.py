"""Spark's own event-time watermark and deduplication, for live streams.

``watermarked_dedup`` is the plain Structured Streaming form: a watermark on
the parsed event time, then ``dropDuplicates`` on ``(id, timestamp)``, with
state evicted as the watermark passes. Which late rows it drops depends on
where micro-batches begin and end, and the late filter trails the watermark
by one batch; ``await_counting_dropped`` stores how many it dropped. For results that must not depend on triggering (replays,
restarts, backfills) use :mod:`storelens.streaming.landing`, which pins the
watermark to arrival units.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import parse_event_time
from storelens.operators.landing import WATERMARK_DELAY_SECONDS, drop_null_ids
from storelens.schemas import TRANSACTIONS, Fact
from storelens.sources import storage


def watermarked_dedup(
    stream: DataFrame,
    fact: Fact = TRANSACTIONS,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Drop NULL ids, parse the time, watermark it and keep one row per ``(id, time)``."""
    rows = drop_null_ids(stream, fact).withColumn(
        "timestamp", parse_event_time(F.col("timestamp").cast("string"))
    )
    return rows.withWatermark("timestamp", f"{delay_seconds} seconds").dropDuplicates(
        [fact.id_col, "timestamp"]
    )


def await_counting_dropped(spark: SparkSession, query, path: str, every_seconds: float = 5.0) -> None:
    """Wait for a running query and store how many rows its watermark dropped in each batch.

    Spark keeps the progress of the last batches only, so it is read every few seconds.
    """
    told = ""
    while True:
        active = query.isActive
        news = [p for p in query.recentProgress if p["timestamp"] > told]
        rows = [(p["batchId"], sum(s["numRowsDroppedByWatermark"] for s in p["stateOperators"])) for p in news]
        if rows:
            storage.publish(spark.createDataFrame(rows, "batch_id long, dropped long").coalesce(1), path)
            told = max(p["timestamp"] for p in news)
        if not active:
            break
        try:
            query.awaitTermination(every_seconds)
        except StreamingQueryException:
            continue  # the last batches are still to be stored
    if (error := query.exception()) is not None:
        raise error


def dropped_rows(spark: SparkSession, path: str) -> DataFrame:
    """``batch_id, dropped`` for each batch; one that ran again after a failure counts once."""
    versions = [f"{path}/{n}" for n in storage.list_names(spark, path) if storage.is_committed(spark, f"{path}/{n}")]
    if not versions:
        return spark.createDataFrame([], "batch_id long, dropped long")
    rows = spark.read.schema("batch_id long, dropped long").parquet(*versions)
    return rows.groupBy("batch_id").agg(F.max("dropped").alias("dropped"))
