"""Streaming landing of fact feeds into day-partitioned tables.

A landing stream reads fact rows (from files or a topic), and hands each
micro-batch to :func:`land_batch`, a ``foreachBatch`` writer that

* drops rows with a NULL id,
* drops late rows: a row is late when its time is at most the largest time
  of all *earlier arrival units* minus the watermark delay (one second by
  default). Arrival units are the feed's hour folders or publication hours;
  their maxima are kept as a small state table beside the landed table, so
  lateness does not depend on how the stream cuts micro-batches,
* keeps one row per ``(id, timestamp)``: the earliest-arriving copy within
  the batch, and none whose key an earlier batch already landed,
* appends the rows partitioned by ``event_date`` (and ``batch_id``), sorted
  by product within each day, with the arrival unit they came in.

The writer is idempotent: output, late rows and state of batch ``N`` are
written with dynamic partition overwrite on ``batch_id=N`` and computed only
from batches before ``N``, so a replayed batch replaces its own output. Each
table is bound to one checkpoint; starting it with another is refused.

:mod:`storelens.streaming.upkeep` merges the files of a day and brings late rows
back. Its merged files replace batches by number, so readers switch in one step and
a batch replayed afterwards stays replaced.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import arrival_folder, parse_event_time
from storelens.operators.joins import key_tasks
from storelens.operators.landing import (
    WATERMARK_DELAY_SECONDS,
    dedup_by_key,
    dedup_few_copies,
    drop_null_ids,
    mark_late,
    unit_maxima,
    unit_watermarks,
)
from storelens.schemas import Fact
from storelens.session import checkpoint_root
from storelens.sources import storage

STATE = "_state"
LATE = "_late"
OWNER = "_checkpoint"
MERGED = "_merged"
MERGES = "_merges"


@dataclass(frozen=True)
class LandingTable:
    """Where a fact lands and how its arrival is read; no row is late without a delay."""

    fact: Fact
    path: str
    checkpoint: str
    unit: str = "arrival_unit"
    arrival: tuple[str, ...] = ("source_file",)
    delay_seconds: int | None = WATERMARK_DELAY_SECONDS
    keep_late: tuple[str, ...] = field(default=("source_file",))

    @property
    def columns(self) -> list[str]:
        return [*self.fact.landed_columns, "event_date"]


def bind_checkpoint(spark: SparkSession, table: LandingTable) -> None:
    """Tie the table to its checkpoint; refuse a table owned by another one."""
    owner_path = f"{table.path}/{OWNER}"
    owner = storage.read_text(spark, owner_path)
    if owner is None:
        if storage.exists(spark, owner_path):
            raise RuntimeError(f"{owner_path} exists but is not committed")
        storage.write_text(spark, owner_path, table.checkpoint)
    elif owner != table.checkpoint:
        raise RuntimeError(
            f"table {table.path} belongs to checkpoint {owner}, not {table.checkpoint}"
        )


def _latest_state(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The unit maxima as of the last batch before ``batch_id`` (one small folder)."""
    ids = [
        int(n.split("=", 1)[1])
        for n in storage.list_names(spark, path)
        if n.startswith("batch_id=")
    ]
    earlier = [i for i in ids if i < batch_id]
    if not earlier:
        return None
    return spark.read.parquet(f"{path}/batch_id={max(earlier)}")


def land_batch(batch: DataFrame, batch_id: int, table: LandingTable) -> None:
    """Land one micro-batch; safe to call again with the same ``batch_id``."""
    spark = batch.sparkSession
    fact, unit = table.fact, table.unit
    # Decoded once for the maxima, the rows that land and the late ones.
    rows = arrived_rows(batch, table).persist(StorageLevel.MEMORY_AND_DISK)
    moved = []

    def keep(copies: DataFrame) -> DataFrame:
        moved.append(copies.persist(StorageLevel.MEMORY_AND_DISK))
        return moved[-1]

    try:
        checkpoint_root(spark)
        maxima = unit_maxima(rows, unit)
        prior = _latest_state(spark, f"{table.path}/{STATE}", batch_id)
        if prior is not None:
            maxima = maxima.unionByName(prior.select(unit, "unit_max"))
        # cumulative: one row per unit seen so far, so a batch reads one snapshot
        state = maxima.groupBy(unit).agg(F.max("unit_max").alias("unit_max")).checkpoint(eager=True)
        marks = unit_watermarks(state, unit, table.delay_seconds)
        marked = mark_late(rows, marks, unit, materialize=False)
        on_time = marked.where(~F.col("is_late")).select(*fact.landed_columns, unit, *table.arrival)
        # Rows without copies come from ``rows`` each time and need not be held twice.
        kept = first_copies(on_time, table, partial(dedup_few_copies, keep=keep, tasks=key_tasks(rows)))
        write_rows(not_landed(kept, table, batch_id), table, batch_id)
        late = marked.where(F.col("is_late")).select(
            *fact.landed_columns, unit, *table.keep_late, "watermark"
        )
        _write(late, f"{table.path}/{LATE}", batch_id)
        _write(state, f"{table.path}/{STATE}", batch_id)
    finally:
        for held in (rows, *moved):
            held.unpersist()


def arrived_rows(delivered: DataFrame, table: LandingTable) -> DataFrame:
    """Delivered rows with an id and a typed time, each with its unit and order of arrival."""
    cols = [*table.fact.landed_columns, table.unit, *table.arrival]
    return drop_null_ids(delivered, table.fact).select(
        *[parse_event_time(c).alias(c) if c == "timestamp" else F.col(c) for c in cols],
        *[c for c in table.keep_late if c not in cols],
    )


def first_copies(rows: DataFrame, table: LandingTable, dedup=dedup_by_key) -> DataFrame:
    """The first copy to arrive of every ``(id, timestamp)``, with its unit and day."""
    arrival = tuple(c for c in table.arrival if c in rows.columns)
    kept = dedup(rows, table.fact, arrival).select(*table.fact.landed_columns, table.unit)
    return kept.withColumn("event_date", F.to_date("timestamp"))


def not_landed(kept: DataFrame, table: LandingTable, before: int | None = None) -> DataFrame:
    """Leave out keys that are in the table, or were there ``before`` a batch.

    Only the days of ``kept`` are read, and of these only rows as late as its first one.
    """
    spark, idc = kept.sparkSession, table.fact.id_col
    if not any(n.startswith("event_date=") for n in storage.list_names(spark, table.path)):
        return kept
    days = {r[0]: r[1] for r in kept.groupBy("event_date").agg(F.min("timestamp")).collect()}
    earlier = stored_rows(spark, table, list(days))
    if earlier is None:
        return kept
    if before is not None:
        earlier = earlier.where(F.col("batch_id") < before)
    first = min((t for t in days.values() if t is not None), default=None)
    if first is not None:
        earlier = earlier.where(F.col("timestamp").isNull() | (F.col("timestamp") >= F.lit(first)))
    seen = earlier.select(idc, "timestamp")
    cond = (kept[idc] == seen[idc]) & kept["timestamp"].eqNullSafe(seen["timestamp"])
    return kept.join(seen, cond, "left_anti")


def day_folder(day) -> str:
    return f"event_date={'__HIVE_DEFAULT_PARTITION__' if day is None else day.isoformat()}"


def merges(spark: SparkSession, table: LandingTable) -> dict:
    """Days whose files were merged: where to, and the first and last batch merged.

    A day that has no rows left has no ``version``.
    """
    newest = storage.newest(spark, f"{table.path}/{MERGES}")
    return {} if newest is None else {r.event_date: r for r in newest.collect()}


def stored_rows(
    spark: SparkSession, table: LandingTable, days: list | None = None, files: bool = False
) -> DataFrame | None:
    """Landed rows with their unit and batch, of all days or some; None if there are none.

    A merged day is read from its merged files and the batches landed since. ``files``
    adds each row's ``file`` and ``file_bytes``.
    """
    schema = _stored_schema(table)
    if days is None:
        names = [n for n in storage.list_names(spark, table.path) if n.startswith("event_date=")]
    else:
        names = [n for n in map(day_folder, days) if storage.exists(spark, f"{table.path}/{n}")]
    if not names:
        return None
    added = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_bytes")] if files else []
    folders = [table.path] if days is None else [f"{table.path}/{n}" for n in names]
    rows = spark.read.schema(schema).option("basePath", table.path).parquet(*folders).select(*schema.names, *added)
    merged = {d: m for d, m in merges(spark, table).items() if days is None or d in days}
    if not merged:
        return rows
    # Conditions on partition columns, so replaced files are not opened.
    def of_day(value: str):
        pairs = [F.lit(x) for d, m in merged.items() for x in (str(d), m[value])]
        return F.try_element_at(F.create_map(*pairs), F.coalesce(F.col("event_date").cast("string"), F.lit("None")))

    replaced = F.col("batch_id").between(of_day("first_batch"), of_day("last_batch"))
    base = f"{table.path}/{MERGED}"
    folders = [f"{base}/version={m.version}/{day_folder(d)}" for d, m in merged.items() if m.version is not None]
    rows = rows.where(~F.coalesce(replaced, F.lit(False)))
    if not folders:
        return rows
    whole = spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*schema.names, *added)
    return rows.unionByName(whole)


def _stored_schema(table: LandingTable) -> T.StructType:
    return T.StructType(
        [*table.fact.landed_schema.fields, T.StructField(table.unit, T.StringType()), T.StructField("batch_id", T.LongType())]
    )


def write_rows(rows: DataFrame, table: LandingTable, batch_id: int) -> None:
    """Write a batch's rows into their days, each file ordered by product; replaces the same batch.

    Spark splits large days by size, for which it needs no pass over the rows beforehand.
    """
    (
        rows.withColumn("batch_id", F.lit(batch_id))
        .hint("rebalance", "event_date")
        .sortWithinPartitions("event_date", "batch_id", "product_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "batch_id")
        .parquet(table.path)
    )


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_landing(
    stream: DataFrame,
    table: LandingTable,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    writer=None,
):
    """Start the landing query; returns the ``StreamingQuery``.

    ``stream`` must carry the fact fields, ``table.unit`` and the arrival
    columns. By default the query processes what is available and stops;
    pass ``processing_time`` (e.g. ``"30 seconds"``) for a live run.
    ``writer`` replaces the batch writer (it gets ``(df, batch_id)``).
    """
    spark = stream.sparkSession
    bind_checkpoint(spark, table)
    write = writer or (lambda df, batch_id: land_batch(df, batch_id, table))
    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", table.checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def await_all(queries, timeout_seconds: float | None = None) -> bool:
    """Wait for every query; True if all ended by themselves.

    After ``timeout_seconds`` the rest are stopped, and a later run continues from
    their checkpoints. As soon as one query fails the others are stopped too, and its
    error is raised.
    """
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while running := [q for q in queries if q.isActive]:
            raise_failure(queries)
            if deadline is not None and time.monotonic() > deadline:
                return False
            running[0].awaitTermination(0.2)
        raise_failure(queries)
        return True
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def raise_failure(queries) -> None:
    """Raise the error of a query that failed."""
    for q in queries:
        if not q.isActive and (error := q.exception()) is not None:
            raise error


def landed_rows(spark: SparkSession, table: LandingTable) -> DataFrame:
    """The landed table as readers see it (without the unit and batch columns)."""
    rows = stored_rows(spark, table)
    return spark.createDataFrame([], table.fact.landed_schema) if rows is None else rows.select(*table.columns)


def late_rows(spark: SparkSession, table: LandingTable) -> DataFrame:
    """Rows the watermark dropped, with their unit and the cutoff in force for it."""
    schema = T.StructType(
        [
            *table.fact.landed_schema.fields[:-1],
            *[T.StructField(c, T.StringType()) for c in (table.unit, *table.keep_late)],
            T.StructField("watermark", T.TimestampType()),
        ]
    )
    path = f"{table.path}/{LATE}"
    if not any(n.startswith("batch_id=") for n in storage.list_names(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def late_row_report(spark: SparkSession, table: LandingTable) -> DataFrame:
    """Late rows per arrival unit: how many, their time span and the cutoff."""
    return late_rows(spark, table).groupBy(F.col(table.unit).alias("arrival_unit")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
        F.max("watermark").alias("watermark"),
    )


def file_arrival(stream: DataFrame, unit: str = "arrival_unit") -> DataFrame:
    """Add the arrival unit of file-borne rows: the hour folder of ``source_file``."""
    return stream.withColumn(unit, arrival_folder("source_file"))


def publish_hour_arrival(stream: DataFrame, unit: str = "arrival_unit") -> DataFrame:
    """Add the arrival unit of topic messages: the UTC hour they were published."""
    return stream.withColumn(unit, F.date_format("publish_time", "yyyy-MM-dd HH"))
