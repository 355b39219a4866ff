"""Upkeep of a landed table: merge the small files of each day, bring late rows back, exchange rows.

The jobs run beside a landing stream and its readers, but one at a time. Neither
deletes files: those that no reader uses any more can be cleared by age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources import storage
from storelens.streaming.landing import (
    MERGED, MERGES, STATE, LandingTable, day_folder, first_copies, late_rows, merges, not_landed, stored_rows, write_rows,
)

FILE_BYTES = 128 << 20
RECOVERIES = "_recoveries"


def day_files(spark: SparkSession, table: LandingTable, last_batch: int | None = None) -> DataFrame:
    """Per day: ``event_date, row_count, file_count, bytes`` of what its readers use."""
    rows = stored_rows(spark, table, files=True)
    if rows is None:
        return spark.createDataFrame([], "event_date date, row_count long, file_count long, bytes long")
    if last_batch is not None:
        rows = rows.where(F.col("batch_id") <= last_batch)
    files = rows.groupBy("event_date", "file").agg(F.count("*").alias("n"), F.first("file_bytes").alias("size"))
    return files.groupBy("event_date").agg(
        F.sum("n").alias("row_count"), F.count("*").alias("file_count"), F.sum("size").alias("bytes")
    )


def _landed_batches(spark: SparkSession, table: LandingTable) -> tuple[int, int]:
    """First and last number of all batches whose rows are complete; recovered ones are below 0."""
    done = [int(n.split("=")[1]) for n in storage.list_names(spark, f"{table.path}/{STATE}") if "=" in n]
    return 1 - storage.next_version(spark, f"{table.path}/{RECOVERIES}"), max(done, default=-1)


def compact(spark: SparkSession, table: LandingTable, file_bytes: int = FILE_BYTES) -> int:
    """Merge days held in more files than ``file_bytes`` asks for; returns how many.

    A day below that size becomes one file, a larger one several of about that size, in
    the order of products. All days of a pass switch to their merged files in one step.
    Batches that land meanwhile stay as they are.
    """
    first, last = _landed_batches(spark, table)
    wanted = lambda day: max(1, -(-day.bytes // file_bytes))
    merged: set = set()
    # Merged files can be smaller than the sum of the small ones, and then too many again.
    while days := [d for d in day_files(spark, table, last).collect() if d.file_count > wanted(d)]:
        version = _next_merge(spark, table)
        target = f"{table.path}/{MERGED}/version={version}"
        for group in ([d.event_date for d in days if wanted(d) == 1], *[[d.event_date] for d in days if wanted(d) > 1]):
            if not group:
                continue
            rows = stored_rows(spark, table, group).where(F.col("batch_id") <= last)
            parts = next(wanted(d) for d in days if d.event_date == group[0])
            if parts == 1:
                rows = rows.repartition("event_date")
            else:
                rows = rows.repartitionByRange(parts, "product_id", table.fact.id_col)
            rows.sortWithinPartitions("event_date", "product_id").write.mode("append").partitionBy("event_date").parquet(target)
        _switch_days(spark, table, {d.event_date: version for d in days}, first, last)
        merged |= {d.event_date for d in days}
    return len(merged)


def _next_merge(spark: SparkSession, table: LandingTable) -> int:
    used = [int(n.split("=")[1]) for n in storage.list_names(spark, f"{table.path}/{MERGED}") if "=" in n]
    return 1 + max(used, default=0)


def _switch_days(
    spark: SparkSession, table: LandingTable, versions: dict, first: int, last: int, switch: str | None = None
) -> None:
    """Let readers take days from merged files, in place of their batches ``first`` to ``last``."""
    now = {d: (d, version, first, last) for d, version in versions.items()}
    kept = {d: tuple(m) for d, m in merges(spark, table).items()} | now
    schema = "event_date date, version int, first_batch long, last_batch long"
    storage.publish(spark.createDataFrame(list(kept.values()), schema).coalesce(1), f"{table.path}/{MERGES}", switch)


def exchange_rows(spark: SparkSession, table: LandingTable, leaving: Column, added: DataFrame, switch: str) -> None:
    """Take the rows that meet ``leaving`` out of the table and put ``added`` in.

    Only days with such rows are rewritten, and ``added`` may hold rows of these days
    alone. Readers see the change once the folder ``switch`` is written.
    """
    first, last = _landed_batches(spark, table)
    rows = stored_rows(spark, table)
    days = [] if rows is None else [r[0] for r in rows.where(leaving).select("event_date").distinct().collect()]
    if not days:
        return
    version = _next_merge(spark, table)
    target = f"{table.path}/{MERGED}/version={version}"
    staying = stored_rows(spark, table, days).where((F.col("batch_id") <= last) & ~F.coalesce(leaving, F.lit(False)))
    (
        staying.unionByName(added.withColumn("batch_id", F.lit(first).cast("long")))
        .repartitionByRange("event_date", "product_id", table.fact.id_col)
        .sortWithinPartitions("event_date", "product_id")
        .write.partitionBy("event_date").parquet(target)
    )
    written = storage.list_names(spark, target)
    _switch_days(spark, table, {d: version if day_folder(d) in written else None for d in days}, first, last, switch)


def recover_late(spark: SparkSession, table: LandingTable) -> DataFrame:
    """Land the late rows whose key has not landed, each once; returns the rows added.

    The table then equals a landing of all rows in a single batch. A second run adds
    nothing, and one that failed halfway is completed by the next.
    """
    late = first_copies(late_rows(spark, table).drop("watermark"), table).persist()
    try:
        # Claimed first, so no other recovery uses the number. Below 0 lies no stream's batch.
        batch_id = -storage.publish(spark.range(1).coalesce(1), f"{table.path}/{RECOVERIES}")
        write_rows(not_landed(late, table), table, batch_id)
    finally:
        late.unpersist()
    rows = stored_rows(spark, table)
    rows = spark.createDataFrame([], table.fact.landed_schema) if rows is None else rows.where(F.col("batch_id") == batch_id)
    return rows.select(*table.columns)
