"""Landing rules for fact rows: NULL ids, event time, lateness and duplicates.

Landed rows are the rows with a non-NULL id, the time text read as UTC, one
row per ``(id, timestamp)`` with NULL times equal. Copies agree on every
field but their source file, so any copy may stand for the group.

Lateness follows arrival order. Rows arrive in units (an hour folder of
files, or an hour of topic publication); a row is late when its time is not
NULL and at most the largest time of all *earlier* units, minus the delay.
This is the one-second event-time watermark of the feed, pinned to arrival
units so the result does not depend on how a stream cuts its micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import future_cutoff, parse_event_time
from storelens.operators.joins import key_tasks, small_side
from storelens.schemas import TRANSACTIONS, Fact
from storelens.session import checkpoint_root

WATERMARK_DELAY_SECONDS = 1

# Hashes of repeated keys that every task is told of, 8 bytes each.
MOST_REPEATED_KEYS = 8_000_000


def drop_null_ids(df: DataFrame, fact: Fact = TRANSACTIONS) -> DataFrame:
    """Keep rows whose id is not NULL; empty ids and other NULL fields stay."""
    return df.where(F.col(fact.id_col).isNotNull())


def parse_times(df: DataFrame, column: str = "timestamp") -> DataFrame:
    return df.withColumn(column, parse_event_time(column))


def dedup_by_key(
    df: DataFrame, fact: Fact = TRANSACTIONS, arrival: tuple[str, ...] = ()
) -> DataFrame:
    """One row per ``(id, timestamp)``, NULL times equal.

    With ``arrival`` columns (for instance ``source_file``), the copy that
    arrived first survives, ties broken by the smallest payload, so a rerun
    keeps the same row. Without them any copy may survive. Both plans combine
    copies map-side before the shuffle on the key.
    """
    key = [fact.id_col, "timestamp"]
    if not arrival:
        return df.dropDuplicates(key)
    order = [*arrival, *[c for c in df.columns if c not in key and c not in arrival]]
    return (
        df.groupBy(*key)
        .agg(F.min(F.struct(*order)).alias("_first"))
        .select(*[F.col(c) if c in key else F.col(f"_first.{c}").alias(c) for c in df.columns])
    )


def dedup_few_copies(
    df: DataFrame, fact: Fact = TRANSACTIONS, arrival: tuple[str, ...] = (),
    keep: Callable[[DataFrame], DataFrame] = lambda moved: moved, tasks: int | None = None,
) -> DataFrame:
    """The rows of :func:`dedup_by_key`, moving only rows that may have copies.

    A first pass counts 5-byte hashes of the keys. Rows whose hash occurs once stay where
    they are; the few that share one by chance are moved and compared by their keys. When too many keys repeat to tell every task of them, all rows are moved.
    ``df`` is read several times, so it should be persisted. The pass runs at once. If the
    result is read several times too, ``keep`` can persist the part of it that was moved.
    ``tasks`` is the number of tasks that count, by default as many as the rows ask for.
    """
    checkpoint_root(df.sparkSession)
    key = F.shiftrightunsigned(F.xxhash64(fact.id_col, "timestamp"), 24).alias("_key")
    keys = df.select(key).repartition(tasks or key_tasks(df), "_key")
    repeated = keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key").checkpoint(eager=True)
    if repeated.count() > MOST_REPEATED_KEYS:
        return keep(dedup_by_key(df, fact, arrival))
    repeated = F.broadcast(repeated)
    keyed = df.select("*", key)
    single = keyed.join(repeated, "_key", "left_anti").select(*df.columns)
    copies = keyed.join(repeated, "_key", "left_semi").select(*df.columns)
    return single.unionByName(keep(dedup_by_key(copies, fact, arrival)))


def landed(df: DataFrame, fact: Fact = TRANSACTIONS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Landed facts from raw rows treated as one batch (no row is late).

    When the rows carry ``source_file``, the earliest-arriving copy survives.
    """
    cols = [*fact.landed_columns, *extra]
    arrival = ("source_file",) if "source_file" in df.columns else ()
    rows = drop_null_ids(df, fact).select(
        *[parse_event_time(c).alias(c) if c == "timestamp" else F.col(c) for c in cols],
        *[c for c in arrival if c not in cols],
    )
    return dedup_by_key(rows, fact, arrival).select(*cols)


def with_event_date(df: DataFrame) -> DataFrame:
    """``event_date``: the UTC date of the event time (NULL for a NULL time)."""
    return df.withColumn("event_date", F.to_date("timestamp"))


def drop_future_events(df: DataFrame, as_of: str, units: str = "minutes") -> DataFrame:
    """Keep rows timed at most the run's cutoff, and rows without a readable time."""
    t = parse_event_time("timestamp")
    return df.where(t.isNull() | (t <= future_cutoff(as_of, units)))


def inventory_from_sales(txns: DataFrame) -> DataFrame:
    """One stock movement per sale: same product, store and time, negated quantity.

    The movement's id is the sale's number behind ``IN``; it is NULL when the
    sale id is NULL or does not start with ``T``.
    """
    tid = F.col("transaction_id")
    return txns.select(
        F.when(tid.startswith("T"), F.regexp_replace(tid, "^T", "IN")).alias("inventory_id"),
        "product_id",
        "timestamp",
        (-F.col("quantity")).alias("quantity_change"),
        "store_id",
    )


def unit_maxima(rows: DataFrame, unit: str) -> DataFrame:
    """Largest event time per arrival unit (one small row per unit)."""
    return rows.groupBy(unit).agg(F.max("timestamp").alias("unit_max"))


def unit_watermarks(
    maxima: DataFrame, unit: str, delay_seconds: int | None = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Per unit, the cutoff in force: the largest time of earlier units minus the delay.

    ``maxima`` has one row per unit; units compare in path (text) order. The
    table grows with the number of units (hours), not with the rows, so the
    running maximum runs over a small table. Without a delay there are no cutoffs.
    """
    earlier = Window.orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("unit_max").over(earlier)
    cutoff = F.lit(None).cast("timestamp") if delay_seconds is None else F.timestamp_add("SECOND", F.lit(-delay_seconds), prev)
    return maxima.groupBy(unit).agg(F.max("unit_max").alias("unit_max")).select(unit, cutoff.alias("watermark"))


def mark_late(rows: DataFrame, marks: DataFrame, unit: str, materialize: bool = True) -> DataFrame:
    """Add ``watermark`` and ``is_late`` to rows, from their unit's cutoff.

    With ``materialize``, the small cutoff table is checkpointed once, so the
    size check and the join reuse it instead of scanning the facts again;
    pass False when ``marks`` already derives from materialized data.
    """
    ts, wm = F.col("timestamp"), F.col("watermark")
    if materialize:
        checkpoint_root(rows.sparkSession)
        marks = marks.checkpoint(eager=True)
    return rows.join(small_side(marks), unit, "left").withColumn(
        "is_late", F.coalesce(ts.isNotNull() & wm.isNotNull() & (ts <= wm), F.lit(False))
    )
