"""Join helpers: broadcast a side only after checking its size, and hold few keys in a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows and in bytes of their text, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Rows with keys of their own that a task should hold at once.
ROWS_PER_TASK = 1_000_000

# A side whose planned size (the optimizer's estimate from file sizes and
# statistics) is at most this many bytes is broadcast without running a job.
BROADCAST_PLANNED_BYTES = 32 * 1024 * 1024


def planned_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for ``df`` in bytes, if it has one."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def small_side(df: DataFrame, max_rows: int | None = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is provably small.

    First the planned size is checked, which runs nothing; when the estimate
    is missing or large, at most ``max_rows + 1`` rows are measured. A larger
    side, or ``max_rows=None``, is left to a shuffle join (sort-merge, with
    adaptive execution splitting skewed partitions).
    """
    if max_rows is None:
        return df
    estimate = planned_bytes(df)
    if estimate is not None and estimate <= BROADCAST_PLANNED_BYTES:
        return F.broadcast(df)
    text_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = df.limit(max_rows + 1).select(F.count("*"), F.coalesce(text_bytes, F.lit(0))).first()
    if rows <= max_rows and size <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return df


def key_tasks(df: DataFrame) -> int:
    """Over how many tasks to deal ``df`` by a key that hardly repeats, before it is grouped.

    Grouping where the rows are read would hold nearly all of them in each reading task,
    however large its part of the input is.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
