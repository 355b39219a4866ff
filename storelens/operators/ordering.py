"""Global row positions without funnelling rows through one task.

A ``row_number()`` over an unpartitioned window moves every row into a
single partition. Here rows are range-partitioned on the sort keys and sorted
within each partition; each row's position is its partition's offset (a
running total over one count per partition, a table as small as the
partition count) plus its index inside the partition.

The sorted, tagged rows are checkpointed to the shared checkpoint folder
first, so the per-partition counts and the indices come from the same
materialized data even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_root


def with_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (ties in any order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A row id breaks ties, so even a block of equal keys holding a large
    # share of the rows is split across tasks by the range partitioner.
    keyed = [*order, F.col("_tie")]
    tagged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keyed)
        .sortWithinPartitions(*keyed)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + index + F.lit(1))
        .drop("_pid", "_mid", "_offset", "_tie")
    )
