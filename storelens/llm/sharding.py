"""Shuffle records of any total size and deal them into shards of equal length.

The shuffle takes two passes, as one over tape or disk does. The first gives every
record a seeded random place and writes it; buckets of those places are small enough
for the memory of one task. The second pass brings each bucket together, shuffles it
with Fisher and Yates' method and writes it. All buckets in a row are one random order
of the records, which is cut into shards whose lengths differ by one record at most.

A record's place doesn't depend on its content, so any number of equal records spread
over all buckets. Runs over the same files with the same session settings agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.storage import stored
from storelens.operators.joins import small_side

BUCKET_BYTES = 16 << 20
_RUN = 4096  # buckets whose lengths are summed in one window


def _bucket_starts(sizes: DataFrame) -> DataFrame:
    """Place of each bucket's first record (``bucket, start``) from ``bucket, n``."""
    sizes = sizes.withColumn("run", F.floor(F.col("bucket") / _RUN))
    runs = sizes.groupBy("run").agg(F.sum("n").alias("total"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row for thousands of buckets, each of them megabytes long.
    runs = runs.select("run", F.coalesce(F.sum("total").over(before(Window.orderBy("run"))), F.lit(0)).alias("offset"))
    within = F.coalesce(F.sum("n").over(before(Window.partitionBy("run").orderBy("bucket"))), F.lit(0))
    return sizes.withColumn("within", within).join(runs, "run").select("bucket", (F.col("offset") + F.col("within")).alias("start"))


def shuffle_into_shards(
    records: DataFrame, size: Column, path: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``records`` in random order to ``shards`` folders below ``path``; returns what was written.

    ``size`` is a record's length in bytes, NULL counting as 0; it only decides how many
    records make a bucket. The result holds ``record``, a struct of the given columns
    whatever their names, ``shard`` from 0 and ``slot``, the record's place in its shard,
    from 0 without gaps. Repeated rows stay. Without records nothing is written and the
    result is empty; with fewer records than shards some shards are empty.
    """
    spark = records.sparkSession
    placed = stored(
        records.select(
            F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("place"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            F.struct(*[records[c] for c in records.columns]).alias("record"),
        ),
        "placed-records",
    )
    total, n = placed.agg(F.sum("size"), F.count("*")).first()
    schema = T.StructType([placed.schema["record"], T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    if not n:
        return spark.createDataFrame([], schema)
    # Records without text still take some memory.
    buckets = max(1, -(-(total + 64 * n) // bucket_bytes))
    bucket = F.pmod("place", F.lit(buckets))
    starts = _bucket_starts(placed.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")))

    def shuffled(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        order = np.arange(rows.num_rows)
        np.random.default_rng([seed, key[0].as_py()]).shuffle(order)
        at = np.arange(rows.num_rows) + rows["start"][0].as_py()
        return pa.table({"record": rows["record"].take(pa.array(order)), "at": pa.array(at)})

    dealt = (
        placed.select(bucket.alias("bucket"), "place", "record")
        .join(small_side(starts), "bucket")
        .groupBy("bucket")
        .applyInArrow(shuffled, T.StructType([placed.schema["record"], T.StructField("at", T.LongType())]))
    )
    # Shard s takes the places from floor(s * n / shards) on.
    shard = F.expr(f"((at + 1) * {shards} - 1) div {n}")
    (
        dealt.withColumn("shard", shard.cast("int"))
        .select("record", (F.col("at") - F.expr(f"(shard * {n}L) div {shards}")).alias("slot"), "shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .option("compression", "zstd")
        .parquet(path)
    )
    return spark.read.schema(schema).parquet(path)
