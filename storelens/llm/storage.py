"""Intermediate results that outlive a lost executor, and how rows reach Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.session import run_folder

BATCH_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers a few megabytes at a time, from now on in this session.

    Texts differ in length by orders of magnitude, so the usual limit by rows alone lets a
    batch of long ones fill a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
