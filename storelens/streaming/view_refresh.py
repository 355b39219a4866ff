"""Keep the stored sales view current from the landed sales table, as a stream.

A stream-static join: the stream tails the landed table's files, and each
micro-batch adds the rows whose key the view does not cover yet, joined to
the current dimensions. The landed table replaces a replayed batch's files,
so a key can arrive twice; the key check makes that harmless. When the
dimensions change, the next batch first joins the changed products and stores
anew. Run it with ``availableNow`` after each landing run, or on a timer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storelens.plans import sales_view
from storelens.schemas import TRANSACTIONS

LANDED_SALES = T.StructType([*TRANSACTIONS.landed_schema.fields, T.StructField("batch_id", T.LongType())])


def refresh_batch(
    batch: DataFrame,
    view_root: str,
    landed_path: str,
    products: DataFrame,
    stores: DataFrame,
) -> None:
    """Add one micro-batch of landed sales to the view, after following a reload."""
    spark = batch.sparkSession
    cols = TRANSACTIONS.landed_columns
    fresh = batch.select(*cols).dropDuplicates(sales_view.KEY)
    landed = spark.read.schema(LANDED_SALES).parquet(landed_path).select(*cols)
    sales_view.add(spark, view_root, fresh, landed, products, stores)


def start_view_refresh(
    spark: SparkSession,
    landed_path: str,
    view_root: str,
    products: DataFrame,
    stores: DataFrame,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the refresh stream over the landed table; returns the ``StreamingQuery``."""
    stream = spark.readStream.schema(LANDED_SALES).parquet(landed_path)
    w = stream.writeStream.foreachBatch(
        lambda df, _batch_id: refresh_batch(df, view_root, landed_path, products, stores)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
