"""Join sales to their product and store as these were at the time of the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.joins import small_side
from storelens.operators.model import SALES_COLUMNS


def join_in_force(sales: DataFrame, history: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``columns`` of the entries of ``history`` in force at each sale's time.

    A sale without a time takes today's entries. Entries that repeat a key, or stand for
    several copies of a row, give one row each; a NULL or unknown key drops the sale.
    """
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    h = history.select(key, *columns, "valid_from", "valid_to", copies.alias("_copy")).drop("_copy")
    h = small_side(h.withColumnRenamed(key, "_key"))
    time = F.col("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= time)
    now = F.col("valid_to").isNull()
    in_force = F.when(time.isNull(), now).otherwise(begun & (now | (time < F.col("valid_to"))))
    return sales.join(h, (F.col(key) == F.col("_key")) & in_force).drop("_key", "valid_from", "valid_to")


def sales_as_sold(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """The columns of the sales view, from the histories of both dimensions."""
    rows = join_in_force(sales, products, "product_id", ["name", "category"])
    return join_in_force(rows, stores, "store_id", ["location", "size", "manager"]).select(*SALES_COLUMNS)
