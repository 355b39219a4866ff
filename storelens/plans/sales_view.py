"""Keep the stored sales view current: full builds, new sales, reloaded dimensions.

The view joins each landed sale to its product and store as they are today. New sales
only add rows. After a reload of the dimensions, the sales of the products and stores
that changed are joined anew and the rest of the view stays as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import model
from storelens.operators.joins import small_side
from storelens.sources import views

KEY = ["transaction_id", "timestamp"]

# Sales that a task joins and sorts by day when the view is built.
SALES_PER_TASK = 1_000_000


def _used(products: DataFrame, stores: DataFrame) -> dict[str, DataFrame]:
    """The columns that the view takes from each dimension, by its key."""
    return {
        "product_id": products.select("product_id", "name", "category"),
        "store_id": stores.select("store_id", "location", "size", "manager"),
    }


def _rows(sales: DataFrame, products: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the view, and the keys of all sales it then covers."""
    return model.keyed_star_join(sales, products, stores), sales.select(*KEY)


def build(spark: SparkSession, root: str, sales: DataFrame, products: DataFrame, stores: DataFrame) -> None:
    """Build the view in full from landed sales, one row per key."""
    used = _used(products, stores)
    fingerprint = views.dimension_fingerprint(*used.values())
    views.keep_dimensions(root, fingerprint, used)
    rows, keys = _rows(sales, products, stores)
    # Joins with small dimensions leave rows where they are, so sales move to their day before these widen them.
    by_day = all(small_side(d) is not d for d in used.values())
    if by_day:
        tasks = max(spark.sparkContext.defaultParallelism, -(-sales.count() // SALES_PER_TASK))
        rows, _ = _rows(sales.repartitionByRange(tasks, F.to_date("timestamp"), "transaction_id"), products, stores)
    views.build(spark, root, rows, keys, fingerprint, by_day)


def follow_reload(spark: SparkSession, root: str, sales: DataFrame, products: DataFrame, stores: DataFrame) -> bool:
    """Bring the view up to date with reloaded dimensions; False when nothing in it changed.

    ``sales`` are all landed sales the view covers. Readers see the view of before until
    all its changed rows are stored.
    """
    used = _used(products, stores)
    fingerprint = views.dimension_fingerprint(*used.values())
    before = views.current_manifest(spark, root)["fingerprint"]
    if fingerprint == before:
        return False
    kept = {key: views.kept_dimension(spark, root, before, key) for key in used}
    if any(k is None for k in kept.values()):
        build(spark, root, sales, products, stores)
        return True
    changed = {key: views.changed_keys(kept[key], used[key], key).persist() for key in used}
    try:
        touched = sales
        for key, keys in changed.items():
            flagged = small_side(keys.select(F.col("key").alias(f"_{key}")))
            touched = touched.join(flagged, F.col(key) == F.col(f"_{key}"), "left")
        touched = touched.where(reduce(lambda a, b: a | b, [F.col(f"_{key}").isNotNull() for key in changed]))
        views.keep_dimensions(root, fingerprint, used)
        rows, _ = _rows(touched.select(*sales.columns), products, stores)
        views.replace_changed(spark, root, rows, changed, fingerprint)
    finally:
        for keys in changed.values():
            keys.unpersist()
    return True


def replace_sales(
    spark: SparkSession, root: str, ids: DataFrame, sales: DataFrame, products: DataFrame, stores: DataFrame, switch: str
) -> None:
    """Join the sales with one of ``ids`` anew, after some of them changed or went.

    ``sales`` are all landed sales after the change. Readers see it once the folder
    ``switch`` is written.
    """
    ids = ids.select(F.col("transaction_id").alias("key")).distinct().checkpoint()
    if ids.isEmpty():
        return
    rows, keys = _rows(sales.join(small_side(ids), F.col("transaction_id") == F.col("key"), "left_semi"), products, stores)
    fingerprint = views.current_manifest(spark, root)["fingerprint"]
    views.replace_changed(spark, root, rows, {"transaction_id": ids}, fingerprint, keys, switch)


def _not_covered(fresh: DataFrame, covered: DataFrame) -> DataFrame:
    """Sales whose key the view doesn't cover yet; only the days of ``fresh`` are read."""
    days = [r[0] for r in fresh.select(F.to_date("timestamp")).distinct().collect()]
    wanted = F.col("event_date").isin([d for d in days if d is not None])
    if None in days:
        wanted = wanted | F.col("event_date").isNull()
    seen = covered.where(wanted).select(*KEY).distinct()
    same = (fresh["transaction_id"] == seen["transaction_id"]) & fresh["timestamp"].eqNullSafe(seen["timestamp"])
    return fresh.join(seen, same, "left_anti")


def add(
    spark: SparkSession, root: str, fresh: DataFrame, sales: DataFrame, products: DataFrame, stores: DataFrame
) -> None:
    """Add ``fresh`` landed sales to the view; those it already covers change nothing.

    ``sales`` are all landed sales. They are read only if there is no view yet, or if the
    dimensions were reloaded since it was last brought up to date.
    """
    if views.current_manifest(spark, root) is None:
        return build(spark, root, sales, products, stores)
    follow_reload(spark, root, sales, products, stores)
    fingerprint = views.current_manifest(spark, root)["fingerprint"]
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        views.refresh(
            spark, root, lambda covered: _rows(_not_covered(fresh, covered), products, stores),
            lambda: _rows(sales, products, stores), fingerprint,
        )
    finally:
        fresh.unpersist()


def read(spark: SparkSession, root: str) -> DataFrame:
    return views.read_view(spark, root, model.SALES_COLUMNS)
