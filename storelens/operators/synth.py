"""Seeded synthetic tables of the retail shape, at any size.

Every random pick is ``draw(seed, tag, row) = pmod(xxhash64(seed, tag, row), n)``:
a pure function of the row number, so the same parameters give the same rows
however Spark partitions the work. Rows come from ``spark.range``; the small
pick lists (categories, price bands, locations, managers) are indexed and
joined back by broadcast after a size check.

Event times are a running sum of random gaps. A running sum over one global
window would put every row into one task, so the sum runs within buckets of
``bucket_rows`` rows, and a running total over the (small) table of bucket
sums supplies each bucket's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import columns as C
from storelens.operators.joins import BROADCAST_MAX_ROWS, small_side
from storelens.operators.ordering import with_position

BUCKET_ROWS = 1_000_000

# Store sizes: 10,000 to 55,000 square feet in steps of 5,000.
STORE_SIZES = (10_000, 55_000, 5_000)

# Gap between consecutive events, in whole seconds, inclusive bounds.
GAP_SECONDS = {"seconds": (5, 9), "minutes": (300, 599)}


def draw(seed: int, tag: str, row: Column, n: int | Column) -> Column:
    """A uniform pick in ``0 .. n-1`` for ``row``, fixed by ``seed`` and ``tag``."""
    size = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), row), size.cast("long"))


def _indexed(values: DataFrame, column: str, index: str) -> DataFrame:
    """Distinct non-NULL values of a small pick list, numbered 0.. in text order."""
    w = Window.orderBy(column)
    return (
        values.where(F.col(column).isNotNull())
        .select(column)
        .distinct()
        .select(column, (F.row_number().over(w) - 1).alias(index))
    )


def _range(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(0, n, 1, partitions) if partitions else spark.range(n)


def gen_products(
    spark: SparkSession, price_bands: DataFrame, n: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """Products ``P{100+i}`` with a uniform category and a price inside one of its bands."""
    bands = price_bands.select("category", "band", "low_price", "high_price")
    cats = _indexed(bands, "category", "cat_idx")
    per_cat = bands.groupBy("category").agg(F.count(F.lit(1)).alias("n_bands"))
    cats = small_side(cats.join(per_cat, "category"))
    n_cats = cats.count()
    ranked = small_side(
        bands.select(
            "category", "low_price", "high_price",
            (F.row_number().over(Window.partitionBy("category").orderBy("band")) - 1).alias(
                "band_idx"
            ),
        )
    )
    i = F.col("id")
    rows = _range(spark, n, partitions).select(i, draw(seed, "category", i, n_cats).alias("cat_idx"))
    rows = rows.join(cats, "cat_idx").withColumn(
        "band_idx", draw(seed, "band", i, F.col("n_bands"))
    )
    rows = rows.join(ranked, ["category", "band_idx"])
    span = F.col("high_price") - F.col("low_price")
    return rows.select(
        C.prefixed_id("P", i + 100).alias("product_id"),
        C.prefixed_id("Item", i).alias("name"),
        "category",
        (F.col("low_price") + draw(seed, "price", i, span)).cast("long").alias("base_price"),
        C.prefixed_id("S", i + 100).alias("supplier_id"),
    )


def gen_stores(
    spark: SparkSession, stores: DataFrame, n: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """Stores ``W{100+i}`` with independent uniform location, size and manager."""
    locs = small_side(_indexed(stores, "location", "loc_idx"))
    mgrs = small_side(_indexed(stores, "manager", "mgr_idx"))
    n_locs, n_mgrs = locs.count(), mgrs.count()
    low, high, step = STORE_SIZES
    n_sizes = (high - low) // step + 1
    i = F.col("id")
    rows = _range(spark, n, partitions).select(
        i,
        draw(seed, "location", i, n_locs).alias("loc_idx"),
        draw(seed, "manager", i, n_mgrs).alias("mgr_idx"),
        (F.lit(low) + F.lit(step) * draw(seed, "size", i, n_sizes)).cast("long").alias("size"),
    )
    return rows.join(locs, "loc_idx").join(mgrs, "mgr_idx").select(
        C.prefixed_id("W", i + 100).alias("store_id"), "location", "size", "manager"
    )


def indexed_rows(dimension: DataFrame, name: str = "row_no") -> tuple[DataFrame, int]:
    """Number a dimension's rows 1..m by all columns (copies count separately)."""
    order = [F.col(c).asc_nulls_first() for c in dimension.columns]
    numbered = with_position(dimension, order, name)
    return numbered, numbered.count()


def sample_rows(
    events: DataFrame, dimension: DataFrame, seed: int, tag: str, event_col: str = "event_no"
) -> DataFrame:
    """Attach one dimension row per event, drawn uniformly with replacement."""
    numbered, m = indexed_rows(dimension, f"_{tag}_row")
    pick = draw(seed, tag, F.col(event_col), m) + 1
    return events.withColumn(f"_{tag}_row", pick).join(
        small_side(numbered), f"_{tag}_row"
    ).drop(f"_{tag}_row")


def sample_dimension(
    spark: SparkSession, products: DataFrame, n: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """One uniformly drawn product per event ``0 .. n-1``."""
    events = _range(spark, n, partitions).withColumnRenamed("id", "event_no")
    picked = sample_rows(events, products.select("product_id", "base_price"), seed, "product")
    return picked.select("event_no", "product_id", "base_price")


def event_times(
    spark: SparkSession,
    start: str,
    n: int,
    units: str,
    seed: int,
    bucket_rows: int = BUCKET_ROWS,
    partitions: int | None = None,
    first: int = 0,
) -> DataFrame:
    """Strictly rising whole-second times after ``start``, one per event ``0 .. n-1``.

    Gaps are drawn by absolute event number ``first + event_no``, so a batch
    resumed from a cursor continues the same sequence.
    """
    lo, hi = GAP_SECONDS.get(units, GAP_SECONDS["minutes"])
    k = F.col("event_no")
    gaps = _range(spark, n, partitions).select(
        F.col("id").alias("event_no"),
        (F.lit(lo) + draw(seed, "gap", F.col("id") + first, hi - lo + 1)).alias("gap"),
        F.floor(F.col("id") / bucket_rows).cast("long").alias("bucket"),
    )
    inside = Window.partitionBy("bucket").orderBy(k).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = gaps.groupBy("bucket").agg(F.sum("gap").alias("bucket_sum")).select(
        "bucket", F.coalesce(F.sum("bucket_sum").over(before), F.lit(0)).alias("offset")
    )
    elapsed = F.col("offset") + F.sum("gap").over(inside)
    t0 = F.date_trunc("second", F.lit(start).cast("timestamp"))
    # one offset row per bucket: a bound known before running anything
    if n // bucket_rows + 1 <= BROADCAST_MAX_ROWS:
        offsets = F.broadcast(offsets)
    return gaps.join(offsets, "bucket").select(
        "event_no", F.timestamp_add("SECOND", elapsed, t0).alias("timestamp")
    )


def gen_transactions(
    spark: SparkSession,
    cursor: dict,
    products: DataFrame,
    stores: DataFrame,
    n: int,
    units: str,
    as_of: str,
    seed: int,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """A batch of sales continuing the cursor's ids and time; later than the cutoff drop.

    Every draw is keyed by the sale number, so two batches resumed from the
    cursor equal one longer batch.
    """
    first = int(cursor["transaction_id"])
    times = event_times(spark, cursor["last_update"], n, units, seed, bucket_rows, first=first)
    numbered = times.withColumn("sale_no", F.col("event_no") + first)
    with_product = sample_rows(
        numbered, products.select("product_id", "base_price"), seed, "product", "sale_no"
    )
    with_store = sample_rows(with_product, stores.select("store_id"), seed, "store", "sale_no")
    k = F.col("sale_no")
    sales = with_store.select(
        C.prefixed_id("T", k).alias("transaction_id"),
        "product_id",
        C.format_event_time("timestamp").alias("timestamp"),
        (F.lit(1) + draw(seed, "quantity", k, 99)).cast("int").alias("quantity"),
        F.col("base_price").cast("int").alias("unit_price"),
        "store_id",
        F.col("timestamp").alias("_ts"),
    )
    return sales.where(F.col("_ts") <= C.future_cutoff(as_of, units)).drop("_ts")


def next_cursor(cursor: dict, txns: DataFrame, inventories: DataFrame) -> DataFrame:
    """The cursor after a batch: next ids and last event time, else the old values.

    Both facts are stacked and reduced in one global aggregate.
    """
    t = txns.select(
        C.id_number("transaction_id", "T").alias("t_no"),
        F.lit(None).cast("long").alias("i_no"),
        C.parse_event_time("timestamp").alias("ts"),
    )
    i = inventories.select(
        F.lit(None).cast("long").alias("t_no"),
        C.id_number("inventory_id", "IN").alias("i_no"),
        F.lit(None).cast("timestamp").alias("ts"),
    )
    agg = t.unionByName(i).agg(
        F.max("t_no").alias("t_no"), F.max("i_no").alias("i_no"), F.max("ts").alias("ts")
    )
    return agg.select(
        F.coalesce(F.col("t_no") + 1, F.lit(cursor["transaction_id"])).cast("long").alias(
            "transaction_id"
        ),
        F.coalesce(F.col("i_no") + 1, F.lit(cursor["inventory_id"])).cast("long").alias(
            "inventory_id"
        ),
        F.coalesce(C.format_event_time("ts"), F.lit(cursor["last_update"])).alias("last_update"),
    )


def read_cursor(cursor_table: DataFrame) -> dict:
    """The generation cursor: a one-row table, read as plain values."""
    rows = cursor_table.select("transaction_id", "inventory_id", "last_update").limit(2).collect()
    if len(rows) != 1:
        raise ValueError("the cursor table must hold exactly one row")
    return rows[0].asDict()
