"""Generate sales in repeated runs from a stored cursor and ingest each run's files.

A run first writes its files and then stores the cursor that follows them: that commits
the run. If it fails before, the next one writes the same rows again under the same
names; if it fails later, the next one ingests what is left. So no id is skipped or
used for two sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import synth
from storelens.plans import ingest, sales_view
from storelens.plans.synth import SEED, write_fact_batch
from storelens.schemas import INVENTORIES, PRODUCT, STORE, TRANSACTIONS
from storelens.session import run_folder, use_utc
from storelens.sources import files, storage
from storelens.streaming.landing import await_all
from storelens.streaming.view_refresh import start_view_refresh
from storelens.tables import read_table

HISTORY_THEN_LIVE = ((100_000, "minutes"), (10_000, "seconds"), (10_000, "seconds"))


def start(spark: SparkSession, root: str, cursor: DataFrame, price_bands: DataFrame, stores: DataFrame, seed: int = SEED) -> None:
    """Write the dimensions as NDJSON and store the first cursor, unless done before."""
    if storage.newest(spark, f"{root}/cursor") is not None:
        return
    files.write_ndjson(synth.gen_products(spark, price_bands, 2000, seed), f"{root}/files/products")
    files.write_ndjson(synth.gen_stores(spark, stores, 1000, seed), f"{root}/files/stores")
    storage.publish(cursor, f"{root}/cursor")


def generate(spark: SparkSession, root: str, n: int, units: str, as_of: str, seed: int = SEED) -> None:
    """Write the next ``n`` sales and their stock movements, and store the cursor after them."""
    cursor = synth.read_cursor(storage.newest(spark, f"{root}/cursor"))
    products, stores = dimensions(spark, root)
    after = write_fact_batch(spark, f"{root}/files", cursor, products, stores, n, units, as_of, seed)
    storage.publish(after, f"{root}/cursor")


def dimensions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tuple(files.read_ndjson_typed(spark, f"{root}/files/{n}", s) for n, s in (("products", PRODUCT), ("stores", STORE)))


def ingest_new(spark: SparkSession, root: str) -> None:
    """Publish and land the files that are new, then add their sales to the view."""
    feeds = {fact.name: f"{root}/files/{fact.name}" for fact in (TRANSACTIONS, INVENTORIES)}
    tables = ingest.land_new_files(spark, feeds, root, "json")
    landed = tables[TRANSACTIONS.name].path
    await_all([start_view_refresh(spark, landed, f"{root}/sales", *dimensions(spark, root), f"{root}/checkpoints/view")])


def generate_and_ingest(
    spark: SparkSession,
    tables_dir: str,
    runs: tuple[tuple[int, str], ...] = HISTORY_THEN_LIVE,
    as_of: str = "2030-01-01 00:00:00",
    root: str | None = None,
) -> DataFrame:
    """Generate and ingest each of ``runs`` (sales, spacing) in turn; returns the sales view."""
    use_utc(spark)
    root = root or run_folder(spark, "feed-runs")
    start(spark, root, *[read_table(spark, tables_dir, n) for n in ("gen_cursor", "price_bands", "stores")])
    for n, units in runs:
        generate(spark, root, n, units, as_of)
        ingest_new(spark, root)
    return sales_view.read(spark, f"{root}/sales")
