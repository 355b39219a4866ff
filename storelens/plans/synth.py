"""Synthetic data jobs: dimensions, sales batches and the generation cursor.

Defaults are the demo sizes: 2,000 products, 1,000 stores, seed 42, and a
batch of sales spaced minutes apart, stopping one day before the run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import landing, synth
from storelens.schemas import CURSOR, TRANSACTION_FILE
from storelens.session import run_folder, use_utc
from storelens.sources import files
from storelens.tables import read_table

SEED = 42
AS_OF = "2024-04-01 00:00:00"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def gen_products(spark: SparkSession, tables_dir: str, n: int = 2000, seed: int = SEED):
    return synth.gen_products(spark, _read(spark, tables_dir, "price_bands"), n, seed)


def gen_stores(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = SEED):
    return synth.gen_stores(spark, _read(spark, tables_dir, "stores"), n, seed)


def sample_dimension(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = SEED):
    return synth.sample_dimension(spark, _read(spark, tables_dir, "products"), n, seed)


def gen_event_times(
    spark: SparkSession, tables_dir: str, n: int = 100_000, units: str = "minutes",
    seed: int = SEED,
):
    cursor = synth.read_cursor(_read(spark, tables_dir, "gen_cursor"))
    return synth.event_times(spark, cursor["last_update"], n, units, seed)


def gen_transactions(
    spark: SparkSession, tables_dir: str, n: int = 10_000, units: str = "minutes",
    as_of: str = AS_OF, seed: int = SEED,
):
    cursor = synth.read_cursor(_read(spark, tables_dir, "gen_cursor"))
    return synth.gen_transactions(
        spark, cursor, _read(spark, tables_dir, "products"), _read(spark, tables_dir, "stores"),
        n, units, as_of, seed,
    )


def gen_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    cursor = synth.read_cursor(_read(spark, tables_dir, "gen_cursor"))
    return synth.next_cursor(
        cursor, _read(spark, tables_dir, "txns"), _read(spark, tables_dir, "inventories")
    )


def generate_dimension_files(
    spark: SparkSession, tables_dir: str, products: int = 2000, stores: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Write generated products and stores as NDJSON; report the rows written."""
    root = run_folder(spark, "dimension-files")
    out = None
    for name, df in (
        ("products", gen_products(spark, tables_dir, products, seed)),
        ("stores", gen_stores(spark, tables_dir, stores, seed)),
    ):
        files.write_ndjson(df, f"{root}/{name}")
        counted = spark.read.json(f"{root}/{name}").agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("table_name"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


def write_fact_batch(
    spark: SparkSession, root: str, cursor: dict, products: DataFrame, stores: DataFrame,
    n: int, units: str, as_of: str, seed: int,
) -> DataFrame:
    """Write the next batch of sales and stock movements as NDJSON; returns the cursor after it.

    The batch's folder is named by its first sale, so a batch written again after a failure
    replaces the same rows.
    """
    sales = synth.gen_transactions(spark, cursor, products, stores, n, units, as_of, seed)
    batch = f"batch-{cursor['transaction_id']:012d}"  # names sort in the order of arrival
    files.write_ndjson(sales, f"{root}/transactions/{batch}")
    written = spark.read.schema(TRANSACTION_FILE).json(f"{root}/transactions/{batch}")
    files.write_ndjson(landing.inventory_from_sales(written), f"{root}/inventories/{batch}")
    kept = written.agg(F.count(F.lit(1)).alias("kept"), F.max("timestamp").alias("last"))
    return kept.select(
        (F.lit(cursor["transaction_id"]) + F.col("kept")).cast("long").alias("transaction_id"),
        (F.lit(cursor["inventory_id"]) + F.col("kept")).cast("long").alias("inventory_id"),
        F.coalesce(F.col("last"), F.lit(cursor["last_update"])).alias("last_update"),
    )


def generate_fact_files(
    spark: SparkSession, tables_dir: str, n: int = 10_000, units: str = "minutes",
    as_of: str = AS_OF, seed: int = SEED,
) -> DataFrame:
    """Write a new batch of sales and stock movements as NDJSON; store and return the new cursor."""
    cursor = synth.read_cursor(_read(spark, tables_dir, "gen_cursor"))
    root = run_folder(spark, "fact-files")
    new_cursor = write_fact_batch(
        spark, root, cursor, _read(spark, tables_dir, "products"), _read(spark, tables_dir, "stores"),
        n, units, as_of, seed,
    )
    new_cursor.write.mode("errorifexists").json(f"{root}/cursor")
    return spark.read.schema(CURSOR).json(f"{root}/cursor")
