"""Jobs that store tables: dimension loads, landed facts, the sales view, panels.

Stored outputs go under a new run folder beneath the shared checkpoint root;
each job returns what it stored, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import parse_event_time
from storelens.operators import landing, model, reports
from storelens.plans import sales_view
from storelens.plans.reports import DEFAULT_LOCATION, DEFAULT_MONTH, DEFAULT_YEAR, sources
from storelens.schemas import PRODUCT, STORE, TRANSACTION_FILE, TRANSACTIONS
from storelens.session import checkpoint_root, run_folder, use_utc
from storelens.sources import files
from storelens.tables import read_table

DATABASE = "storelens_retail"
LANDED = TRANSACTIONS.landed_schema
LANDED_COLUMNS = LANDED.names


def load_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the product and store tables whole, with their declared types."""
    use_utc(spark)
    location = f"{checkpoint_root(spark)}/storelens/warehouse/{DATABASE}.db"
    dimensions = [(n, s, read_table(spark, tables_dir, n)) for n, s in (("products", PRODUCT), ("stores", STORE))]
    for _, schema, df in dimensions:  # all are checked before the first is replaced
        files.check_schema(df, schema)
    stored = []
    for name, schema, df in dimensions:
        table = files.overwrite_table(spark, df, schema, DATABASE, name, location)
        stored.append((name, spark.table(table).count()))
    return spark.createDataFrame(stored, "table_name string, row_count bigint")


def sink_day_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append landed sales once to an empty day-partitioned folder and read it back."""
    txns, _, _ = sources(spark, tables_dir)
    path = f"{run_folder(spark, 'landed')}/transactions"
    files.write_day_partitioned(landing.with_event_date(landing.landed(txns)), path, "append")
    return spark.read.schema(LANDED).parquet(path).select(*LANDED_COLUMNS)


def sink_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the product dimension as NDJSON and read it back with the declared schema."""
    use_utc(spark)
    path = f"{run_folder(spark, 'ndjson')}/products"
    files.write_ndjson(read_table(spark, tables_dir, "products"), path)
    return files.read_ndjson_typed(spark, path, PRODUCT).select(*PRODUCT.names)


def scan_ndjson_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict load of the transaction feed, one load per file; rejected files reported."""
    use_utc(spark)
    lines = read_table(spark, tables_dir, "feed_lines").where(F.col("feed") == "transactions")
    accepted, rejected = files.load_line_files_strict(lines.drop("feed"), TRANSACTION_FILE)
    rejected.write.mode("errorifexists").parquet(f"{run_folder(spark, 'rejected')}/feed_files")
    return accepted.select("source_file", "line_no", *TRANSACTION_FILE.names)


def replace_day(spark: SparkSession, txns: DataFrame, table: str, day: str) -> None:
    """Re-land one UTC day of sales, replacing only that day's partition."""
    t = parse_event_time("timestamp")
    day_rows = txns.where(F.col("timestamp").startswith(day)).where(
        F.to_date(t) == F.lit(day).cast("date")
    )
    rows = landing.with_event_date(landing.landed(day_rows))
    # Writing into the day's own folder also replaces it when no row is left.
    (
        rows.drop("event_date")
        .repartitionByRange("product_id", "transaction_id")
        .sortWithinPartitions("product_id")
        .write.mode("overwrite")
        .parquet(f"{table}/event_date={day}")
    )


def reprocess_day_partition(
    spark: SparkSession, tables_dir: str, event_date: str = "2024-02-10"
) -> DataFrame:
    """Land all sales, then re-land one day twice; return that day's partition."""
    txns, _, _ = sources(spark, tables_dir)
    table = f"{run_folder(spark, 'landed')}/transactions"
    files.write_day_partitioned(landing.with_event_date(landing.landed(txns)), table, "append")
    for _ in range(2):
        replace_day(spark, txns, table, event_date)
    return (
        spark.read.parquet(table)
        .where(F.col("event_date") == F.lit(event_date).cast("date"))
        .select(*LANDED_COLUMNS)
    )


def build_sales_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging copies of the three sources, then the stored sales view, rebuilt in full."""
    txns, products, stores = sources(spark, tables_dir)
    root = run_folder(spark, "models")
    staged = {
        "product": model.stage_product(products),
        "store": model.stage_store(stores),
        "transactions": model.stage_transactions(txns),
    }
    for name, df in staged.items():
        files.materialize(df, f"{root}/staging/{name}")
    p = spark.read.parquet(f"{root}/staging/product")
    s = spark.read.parquet(f"{root}/staging/store")
    t = spark.read.parquet(f"{root}/staging/transactions")
    sales = landing.landed(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sales_view.build(spark, f"{root}/sales", sales, p, s)
    finally:
        sales.unpersist()
    return sales_view.read(spark, f"{root}/sales")


def refresh_sales_view(
    spark: SparkSession, tables_dir: str, boundary: str = "2024-02-14"
) -> DataFrame:
    """Build the view over files up to ``boundary``, then refresh it with the rest."""
    txns, products, stores = sources(spark, tables_dir)
    folder_day = F.split(F.col("source_file"), "/").getItem(1)
    first = txns.where(folder_day <= boundary)
    rest = txns.where(~F.coalesce(folder_day <= boundary, F.lit(False)))
    root = f"{run_folder(spark, 'models')}/sales"
    sales_view.build(spark, root, landing.landed(first), products, stores)
    sales_view.add(spark, root, landing.landed(rest), landing.landed(txns), products, stores)
    return sales_view.read(spark, root)


def dashboard_refresh(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    location: str = DEFAULT_LOCATION,
) -> DataFrame:
    """Recompute every dashboard panel for one period and location.

    The enriched sales are computed once and cached for the panels. Each
    panel is stored under the run folder; the result lists the panels with
    their stored row counts.
    """
    enriched = model.enriched_sales(*sources(spark, tables_dir)).cache()
    try:
        category_means = reports.category_avg_revenue(enriched)
        state_means = reports.state_avg_revenue(enriched)
        panels = {
            "quantity_change": reports.report_quantity_change(enriched, year, month),
            "revenue_trend": reports.report_revenue_trend(enriched, year, month, location),
            "top_categories": reports.report_top_categories(enriched, year, month),
            "heatmap": reports.month_location_revenue(enriched, year),
            "state_map": state_means,
            "state_scale": reports.state_revenue_range(state_means),
            "period_max": reports.period_max_revenue(category_means, year, month),
            "selectors": reports.filter_domains(enriched),
        }
        root = run_folder(spark, "dashboard")
        for name, df in panels.items():
            df.write.mode("errorifexists").parquet(f"{root}/{name}")
    finally:
        enriched.unpersist()
    out = None
    for name in panels:
        counted = spark.read.parquet(f"{root}/{name}").agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("panel"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out
