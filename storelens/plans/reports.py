"""Report jobs: each reads the source tables from a folder and returns a report.

The folder holds ``txns``, ``products`` and ``stores`` (and the other source
tables) as ``<name>.parquet``. Sale rows are landed as one batch: NULL ids
drop, the time text is read as UTC and one row per ``(id, time)`` remains.
Default parameters are the dashboard's opening view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import columns as C
from storelens.operators import model, reports
from storelens.operators.landing import landed
from storelens.session import checkpoint_root, use_utc
from storelens.sources import views
from storelens.tables import read_table

DEFAULT_YEAR = 2024
DEFAULT_MONTH = 3
DEFAULT_LOCATION = "Eastholm, NY"


def sources(
    spark: SparkSession, tables_dir: str, since: str | None = None, until: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sales, products and stores; sales optionally limited to ``[since, until)``.

    The bounds compare the raw time text. Readable times are exactly
    ``yyyy-MM-dd HH:mm:ss``, whose text order is time order, so the range is
    exact for every report that needs only those times, and it reaches the
    Parquet scan as a pushed filter (row groups outside it are skipped).
    """
    use_utc(spark)
    txns, products, stores = (
        read_table(spark, tables_dir, n) for n in ("txns", "products", "stores")
    )
    if since is not None:
        txns = txns.where(F.col("timestamp") >= since)
    if until is not None:
        txns = txns.where(F.col("timestamp") < until)
    return txns, products, stores


def month_bounds(year: int, month: int) -> tuple[str, str]:
    """Text bounds ``[first second of the month, first second of the next)``."""
    nxt = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01 00:00:00", f"{nxt[0]:04d}-{nxt[1]:02d}-01 00:00:00"


def enriched(
    spark: SparkSession, tables_dir: str, since: str | None = None, until: str | None = None
) -> DataFrame:
    return model.enriched_sales(*sources(spark, tables_dir, since, until))


def enriched_view(
    spark: SparkSession, view_root: str, since: str | None = None, until: str | None = None
) -> DataFrame:
    """Enriched sales from a stored sales view, for reports run over the view.

    The view is already landed and joined. A period's bounds prune its day
    partitions, so a monthly report reads only that month's files (and the
    months before it, for the changes that look back).
    """
    use_utc(spark)
    day = (lambda t: None if t is None else t[:10])
    sales = views.read_view(spark, view_root, model.SALES_COLUMNS, day(since), day(until))
    return model.enrich_sales(sales)


def join_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns, products, _ = sources(spark, tables_dir)
    return model.join_product(landed(txns), products)


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.sales_view(*sources(spark, tables_dir))


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched(spark, tables_dir)


def monthly_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_quantity(enriched(spark, tables_dir))


def monthly_quantity_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_quantity_change(enriched(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_revenue(enriched(spark, tables_dir))


def daily_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_revenue_change(enriched(spark, tables_dir))


def category_avg_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_avg_revenue(enriched(spark, tables_dir))


def month_location_revenue(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    e = enriched(spark, tables_dir, f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00")
    return reports.month_location_revenue(e, year)


def state_avg_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.state_avg_revenue(enriched(spark, tables_dir))


def state_revenue_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.state_revenue_range(reports.state_avg_revenue(enriched(spark, tables_dir)))


def period_max_revenue(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    means = reports.category_avg_revenue(enriched(spark, tables_dir, *month_bounds(year, month)))
    return reports.period_max_revenue(means, year, month)


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_domains(enriched(spark, tables_dir))


def sort_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sort_sales(enriched(spark, tables_dir))


def sort_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sort_categories(reports.category_avg_revenue(enriched(spark, tables_dir)))


def report_quantity_change(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Flagship: units at each location in a month with the change and its label.

    Only sales up to the end of the month are read: the change looks back.
    """
    e = enriched(spark, tables_dir, until=month_bounds(year, month)[1])
    return reports.report_quantity_change(e, year, month)


def report_revenue_trend(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    location: str = DEFAULT_LOCATION,
) -> DataFrame:
    e = enriched(spark, tables_dir, until=month_bounds(year, month)[1])
    return reports.report_revenue_trend(e, year, month, location)


def report_top_categories(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    e = enriched(spark, tables_dir, *month_bounds(year, month))
    return reports.report_top_categories(e, year, month)


def period_row_count(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Rows of each period-filtered panel for one month; 0 tells the dashboard a period is empty."""
    checkpoint_root(spark)
    e = enriched(spark, tables_dir).checkpoint()  # joined once for all panels
    panels = {
        "quantity_change": reports.report_quantity_change(e, year, month),
        "top_categories": reports.report_top_categories(e, year, month),
        "revenue_trend": reports.report_revenue_trend(e, year, month, DEFAULT_LOCATION),
    }
    out = None
    for name, df in panels.items():
        counted = reports.period_row_count(df).select(F.lit(name).alias("panel"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


def sort_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month names present in the sales, in calendar order."""
    names = enriched(spark, tables_dir).where(F.col("month_name").isNotNull())
    return reports.sort_months(names.select("month_name").distinct()).select(
        "month_name", C.month_number("month_name").alias("month")
    )
