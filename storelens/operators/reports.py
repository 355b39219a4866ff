"""Dashboard reports over enriched sales.

Each report is a function from the enriched sales (and parameters) to a lazy
DataFrame. Aggregates drop groups with a NULL key and sum NULLs as 0. Period
changes compare a location with its previous period *that has sales*: the
lag runs over the aggregated series before any period filter, so gaps are
skipped and years are crossed. Windows partition by location over
aggregated rows, whose number is bounded by locations times periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import columns as C
from storelens.operators.ordering import with_position
from storelens.session import checkpoint_root


def _not_null(*names: str):
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


# -- filters ----------------------------------------------------------------

def filter_year(enriched: DataFrame, year: int) -> DataFrame:
    return enriched.where(F.col("year") == year)


def filter_month(report: DataFrame, year: int, month: int) -> DataFrame:
    return report.where((F.col("year") == year) & (F.col("month") == month))


def filter_month_location(series: DataFrame, year: int, month: int, location: str) -> DataFrame:
    d = F.col("txn_date")
    return series.where(
        (F.year(d) == year) & (F.month(d) == month) & (F.col("location") == location)
    )


# -- aggregates -------------------------------------------------------------

def monthly_quantity(enriched: DataFrame) -> DataFrame:
    """Units sold per (year, month, location)."""
    keys = ["year", "month", "location"]
    return (
        enriched.where(_not_null(*keys))
        .groupBy(*keys)
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))
    )


def daily_revenue(enriched: DataFrame) -> DataFrame:
    """Revenue per (txn_date, location)."""
    keys = ["txn_date", "location"]
    return (
        enriched.where(_not_null(*keys))
        .groupBy(*keys)
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"))
    )


def category_avg_revenue(enriched: DataFrame) -> DataFrame:
    """Mean revenue per sale per (year, month, location, category), ties to even."""
    keys = ["year", "month", "location", "category"]
    return (
        enriched.where(_not_null(*keys))
        .groupBy(*keys)
        .agg(C.round_even(F.avg("revenue")).alias("revenue"))
    )


def month_location_revenue(enriched: DataFrame, year: int) -> DataFrame:
    """Heatmap: unrounded mean revenue per (month_name, location) within one year."""
    return (
        filter_year(enriched, year)
        .where(_not_null("month_name", "location"))
        .groupBy("month_name", "location")
        .agg(F.avg("revenue").alias("mean_revenue"))
    )


def state_avg_revenue(enriched: DataFrame) -> DataFrame:
    """Map: unrounded mean revenue per (year, month, state_code), over all periods."""
    keys = ["year", "month", "state_code"]
    return (
        enriched.where(_not_null(*keys))
        .groupBy(*keys)
        .agg(F.avg("revenue").alias("revenue"))
    )


def state_revenue_range(state_means: DataFrame) -> DataFrame:
    """Colour scale: minimum, exact median and maximum of the state-month means."""
    r = F.col("revenue")
    return state_means.agg(
        F.min(r).alias("min_revenue"),
        F.median(r).cast("double").alias("median_revenue"),
        F.max(r).alias("max_revenue"),
    )


def period_max_revenue(category_means: DataFrame, year: int, month: int) -> DataFrame:
    """Largest rounded category mean in one month (one row, NULL if none)."""
    return filter_month(category_means, year, month).agg(F.max("revenue").alias("max_revenue"))


def period_row_count(report: DataFrame) -> DataFrame:
    """Rows in a filtered report; 0 marks an empty period."""
    return report.agg(F.count(F.lit(1)).alias("row_count"))


def filter_domains(enriched: DataFrame) -> DataFrame:
    """Selector values: distinct years, month names (calendar order) and locations.

    One pass: the distinct (year, month name, location) triples, a table
    bounded by periods times locations, are split into the three lists.
    """
    triples = enriched.select("year", "month_name", "location").distinct()
    values = triples.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("year").alias("domain"),
                    F.col("year").cast("string").alias("value"),
                    F.col("year").alias("_k"),
                ),
                F.struct(
                    F.lit("month_name").alias("domain"),
                    F.col("month_name").alias("value"),
                    C.month_number("month_name").alias("_k"),
                ),
                F.struct(
                    F.lit("location").alias("domain"),
                    F.col("location").alias("value"),
                    F.lit(None).cast("int").alias("_k"),
                ),
            )
        ).alias("d")
    ).select("d.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("domain").orderBy("_k", "value")
    return values.select("domain", "value", F.row_number().over(w).cast("int").alias("position"))


# -- period-over-period windows ----------------------------------------------

def monthly_quantity_change(enriched: DataFrame) -> DataFrame:
    """Units per location and month with the change against its previous month with sales."""
    w = Window.partitionBy("location").orderBy("year", "month")
    return (
        monthly_quantity(enriched)
        .withColumn("prev_quantity", F.lag("quantity").over(w))
        .withColumn("pct_change", C.relative_change("quantity", "prev_quantity"))
        .select("location", "year", "month", "quantity", "prev_quantity", "pct_change")
    )


def daily_revenue_change(enriched: DataFrame) -> DataFrame:
    """Revenue per location and day with the change against its previous day with sales."""
    w = Window.partitionBy("location").orderBy("txn_date")
    return (
        daily_revenue(enriched)
        .withColumn("prev_revenue", F.lag("revenue").over(w))
        .withColumn("pct_change", C.relative_change("revenue", "prev_revenue"))
        .select("location", "txn_date", "revenue", "prev_revenue", "pct_change")
    )


# -- sorts ------------------------------------------------------------------

def sort_sales(enriched: DataFrame) -> DataFrame:
    """Every sale with its position by time (NULL first), then id as text."""
    order = [F.col("timestamp").asc_nulls_first(), F.col("transaction_id").asc_nulls_first()]
    sales = enriched.select("transaction_id", "timestamp", "location", "category")
    checkpoint_root(sales.sparkSession)
    return with_position(sales.checkpoint(), order)  # range partitioning reads its input twice


def sort_categories(category_means: DataFrame) -> DataFrame:
    """Category means with their position by location, then revenue from highest."""
    order = [
        F.col("location").asc(), F.col("revenue").desc_nulls_last(),
        F.col("year").asc(), F.col("month").asc(), F.col("category").asc(),
    ]
    return with_position(category_means, order).select(
        "year", "month", "location", "category", "revenue", "position"
    )


def sort_months(names: DataFrame, column: str = "month_name") -> DataFrame:
    """Month names in calendar order."""
    return names.orderBy(C.month_number(column))


# -- the three report panels --------------------------------------------------

def report_quantity_change(
    enriched: DataFrame, year: int, month: int, scale: float = 1.0
) -> DataFrame:
    """Units at each location in one month, the change, its label and colour class."""
    change = C.fill_missing("pct_change")
    return filter_month(monthly_quantity_change(enriched), year, month).select(
        "location", "year", "month", "quantity", "prev_quantity", "pct_change",
        C.trend_label(change, scale).alias("label"),
        C.trend_class(change).alias("class"),
    )


def report_revenue_trend(enriched: DataFrame, year: int, month: int, location: str) -> DataFrame:
    """Daily revenue of one location in one month with the change; no fill."""
    return filter_month_location(daily_revenue_change(enriched), year, month, location).select(
        "txn_date", "revenue", "prev_revenue", "pct_change"
    )


def report_top_categories(enriched: DataFrame, year: int, month: int) -> DataFrame:
    """Category means of one month ranked within location, with the month's maximum.

    After the month filter the rows are one per location and category, so
    one window over the month carries both the scale and the positions.
    """
    month_rows = filter_month(category_avg_revenue(enriched), year, month)
    period = Window.partitionBy("year", "month")
    ranked = period.orderBy(
        F.col("location").asc(), F.col("revenue").desc_nulls_last(), F.col("category").asc()
    )
    return month_rows.select(
        "location", "category", "revenue",
        F.max("revenue").over(period).alias("max_revenue"),
        F.row_number().over(ranked).cast("int").alias("position"),
    )
