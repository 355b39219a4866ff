"""The sales model: staging copies, the star join and the enriched sale.

Dimensions join by exact text. A repeated dimension key gives one row per
match, and NULL or unknown keys drop, as an inner equi-join does. Both
dimensions are small and do not grow with the facts, so they are broadcast
after a size check and the facts are never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import columns as C
from storelens.operators.joins import BROADCAST_MAX_ROWS, small_side
from storelens.operators.landing import landed
from storelens.schemas import PRODUCT, STORE, TRANSACTION_FILE

SALES_COLUMNS = [
    "transaction_id", "quantity", "unit_price", "timestamp",
    "name", "category", "location", "size", "manager",
]

ENRICHED_COLUMNS = [
    *SALES_COLUMNS,
    "txn_date", "year", "month", "month_name", "dow", "revenue", "state_code",
]


def stage_product(df: DataFrame) -> DataFrame:
    return df.select(*PRODUCT.names)


def stage_store(df: DataFrame) -> DataFrame:
    return df.select(*STORE.names)


def stage_transactions(df: DataFrame) -> DataFrame:
    """The sale columns unchanged, with the arrival file when the source has one."""
    extra = ["source_file"] if "source_file" in df.columns else []
    return df.select(*TRANSACTION_FILE.names, *extra)


def join_product(
    sales: DataFrame, products: DataFrame, broadcast_rows: int | None = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Add the product's ``name`` and ``category`` to each landed sale."""
    p = small_side(products.select("product_id", "name", "category"), broadcast_rows)
    return sales.join(p, "product_id", "inner").select(
        "transaction_id", "product_id", "store_id", "timestamp",
        "quantity", "unit_price", "name", "category",
    )


def star_join(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Landed sales joined to product and store: the nine columns of the sales view."""
    return keyed_star_join(sales, products, stores, broadcast_rows).select(*SALES_COLUMNS)


def keyed_star_join(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The star join with the keys it joined on, by which a stored view finds a key's sales."""
    s = small_side(stores.select("store_id", "location", "size", "manager"), broadcast_rows)
    return join_product(sales, products, broadcast_rows).join(s, "store_id", "inner").select(
        *SALES_COLUMNS, "product_id", "store_id"
    )


def sales_view(
    txns: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The sales view from raw sale rows treated as one landed batch."""
    return star_join(landed(txns), products, stores, broadcast_rows)


def enrich_sales(sales: DataFrame) -> DataFrame:
    """Add calendar, revenue and state columns; each is NULL when its input is."""
    ts = F.col("timestamp")
    return sales.withColumns(
        {
            **C.date_parts(ts),
            "month_name": C.month_name(ts),
            "dow": C.day_name(ts),
            "revenue": C.revenue(),
            "state_code": C.state_code("location"),
        }
    ).select(*ENRICHED_COLUMNS)


def enriched_sales(txns: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    return enrich_sales(sales_view(txns, products, stores))
