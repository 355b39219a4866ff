"""Data-quality checks: fan-out keys, orphans, reused ids, stock balance, quarantines.

Each check is a distributed aggregate or join on the check's own keys; none
collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import columns as C
from storelens.functions import json_lines as J
from storelens.operators.envelope import payload_problem
from storelens.operators.joins import key_tasks, small_side
from storelens.schemas import FACTS, INVENTORIES, TRANSACTIONS, Fact


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values on two or more rows, with their row count and distinct versions."""
    rows = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where("row_count >= 2")
    versions = df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return rows.join(versions, key, "inner").select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("key_value"),
        "row_count",
        "versions",
    )


def duplicate_dimension_keys(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Dimension keys that make the sales join fan out."""
    return duplicate_keys(products, "product_id", "products").unionByName(
        duplicate_keys(stores, "store_id", "stores")
    )


def orphan_facts(landed_sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Landed sales the star join drops: product, store or both missing."""
    pk = small_side(products.select("product_id").distinct().withColumn("_has_p", F.lit(True)))
    sk = small_side(stores.select("store_id").distinct().withColumn("_has_s", F.lit(True)))
    joined = landed_sales.join(pk, "product_id", "left").join(sk, "store_id", "left")
    no_p, no_s = F.col("_has_p").isNull(), F.col("_has_s").isNull()
    reason = (
        F.when(no_p & no_s, F.lit("both")).when(no_p, F.lit("product")).when(no_s, F.lit("store"))
    )
    return joined.select(
        "transaction_id", "timestamp", "product_id", "store_id", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def reused_ids(txns: DataFrame, fact: Fact = TRANSACTIONS) -> DataFrame:
    """Ids seen at two or more distinct readable times (after a counter restart)."""
    ts = C.parse_event_time("timestamp")
    rows = txns.where(F.col(fact.id_col).isNotNull()).select(fact.id_col, ts.alias("ts"))
    rows = rows.where(F.col("ts").isNotNull()).repartition(key_tasks(txns), fact.id_col, "ts").distinct()
    return (
        rows.groupBy(fact.id_col)
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.min("ts").alias("first_time"),
            F.max("ts").alias("last_time"),
        )
        .where("times >= 2")
    )


def stock_net_change(landed_movements: DataFrame) -> DataFrame:
    """Net stock movement and movement count per store and product."""
    return (
        landed_movements.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(
            F.coalesce(F.sum("quantity_change"), F.lit(0)).cast("long").alias("net_change"),
            F.count(F.lit(1)).alias("movements"),
        )
    )


def sales_stock_mismatches(landed_sales: DataFrame, landed_movements: DataFrame) -> DataFrame:
    """Store, product and day where units sold differ from units moved out of stock.

    Both sides are stacked and summed in one aggregation (no join), so a
    missing side simply counts 0.
    """
    keys = ["store_id", "product_id", "event_date"]
    sold = landed_sales.select(
        "store_id", "product_id", F.to_date("timestamp").alias("event_date"),
        F.coalesce(F.col("quantity").cast("long"), F.lit(0)).alias("sold"),
        F.lit(0).cast("long").alias("moved"),
    )
    moved = landed_movements.select(
        "store_id", "product_id", F.to_date("timestamp").alias("event_date"),
        F.lit(0).cast("long").alias("sold"),
        F.coalesce(-F.col("quantity_change").cast("long"), F.lit(0)).alias("moved"),
    )
    both = sold.unionByName(moved)
    for k in keys:
        both = both.where(F.col(k).isNotNull())
    return (
        both.groupBy(*keys)
        .agg(F.sum("sold").alias("sold"), F.sum("moved").alias("moved"))
        .where(F.col("sold") != F.col("moved"))
    )


def line_problem(feed_lines: DataFrame) -> DataFrame:
    """Add ``reason`` to each raw feed line: why it breaks its feed's schema, or NULL.

    The first that applies: ``not_json`` (blank, or not one JSON object),
    ``bad_type`` (a declared field of another JSON kind), ``missing_id``
    (id absent or null), ``bad_time`` (time absent, null or unreadable).
    """
    line = F.col("line")

    def problem(v: Column) -> Column:
        reason = F.lit(None).cast("string")
        for name, fact in reversed(list(FACTS.items())):
            schema = fact.file_schema
            not_json = J.is_blank(line) | ~J.is_object(v, line)
            # any JSON integer is of the INT kind here, in range or not
            bad_type = J.first_bad_field_kind(v, schema, int_range=False)
            missing_id = J.field_value(v, fact.id_col, schema[fact.id_col].dataType).isNull()
            time_text = J.field_value(v, "timestamp", schema["timestamp"].dataType)
            bad_time = time_text.isNull() | C.parse_event_time(time_text).isNull()
            this = (
                F.when(not_json, F.lit("not_json"))
                .when(bad_type, F.lit("bad_type"))
                .when(missing_id, F.lit("missing_id"))
                .when(bad_time, F.lit("bad_time"))
            )
            reason = F.when(F.col("feed") == name, this).otherwise(reason)
        return reason

    # Bound in a function: a filter on the reason would else parse the line anew for every check.
    return feed_lines.withColumn("reason", F.get(F.transform(F.array(J.parse_line("line")), problem), F.lit(0)))


def split_bad_lines(feed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(failing lines with their reason, clean lines)."""
    checked = line_problem(feed_lines)
    bad = checked.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "feed", "reason"
    )
    good = checked.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def split_bad_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(failing envelopes with their reason, clean envelopes)."""
    reason = F.lit(None).cast("string")
    for fact in (INVENTORIES, TRANSACTIONS):
        reason = F.when(F.col("topic") == fact.name, payload_problem(messages, fact)).otherwise(
            reason
        )
    checked = messages.withColumn("reason", reason)
    bad = checked.where(F.col("reason").isNotNull()).select("message_seq", "topic", "reason")
    good = checked.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def unmatched_movements(landed_sales: DataFrame, landed_movements: DataFrame) -> DataFrame:
    """Sales and stock movements without their partner, or that disagree with it.

    Sale ``T<n>`` belongs to movement ``IN<n>`` of the same time, NULL times equal. The
    result names both records, the missing one as NULL, with ``issue``: ``no_movement``,
    ``no_sale``, or ``differs`` for another product or store or an amount that isn't the
    sale's negative. Ids of another form have no partner; they keep a number of their own,
    so that they neither match nor gather in one task.
    """
    def side(df: DataFrame, id_col: str, prefix: str, amount: str) -> DataFrame:
        named = F.col(id_col).startswith(prefix)
        return df.select(
            F.when(named, "number").otherwise(id_col).alias("kind"),
            F.when(named, F.substr(id_col, F.lit(len(prefix) + 1))).otherwise(F.col(id_col)).alias("number"),
            F.col("timestamp"),
            id_col,
            F.struct("product_id", "store_id", F.col(amount).cast("long").alias("amount")).alias("content"),
        )

    s = side(landed_sales.withColumn("quantity", -F.col("quantity").cast("long")), "transaction_id", "T", "quantity").alias("s")
    m = side(landed_movements, "inventory_id", "IN", "quantity_change").alias("m")
    same = (F.col("s.kind") == F.col("m.kind")) & (F.col("s.number") == F.col("m.number"))
    issue = (
        F.when(F.col("inventory_id").isNull(), "no_movement")
        .when(F.col("transaction_id").isNull(), "no_sale")
        .when(~F.col("s.content").eqNullSafe(F.col("m.content")), "differs")
    )
    return (
        s.join(m, same & F.col("s.timestamp").eqNullSafe(F.col("m.timestamp")), "full")
        .select("transaction_id", "inventory_id", F.coalesce("s.timestamp", "m.timestamp").alias("timestamp"), issue.alias("issue"))
        .where("issue is not null")
    )
