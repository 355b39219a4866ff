"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the source tables registered as views
under their own names (``txns``, ``products``, ``stores``, ...). The test
suite runs them in DuckDB and compares the rows with the Spark jobs. They are
written independently of the Spark code: plain joins, GROUP BY and window
functions, with DuckDB's own time parsing and rounding.
"""

from __future__ import annotations

# Event time text: exactly yyyy-MM-dd HH:mm:ss, read as UTC; else NULL.
_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)


def ts(c: str) -> str:
    return _TS.format(c=c)


# Landed sales: non-NULL ids, one row per (id, time); the earliest-arriving
# copy (smallest source file, then smallest payload) stands for the group.
LANDED_SALES_CTE = f"""
landed AS (
    SELECT transaction_id, ts AS timestamp, f.product_id, f.store_id, f.quantity, f.unit_price
    FROM (
        SELECT transaction_id, ts,
               first({{'product_id': product_id, 'quantity': quantity,
                      'unit_price': unit_price, 'store_id': store_id}}
                     ORDER BY source_file NULLS FIRST, product_id NULLS FIRST,
                              quantity NULLS FIRST, unit_price NULLS FIRST,
                              store_id NULLS FIRST) AS f
        FROM (SELECT *, {ts('timestamp')} AS ts FROM txns WHERE transaction_id IS NOT NULL) r
        GROUP BY transaction_id, ts
    ) g
)"""

SALES_CTE = (
    "WITH "
    + LANDED_SALES_CTE
    + """,
sales AS (
    SELECT l.transaction_id, l.quantity, l.unit_price, l.timestamp,
           p.name, p.category, s.location, s.size, s.manager
    FROM landed l
    JOIN products p ON l.product_id = p.product_id
    JOIN stores s ON l.store_id = s.store_id
),
enriched AS (
    SELECT *,
           CAST(timestamp AS DATE) AS txn_date,
           CAST(year(timestamp) AS INTEGER) AS year,
           CAST(month(timestamp) AS INTEGER) AS month,
           strftime(timestamp, '%B') AS month_name,
           strftime(timestamp, '%A') AS dow,
           CAST(quantity AS BIGINT) * unit_price AS revenue,
           CASE WHEN contains(location, ',') THEN trim(split_part(location, ',', 2)) END AS state_code
    FROM sales
)
"""
)

STAR_JOIN_SQL = SALES_CTE + "SELECT * FROM sales"

JOIN_PRODUCT_SQL = (
    "WITH "
    + LANDED_SALES_CTE
    + """
SELECT l.transaction_id, l.product_id, l.store_id, l.timestamp, l.quantity, l.unit_price,
       p.name, p.category
FROM landed l JOIN products p ON l.product_id = p.product_id
"""
)

ENRICH_SALES_SQL = SALES_CTE + "SELECT * FROM enriched"

MONTHLY_QUANTITY_SQL = (
    SALES_CTE
    + """
SELECT year, month, location, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM enriched
WHERE year IS NOT NULL AND month IS NOT NULL AND location IS NOT NULL
GROUP BY year, month, location
"""
)

MONTHLY_QUANTITY_CHANGE_SQL = (
    SALES_CTE
    + """,
m AS (
    SELECT year, month, location, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
    FROM enriched
    WHERE year IS NOT NULL AND month IS NOT NULL AND location IS NOT NULL
    GROUP BY year, month, location
),
c AS (
    SELECT *, lag(quantity) OVER (PARTITION BY location ORDER BY year, month) AS prev_quantity FROM m
)
SELECT location, year, month, quantity, prev_quantity,
       (quantity - prev_quantity) / CAST(nullif(prev_quantity, 0) AS DOUBLE) AS pct_change
FROM c
"""
)

DAILY_REVENUE_SQL = (
    SALES_CTE
    + """
SELECT txn_date, location, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM enriched
WHERE txn_date IS NOT NULL AND location IS NOT NULL
GROUP BY txn_date, location
"""
)

DAILY_REVENUE_CHANGE_SQL = (
    SALES_CTE
    + """,
d AS (
    SELECT txn_date, location, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
    FROM enriched
    WHERE txn_date IS NOT NULL AND location IS NOT NULL
    GROUP BY txn_date, location
),
c AS (SELECT *, lag(revenue) OVER (PARTITION BY location ORDER BY txn_date) AS prev_revenue FROM d)
SELECT location, txn_date, revenue, prev_revenue,
       (revenue - prev_revenue) / CAST(nullif(prev_revenue, 0) AS DOUBLE) AS pct_change
FROM c
"""
)

_CATEGORY_MEANS = """
cat AS (
    SELECT year, month, location, category, round_even(avg(revenue), 0) AS revenue
    FROM enriched
    WHERE year IS NOT NULL AND month IS NOT NULL AND location IS NOT NULL AND category IS NOT NULL
    GROUP BY year, month, location, category
)"""

CATEGORY_AVG_REVENUE_SQL = SALES_CTE + "," + _CATEGORY_MEANS + "\nSELECT * FROM cat"

MONTH_LOCATION_REVENUE_SQL = (
    SALES_CTE
    + """
SELECT month_name, location, avg(revenue) AS mean_revenue
FROM enriched
WHERE year = 2024 AND location IS NOT NULL
GROUP BY month_name, location
"""
)

_STATE_MEANS = """
st AS (
    SELECT year, month, state_code, avg(revenue) AS revenue
    FROM enriched
    WHERE year IS NOT NULL AND month IS NOT NULL AND state_code IS NOT NULL
    GROUP BY year, month, state_code
)"""

STATE_AVG_REVENUE_SQL = SALES_CTE + "," + _STATE_MEANS + "\nSELECT * FROM st"

STATE_REVENUE_RANGE_SQL = (
    SALES_CTE
    + ","
    + _STATE_MEANS
    + """
SELECT min(revenue) AS min_revenue, CAST(median(revenue) AS DOUBLE) AS median_revenue,
       max(revenue) AS max_revenue
FROM st
"""
)

PERIOD_MAX_REVENUE_SQL = (
    SALES_CTE + "," + _CATEGORY_MEANS
    + "\nSELECT max(revenue) AS max_revenue FROM cat WHERE year = 2024 AND month = 3"
)

SORT_CATEGORIES_SQL = (
    SALES_CTE
    + ","
    + _CATEGORY_MEANS
    + """
SELECT year, month, location, category, revenue,
       row_number() OVER (ORDER BY location COLLATE "C", revenue DESC NULLS LAST, year, month,
                          category COLLATE "C") AS position
FROM cat
"""
)

REPORT_TOP_CATEGORIES_SQL = (
    SALES_CTE
    + ","
    + _CATEGORY_MEANS
    + """
SELECT location, category, revenue, max(revenue) OVER () AS max_revenue,
       CAST(row_number() OVER (ORDER BY location COLLATE "C", revenue DESC NULLS LAST,
                               category COLLATE "C") AS INTEGER) AS position
FROM cat WHERE year = 2024 AND month = 3
"""
)

FILTER_DOMAINS_SQL = (
    SALES_CTE
    + """,
y AS (SELECT DISTINCT year FROM enriched WHERE year IS NOT NULL),
mo AS (SELECT DISTINCT month_name, month FROM enriched WHERE month_name IS NOT NULL),
lo AS (SELECT DISTINCT location FROM enriched WHERE location IS NOT NULL)
SELECT 'year' AS domain, CAST(year AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position FROM y
UNION ALL
SELECT 'month_name', month_name, CAST(row_number() OVER (ORDER BY month) AS INTEGER) FROM mo
UNION ALL
SELECT 'location', location,
       CAST(row_number() OVER (ORDER BY location COLLATE "C") AS INTEGER) FROM lo
"""
)

REPORT_QUANTITY_CHANGE_SQL = (
    "WITH q AS ("
    + MONTHLY_QUANTITY_CHANGE_SQL
    + """),
f AS (SELECT *, coalesce(pct_change, 999.0) AS chg FROM q WHERE year = 2024 AND month = 3)
SELECT location, year, month, quantity, prev_quantity, pct_change,
       CASE WHEN chg = 0 OR chg = 999 THEN '-'
            ELSE (CASE WHEN chg > 0 THEN '↑ ' ELSE '↓ ' END) || printf('%.2f', abs(chg)) || '%'
       END AS label,
       CASE WHEN chg > 0 AND chg <> 999 THEN 'green' WHEN chg < 0 THEN 'red' ELSE 'white' END
           AS class
FROM f
"""
)

REPORT_REVENUE_TREND_SQL = (
    "WITH d AS ("
    + DAILY_REVENUE_CHANGE_SQL
    + """)
SELECT txn_date, revenue, prev_revenue, pct_change FROM d
WHERE location = 'Eastholm, NY' AND year(txn_date) = 2024 AND month(txn_date) = 3
"""
)


# -- quality and fact-shaping jobs ----------------------------------------------

def _landed(table: str, id_col: str, payload: list[str]) -> str:
    fields = ", ".join(f"'{c}': {c}" for c in payload)
    order = ", ".join(f"{c} NULLS FIRST" for c in ["source_file", *payload])
    picks = ", ".join(f"f.{c} AS {c}" for c in payload)
    return f"""
    SELECT {id_col}, ts AS timestamp, {picks}
    FROM (
        SELECT {id_col}, ts, first({{{fields}}} ORDER BY {order}) AS f
        FROM (SELECT *, {ts('timestamp')} AS ts FROM {table} WHERE {id_col} IS NOT NULL) r
        GROUP BY {id_col}, ts
    ) g"""


LANDED_MOVEMENTS = _landed(
    "inventories", "inventory_id", ["product_id", "quantity_change", "store_id"]
)
LANDED_SALES = _landed(
    "txns", "transaction_id", ["product_id", "quantity", "unit_price", "store_id"]
)

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'products' AS table_name, product_id AS key_value, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products q WHERE q.product_id = p.product_id))
           AS versions
FROM products p GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'stores', store_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stores q WHERE q.store_id = s.store_id))
FROM stores s GROUP BY store_id HAVING count(*) >= 2
"""

ORPHAN_FACTS_SQL = f"""
WITH landed AS ({LANDED_SALES}),
flags AS (
    SELECT transaction_id, timestamp, product_id, store_id,
           product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) AS no_p,
           store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores) AS no_s
    FROM landed
)
SELECT transaction_id, timestamp, product_id, store_id,
       CASE WHEN no_p AND no_s THEN 'both' WHEN no_p THEN 'product' ELSE 'store' END AS reason
FROM flags WHERE no_p OR no_s
"""

REUSED_TRANSACTION_IDS_SQL = f"""
WITH t AS (
    SELECT DISTINCT transaction_id, {ts('timestamp')} AS ts FROM txns
    WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, count(*) AS times, min(ts) AS first_time, max(ts) AS last_time
FROM t WHERE ts IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2
"""

STOCK_NET_CHANGE_SQL = f"""
WITH m AS ({LANDED_MOVEMENTS})
SELECT store_id, product_id, CAST(coalesce(sum(quantity_change), 0) AS BIGINT) AS net_change,
       count(*) AS movements
FROM m WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id
"""

SALES_STOCK_RECONCILIATION_SQL = f"""
WITH s AS ({LANDED_SALES}), m AS ({LANDED_MOVEMENTS}),
sold AS (
    SELECT store_id, product_id, CAST(timestamp AS DATE) AS event_date,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS sold
    FROM s GROUP BY ALL
),
moved AS (
    SELECT store_id, product_id, CAST(timestamp AS DATE) AS event_date,
           CAST(-coalesce(sum(quantity_change), 0) AS BIGINT) AS moved
    FROM m GROUP BY ALL
)
SELECT coalesce(a.store_id, b.store_id) AS store_id, coalesce(a.product_id, b.product_id) AS product_id,
       coalesce(a.event_date, b.event_date) AS event_date,
       coalesce(a.sold, 0) AS sold, coalesce(b.moved, 0) AS moved
FROM sold a FULL OUTER JOIN moved b
  ON a.store_id = b.store_id AND a.product_id = b.product_id AND a.event_date = b.event_date
WHERE coalesce(a.store_id, b.store_id) IS NOT NULL
  AND coalesce(a.product_id, b.product_id) IS NOT NULL
  AND coalesce(a.event_date, b.event_date) IS NOT NULL
  AND coalesce(a.sold, 0) <> coalesce(b.moved, 0)
"""

UNMATCHED_MOVEMENTS_SQL = f"""
WITH s AS (SELECT *, CASE WHEN starts_with(transaction_id, 'T') THEN transaction_id[2:] END AS n FROM ({LANDED_SALES})),
m AS (SELECT *, CASE WHEN starts_with(inventory_id, 'IN') THEN inventory_id[3:] END AS n FROM ({LANDED_MOVEMENTS})),
pairs AS (
    SELECT transaction_id, inventory_id, coalesce(s.timestamp, m.timestamp) AS timestamp,
           CASE WHEN inventory_id IS NULL THEN 'no_movement' WHEN transaction_id IS NULL THEN 'no_sale'
                WHEN s.product_id IS DISTINCT FROM m.product_id OR s.store_id IS DISTINCT FROM m.store_id
                     OR quantity IS DISTINCT FROM -quantity_change THEN 'differs' END AS issue
    FROM s FULL OUTER JOIN m ON s.n = m.n AND s.timestamp IS NOT DISTINCT FROM m.timestamp
)
SELECT * FROM pairs WHERE issue IS NOT NULL
"""

DROP_NULL_IDS_SQL = "SELECT * FROM txns WHERE transaction_id IS NOT NULL"

DROP_FUTURE_EVENTS_SQL = f"""
SELECT * FROM txns
WHERE {ts('timestamp')} IS NULL
   OR {ts('timestamp')} <= TIMESTAMP '2024-03-15 00:00:00' - INTERVAL 1 DAY
"""

INVENTORY_FROM_SALES_SQL = """
SELECT CASE WHEN starts_with(transaction_id, 'T') THEN 'IN' || substr(transaction_id, 2) END
           AS inventory_id,
       product_id, timestamp, -quantity AS quantity_change, store_id
FROM txns
"""


def _attr(key: str) -> str:
    return f"decode(list_extract(attributes['{key}'], 1))"


def _lenient_int(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({text}, '^(-?[0-9]+)', 1) AS INTEGER) END"
    )


DECODE_TRANSACTIONS_SQL = f"""
SELECT message_seq, {_attr('transaction_id')} AS transaction_id,
       {_attr('product_id')} AS product_id,
       {ts(_attr('event_timestamp'))} AS timestamp,
       {_lenient_int(_attr('quantity'))} AS quantity,
       {_lenient_int(_attr('unit_price'))} AS unit_price,
       {_attr('store_id')} AS store_id
FROM topic_messages WHERE topic = 'transactions'
"""

DECODE_INVENTORIES_SQL = f"""
SELECT message_seq, {_attr('inventory_id')} AS inventory_id,
       {_attr('product_id')} AS product_id,
       {ts(_attr('event_timestamp'))} AS timestamp,
       {_lenient_int(_attr('quantity_change'))} AS quantity_change,
       {_attr('store_id')} AS store_id
FROM topic_messages WHERE topic = 'inventories'
"""

# -- stored tables ----------------------------------------------------------------

BUILD_SALES_MODELS_SQL = STAR_JOIN_SQL
REFRESH_SALES_VIEW_SQL = STAR_JOIN_SQL

LOAD_DIMENSIONS_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'stores', count(*) FROM stores
"""

SINK_NDJSON_SQL = "SELECT product_id, name, category, base_price, supplier_id FROM products"

SINK_DAY_PARTITIONED_SQL = f"""
WITH l AS ({LANDED_SALES})
SELECT transaction_id, product_id, timestamp, quantity, unit_price, store_id,
       CAST(timestamp AS DATE) AS event_date
FROM l
"""

REPROCESS_DAY_PARTITION_SQL = (
    "SELECT * FROM (" + SINK_DAY_PARTITIONED_SQL + ") d WHERE event_date = DATE '2024-02-10'"
)


def _json_kind_ok(field: str, kind: str, int_range: bool = True) -> str:
    t = f"json_type(line, '$.{field}')"
    if kind == "string":
        return f"({t} IS NULL OR {t} IN ('NULL', 'VARCHAR'))"
    if not int_range:
        return f"({t} IS NULL OR {t} IN ('NULL', 'BIGINT', 'UBIGINT'))"
    v = f"TRY_CAST(json_extract(line, '$.{field}') AS BIGINT)"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') "
        f"AND {v} BETWEEN -2147483648 AND 2147483647))"
    )


TXN_JSON_FIELDS = [
    ("transaction_id", "string"), ("product_id", "string"), ("timestamp", "string"),
    ("quantity", "int"), ("unit_price", "int"), ("store_id", "string"),
]
INV_JSON_FIELDS = [
    ("inventory_id", "string"), ("product_id", "string"), ("timestamp", "string"),
    ("quantity_change", "int"), ("store_id", "string"),
]


def _line_checks(fields: list[tuple[str, str]], id_col: str) -> str:
    kinds = " AND ".join(_json_kind_ok(f, k, int_range=False) for f, k in fields)
    time_text = "json_extract_string(line, '$.timestamp')"
    return f"""CASE
        WHEN NOT obj THEN 'not_json'
        WHEN NOT ({kinds}) THEN 'bad_type'
        WHEN json_extract_string(line, '$.{id_col}') IS NULL THEN 'missing_id'
        WHEN {ts(time_text)} IS NULL THEN 'bad_time'
    END"""


QUARANTINE_BAD_LINES_SQL = f"""
WITH l AS (
    SELECT *, coalesce(json_valid(line) AND trim(line) <> ''
                       AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false)
                  AS obj
    FROM feed_lines
),
r AS (
    SELECT source_file, line_no, feed,
           CASE WHEN NOT obj THEN 'not_json'
                WHEN feed = 'transactions' THEN {_line_checks(TXN_JSON_FIELDS, 'transaction_id')}
                ELSE {_line_checks(INV_JSON_FIELDS, 'inventory_id')} END AS reason
    FROM (SELECT * REPLACE (CASE WHEN obj THEN line ELSE '{{}}' END AS line) FROM l) x
)
SELECT * FROM r WHERE reason IS NOT NULL
"""




# -- generation cursor -------------------------------------------------------------

GEN_RESUME_SQL = f"""
WITH t AS (
    SELECT max(CASE WHEN regexp_full_match(transaction_id, 'T[0-9]+')
                    THEN TRY_CAST(substr(transaction_id, 2) AS BIGINT) END) AS n,
           max({ts('timestamp')}) AS last
    FROM txns
),
i AS (
    SELECT max(CASE WHEN regexp_full_match(inventory_id, 'IN[0-9]+')
                    THEN TRY_CAST(substr(inventory_id, 3) AS BIGINT) END) AS n
    FROM inventories
)
SELECT CAST(coalesce(t.n + 1, c.transaction_id) AS BIGINT) AS transaction_id,
       CAST(coalesce(i.n + 1, c.inventory_id) AS BIGINT) AS inventory_id,
       coalesce(strftime(t.last, '%Y-%m-%d %H:%M:%S'), c.last_update) AS last_update
FROM t, i, gen_cursor c
"""

PERIOD_ROW_COUNT_SQL = (
    "WITH q AS (" + REPORT_QUANTITY_CHANGE_SQL + "), t AS (" + REPORT_TOP_CATEGORIES_SQL
    + "), r AS (" + REPORT_REVENUE_TREND_SQL + """)
SELECT 'quantity_change' AS panel, count(*) AS row_count FROM q
UNION ALL SELECT 'top_categories', count(*) FROM t
UNION ALL SELECT 'revenue_trend', count(*) FROM r
"""
)

SORT_MONTHS_SQL = (
    SALES_CTE
    + "SELECT DISTINCT month_name, month FROM enriched WHERE month_name IS NOT NULL"
)


# -- envelopes, strict loads and message checks -------------------------------------

def _encode_sql(table: str, fields: list[tuple[str, str]]) -> str:
    """Envelope of every row: key, event time, map text and attributes."""
    texts = []
    for name, kind in fields:
        if name == "timestamp":
            texts.append(f"strftime({ts('timestamp')}, '%Y-%m-%d %H:%M:%S') AS t_{name}")
        elif kind == "int":
            texts.append(f"CAST({name} AS VARCHAR) AS t_{name}")
        else:
            texts.append(f"{name} AS t_{name}")
    body = " || ', ' || ".join(f"'{n} -> ' || coalesce(t_{n}, 'null')" for n, _ in fields)
    attrs = ", ".join(
        f"'{'event_timestamp' if n == 'timestamp' else n}': [encode(t_{n})]" for n, _ in fields
    )
    id_col = fields[0][0]
    return f"""
WITH t AS (SELECT {ts('timestamp')} AS ts, {', '.join(texts)} FROM {table})
SELECT ts AS event_timestamp, encode(t_{id_col}) AS key,
       encode('{{' || {body} || '}}') AS data,
       MAP {{{attrs}}} AS attributes
FROM t
"""


ENCODE_TRANSACTIONS_SQL = _encode_sql("txns", TXN_JSON_FIELDS)
ENCODE_INVENTORIES_SQL = _encode_sql("inventories", INV_JSON_FIELDS)


def _json_value(field: str, kind: str) -> str:
    t = f"json_type(line, '$.{field}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(line, '$.{field}') END"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(line, '$.{field}') AS INTEGER) END"
    )


SCAN_NDJSON_TYPED_SQL = f"""
WITH l AS (
    SELECT source_file, line_no, line,
           coalesce(json_valid(line)
                    AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS obj
    FROM feed_lines
    WHERE feed = 'transactions' AND NOT regexp_full_match(line, '\\s*')
),
c AS (
    SELECT source_file, line_no, obj, CASE WHEN obj THEN line ELSE '{{}}' END AS line FROM l
),
g AS (
    SELECT *, obj AND {' AND '.join(_json_kind_ok(f, k) for f, k in TXN_JSON_FIELDS)} AS good FROM c
),
bad_files AS (SELECT DISTINCT source_file FROM g WHERE NOT good)
SELECT source_file, line_no,
       {', '.join(f"{_json_value(f, k)} AS {f}" for f, k in TXN_JSON_FIELDS)}
FROM g WHERE source_file NOT IN (SELECT source_file FROM bad_files)
"""


def _message_reason(id_col: str, fields: list[tuple[str, str]]) -> str:
    idv = f"attributes['{id_col}']"
    missing_field = " OR ".join(
        f"attributes['{'event_timestamp' if n == 'timestamp' else n}'] IS NULL "
        f"OR len(attributes['{'event_timestamp' if n == 'timestamp' else n}']) = 0"
        for n, _ in fields if n != id_col
    )
    bad_number = " OR ".join(
        f"coalesce(NOT regexp_full_match(decode(attributes['{n}'][1]), '-?[0-9]+([.][0-9]+)?'), false)"
        for n, k in fields if k == "int"
    )
    time_text = "decode(attributes['event_timestamp'][1])"
    return f"""CASE
        WHEN {idv} IS NULL OR len({idv}) = 0 OR {idv}[1] IS NULL THEN 'missing_id'
        WHEN {missing_field} THEN 'missing_field'
        WHEN {bad_number} THEN 'bad_number'
        WHEN {time_text} IS NOT NULL AND {ts(time_text)} IS NULL THEN 'bad_time'
    END"""


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH r AS (
    SELECT message_seq, topic,
           CASE WHEN topic = 'transactions' THEN {_message_reason('transaction_id', TXN_JSON_FIELDS)}
                WHEN topic = 'inventories' THEN {_message_reason('inventory_id', INV_JSON_FIELDS)}
           END AS reason
    FROM topic_messages
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
