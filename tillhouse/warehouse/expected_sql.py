"""DuckDB reference queries that define the expected output of the warehouse jobs, independently of the Spark code."""

from tillhouse.quality.expected_sql import (
    ARRIVAL_ORDER,
    FEED_ROWS,
    LATEST_FIRST,
    folded,
    as_money,
    upper,
)

# Sentinel batch number meaning "before the first batch".
_OPENING_BATCH_NO = "(-9999999999)"
_INITIAL_WATERMARK = "TIMESTAMP '2000-01-01'"
_OPEN_END = "'9999-12-31 00:00:00'"


def latest_per_batch_sql(table: str, key: str) -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}, batch_no ORDER BY {LATEST_FIRST}) = 1)"


def validity_columns_sql(order_by: str) -> str:
    """Return SQL for the ``valid_from``, ``valid_to`` and ``is_current`` columns of an SCD type 2 table."""
    next_valid_from = (
        f"lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY {order_by})"
    )
    return f"""strftime(loaded_at, '%Y-%m-%d %H:%M:%S') AS valid_from,
        coalesce(strftime({next_valid_from}, '%Y-%m-%d %H:%M:%S'), {_OPEN_END}) AS valid_to,
        {next_valid_from} IS NULL AS is_current"""


def _keys(
    existing_table: str, incoming_table: str, business_key: str, surrogate_key: str
) -> str:
    return f"""
    SELECT {business_key}, {surrogate_key}, {_OPENING_BATCH_NO} AS since FROM {existing_table}
    UNION ALL
    SELECT {business_key},
           (SELECT coalesce(max({surrogate_key}), 0) FROM {existing_table}) + row_number() OVER (ORDER BY min(batch_no), {business_key}),
           min(batch_no)
    FROM {incoming_table} ANTI JOIN {existing_table} USING ({business_key}) GROUP BY {business_key}"""


WAREHOUSE_TABLES = f"""
{FEED_ROWS},
sent_categories AS (
    FROM (SELECT {ARRIVAL_ORDER}, {folded("category")} AS category FROM staged_products) WHERE category <> ''
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY {ARRIVAL_ORDER}) = 1
),
category_keys AS ({_keys("dw_categories", "sent_categories", "category", "category_key")}),
customer_keys AS ({_keys("dw_customers", "staged_customers", "customer_id", "customer_key")}),
product_keys AS ({_keys("dw_products", "staged_products", "product_id", "product_key")}),
dim_category AS (
    FROM dw_categories
    UNION ALL
    SELECT category_key, category, 'Categoría importada desde staging', loaded_at
    FROM sent_categories JOIN category_keys USING (category) WHERE since > {_OPENING_BATCH_NO}
),
customer_steps AS (
    SELECT *, [full_name, {upper("email")}, {upper("phone")}, city, country, segment] AS compared
    FROM (SELECT * EXCLUDE (customer_key), {_OPENING_BATCH_NO} AS batch_no FROM dw_customers
          UNION ALL BY NAME
          SELECT *, loaded_at::DATE AS registered_on, true AS is_active
          FROM {latest_per_batch_sql("clean_customers", "customer_id")})
),
customer_changes AS (
    FROM customer_steps
    QUALIFY compared IS DISTINCT FROM lag(compared) OVER (PARTITION BY customer_id ORDER BY batch_no)
),
dim_customer AS (
    SELECT customer_key, customer_id, full_name, email, phone, city, country, segment,
           first_value(c.registered_on) OVER steps AS registered_on, first_value(c.is_active) OVER steps AS is_active,
           loaded_at
    FROM customer_changes c JOIN customer_keys USING (customer_id)
    WINDOW steps AS (PARTITION BY customer_id ORDER BY batch_no)
    QUALIFY lead(batch_no) OVER steps IS NULL
),
product_changes AS (
    FROM (SELECT * EXCLUDE (product_key), {_OPENING_BATCH_NO} AS batch_no FROM dw_products
          UNION ALL BY NAME
          SELECT *, 'ACTIVO' AS product_state FROM {latest_per_batch_sql("clean_products", "product_id")})
    QUALIFY (product_name, category, price)
            IS DISTINCT FROM lag((product_name, category, price)) OVER (PARTITION BY product_id ORDER BY batch_no)
),
dim_product AS (
    SELECT product_key, product_id, product_name, category, price,
           first_value(p.product_state) OVER steps AS product_state, loaded_at
    FROM product_changes p JOIN product_keys USING (product_id)
    WINDOW steps AS (PARTITION BY product_id ORDER BY batch_no)
    QUALIFY lead(batch_no) OVER steps IS NULL
),
dated_orders AS (FROM staged_orders WHERE order_day IS NOT NULL),
headers AS {latest_per_batch_sql("dated_orders", "order_id")},
matched_lines AS (
    SELECT l.load_id, l.batch_no, l.order_id, h.customer_id, l.product_id, p.category, ck.customer_key,
           pk.product_key, gk.category_key, (h.order_day - DATE '2022-12-31')::INTEGER AS date_key, l.quantity,
           coalesce(l.unit_price, l.per_unit)::DECIMAL(12,2) AS unit_price, l.total_price AS line_total, h.status,
           CASE WHEN sent.order_id IS NULL THEN 'no_header'
                WHEN h.order_id IS NULL THEN 'bad_date'
                WHEN year(h.order_day) NOT BETWEEN 2023 AND 2026 THEN 'outside_calendar'
                WHEN ck.customer_key IS NULL THEN 'no_customer'
                WHEN pk.product_key IS NULL THEN 'no_product'
                WHEN gk.category_key IS NULL THEN 'no_category' END AS fault
    FROM staged_lines l
    ASOF LEFT JOIN product_changes p ON p.product_id = l.product_id AND l.batch_no >= p.batch_no
    LEFT JOIN (SELECT DISTINCT order_id, batch_no FROM staged_orders) sent
           ON sent.order_id = l.order_id AND sent.batch_no = l.batch_no
    LEFT JOIN headers h ON h.order_id = l.order_id AND h.batch_no = l.batch_no
    LEFT JOIN customer_keys ck ON ck.customer_id = h.customer_id AND ck.since <= l.batch_no
    LEFT JOIN product_keys pk ON pk.product_id = l.product_id AND pk.since <= l.batch_no
    LEFT JOIN category_keys gk ON gk.category = p.category AND gk.since <= l.batch_no
),
decided_lines AS (
    SELECT m.*, coalesce(fault, CASE
               WHEN sold_before OR batch_no > min(batch_no) FILTER (fault IS NULL)
                                              OVER (PARTITION BY m.order_id, product_id)
               THEN 'already_loaded' END) AS reason
    FROM matched_lines m
    LEFT JOIN (SELECT DISTINCT order_id, product_key, true AS sold_before FROM dw_sales) USING (order_id, product_key)
),
added_sales AS (SELECT * EXCLUDE (batch_no, fault, reason) FROM decided_lines WHERE reason IS NULL),
fact_sales AS (FROM dw_sales UNION ALL BY NAME FROM added_sales),
header_steps AS (
    SELECT *, lag(status_key) OVER (PARTITION BY order_id ORDER BY batch_no) AS old_status_key FROM headers
),
keyed_orders AS (
    SELECT row_number() OVER (ORDER BY min(batch_no), order_id) AS order_key, order_id,
           arg_min(customer_id, batch_no) AS customer_id, arg_min(order_day, batch_no) AS order_date,
           arg_max(status_key, batch_no) AS status_key, min(batch_no) AS first_batch,
           arg_max(loaded_at, batch_no) AS loaded_at
    FROM header_steps WHERE status_key IS DISTINCT FROM old_status_key GROUP BY order_id
),
first_sent_lines AS (
    FROM staged_lines QUALIFY batch_no = min(batch_no) OVER (PARTITION BY order_id, product_id, quantity, total_price)
),
fact_orders AS (
    SELECT order_key, order_id, customer_id, order_date, status_key,
           (SELECT {as_money("sum(total_price)")} FROM first_sent_lines l
            WHERE l.order_id = o.order_id AND l.batch_no <= o.first_batch) AS order_total,
           first_batch, loaded_at
    FROM keyed_orders o
),
fact_order_lines AS (
    SELECT load_id, order_key, order_id, product_id, quantity, per_unit AS unit_price, total_price AS line_total,
           greatest(batch_no, first_batch) AS loaded_batch
    FROM first_sent_lines JOIN keyed_orders USING (order_id)
),
staged_times AS (
    SELECT 'customer_feed' AS feed, batch_no, loaded_at FROM staged_customers
    UNION ALL SELECT 'product_feed', batch_no, loaded_at FROM staged_products
    UNION ALL SELECT 'order_feed', batch_no, loaded_at FROM staged_orders
    UNION ALL SELECT 'order_line_feed', batch_no, loaded_at FROM staged_lines
),
marks AS (
    SELECT feed, batch_no, greatest({_INITIAL_WATERMARK}, max(max(loaded_at)) OVER (
               PARTITION BY feed ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark_before
    FROM staged_times GROUP BY feed, batch_no
),
seen_versions AS (
    SELECT v.*, [first_name, last_name, email, city, country] AS tracked
    FROM clean_versions v JOIN marks USING (batch_no) WHERE feed = 'customer_feed' AND loaded_at > mark_before
),
history_candidates AS (
    SELECT *, lag(tracked) OVER (PARTITION BY customer_id ORDER BY batch_no) AS before
    FROM {latest_per_batch_sql("seen_versions", "customer_id")}
),
history_versions AS (FROM history_candidates WHERE tracked IS DISTINCT FROM before)"""

STAGING_APPEND = f"""
WITH {WAREHOUSE_TABLES},
verdicts AS (
    SELECT 'customer_feed' AS feed, batch_no, failed FROM checked_customers
    UNION ALL SELECT 'product_feed', batch_no, failed FROM checked_products
    UNION ALL SELECT 'order_feed', batch_no, failed FROM checked_orders
    UNION ALL SELECT 'order_line_feed', batch_no, failed FROM checked_lines
)
SELECT feed, batch_no, rows_read, rows_invalid, rows_read - rows_invalid - coalesce(staged, 0) AS rows_too_long,
       coalesce(staged, 0) AS rows_staged, last_loaded_at
FROM (SELECT feed, batch_no, count(*) AS rows_read, count(*) FILTER (failed <> '') AS rows_invalid
      FROM verdicts GROUP BY ALL)
LEFT JOIN (SELECT feed, batch_no, count(*) AS staged, max(loaded_at) AS last_loaded_at FROM staged_times GROUP BY ALL)
USING (feed, batch_no)
"""

DIM_DATE_LOAD = """
WITH days AS (SELECT range::DATE AS date FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY)),
dim_date AS (
    SELECT (row_number() OVER (ORDER BY date))::INTEGER AS date_key, date, year(date)::INTEGER AS year,
           month(date)::INTEGER AS month, monthname(date) AS month_name, quarter(date)::INTEGER AS quarter,
           day(date)::INTEGER AS day, (dayofweek(date) + 1)::INTEGER AS weekday, dayname(date) AS day_name,
           (count(*) FILTER (dayofweek(date) = 0 OR dayofyear(date) = 1)
                OVER (PARTITION BY year(date) ORDER BY date))::INTEGER AS week,
           isodow(date) > 5 AS is_weekend
    FROM days
)
SELECT d.*, count(sale_key) AS line_count FROM dim_date d LEFT JOIN dw_sales USING (date_key) GROUP BY ALL
"""

DIM_ORDER_STATUS_MERGE = f"""
WITH {FEED_ROWS}
SELECT status_key, c.status, count(load_id) AS order_rows
FROM (VALUES (1, 'UNKNOWN'), (2, 'PENDING'), (3, 'SHIPPED'), (4, 'DELIVERED'), (5, 'CANCELLED')) c (status_key, status)
LEFT JOIN staged_orders USING (status_key) GROUP BY ALL
"""

DIM_CATEGORY_LOAD = f"WITH {WAREHOUSE_TABLES} FROM dim_category"

DIM_CUSTOMER_SCD1 = f"WITH {WAREHOUSE_TABLES} FROM dim_customer"

DIM_PRODUCT_SCD1 = f"WITH {WAREHOUSE_TABLES} FROM dim_product"

CHANGED_PRODUCTS = f"""
WITH {FEED_ROWS}
SELECT product_id, load_id, o.product_name AS old_name, n.product_name AS new_name, o.category AS old_category,
       n.category AS new_category, o.price AS old_price, n.price AS new_price
FROM (FROM clean_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {LATEST_FIRST}) = 1) n
JOIN dw_products o USING (product_id)
WHERE old_name <> new_name OR old_category <> new_category OR old_price <> new_price
"""

ASSIGN_SURROGATE_KEYS = f"""
WITH {WAREHOUSE_TABLES}
SELECT customer_id, customer_key, nullif(since, {_OPENING_BATCH_NO})::INTEGER AS first_batch FROM customer_keys
"""

FACT_SALES_LOAD = f"WITH {WAREHOUSE_TABLES} FROM added_sales"

FACT_SALES_REJECTS = f"""
WITH {WAREHOUSE_TABLES}
SELECT load_id, batch_no, order_id, product_id, line_total, reason FROM decided_lines WHERE reason IS NOT NULL
"""

FACT_ORDERS_LOAD = f"WITH {WAREHOUSE_TABLES} FROM fact_orders"

FACT_ORDER_LINES_LOAD = f"WITH {WAREHOUSE_TABLES} FROM fact_order_lines"

WAITING_ORDER_LINES = f"""
WITH {WAREHOUSE_TABLES}
SELECT load_id, order_id, product_id, quantity, total_price AS line_total
FROM first_sent_lines ANTI JOIN headers USING (order_id)
"""

FACT_BILLING_LOAD = f"""
WITH {WAREHOUSE_TABLES}
SELECT order_key AS billing_key, order_id, order_total AS billed_total, first_batch AS billed_batch FROM fact_orders
"""

ORDER_STATUS_CHANGES = f"""
WITH {WAREHOUSE_TABLES}
SELECT order_id, batch_no, old_status_key, status_key AS new_status_key, loaded_at AS changed_at
FROM header_steps WHERE status_key <> old_status_key
"""

CUSTOMER_HISTORY_LOAD = f"""
WITH {WAREHOUSE_TABLES}
SELECT row_number() OVER (ORDER BY batch_no, customer_id) AS version_key, customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY batch_no))::INTEGER AS version_no,
       first_name, last_name, email, city, country, segment, {validity_columns_sql("batch_no")}
FROM history_versions
"""

HISTORY_LOAD_METRICS = f"""
WITH {WAREHOUSE_TABLES},
entries AS (
    SELECT batch_no, 'read' AS entry FROM customer_feed
    UNION ALL SELECT batch_no, 'staged' FROM staged_customers
    UNION ALL SELECT batch_no, 'seen' FROM seen_versions
    UNION ALL SELECT batch_no, if(before IS NULL, 'inserted', if(before = tracked, 'skipped', 'updated'))
              FROM history_candidates
)
SELECT batch_no, count(*) FILTER (entry = 'read') AS rows_read,
       rows_read - count(*) FILTER (entry = 'staged') AS rows_rejected,
       count(*) FILTER (entry = 'staged') - count(*) FILTER (entry = 'seen') AS rows_missed,
       count(*) FILTER (entry = 'inserted') AS inserted, count(*) FILTER (entry = 'updated') AS updated,
       count(*) FILTER (entry = 'skipped') AS skipped
FROM entries GROUP BY batch_no
"""

LATEST_AFTER_WATERMARK = f"""
WITH {FEED_ROWS}
SELECT customer_id, load_id, loaded_at, first_name, last_name, email, city, country, segment,
       count(*) OVER (PARTITION BY customer_id) AS rows_seen
FROM staged_customers WHERE loaded_at > TIMESTAMP '2026-04-01 02:20:00'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, load_id DESC) = 1
"""

ADVANCE_WATERMARKS = f"""
WITH {WAREHOUSE_TABLES}
SELECT feed, batch_no, mark_before, greatest(mark_before, max(loaded_at)) AS mark_after,
       count(*) FILTER (loaded_at > mark_before) AS rows_seen, count(*) FILTER (loaded_at <= mark_before) AS rows_missed
FROM staged_times JOIN marks USING (feed, batch_no) GROUP BY feed, batch_no, mark_before
"""
