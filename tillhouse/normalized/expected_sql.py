"""DuckDB reference queries for the expected results of the normalised store loads, independent of the Spark code."""

from tillhouse.quality.expected_sql import (
    ARRIVAL_ORDER,
    FEED_ROWS,
    folded,
    as_money,
    trim_spaces,
    upper,
)


def table_totals_sql(
    table: str, amount_column: str | None = None, name: str | None = None
) -> str:
    """Build a query that returns one row with ``table_name``, ``row_count`` and ``amount``."""
    total = (
        as_money(f"sum({amount_column})") if amount_column else "NULL::DECIMAL(22,2)"
    )
    return f"SELECT '{name or table}' AS table_name, count(*) AS row_count, {total} AS amount FROM {table}"


def _with_reject_reason(checks_sql: str, key: str) -> str:
    return f"""SELECT *, coalesce(fault, CASE WHEN row_number() OVER (PARTITION BY {key}, fault ORDER BY {ARRIVAL_ORDER}) > 1
                                         THEN 'duplicate' END) AS reason FROM ({checks_sql})"""


_CUSTOMER_CHECKS = """
    SELECT *, CASE WHEN length(phone) > 50 OR load_id NOT IN (SELECT load_id FROM staged_customers)
                   THEN 'too_long' END AS fault
    FROM valid_customers"""
_PRODUCT_CHECKS = f"""
    SELECT *, CASE WHEN length(product_name) > 200 OR length({trim_spaces("category")}) > 100 THEN 'too_long'
                   WHEN {trim_spaces("category")} = '' THEN 'no_category' END AS fault
    FROM valid_products"""
_ORDER_CHECKS = """
    SELECT o.*, CASE WHEN length(status) > 50 THEN 'too_long' WHEN order_day IS NULL THEN 'bad_date'
                     WHEN c.customer_id IS NULL THEN 'no_customer' END AS fault
    FROM valid_orders o LEFT JOIN store_customers c ON c.customer_id = o.customer_id AND c.batch_no <= o.batch_no"""
_LINE_CHECKS = """
    SELECT l.*, CASE WHEN per_unit >= 100000000 THEN 'out_of_range' WHEN o.order_id IS NULL THEN 'no_order'
                     WHEN p.product_id IS NULL THEN 'no_product' END AS fault
    FROM staged_lines l
    LEFT JOIN store_orders o ON o.order_id = l.order_id AND o.batch_no <= l.batch_no
    LEFT JOIN store_products p ON p.product_id = l.product_id AND p.batch_no <= l.batch_no"""

STORE_TABLES = f"""
offered_customers AS ({_with_reject_reason(_CUSTOMER_CHECKS, "customer_id")}),
store_customers AS (
    SELECT customer_id, first_name, last_name, email, phone, city, country, coalesce(segment, 'General') AS segment,
           loaded_at AS registered_at, true AS is_active, batch_no
    FROM offered_customers WHERE reason IS NULL
),
store_categories AS (
    SELECT row_number() OVER (ORDER BY {ARRIVAL_ORDER}) AS category_id, spelling AS category, loaded_at AS created_at
    FROM (SELECT {ARRIVAL_ORDER}, {trim_spaces("category")} AS spelling FROM valid_products
          WHERE length(spelling) BETWEEN 1 AND 100
          QUALIFY row_number() OVER (PARTITION BY {upper("spelling")} ORDER BY {ARRIVAL_ORDER}) = 1)
),
offered_products AS ({_with_reject_reason(_PRODUCT_CHECKS, "product_id")}),
store_products AS (
    SELECT product_id, product_name, category_id, c.category, price, stock, 'Activo' AS product_state,
           loaded_at AS created_at, batch_no
    FROM offered_products p JOIN store_categories c ON {upper("c.category")} = {folded("p.category")}
    WHERE reason IS NULL
),
offered_orders AS ({_with_reject_reason(_ORDER_CHECKS, "order_id")}),
store_orders AS (
    SELECT order_id, customer_id, order_day AS order_date, status, loaded_at, batch_no
    FROM offered_orders WHERE reason IS NULL
),
offered_lines AS ({_with_reject_reason(_LINE_CHECKS, "order_id, product_id")}),
store_order_lines AS (
    SELECT order_id, product_id, quantity, TRY_CAST(per_unit AS DECIMAL(10,2)) AS unit_price,
           total_price AS line_total, batch_no
    FROM offered_lines WHERE reason IS NULL
)"""

STORE_TOTALS = " UNION ALL ".join(
    [
        table_totals_sql("store_categories"),
        table_totals_sql("store_customers"),
        table_totals_sql("store_products", "price"),
        table_totals_sql("store_orders"),
        table_totals_sql("store_order_lines", "line_total"),
    ]
)

NORMALIZED_STORE_LOAD = f"WITH {FEED_ROWS}, {STORE_TABLES} {STORE_TOTALS}"

STORE_CUSTOMERS = f"WITH {FEED_ROWS}, {STORE_TABLES} FROM store_customers"

STORE_CATEGORIES = f"WITH {FEED_ROWS}, {STORE_TABLES} FROM store_categories"

STORE_PRODUCTS = f"WITH {FEED_ROWS}, {STORE_TABLES} FROM store_products"

STORE_ORDERS = f"WITH {FEED_ROWS}, {STORE_TABLES} FROM store_orders"

STORE_ORDER_LINES = f"WITH {FEED_ROWS}, {STORE_TABLES} FROM store_order_lines"

STORE_REFUSALS = f"""
WITH {FEED_ROWS}, {STORE_TABLES}
FROM (SELECT 'customer_feed' AS feed, load_id, batch_no, reason FROM offered_customers
      UNION ALL SELECT 'product_feed', load_id, batch_no, reason FROM offered_products
      UNION ALL SELECT 'order_feed', load_id, batch_no, reason FROM offered_orders
      UNION ALL SELECT 'order_line_feed', load_id, batch_no, reason FROM offered_lines)
WHERE reason IS NOT NULL
"""
