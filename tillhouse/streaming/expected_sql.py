"""DuckDB batch queries that define the expected final output of each stream."""

from tillhouse.quality.expected_sql import FEED_ROWS, LATEST_FIRST
from tillhouse.reports.expected_sql import FACTS, MEASURES
from tillhouse.warehouse.expected_sql import WAREHOUSE_TABLES, validity_columns_sql

STREAM_STAGE_LINES = f"""
WITH {FEED_ROWS}
SELECT batch_no, if(failed = '', 'staged', split_part(failed, ',', 1)) AS outcome, count(*) AS row_count,
       (sum(total_price) FILTER (failed = ''))::DECIMAL(22,2) AS amount
FROM checked_lines GROUP BY ALL
"""

STREAM_NEW_LINES = f"""
WITH {FEED_ROWS} SELECT DISTINCT order_id, product_id, quantity, total_price AS line_total FROM staged_lines
"""

STREAM_LINES_TO_ORDERS = f"""
WITH {FEED_ROWS}
SELECT l.load_id AS line_load_id, o.load_id AS order_load_id, order_id, customer_id, order_day AS order_date,
       status_key, product_id, quantity, total_price AS line_total
FROM staged_lines l JOIN staged_orders o USING (order_id)
WHERE order_day IS NOT NULL AND l.loaded_at BETWEEN o.loaded_at - INTERVAL 30 DAY AND o.loaded_at + INTERVAL 30 DAY
"""

STREAM_ORDER_STATUS = f"""
WITH {FEED_ROWS}
SELECT order_id, status_key, loaded_at AS updated_at, count(*) OVER sent AS sendings,
       bool_or(status_key = 5) OVER sent AS ever_cancelled
FROM staged_orders WINDOW sent AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_FIRST}) = 1
"""

STREAM_DAILY_REVENUE = (
    f"WITH {FACTS} SELECT sale_date, category, {MEASURES} FROM facts GROUP BY ALL"
)

# The expected surrogate keys assume that all input arrives in a single micro-batch.
STREAM_CUSTOMER_UPSERT = f"""
WITH {WAREHOUSE_TABLES},
latest AS (FROM clean_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_FIRST}) = 1)
SELECT customer_key, customer_id, full_name, email, phone, city, country, segment, load_id AS last_load_id
FROM latest JOIN customer_keys USING (customer_id)
UNION ALL
SELECT customer_key, customer_id, full_name, email, phone, city, country, segment, NULL
FROM dw_customers ANTI JOIN latest USING (customer_id)
"""

STREAM_CUSTOMER_HISTORY = f"""
WITH {FEED_ROWS},
openers AS (
    SELECT *, [first_name, last_name, email, city, country] AS tracked FROM clean_versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY loaded_at, load_id)
)
SELECT load_id, customer_id, first_name, last_name, email, city, country, segment, {validity_columns_sql("loaded_at, load_id")}
FROM openers
"""
