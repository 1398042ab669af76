"""DuckDB reference queries that define the export jobs' expected output independently of the Spark code."""

from tillhouse.quality.expected_sql import FEED_ROWS

JSON_EXPORT = f"""
WITH {FEED_ROWS}
SELECT customer_id, first_name, last_name, email, phone, city, country, segment FROM valid_customers
"""

CSV_EXPORT = f"WITH {FEED_ROWS} SELECT product_id, product_name, category, price, stock FROM valid_products"

GROUPED_JSON_EXPORT = rf"""
WITH {FEED_ROWS}
SELECT 'csv_' || coalesce(translate(segment, '/\', '__'), 'unknown') AS output_name, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers
FROM staged_customers GROUP BY ALL
"""

DATABASE_TABLE_SINK = f"""
WITH {FEED_ROWS}
SELECT load_id, order_id, customer_id, order_day AS order_date, status
FROM valid_orders WHERE order_day IS NOT NULL AND length(status) <= 50
"""
