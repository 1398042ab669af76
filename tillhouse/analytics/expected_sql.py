"""Brute-force DuckDB reference queries for the exact analyses. The models are tested on accuracy instead."""

from tillhouse.quality.expected_sql import folded

_ITEMS_CTE = """
items AS (SELECT DISTINCT order_id, product_key FROM dw_sales),
all_orders AS (SELECT count(DISTINCT order_id) AS total FROM items)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_ITEMS_CTE},
popularity AS (SELECT product_key, count(*) AS orders FROM items GROUP BY ALL),
pairs AS (
    SELECT a.product_key, b.product_key AS partner_key, count(*) AS shared_orders
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_key <> b.product_key
    GROUP BY ALL HAVING shared_orders >= 2
)
SELECT p.product_key,
       (row_number() OVER (PARTITION BY p.product_key ORDER BY shared_orders DESC, partner_key))::INTEGER AS rank,
       partner_key, shared_orders, shared_orders / own.orders AS confidence, confidence / (other.orders / total) AS lift
FROM all_orders, pairs p
JOIN popularity own ON own.product_key = p.product_key
JOIN popularity other ON other.product_key = partner_key
QUALIFY rank <= 5
"""


def _extend_itemsets_sql(itemsets_cte: str) -> str:
    return f"""
    SELECT order_id, list_append(s.products, i.product_key) AS products
    FROM {itemsets_cte} s JOIN singles i USING (order_id), all_orders WHERE i.product_key > s.products[-1]
    QUALIFY count(*) OVER (PARTITION BY s.products, i.product_key) >= greatest(5, total * 0.0005)"""


FREQUENT_PRODUCT_SETS = f"""
WITH {_ITEMS_CTE},
singles AS (
    SELECT order_id, product_key, [product_key] AS products FROM items, all_orders
    QUALIFY count(*) OVER (PARTITION BY product_key) >= greatest(5, total * 0.0005)
),
twos AS ({_extend_itemsets_sql("singles")}), threes AS ({_extend_itemsets_sql("twos")}), fours AS ({_extend_itemsets_sql("threes")})
SELECT array_to_string(products, ',') AS product_keys, len(products)::INTEGER AS set_size, count(*) AS order_count,
       count(*) / total AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours), all_orders GROUP BY products, total
"""

DUPLICATE_CUSTOMER_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, contact) AS lowest
    FROM (SELECT customer_id, unnest(['email', 'phone']) AS kind,
                 unnest([{folded("email")}, {folded("phone")}]) AS contact FROM dw_customers)
    WHERE contact NOT IN ('', 'N/A')
),
links AS (SELECT customer_id AS a, lowest AS b FROM contacts UNION SELECT lowest, customer_id FROM contacts),
reached (start, customer_id) AS (
    SELECT customer_id, customer_id FROM dw_customers ANTI JOIN links ON a = customer_id AND b < a
    UNION
    SELECT start, b FROM reached JOIN links ON a = customer_id WHERE b > start
)
SELECT customer_id, min(start) AS group_id, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached GROUP BY customer_id
"""
