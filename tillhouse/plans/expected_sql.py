"""DuckDB reference queries for the expected results of the end-to-end jobs, independent of the Spark code."""

from tillhouse.normalized.expected_sql import (
    STORE_TABLES,
    STORE_TOTALS,
    table_totals_sql,
)
from tillhouse.quality.expected_sql import (
    FEED_ROWS,
    folded,
    as_money,
    default_if_empty,
    upper,
)
from tillhouse.sources.expected_sql import API_RECORDS, STAGED_COLUMNS_SQL, CSV_RECORDS
from tillhouse.warehouse.expected_sql import WAREHOUSE_TABLES

_STAR_TOTALS = " UNION ALL ".join(
    [
        table_totals_sql(
            "range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY)",
            name="dim_date",
        ),
        table_totals_sql("range(5)", name="dim_order_status"),
        table_totals_sql("dim_category"),
        table_totals_sql("dim_customer"),
        table_totals_sql("dim_product"),
        table_totals_sql("fact_sales", "line_total"),
        table_totals_sql("fact_orders", "order_total"),
        table_totals_sql("fact_order_lines", "line_total"),
        table_totals_sql("fact_orders", "order_total", name="fact_billing"),
    ]
)

WAREHOUSE_LOAD = f"WITH {WAREHOUSE_TABLES} {_STAR_TOTALS}"

ETL_RUN = f"""
WITH {WAREHOUSE_TABLES}, {STORE_TABLES}, {API_RECORDS}, api_export AS (FROM api_records WHERE failed = '')
{STORE_TOTALS} UNION ALL {_STAR_TOTALS}
UNION ALL {table_totals_sql("history_versions", name="dim_customer_history")} UNION ALL {table_totals_sql("api_export")}
"""


def _feed_outcomes(feed: str, cte_suffix: str) -> str:
    return f"""
    SELECT 'staging' AS step, '{feed}' AS feed,
           CASE WHEN failed <> '' THEN 'invalid'
                WHEN load_id IN (SELECT load_id FROM staged_{cte_suffix}) THEN 'staged' ELSE 'too_long' END AS outcome
    FROM checked_{cte_suffix}
    UNION ALL
    SELECT 'normalized', '{feed}', if(reason IS NULL, 'inserted', if(reason = 'duplicate', 'skipped', 'refused'))
    FROM offered_{cte_suffix}"""


LOAD_METRICS = f"""
WITH {WAREHOUSE_TABLES}, {STORE_TABLES},
outcomes AS (
    {_feed_outcomes("customer_feed", "customers")} UNION ALL {_feed_outcomes("product_feed", "products")}
    UNION ALL {_feed_outcomes("order_feed", "orders")} UNION ALL {_feed_outcomes("order_line_feed", "lines")}
    UNION ALL SELECT 'sales', 'order_line_feed', coalesce(reason, 'inserted') FROM decided_lines
    UNION ALL
    SELECT 'history', 'customer_feed', if(before IS NULL, 'inserted', if(before = tracked, 'skipped', 'updated'))
    FROM history_candidates
)
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
"""

# A load leaves no key violations, so only the counts of checked rows need to be computed.
WAREHOUSE_KEY_CHECK = f"""
SELECT table_name, unnest(column_names) AS column_name, rule, row_count, 0::BIGINT AS violations
FROM ({WAREHOUSE_LOAD}) JOIN (VALUES
    ('dim_date', 'unique', ['date_key']), ('dim_order_status', 'unique', ['status_key']),
    ('dim_category', 'unique', ['category_key']), ('dim_customer', 'unique', ['customer_key']),
    ('dim_product', 'unique', ['product_key']), ('fact_sales', 'unique', ['sale_key']),
    ('fact_orders', 'unique', ['order_key']), ('fact_billing', 'unique', ['billing_key']),
    ('fact_sales', 'parent', ['date_key', 'category_key', 'customer_key', 'product_key']),
    ('fact_orders', 'parent', ['status_key']), ('fact_order_lines', 'parent', ['order_key']),
    ('fact_billing', 'parent', ['order_key'])
) rules (table_name, rule, column_names) USING (table_name)
"""

BILLING_RECONCILIATION = f"""
WITH {WAREHOUSE_TABLES}
SELECT order_id, status_key, order_total AS billed_total, {as_money("l.total")} AS lines_total,
       {as_money("s.total")} AS sales_total, {as_money("lines_total - billed_total")} AS unbilled
FROM fact_orders
LEFT JOIN (SELECT order_id, sum(line_total) AS total FROM fact_order_lines GROUP BY ALL) l USING (order_id)
LEFT JOIN (SELECT order_id, sum(line_total) AS total FROM fact_sales GROUP BY ALL) s USING (order_id)
WHERE billed_total <> lines_total OR billed_total <> sales_total
"""

CSV_INGEST = f"""
WITH {CSV_RECORDS}
SELECT file_id, file_name, file_state, route,
       (SELECT count(*) FROM csv_records r WHERE r.file_id = f.file_id) AS rows_read,
       (SELECT count(*) FROM valid_records r WHERE r.file_id = f.file_id) AS rows_valid,
       (SELECT count(*) FROM csv_records r ANTI JOIN valid_records USING (file_id, record_no)
        WHERE r.file_id = f.file_id) AS rows_invalid,
       (SELECT count(*) FROM routed_records r WHERE r.file_id = f.file_id) AS rows_staged
FROM files f
"""

CSV_FILES_TO_WAREHOUSE = f"""
WITH {CSV_RECORDS},
delivery AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS load_id, 1 AS batch_no,
           TIMESTAMP '2027-01-01' AS loaded_at, *
    FROM routed_records
),
customer_feed AS (FROM delivery WHERE route = 'customer'),
product_feed AS (FROM delivery WHERE route = 'product'),
order_feed AS (FROM delivery WHERE route = 'order'),
order_line_feed AS (FROM delivery WHERE route = 'order_detail'),
{WAREHOUSE_TABLES}
SELECT file_id, record_no, s.order_id, DATE '2022-12-31' + date_key AS sale_date, c.full_name, c.country,
       s.product_id, s.category, s.quantity, s.unit_price, s.line_total
FROM added_sales s JOIN delivery USING (load_id) JOIN dim_customer c USING (customer_key)
"""

API_INGEST = f"""
WITH {API_RECORDS}
SELECT endpoint, count(*) AS requests, count(*) FILTER (outcome = 'failed') AS failed_requests,
       sum(len(elements))::BIGINT AS rows_read,
       (SELECT count(*) FROM api_records a WHERE a.endpoint = r.endpoint AND failed = '') AS rows_valid,
       (SELECT count(*) FROM api_records a WHERE a.endpoint = r.endpoint AND failed <> '') AS rows_invalid,
       if(endpoint = '/comments', (SELECT count(*) FROM staged_comments), 0) AS rows_staged
FROM requests r GROUP BY endpoint
"""

SOURCE_SUMMARY = f"""
WITH {FEED_ROWS}, {API_RECORDS}
SELECT *, csv_records + api_records AS total_records
FROM (SELECT (SELECT count(*) FROM valid_customers) + (SELECT count(*) FROM valid_products)
             + (SELECT count(*) FROM valid_orders) + (SELECT count(*) FROM staged_lines) AS csv_records,
             0::BIGINT AS sql_records, (SELECT count(*) FROM api_records WHERE failed = '') AS api_records)
"""

LATE_SALES_RECOVERY = f"""
WITH {WAREHOUSE_TABLES},
latest_headers AS (FROM headers QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_id))
SELECT l.load_id, l.reason, l.order_id, h.customer_id, l.product_id, p.category,
       (h.order_day - DATE '2022-12-31')::INTEGER AS date_key, l.quantity, l.unit_price, l.line_total, h.status
FROM decided_lines l
JOIN latest_headers h ON h.order_id = l.order_id AND year(h.order_day) BETWEEN 2023 AND 2027
JOIN dim_customer c ON c.customer_id = h.customer_id
JOIN dim_product p ON p.product_id = l.product_id
JOIN dim_category g ON g.category = p.category
ANTI JOIN fact_sales s ON s.order_id = l.order_id AND s.product_key = p.product_key
WHERE l.reason IS NOT NULL
QUALIFY l.batch_no = min(l.batch_no) OVER (PARTITION BY l.order_id, l.product_id)
"""


def _delivery_no_sql(time_expr: str) -> str:
    return f"CASE WHEN {time_expr} < '2027-01-04 01:15:00' THEN 1 WHEN {time_expr} < '2027-01-04 01:35:00' THEN 2 ELSE 3 END"


RECURRING_DELIVERY_INTAKE = f"""
WITH {CSV_RECORDS}, {API_RECORDS},
targets (target, exported_from) AS (
    VALUES ('customer', 'customers.csv'), ('product', 'products.csv'), ('order', 'orders.csv'),
           ('order_detail', 'order_details.csv'), ('comments', '/comments')
),
file_batches AS (SELECT file_id, {_delivery_no_sql("modified_at")} AS batch_no FROM csv_files),
request_batches AS (SELECT request_id, {_delivery_no_sql("min(received_at)")} AS batch_no FROM api_responses GROUP BY 1),
events AS (
    SELECT batch_no, route AS target, 'staged' AS event FROM routed_records JOIN file_batches USING (file_id)
    UNION ALL SELECT batch_no, 'comments', 'staged' FROM staged_comments JOIN request_batches USING (request_id)
    UNION ALL
    SELECT batch_no, list_filter(['customer', 'product', 'order_detail', 'order'],
                                 lambda word: contains(lower(file_name), word))[1], 'skipped'
    FROM files JOIN file_batches USING (file_id) WHERE file_state = 'unreadable'
    UNION ALL
    SELECT batch_no, 'comments', 'skipped' FROM requests JOIN request_batches USING (request_id)
    WHERE endpoint = '/comments' AND outcome = 'failed'
    UNION ALL
    SELECT batch_no, target, 'valid'
    FROM valid_records JOIN file_batches USING (file_id) JOIN targets ON file_name = exported_from
    UNION ALL
    SELECT batch_no, 'comments', 'valid' FROM api_records JOIN request_batches USING (request_id)
    WHERE endpoint = '/comments' AND failed = ''
),
counts AS (
    SELECT batch_no, target, count(*) FILTER (event = 'staged') AS rows_staged,
           count(*) FILTER (event = 'skipped') AS sources_skipped, count(*) FILTER (event = 'valid') AS valid
    FROM (SELECT unnest([1, 2, 3]) AS batch_no, target FROM targets) LEFT JOIN events USING (batch_no, target)
    GROUP BY ALL
)
SELECT * EXCLUDE (valid),
       coalesce(last_value(nullif(valid, 0) IGNORE NULLS) OVER (PARTITION BY target ORDER BY batch_no), 0)
           AS rows_exported
FROM counts
"""


def _filtered_feeds_sql(condition: str) -> str:
    routes = {
        "customer": "customer",
        "product": "product",
        "order": "order",
        "order_line": "order_detail",
    }
    ctes = (
        f"{feed}_feed AS (FROM arrived WHERE route = '{route}' AND {condition})"
        for feed, route in routes.items()
    )
    return ", ".join(ctes)


def _totals_after_run_sql(run_no: int, first_retained_batch: int) -> str:
    is_loaded = f"batch_no <= {run_no}"
    is_retained = f"batch_no BETWEEN {first_retained_batch} AND {run_no}"
    is_standard_file = f"{is_loaded} AND file_name IN ('customers.csv', 'products.csv', 'orders.csv', 'order_details.csv')"
    api_export_sql = f"""(FROM api_records JOIN request_starts USING (request_id) WHERE failed = '' AND {is_loaded}
                    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY endpoint))"""
    comments_sql = (
        f"staged_comments JOIN request_starts USING (request_id) WHERE {is_retained}"
    )
    return f"""SELECT {run_no} AS start_no, * FROM (
        FROM (WITH {_filtered_feeds_sql(is_standard_file)}, {FEED_ROWS}, {STORE_TABLES} {STORE_TOTALS})
        UNION ALL FROM (WITH {_filtered_feeds_sql(is_loaded)}, {WAREHOUSE_TABLES}
                        {_STAR_TOTALS} UNION ALL {table_totals_sql("history_versions", name="dim_customer_history")})
        UNION ALL {table_totals_sql(api_export_sql, name="api_export")}
        UNION ALL {table_totals_sql(f"routed_records JOIN file_starts USING (file_id) WHERE {is_retained}", name="staging")}
        UNION ALL {table_totals_sql(comments_sql, name="comments")})"""


SCHEDULED_SOURCE_LOAD = f"""
WITH {CSV_RECORDS}, {API_RECORDS},
file_starts AS (SELECT file_id, if(modified_at < '2027-01-04 01:20:00', 1, 2) AS batch_no FROM csv_files),
request_starts AS (
    SELECT request_id, if(min(received_at) < '2027-01-04 01:20:00', 1, 3) AS batch_no FROM api_responses GROUP BY 1
),
arrived AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS load_id, batch_no,
           [TIMESTAMP '2027-01-05', TIMESTAMP '2027-01-25'][batch_no] AS loaded_at, file_name, route, {STAGED_COLUMNS_SQL}
    FROM valid_records JOIN file_starts USING (file_id)
)
{_totals_after_run_sql(1, 1)} UNION ALL {_totals_after_run_sql(2, 1)} UNION ALL {_totals_after_run_sql(3, 2)}
"""


def _entity_drift_sql(
    entity: str, store_sql: str, warehouse_sql: str, *compare_columns: str
) -> str:
    """Build a query that finds an entity's differences between the normalized store and the warehouse.

    Both queries must return ``source_key``. The warehouse query must also flag whether a row ``predates`` the store.
    """

    def column_sql(alias: str, column: str) -> str:
        return (
            upper(f"{alias}.{column}")
            if column in ("email", "phone")
            else f"{alias}.{column}"
        )

    diff_sql = ", ".join(
        f"if({column_sql('s', c)} IS DISTINCT FROM {column_sql('w', c)}, '{c}', NULL)"
        for c in compare_columns
    )
    return f"""
    SELECT '{entity}' AS entity, coalesce(s.source_key, w.source_key)::VARCHAR AS source_key,
           if(w.source_key IS NULL, 'store_only', if(s.source_key IS NULL, 'warehouse_only', 'differs')) AS finding,
           if(finding = 'differs', concat_ws(',', {diff_sql}), '') AS differing
    FROM ({store_sql}) s FULL JOIN ({warehouse_sql}) w ON s.source_key = w.source_key
    WHERE finding = 'store_only' OR differing <> '' OR (finding = 'warehouse_only' AND NOT w.predates)"""


_DRIFT_QUERIES = [
    _entity_drift_sql(
        "customer",
        """SELECT *, customer_id AS source_key FROM clean_customers
           WHERE load_id IN (SELECT load_id FROM offered_customers WHERE reason IS NULL)""",
        """SELECT *, customer_id AS source_key, customer_id IN (SELECT customer_id FROM dw_customers) AS predates
           FROM dim_customer""",
        *("full_name", "email", "phone", "city", "country", "segment"),
    ),
    _entity_drift_sql(
        "product",
        f"""SELECT product_id AS source_key, {folded("product_name")} AS product_name,
                   {default_if_empty(folded("category"), "SIN CATEGORÍA")} AS category, price
            FROM store_products""",
        """SELECT *, product_id AS source_key, product_id IN (SELECT product_id FROM dw_products) AS predates
           FROM dim_product""",
        *("product_name", "category", "price"),
    ),
    _entity_drift_sql(
        "order",
        """SELECT order_id AS source_key, customer_id, order_day AS order_date, status_key
           FROM offered_orders WHERE reason IS NULL""",
        "SELECT *, order_id AS source_key, false AS predates FROM fact_orders",
        *("customer_id", "order_date", "status_key"),
    ),
    _entity_drift_sql(
        "sale",
        "SELECT *, order_id || '/' || product_id AS source_key FROM store_order_lines",
        """SELECT order_id || '/' || p.product_id AS source_key, sum(quantity) AS quantity,
                  sum(line_total) AS line_total, count(sale_key) > 0 AS predates
           FROM fact_sales JOIN dim_product p USING (product_key) GROUP BY ALL""",
        *("quantity", "line_total"),
    ),
]

STORE_WAREHOUSE_DRIFT = (
    f"WITH {WAREHOUSE_TABLES}, {STORE_TABLES} {' UNION ALL '.join(_DRIFT_QUERIES)}"
)
