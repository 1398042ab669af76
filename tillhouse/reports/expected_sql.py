"""Reference DuckDB SQL for the expected output of the reports, independent of the Spark code."""

from tillhouse.quality.expected_sql import folded, as_money
from tillhouse.sources.expected_sql import API_RECORDS
from tillhouse.warehouse.expected_sql import WAREHOUSE_TABLES

FACTS = """
facts AS (
    SELECT s.*, category, DATE '2022-12-31' + date_key AS sale_date, year(sale_date)::INTEGER AS year,
           isodow(sale_date) > 5 AS is_weekend
    FROM dw_sales s JOIN dw_categories USING (category_key) WHERE date_key BETWEEN 1 AND 1461
),
choices AS (
    SELECT unnest(['2023', '2024', '2025', '2026', 'Todos']) AS filter_year, filter_category
    FROM (SELECT category AS filter_category FROM dw_categories UNION ALL SELECT 'Todas')
),
chosen AS (
    SELECT *, unnest([category, 'Todas']) AS filter_category
    FROM (SELECT *, unnest([year::VARCHAR, 'Todos']) AS filter_year FROM facts)
)"""

_REVENUE = f"{as_money('sum(line_total)')} AS revenue"
MEASURES = f"count(*) AS line_count, sum(quantity)::BIGINT AS units, {_REVENUE}"
_SHARE = (
    "100 * sum(line_total) / nullif(sum(sum(line_total)) OVER (), 0) AS revenue_pct"
)
_KPIS = f"""
    count(sale_key) AS line_count, count(DISTINCT customer_key) AS customers, count(DISTINCT product_key) AS products,
    {_REVENUE}, coalesce(avg(line_total), 0) AS avg_line_total, coalesce(sum(quantity), 0)::BIGINT AS units"""
_BEST_CUSTOMERS_FIRST = (
    "ORDER BY sum(line_total) DESC, full_name, country NULLS FIRST, segment"
)
_BEST_PRODUCTS_FIRST = "ORDER BY sum(quantity) DESC, product_name, p.category"

KPI_SUMMARY = f"WITH {FACTS} SELECT {_KPIS} FROM facts"

KPI_BY_FILTER = f"""
WITH {FACTS}
SELECT filter_year, filter_category, {_KPIS}
FROM choices LEFT JOIN chosen USING (filter_year, filter_category) GROUP BY ALL
"""

SALES_BY_MONTH = f"""
WITH {FACTS}
SELECT year, month(sale_date)::INTEGER AS month, monthname(sale_date) AS month_name,
       strftime(sale_date, '%B %Y') AS period, {MEASURES}, avg(line_total) AS avg_line_total
FROM facts GROUP BY ALL ORDER BY year, month
"""

SALES_BY_CATEGORY = f"""
WITH {FACTS}
SELECT category, {MEASURES}, avg(unit_price) AS avg_unit_price, {_SHARE}
FROM facts GROUP BY category ORDER BY revenue DESC, category
"""

SALES_BY_QUARTER = f"""
WITH {FACTS}
SELECT year, quarter(sale_date)::INTEGER AS quarter, 'Q' || quarter(sale_date) || ' ' || year AS period, {MEASURES}
FROM facts GROUP BY ALL ORDER BY year, quarter
"""

SALES_BY_DAY_TYPE = f"""
WITH {FACTS}
SELECT if(is_weekend, 'Fin de Semana', 'Día Laboral') AS day_type, {MEASURES}, {_SHARE} FROM facts GROUP BY is_weekend
"""

DAILY_REVENUE = f"""
WITH {FACTS} SELECT sale_date, {_REVENUE}, count(*) AS line_count FROM facts GROUP BY ALL ORDER BY sale_date
"""

TOP_CUSTOMERS = f"""
WITH {FACTS}
SELECT (row_number() OVER ({_BEST_CUSTOMERS_FIRST}))::INTEGER AS rank, full_name, country, segment,
       count(*) AS line_count, {_REVENUE}
FROM facts JOIN dw_customers USING (customer_key) GROUP BY full_name, country, segment QUALIFY rank <= 10
"""

TOP_CUSTOMERS_PER_FILTER = f"""
WITH {FACTS}
SELECT year, category, (row_number() OVER (PARTITION BY year, category {_BEST_CUSTOMERS_FIRST}))::INTEGER AS rank,
       full_name, country, segment, count(*) AS line_count, {_REVENUE}
FROM facts JOIN dw_customers USING (customer_key)
GROUP BY year, category, full_name, country, segment QUALIFY rank <= 10
"""

TOP_PRODUCTS = f"""
WITH {FACTS}
SELECT (row_number() OVER ({_BEST_PRODUCTS_FIRST}))::INTEGER AS rank, product_name, p.category,
       sum(quantity)::BIGINT AS units, {_REVENUE}, avg(unit_price) AS avg_unit_price
FROM facts JOIN dw_products p USING (product_key) GROUP BY product_name, p.category QUALIFY rank <= 10
"""

TOP_PRODUCTS_BY_LIST_PRICE = f"""
WITH {FACTS}
SELECT (row_number() OVER ({_BEST_PRODUCTS_FIRST}, price))::INTEGER AS rank, product_name, p.category, price,
       sum(quantity)::BIGINT AS units, {_REVENUE}, avg(unit_price) AS avg_unit_price
FROM facts JOIN dw_products p USING (product_key) GROUP BY product_name, p.category, price QUALIFY rank <= 10
"""

SALES_DRILLDOWN = f"""
WITH {FACTS}
SELECT sale_key, order_id, sale_date, is_weekend, customer_id, full_name, country, segment, product_id, product_name,
       p.category AS current_category, quantity, unit_price, line_total, status
FROM facts JOIN dw_customers USING (customer_key) JOIN dw_products p USING (product_key)
WHERE year = 2024 AND facts.category = 'KIDS'' CORNER'
"""

REPORT_FILTER_OPTIONS = f"""
WITH {WAREHOUSE_TABLES}
SELECT *, (row_number() OVER (PARTITION BY filter_name ORDER BY choice))::INTEGER AS list_no
FROM (SELECT 'year' AS filter_name, range::VARCHAR AS choice FROM range(2023, 2027)
      UNION ALL SELECT 'category', category FROM dim_category)
"""


def _report_rows_sql(
    name: str, group_by: str, source: str = "chosen", order_by: str | None = None
) -> str:
    top_ten_filter = f"QUALIFY row_number() OVER (PARTITION BY filter_year, filter_category {order_by}) <= 10"
    return f"""(SELECT filter_year, filter_category, '{name}' AS report, {_REVENUE} FROM {source}
                GROUP BY filter_year, filter_category, {group_by} {top_ten_filter if order_by else ""})"""


_REPORT_ROWS = " UNION ALL ".join(
    [
        _report_rows_sql(
            "kpi_summary",
            "()",
            "choices LEFT JOIN chosen USING (filter_year, filter_category)",
        ),
        _report_rows_sql("sales_by_month", "year, month(sale_date)"),
        _report_rows_sql("sales_by_category", "category"),
        _report_rows_sql("sales_by_quarter", "year, quarter(sale_date)"),
        _report_rows_sql("sales_by_day_type", "is_weekend"),
        _report_rows_sql("daily_revenue", "sale_date"),
        _report_rows_sql(
            "top_customers",
            "full_name, country, segment",
            "chosen JOIN dw_customers USING (customer_key)",
            _BEST_CUSTOMERS_FIRST,
        ),
        _report_rows_sql(
            "top_products",
            "product_name, p.category",
            "chosen JOIN dw_products p USING (product_key)",
            _BEST_PRODUCTS_FIRST,
        ),
    ]
)

DASHBOARD_REFRESH = f"""
WITH {FACTS},
expected AS (
    SELECT *, unnest(['kpi_summary', 'sales_by_month', 'sales_by_category', 'sales_by_quarter', 'sales_by_day_type',
                      'daily_revenue', 'top_customers', 'top_products']) AS report
    FROM choices
)
SELECT filter_year, filter_category, report, count(w.revenue) AS row_count, {as_money("sum(w.revenue)")} AS revenue
FROM expected LEFT JOIN ({_REPORT_ROWS}) w USING (filter_year, filter_category, report) GROUP BY ALL
"""

MONTHLY_SALES_AFTER_LOAD = f"""
WITH {WAREHOUSE_TABLES}
SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, strftime(sale_date, '%B %Y') AS period,
       {MEASURES}, avg(line_total) AS avg_line_total, count(load_id) AS added_lines,
       {as_money("sum(line_total) FILTER (load_id IS NOT NULL)")} AS added_revenue
FROM (SELECT *, DATE '2022-12-31' + date_key AS sale_date FROM fact_sales) GROUP BY ALL ORDER BY year, month
"""

REVENUE_BY_COUNTRY_AS_OF = f"""
WITH {WAREHOUSE_TABLES},
ends AS (
    SELECT customer_id, arg_min(country, loaded_at) AS first_country, arg_max(country, loaded_at) AS current_country
    FROM history_versions GROUP BY ALL
),
credited AS (
    SELECT order_date, order_total, current_country, coalesce(v.country, first_country, 'DESCONOCIDO') AS country
    FROM fact_orders o
    ASOF LEFT JOIN history_versions v ON v.customer_id = o.customer_id AND o.order_date::TIMESTAMP >= v.loaded_at
    LEFT JOIN ends ON ends.customer_id = o.customer_id
)
SELECT year(order_date)::INTEGER AS year, country, count(*) AS order_count, {as_money("sum(order_total)")} AS revenue,
       count(*) FILTER (country <> current_country) AS moved_orders
FROM credited GROUP BY ALL
"""

REVENUE_GROWTH = f"""
WITH {FACTS},
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH)) AS first_day
    FROM facts
),
filled AS (
    SELECT category, first_day, {_REVENUE}
    FROM (FROM (SELECT DISTINCT category FROM facts), months)
    LEFT JOIN (SELECT *, date_trunc('month', sale_date) AS first_day FROM facts) USING (category, first_day)
    GROUP BY ALL
)
SELECT category, year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month, revenue,
       {as_money("sum(revenue) OVER (PARTITION BY category, year(first_day) ORDER BY first_day)")} AS ytd_revenue,
       revenue / nullif(lag(revenue) OVER series, 0) AS month_ratio,
       revenue / nullif(lag(revenue, 12) OVER series, 0) AS year_ratio
FROM filled WINDOW series AS (PARTITION BY category ORDER BY first_day)
"""

CUSTOMER_COHORTS = f"""
WITH placed AS (
    SELECT customer_key, line_total, DATE '2022-12-31' + date_key AS sale_date,
           date_trunc('month', min(sale_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM dw_sales
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers, active_customers / cohort_size AS retention, {_REVENUE}
FROM placed JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

PRODUCT_ABC_CLASSES = f"""
WITH ranked AS (
    SELECT product_id, row_number() OVER best AS rank, revenue, {as_money("sum(revenue) OVER best")} AS running_revenue,
           sum(revenue) OVER () AS total
    FROM (SELECT product_id, {_REVENUE} FROM dw_products LEFT JOIN dw_sales USING (product_key) GROUP BY ALL)
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (total), CASE WHEN running_revenue - revenue < total * 0.80 THEN 'A'
                               WHEN running_revenue - revenue < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

_NEWEST = "ORDER BY request_id DESC, record_no DESC"

API_USER_ACTIVITY = f"""
WITH {API_RECORDS},
newest AS (FROM api_records WHERE failed = '' QUALIFY row_number() OVER (PARTITION BY endpoint, id {_NEWEST}) = 1),
comments AS (FROM staged_comments QUALIFY row_number() OVER (PARTITION BY comment_id {_NEWEST}) = 1)
SELECT u.id AS user_id, u.username, count(DISTINCT p.id) AS posts, count(c.comment_id) AS comments,
       count(DISTINCT nullif({folded("c.email")}, '')) AS commenters
FROM newest u
LEFT JOIN newest p ON p.endpoint = '/posts' AND p.user_id = u.id
LEFT JOIN comments c ON c.post_id = p.id
WHERE u.endpoint = '/users' GROUP BY 1, 2
"""

_AFTER_BATCH = "batch_no, filter_year, filter_category"


def _report_rows_per_batch_sql(
    name: str, group_by: str, source: str = "chosen", order_by: str | None = None
) -> str:
    """Build the SQL for a report's rows as of each batch.

    For top-N reports, ``leader`` is the first ``group_by`` column of the top-ranked row.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {_AFTER_BATCH} {order_by})"
    leader_expr = (
        f"if({rank_expr} = 1, {group_by.partition(',')[0]}, NULL)"
        if order_by
        else "NULL::VARCHAR"
    )
    return f"""(SELECT {_AFTER_BATCH}, '{name}' AS report, {_REVENUE}, {leader_expr} AS leader FROM {source}
                GROUP BY {_AFTER_BATCH}, {group_by} {f"QUALIFY {rank_expr} <= 10" if order_by else ""})"""


def _dimension_as_of_batch_sql(entity: str, columns: str) -> str:
    return f"""
    SELECT b.batch_no, {entity}_key, {columns}
    FROM batches b JOIN {entity}_changes c ON c.batch_no <= b.batch_no JOIN {entity}_keys USING ({entity}_id)
    QUALIFY c.batch_no = max(c.batch_no) OVER (PARTITION BY b.batch_no, {entity}_id)"""


_WITH_CUSTOMERS = "chosen JOIN customers_then USING (batch_no, customer_key)"
_WITH_PRODUCTS = "chosen JOIN products_then p USING (batch_no, product_key)"
_KEPT_REPORTS = {
    "sales_by_month": ["year(sale_date), month(sale_date)"],
    "sales_by_category": ["category"],
    "sales_by_quarter": ["year(sale_date), quarter(sale_date)"],
    "sales_by_day_type": ["isodow(sale_date) > 5"],
    "daily_revenue": ["sale_date"],
    "top_customers": [
        "full_name, country, segment",
        _WITH_CUSTOMERS,
        _BEST_CUSTOMERS_FIRST,
    ],
    "top_products": ["product_name, p.category", _WITH_PRODUCTS, _BEST_PRODUCTS_FIRST],
}

DASHBOARD_UPKEEP = f"""
WITH {WAREHOUSE_TABLES},
batches AS (
    SELECT batch_no FROM customer_feed UNION SELECT batch_no FROM product_feed
    UNION SELECT batch_no FROM order_feed UNION SELECT batch_no FROM order_line_feed
),
customers_then AS ({_dimension_as_of_batch_sql("customer", "full_name, country, segment")}),
products_then AS ({_dimension_as_of_batch_sql("product", "product_name, category")}),
choices AS (
    SELECT *, unnest(['2023', '2024', '2025', '2026', 'Todos']) AS filter_year
    FROM (SELECT batch_no, category AS filter_category FROM batches JOIN category_keys ON since <= batch_no
          UNION ALL SELECT batch_no, 'Todas' FROM batches)
),
facts_then AS (
    SELECT b.batch_no, customer_key, product_key, quantity, line_total, k.category,
           DATE '2022-12-31' + date_key AS sale_date
    FROM (FROM dw_sales UNION ALL BY NAME FROM decided_lines WHERE reason IS NULL) s
    JOIN category_keys k USING (category_key) JOIN batches b ON coalesce(s.batch_no <= b.batch_no, true)
),
chosen AS (
    SELECT *, unnest([category, 'Todas']) AS filter_category
    FROM (SELECT *, unnest([year(sale_date)::VARCHAR, 'Todos']) AS filter_year FROM facts_then)
),
report_rows AS ({" UNION ALL ".join(_report_rows_per_batch_sql(name, *args) for name, args in _KEPT_REPORTS.items())})
SELECT {_AFTER_BATCH}, 'kpi_summary' AS report, 1::BIGINT AS row_count, {_REVENUE},
       count(DISTINCT customer_key) AS customers, count(DISTINCT product_key) AS products, NULL::VARCHAR AS leader
FROM choices LEFT JOIN chosen USING ({_AFTER_BATCH}) GROUP BY {_AFTER_BATCH}
UNION ALL
SELECT {_AFTER_BATCH}, report, count(revenue), {as_money("sum(revenue)")}, NULL, NULL, max(leader)
FROM (SELECT *, unnest({list(_KEPT_REPORTS)}) AS report FROM choices)
LEFT JOIN report_rows USING ({_AFTER_BATCH}, report) GROUP BY {_AFTER_BATCH}, report
"""
