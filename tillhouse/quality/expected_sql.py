"""Reference DuckDB SQL for the expected output of the quality jobs, independent of the Spark code.

``FEED_ROWS`` defines the shared CTEs that the other packages' SQL builds on.
"""

ARRIVAL_ORDER = "batch_no, loaded_at, load_id"
LATEST_FIRST = "batch_no DESC, loaded_at DESC, load_id DESC"


def trim_spaces(expr: str) -> str:
    return f"trim({expr}, ' ')"


def upper(expr: str) -> str:
    return f"upper(replace({expr}, 'ß', 'SS'))"


def folded(expr: str) -> str:
    return upper(trim_spaces(expr))


def strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def default_if_empty(expr: str, default: str) -> str:
    return f"coalesce(nullif({expr}, ''), '{default}')"


def parse_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+(\.0+)? *')
        THEN TRY_CAST(split_part({trim_spaces(expr)}, '.', 1) AS {sql_type}) END"""


def amount(expr: str, precision: int = 10) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN TRY_CAST(TRY_CAST({trim_spaces(expr)} AS DECIMAL(38,2)) AS DECIMAL({precision},2)) END"""


def status_key(expr: str) -> str:
    return f"coalesce(list_position(['UNKNOWN', 'PENDING', 'SHIPPED', 'DELIVERED', 'CANCELLED'], {folded(expr)}), 1)"


def as_money(expr: str) -> str:
    return f"coalesce({expr}, 0)::DECIMAL(22,2)"


def failed(**rules: str) -> str:
    cases = ", ".join(
        f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END"
        for name, rule in rules.items()
    )
    return f"concat_ws(',', {cases})"


_CUSTOMER_FAILED_RULES = failed(
    customer_id="customer_id > 0",
    first_name="first_name <> ''",
    last_name="last_name <> ''",
    email="email IS NOT NULL",
    phone="phone IS NOT NULL",
    city="city IS NOT NULL",
    country="country IS NOT NULL",
)
_PRODUCT_FAILED_RULES = failed(
    product_id="product_id > 0",
    product_name="product_name <> ''",
    category="category IS NOT NULL",
    price="price >= 0",
    stock="stock >= 0",
)
_ORDER_FAILED_RULES = failed(
    order_id="order_id > 0",
    customer_id="customer_id > 0",
    order_date="order_date IS NOT NULL",
    status="status IS NOT NULL",
)
_LINE_FAILED_RULES = failed(
    order_id="order_id > 0",
    product_id="product_id > 0",
    quantity="quantity > 0",
    total_price="total_price >= 0",
)

FEED_ROWS = f"""
checked_customers AS (
    SELECT *, {_CUSTOMER_FAILED_RULES} AS failed
    FROM (SELECT * REPLACE ({parse_integer("customer_id")} AS customer_id) FROM customer_feed)
),
checked_products AS (
    SELECT *, {_PRODUCT_FAILED_RULES} AS failed
    FROM (SELECT * REPLACE ({parse_integer("product_id")} AS product_id, {amount("price")} AS price,
                            {parse_integer("stock", "INTEGER")} AS stock) FROM product_feed)
),
checked_orders AS (
    SELECT *, {_ORDER_FAILED_RULES} AS failed, {status_key("status")} AS status_key,
           CASE WHEN regexp_full_match(order_date, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')
                 AND NOT contains(order_date, '0000-') THEN TRY_CAST(order_date AS DATE) END AS order_day
    FROM (SELECT * REPLACE ({parse_integer("order_id")} AS order_id, {parse_integer("customer_id")} AS customer_id)
          FROM order_feed)
),
checked_lines AS (
    SELECT *, {_LINE_FAILED_RULES} AS failed
    FROM (SELECT * REPLACE ({parse_integer("order_id")} AS order_id, {parse_integer("product_id")} AS product_id,
                            {parse_integer("quantity", "INTEGER")} AS quantity, {amount("total_price", 12)} AS total_price,
                            {amount("unit_price")} AS unit_price) FROM order_line_feed)
),
valid_customers AS (FROM checked_customers WHERE failed = ''),
valid_products AS (FROM checked_products WHERE failed = ''),
valid_orders AS (FROM checked_orders WHERE failed = ''),
staged_customers AS (
    FROM valid_customers
    WHERE greatest(length(first_name), length(last_name), length(phone), length(city), length(country)) <= 100
      AND length(email) <= 200 AND coalesce(length(segment), 0) <= 50
),
staged_products AS (FROM valid_products WHERE length(product_name) <= 200 AND length(category) <= 100),
staged_orders AS (FROM valid_orders WHERE length(order_date) <= 50 AND length(status) <= 50),
staged_lines AS (
    SELECT *, (((total_price * 200)::HUGEINT + quantity) // (2 * quantity::BIGINT) * 0.01)::DECIMAL(12,2) AS per_unit
    FROM checked_lines WHERE failed = ''
),
clean_customers AS (
    SELECT {ARRIVAL_ORDER}, customer_id,
           {upper(trim_spaces("first_name") + " || ' ' || " + trim_spaces("last_name"))} AS full_name,
           {default_if_empty(trim_spaces("email"), "N/A")} AS email, {default_if_empty(trim_spaces("phone"), "N/A")} AS phone,
           {default_if_empty(folded("city"), "DESCONOCIDO")} AS city, {default_if_empty(folded("country"), "DESCONOCIDO")} AS country,
           {default_if_empty(folded("segment"), "GENERAL")} AS segment
    FROM staged_customers
),
clean_versions AS (
    SELECT {ARRIVAL_ORDER}, customer_id,
           {default_if_empty(upper(strip_whitespace("first_name")), "DESCONOCIDO")} AS first_name,
           {default_if_empty(upper(strip_whitespace("last_name")), "DESCONOCIDO")} AS last_name,
           {default_if_empty(strip_whitespace("email"), "N/A")} AS email,
           {default_if_empty(upper(strip_whitespace("city")), "DESCONOCIDO")} AS city,
           {default_if_empty(upper(strip_whitespace("country")), "DESCONOCIDO")} AS country,
           {default_if_empty(upper(strip_whitespace("segment")), "GENERAL")} AS segment
    FROM staged_customers
),
clean_products AS (
    SELECT {ARRIVAL_ORDER}, product_id, {folded("product_name")} AS product_name,
           {default_if_empty(folded("category"), "SIN CATEGORÍA")} AS category, price
    FROM staged_products
)"""

_VALIDATION_COLUMNS = "failed = '' AS is_valid, failed"

VALIDATE_CUSTOMERS = f"WITH {FEED_ROWS} SELECT load_id, customer_id, {_VALIDATION_COLUMNS} FROM checked_customers"

VALIDATE_PRODUCTS = f"WITH {FEED_ROWS} SELECT load_id, product_id, price, stock, {_VALIDATION_COLUMNS} FROM checked_products"

VALIDATE_ORDERS = f"WITH {FEED_ROWS} SELECT load_id, order_id, customer_id, {_VALIDATION_COLUMNS} FROM checked_orders"

VALIDATE_ORDER_LINES = f"""
WITH {FEED_ROWS}
SELECT load_id, order_id, product_id, quantity, total_price, unit_price, {_VALIDATION_COLUMNS} FROM checked_lines
"""

DISTINCT_CLEAN_CUSTOMERS = f"""
WITH {FEED_ROWS}
SELECT customer_id, full_name, email, phone, city, country, segment, count(*) AS copies
FROM clean_customers GROUP BY ALL
"""

COERCE_NUMBERS = f"""
SELECT load_id, order_id, product_id, quantity, coalesce(total, 0)::DECIMAL(12,2) AS total_price,
       coalesce(unit, 0)::DECIMAL(10,2) AS unit_price,
       order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND total IS NOT NULL AS castable
FROM (
    SELECT load_id, {parse_integer(strip_whitespace("order_id"))} AS order_id, {parse_integer(strip_whitespace("product_id"))} AS product_id,
           {parse_integer(strip_whitespace("quantity"), "INTEGER")} AS quantity, {amount(strip_whitespace("total_price"), 12)} AS total,
           {amount(strip_whitespace("unit_price"))} AS unit
    FROM order_line_feed
)
"""

PARSE_ORDER_DATES = rf"""
WITH parts AS (
    SELECT load_id, left({strip_whitespace("order_date")}, 19) AS text,
           list_transform(regexp_extract_all(text, '[0-9]+'), lambda part: TRY_CAST(part AS BIGINT)) AS n
    FROM order_feed
),
readings AS (
    SELECT load_id,
           CASE WHEN regexp_full_match(text, '\d{{4}}-\d\d?-\d\d?') AND n[1] > 0
                THEN TRY(make_date(n[1], n[2], n[3])) END AS iso,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{{4}}') AND n[3] > 0
                THEN TRY(make_date(n[3], n[2], n[1])) END AS day_first,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{{4}}') AND n[3] > 0
                THEN TRY(make_date(n[3], n[1], n[2])) END AS month_first,
           CASE WHEN regexp_full_match(text, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
                 AND n[1] > 0 AND n[4] < 24 AND n[5] < 60 AND n[6] < 60
                THEN TRY(make_date(n[1], n[2], n[3])) END AS iso_time
    FROM parts
)
SELECT load_id, coalesce(iso, day_first, month_first, iso_time) AS parsed_date,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN month_first IS NOT NULL THEN 'month_first' WHEN iso_time IS NOT NULL THEN 'iso_time' END AS date_form
FROM readings
"""

FOREIGN_KEY_AUDIT = f"""
WITH {FEED_ROWS},
children AS (
    SELECT 'order_customer' AS relation, batch_no, customer_id AS parent FROM staged_orders
    UNION ALL SELECT 'line_order', batch_no, order_id FROM staged_lines
    UNION ALL SELECT 'line_product', batch_no, product_id FROM staged_lines
),
mentions AS (
    SELECT 'order_customer' AS relation, customer_id AS parent, '-inf'::DOUBLE AS batch_no FROM dw_customers
    UNION ALL SELECT 'order_customer', customer_id, batch_no FROM staged_customers
    UNION ALL SELECT 'line_order', order_id, '-inf'::DOUBLE FROM dw_sales
    UNION ALL SELECT 'line_order', order_id, batch_no FROM staged_orders
    UNION ALL SELECT 'line_product', product_id, '-inf'::DOUBLE FROM dw_products
    UNION ALL SELECT 'line_product', product_id, batch_no FROM staged_products
),
parents AS (SELECT relation, parent, min(batch_no) AS since FROM mentions GROUP BY ALL)
SELECT relation, batch_no, count(*) FILTER (since <= batch_no) AS on_time, count(*) FILTER (since > batch_no) AS late,
       count(*) FILTER (since IS NULL) AS orphans, count(DISTINCT parent) FILTER (since IS NULL) AS missing_parents
FROM children LEFT JOIN parents USING (relation, parent) GROUP BY ALL
"""
