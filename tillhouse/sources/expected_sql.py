"""DuckDB reference queries that define the expected output of the source jobs, independently of the Spark code."""

from tillhouse.quality.expected_sql import FEED_ROWS, amount, failed, parse_integer


def _json_string(name: str) -> str:
    return f"CASE WHEN json_type(record, '$.{name}') = 'VARCHAR' THEN record ->> '$.{name}' END"


def _json_integer(name: str) -> str:
    return parse_integer(f"(record ->> '$.{name}')")


def _json_integer_with_fallback(preferred: str, fallback: str) -> str:
    return f"if(json_exists(record, '$.{preferred}'), {_json_integer(preferred)}, {_json_integer(fallback)})"


def _not_null_rules(*names: str) -> dict[str, str]:
    return {name: f"{name} IS NOT NULL" for name in names}


def _is_string_or_null(name: str) -> str:
    return f"coalesce(json_type(record, '$.{name}'), 'NULL') IN ('NULL', 'VARCHAR')"


_USER_FAILED_FIELDS = failed(
    **_not_null_rules("id", "name", "username", "email"),
    phone=_is_string_or_null("phone"),
    website=_is_string_or_null("website"),
)

API_RECORDS = f"""
good_answers AS (
    FROM api_responses WHERE http_status = 200 AND attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY request_id, endpoint ORDER BY attempt) = 1
),
requests AS (
    SELECT request_id, endpoint, received_at, coalesce(attempt, 3) AS attempts,
           CASE WHEN attempt IS NULL THEN 'failed'
                WHEN TRY(json_type(body)) = 'ARRAY' THEN 'ok' ELSE 'no_array' END AS outcome,
           json_extract(if(outcome = 'ok', body, '[]'), '$[*]') AS elements
    FROM (SELECT DISTINCT request_id, endpoint FROM api_responses) LEFT JOIN good_answers USING (request_id, endpoint)
),
members AS (
    SELECT *, {_json_integer("id")} AS id, {_json_integer_with_fallback("userId", "user_id")} AS user_id,
           {_json_integer_with_fallback("postId", "post_id")} AS post_id, {_json_string("name")} AS name,
           {_json_string("username")} AS username, {_json_string("email")} AS email,
           {_json_string("phone")} AS phone, {_json_string("website")} AS website,
           {_json_string("title")} AS title, {_json_string("body")} AS body
    FROM (SELECT request_id, endpoint, received_at, generate_subscripts(elements, 1)::INTEGER AS record_no,
                 unnest(elements) AS record FROM requests)
),
api_records AS (
    SELECT *, CASE endpoint WHEN '/users' THEN {_USER_FAILED_FIELDS}
                            WHEN '/posts' THEN {failed(**_not_null_rules("id", "user_id", "title", "body"))}
                            WHEN '/comments' THEN {failed(**_not_null_rules("id", "post_id", "name", "email", "body"))}
                            ELSE if(json_type(record) = 'OBJECT', '', 'no_object') END AS failed
    FROM members
),
staged_comments AS (
    SELECT request_id, record_no, id AS comment_id, post_id, name, email, body, 'API' AS source,
           received_at AS loaded_at
    FROM api_records WHERE endpoint = '/comments' AND failed = '' AND length(name) <= 500 AND length(email) <= 200
)"""

API_REQUEST_OUTCOMES = f"""
WITH {API_RECORDS}
SELECT request_id, endpoint, outcome, attempts, [0, 2, 6][attempts] AS waited_seconds, len(elements) AS records
FROM requests
"""

VALIDATE_API_USERS = f"""
WITH {API_RECORDS}
SELECT request_id, record_no, id, name, username, email, phone, website, failed = '' AS is_valid, failed
FROM api_records WHERE endpoint = '/users'
"""

VALIDATE_API_POSTS = f"""
WITH {API_RECORDS}
SELECT request_id, record_no, id, user_id, title, body, failed = '' AS is_valid, failed
FROM api_records WHERE endpoint = '/posts'
"""

VALIDATE_API_COMMENTS = f"""
WITH {API_RECORDS}
SELECT request_id, record_no, id, post_id, name, email, body, failed = '' AS is_valid, failed
FROM api_records WHERE endpoint = '/comments'
"""

UNION_SOURCES = f"""
WITH {FEED_ROWS}
SELECT 'customer_feed' AS feed, * EXCLUDE (failed) FROM valid_customers
UNION ALL BY NAME SELECT 'product_feed' AS feed, * EXCLUDE (failed) FROM valid_products
UNION ALL BY NAME SELECT 'order_feed' AS feed, * EXCLUDE (failed, status_key, order_day) FROM valid_orders
UNION ALL BY NAME SELECT 'order_line_feed' AS feed, * EXCLUDE (failed, per_unit) FROM staged_lines
"""

STAGE_API_COMMENTS = f"WITH {API_RECORDS} FROM staged_comments"

# Staging column -> (CSV header, routes that populate it, default value if the file lacks the column).
_COLUMNS = {
    "customer_id": ("CustomerID", "'customer', 'order'", "''"),
    "first_name": ("FirstName", "'customer'", "''"),
    "last_name": ("LastName", "'customer'", "''"),
    "email": ("Email", "'customer'", "''"),
    "phone": ("Phone", "'customer'", "''"),
    "city": ("City", "'customer'", "''"),
    "country": ("Country", "'customer'", "''"),
    "segment": ("segmento", "'customer'", "'General'"),
    "product_id": ("ProductID", "'product', 'order_detail'", "''"),
    "product_name": ("ProductName", "'product'", "''"),
    "category": ("Category", "'product'", "''"),
    "price": ("Price", "'product'", "'0'"),
    "stock": ("Stock", "'product'", "'0'"),
    "order_id": ("OrderID", "'order', 'order_detail'", "''"),
    "order_date": ("OrderDate", "'order'", "''"),
    "status": ("Status", "'order'", "''"),
    "quantity": ("Quantity", "'order_detail'", "'0'"),
    "total_price": ("TotalPrice", "'order_detail'", "'0'"),
    "unit_price": ("Price", "'order_detail'", "NULL"),
}
_RAW_COLUMNS_SQL = ", ".join(
    f"fields[coalesce(list_position(header, '{name}'), list_position(header, '{header}'))] AS {name}"
    for name, (header, _, _) in _COLUMNS.items()
)
STAGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN route IN ({routes}) THEN coalesce({name}, {default}) END AS {name}"
    for name, (_, routes, default) in _COLUMNS.items()
)
_QUOTE = "chr(34)"

CSV_RECORDS = rf"""
files AS (
    SELECT file_id, file_name, regexp_replace(TRY(decode(file_bytes)), '^\x{{FEFF}}', '') AS text,
           CASE WHEN file_name LIKE '%/%' OR file_name NOT LIKE '%.csv' THEN 'ignored'
                WHEN text IS NULL THEN 'unreadable' ELSE 'read' END AS file_state,
           list_filter(['customer', 'product', 'order_detail', 'order'],
                       lambda word: file_state = 'read' AND contains(lower(file_name), word))[1] AS route
    FROM csv_files
),
cut_files AS (
    SELECT *, list_filter(regexp_extract_all(text, '(?:\x22[^\x22]*\x22|[^\x22\n])+'), lambda line: line <> chr(13))
              AS lines
    FROM files WHERE file_state = 'read'
),
cut_lines AS (
    SELECT file_id, file_name, route, record_no, list_transform(
               regexp_extract_all(rtrim(line, chr(13)) || ',', '(\x22(?:[^\x22]|\x22\x22)*\x22|[^,]*),', 1),
               lambda field: if(field[1] = {_QUOTE}, replace(field[2:-2], {_QUOTE} || {_QUOTE}, {_QUOTE}), field)
           ) AS fields
    FROM (SELECT file_id, file_name, route, (generate_subscripts(lines, 1) - 1)::INTEGER AS record_no,
                 unnest(lines) AS line FROM cut_files)
),
csv_records AS (
    SELECT *, len(fields) = len(header) AS well_formed, {_RAW_COLUMNS_SQL}
    FROM cut_lines JOIN (SELECT file_id, fields AS header FROM cut_lines WHERE record_no = 0) USING (file_id)
    WHERE record_no > 0
),
valid_records AS (
    FROM csv_records WHERE well_formed AND CASE file_name
        WHEN 'customers.csv' THEN {parse_integer("customer_id")} > 0 AND first_name <> '' AND last_name <> ''
                                  AND email || phone || city || country IS NOT NULL
        WHEN 'products.csv' THEN {parse_integer("product_id")} > 0 AND product_name <> '' AND category IS NOT NULL
                                 AND {amount("price")} >= 0 AND {parse_integer("stock", "INTEGER")} >= 0
        WHEN 'orders.csv' THEN {parse_integer("order_id")} > 0 AND {parse_integer("customer_id")} > 0
                               AND order_date || status IS NOT NULL
        WHEN 'order_details.csv' THEN {parse_integer("order_id")} > 0 AND {parse_integer("product_id")} > 0
                                      AND {parse_integer("quantity", "INTEGER")} > 0 AND {amount("total_price", 12)} >= 0
        ELSE true END
),
routed_records AS (
    FROM (SELECT file_id, record_no, route, {STAGED_COLUMNS_SQL} FROM valid_records WHERE route IS NOT NULL)
    WHERE greatest(0, length(segment), length(order_date), length(status)) <= 50
      AND greatest(0, length(first_name), length(last_name), length(phone), length(city), length(country),
                   length(category)) <= 100
      AND greatest(0, length(email), length(product_name)) <= 200
)"""

CSV_FOLDER_SCAN = f"""
WITH {CSV_RECORDS}
SELECT file_id, file_name AS source_file, record_no, field_no, header[field_no] AS field_name, field_value, well_formed
FROM (SELECT *, generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS field_value FROM csv_records)
"""

CSV_ROUTE_AND_STAGE = f"WITH {CSV_RECORDS} FROM routed_records"
