"""Schemas of the input tables and of the tables persisted between load runs."""

from tillhouse.model.feeds import FEEDS

DIM_ORDER_STATUS = "status_key int, status string"
DIM_CATEGORY = (
    "category_key bigint, category string, description string, loaded_at timestamp_ntz"
)
DIM_CUSTOMER = (
    "customer_key bigint, customer_id bigint, full_name string, email string, phone string, city string, "
    "country string, segment string, registered_on date, is_active boolean, loaded_at timestamp_ntz"
)
DIM_PRODUCT = (
    "product_key bigint, product_id bigint, product_name string, category string, price decimal(10,2), "
    "product_state string, loaded_at timestamp_ntz"
)
DIM_CUSTOMER_HISTORY = (
    "version_key bigint, customer_id bigint, version_no int, first_name string, last_name string, email string, "
    "city string, country string, segment string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_current boolean"
)

# Historical sales facts loaded before the migration to this warehouse.
OPENING_SALES = (
    "sale_key bigint, customer_key bigint, product_key bigint, date_key int, category_key bigint, quantity int, "
    "unit_price decimal(10,2), line_total decimal(12,2), order_id bigint, status string, loaded_at timestamp_ntz"
)
# A derived unit price can be as large as a line total. The last three columns are null for migrated facts.
FACT_SALES = (
    "sale_key bigint, customer_key bigint, product_key bigint, date_key int, category_key bigint, quantity int, "
    "unit_price decimal(12,2), line_total decimal(12,2), order_id bigint, status string, loaded_at timestamp_ntz, "
    "load_id bigint, batch_no int, sale_year int"
)
SALES_REJECTS = (
    "load_id bigint, batch_no int, order_id bigint, product_id bigint, line_total decimal(12,2), reason string, "
    "quantity int, unit_price decimal(12,2), loaded_at timestamp_ntz, sale_year int"
)
FACT_ORDERS = (
    "order_key bigint, order_id bigint, customer_id bigint, order_date date, status_key int, "
    "order_total decimal(22,2), first_batch int, loaded_at timestamp_ntz"
)
# A line is identified by load_id, or by line_key if it was migrated from a legacy warehouse.
FACT_ORDER_LINES = (
    "load_id bigint, order_key bigint, order_id bigint, product_id bigint, quantity int, "
    "unit_price decimal(12,2), line_total decimal(12,2), loaded_batch int, line_key bigint"
)
PENDING_ORDER_LINES = "load_id bigint, order_id bigint, product_id bigint, quantity int, line_total decimal(12,2)"
FACT_BILLING = "billing_key bigint, order_key bigint, order_id bigint, billed_total decimal(22,2), billed_batch int"
WATERMARKS = "feed string, mark timestamp_ntz"
LOAD_LOG = "batch_no int, table_name string, row_count bigint, amount decimal(22,2), rows_updated bigint, mark timestamp_ntz"

API_RESPONSES = "request_id bigint, endpoint string, attempt int, http_status int, received_at timestamp_ntz, body string"

INPUT_TABLES = {
    **{feed.name: feed.raw_schema for feed in FEEDS},
    "csv_files": "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, file_bytes binary",
    "api_responses": API_RESPONSES,
    "dw_categories": DIM_CATEGORY,
    "dw_customers": DIM_CUSTOMER,
    "dw_products": DIM_PRODUCT,
    "dw_sales": OPENING_SALES,
    "prior_orders": FACT_ORDERS.replace(" first_batch int,", ""),
    "prior_order_lines": (
        "line_key bigint, order_key bigint, product_id bigint, quantity int, unit_price decimal(12,2), "
        "line_total decimal(12,2), loaded_at timestamp_ntz"
    ),
    "prior_billing": "billing_key bigint, order_key bigint, billed_total decimal(22,2), loaded_at timestamp_ntz",
    "prior_waiting_lines": f"{PENDING_ORDER_LINES}, loaded_at timestamp_ntz",
    "prior_customer_history": DIM_CUSTOMER_HISTORY,
    "prior_watermarks": "mark_key bigint, entity string, mark timestamp_ntz",
}

# Warehouse tables that can be seeded from an input table, mapped to (input table, target schema).
OPENING_TABLES = {
    "dim_category": ("dw_categories", DIM_CATEGORY),
    "dim_customer": ("dw_customers", DIM_CUSTOMER),
    "dim_product": ("dw_products", DIM_PRODUCT),
    "fact_sales": ("dw_sales", FACT_SALES),
}
