"""Individual warehouse load steps, exposed as jobs over a data directory.

Each job starts from the directory's ``dw_`` tables and reads back its output as the result. Rerunning with the same
``output_dir`` processes only new batches. ``tillhouse.plans`` composes the steps into end-to-end loads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.model.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS
from tillhouse.model.statuses import status_key
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.keys import union_key_mappings, generate_new_keys
from tillhouse.operators.picking import last_per_key
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.operators.unions import union_tagged
from tillhouse.quality.validation import read_staged
from tillhouse.sinks.store import TableStore
from tillhouse.sources.tables import read_feeds, read_table
from tillhouse.warehouse import (
    deliveries,
    dimensions,
    history,
    orders,
    sales,
    staging,
    watermarks,
)
from tillhouse.warehouse.from_folder import (
    load_orders_from_folder,
    load_sales_from_folder,
    claim_new_staged_rows,
    initialize_warehouse,
)


def staging_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each new batch as pending, and count the rows read, rejected and staged."""
    with TableStore(spark, output_dir).run() as run:
        new_batches = staging.stage_feeds(run, read_feeds(spark, data_dir))
    return staging.get_delivery_counts(run, new_batches)


def dim_date_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the date dimension and count the sales facts per day to reveal gaps in the loaded data."""
    with TableStore(spark, output_dir).run() as run:
        dimensions.load_calendar(run)
    counts = (
        read_table(spark, data_dir, "dw_sales")
        .groupBy("date_key")
        .agg(F.count("*").alias("line_count"))
    )
    return (
        run.read("dim_date").join(counts, "date_key", "left").fillna({"line_count": 0})
    )


def dim_order_status_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add missing statuses to the order status dimension, and count the staged order rows per status."""
    with TableStore(spark, output_dir).run() as run:
        dimensions.load_statuses(run)
    by_status = read_staged(spark, data_dir, ORDERS).groupBy(
        status_key().alias("status_key")
    )
    counts = by_status.agg(F.count("*").alias("order_rows"))
    return (
        run.read("dim_order_status")
        .join(counts, "status_key", "left")
        .fillna({"order_rows": 0})
    )


def dim_category_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the categories of the staged products to the category dimension."""
    with TableStore(spark, output_dir).run() as run:
        initialize_warehouse(run, data_dir)
        dimensions.load_categories(run, read_staged(spark, data_dir, PRODUCTS))
    return run.read("dim_category")


def dim_customer_scd1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged customers into their dimension (SCD Type 1), updating only changed rows."""
    with TableStore(spark, output_dir).run() as run:
        initialize_warehouse(run, data_dir)
        dimensions.load_customers(
            run, *claim_new_staged_rows(run, "dim_customer", data_dir, CUSTOMERS)
        )
    return run.read("dim_customer")


def dim_product_scd1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged products into their dimension (SCD Type 1), updating only changed rows."""
    with TableStore(spark, output_dir).run() as run:
        initialize_warehouse(run, data_dir)
        dimensions.load_products(
            run, *claim_new_staged_rows(run, "dim_product", data_dir, PRODUCTS)
        )
    return run.read("dim_product")


def changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which existing products the feed would change, with their old and new values."""
    existing = read_table(spark, data_dir, "dw_products")
    return dimensions.get_pending_product_changes(
        existing, read_staged(spark, data_dir, PRODUCTS)
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's surrogate key, assigning the next keys to new customers in batch and id order."""
    existing = read_table(spark, data_dir, "dw_customers")
    staged = read_staged(spark, data_dir, CUSTOMERS)
    new_keys = generate_new_keys(
        staged,
        existing,
        "customer_id",
        "customer_key",
        IdPrefilter(staged, "customer_id"),
    )
    return union_key_mappings(existing, new_keys, "customer_id", "customer_key")


def fact_sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dimensions, transform the staged lines into sales facts, and return the added facts."""
    with TableStore(spark, output_dir).run() as run:
        load_sales_from_folder(run, data_dir)
    return sales.with_dimension_values(
        run.read("fact_sales").filter("load_id IS NOT NULL"), run
    ).select(
        *("load_id", "order_id", "customer_id", "product_id", "category"),
        *("customer_key", "product_key", "category_key", "date_key"),
        *("quantity", "unit_price", "line_total", "status"),
    )


def fact_sales_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the sales load and return the rejected or skipped lines, each with its reason."""
    with TableStore(spark, output_dir).run() as run:
        load_sales_from_folder(run, data_dir)
    return run.read("sales_rejects").select(*sales.REJECT_COLUMNS)


def fact_orders_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one fact per order. The total is fixed on insert, while later batches update the status."""
    with TableStore(spark, output_dir).run() as run:
        load_orders_from_folder(run, data_dir)
    return run.read("fact_orders")


def fact_order_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order lines to their order facts, deferring lines whose header has not arrived yet."""
    with TableStore(spark, output_dir).run() as run:
        load_orders_from_folder(run, data_dir)
    return run.read("fact_order_lines").drop("line_key")


def waiting_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the orders and return the lines that still have no header, for follow-up with the source system."""
    with TableStore(spark, output_dir).run() as run:
        load_orders_from_folder(run, data_dir)
    return run.read("waiting_order_lines")


def fact_billing_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the orders and bill each exactly once."""
    with TableStore(spark, output_dir).run() as run:
        load_orders_from_folder(run, data_dir)
        orders.load_billing(run)
    return run.read("fact_billing").drop("order_key")


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in an order's status between batches."""
    return orders.detect_status_changes(
        orders.filter_dated_headers(
            orders.deduplicate_orders_per_batch(read_staged(spark, data_dir, ORDERS))
        )
    )


def customer_history_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 customer history, reading only rows after the stored watermark."""
    with TableStore(spark, output_dir).run() as run:
        history.load_history(run, read_staged(spark, data_dir, CUSTOMERS))
    return history.format_validity_bounds(run.read(history.HISTORY_TABLE))


def history_load_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the customer history and write per-batch row outcome metrics to an audit table."""
    raw = read_table(spark, data_dir, CUSTOMERS.name)
    with TableStore(spark, output_dir).run() as run:
        new_rows = deliveries.claim_new_rows(run, "history_load_metrics", raw)
        run.append(
            "history_load_metrics", history.load_history_with_metrics(run, new_rows)
        )
    return run.read("history_load_metrics")


def latest_after_watermark(
    spark: SparkSession,
    data_dir: str,
    watermark: datetime = datetime(2026, 4, 1, 2, 20),
) -> DataFrame:
    """Return each customer's latest staged row after ``watermark``, with its values as received."""
    recent = watermarks.filter_after_watermark(
        read_staged(spark, data_dir, CUSTOMERS), watermark
    ).drop("batch_no", "phone")
    latest = last_per_key(
        recent,
        ["customer_id"],
        ["loaded_at", "load_id"],
        F.count("*").alias("rows_seen"),
    )
    return latest.selectExpr("customer_id", "* EXCEPT (customer_id)")


def advance_watermarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Advance each feed's watermark batch by batch, and count the late-arriving rows that it excludes."""
    with TableStore(spark, output_dir).run() as run:
        staged = claim_new_staged_rows(run, "watermarks", data_dir, *FEEDS)
        load_times = {
            feed.name: df.select("batch_no", "loaded_at")
            for feed, df in zip(FEEDS, staged)
        }
        arrival_counts = materialize(
            union_tagged(load_times, "feed")
            .groupBy("feed", "batch_no", "loaded_at")
            .count()
        )
        batch_watermarks = materialize(
            watermarks.compute_watermarks_per_batch(run, arrival_counts)
        )
        per_batch = lookup(
            arrival_counts, broadcast_if_small(batch_watermarks), ["feed", "batch_no"]
        ).groupBy(*batch_watermarks.columns)
        counts = per_batch.agg(
            F.expr("sum(if(loaded_at > mark_before, count, 0)) AS rows_seen"),
            F.expr("sum(if(loaded_at > mark_before, 0, count)) AS rows_missed"),
        )
        run_concurrently(
            spark,
            lambda: run.append("watermark_log", counts),
            lambda: watermarks.upsert_watermarks(run, batch_watermarks),
        )
    return run.read("watermark_log")
