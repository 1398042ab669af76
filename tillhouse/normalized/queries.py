"""Jobs that load the normalised store from a data directory.

Each job reads back and returns its output. A rerun with the same ``output_dir`` processes only new batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import run_concurrently
from tillhouse.model.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tillhouse.normalized.load import (
    TABLE_AMOUNTS,
    NormalizedLoad,
    update_normalized_store,
)
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.quality.validation import read_valid, filter_valid_rows
from tillhouse.sinks.store import Run, TableStore
from tillhouse.sources.tables import read_feeds, read_table
from tillhouse.warehouse.deliveries import claim_new_rows
from tillhouse.warehouse.staging import stage_feeds


def store_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the first eligible record for each new customer."""
    with TableStore(spark, output_dir).run() as run:
        _build_load(run, data_dir, CUSTOMERS).customers()
    return run.read("store_customers").drop("load_id")


def store_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert one category per name, ignoring case and keeping the first spelling."""
    with TableStore(spark, output_dir).run() as run:
        return NormalizedLoad(
            run, {PRODUCTS: read_valid(spark, data_dir, PRODUCTS)}
        ).categories()


def store_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the first eligible record for each new product, with a foreign key to its category."""
    with TableStore(spark, output_dir).run() as run:
        _build_load(run, data_dir, PRODUCTS).products()
    categories = broadcast_if_small(run.read("store_categories").drop("created_at"))
    return lookup(run.read("store_products"), categories, ["category_id"]).select(
        *("product_id", "product_name", "category_id", "category", "price", "stock"),
        *("product_state", "created_at", "batch_no"),
    )


def store_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each new order that has a parseable date and an existing customer."""
    with TableStore(spark, output_dir).run() as run:
        _build_load(run, data_dir, CUSTOMERS, ORDERS).orders()
    return run.read("store_orders").drop("load_id")


def store_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert one line per order and product, provided both exist in the store."""
    with TableStore(spark, output_dir).run() as run:
        _build_load(run, data_dir, *FEEDS).order_lines()
    return run.read("store_order_lines").drop("load_id")


def store_refusals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the store and return the valid rows that were rejected or skipped, with the violated constraint."""
    with TableStore(spark, output_dir).run() as run:
        _build_load(run, data_dir, *FEEDS).everything()
    return run.read("store_refusals")


def _build_load(run: Run, data_dir: str, *feeds: Feed) -> NormalizedLoad:
    def read_new_rows(feed: Feed) -> DataFrame:
        raw = read_table(run.spark, data_dir, feed.name)
        return filter_valid_rows(
            claim_new_rows(run, f"{feed.name} for the normalised store", raw), feed
        )

    return NormalizedLoad(
        run,
        dict(
            zip(
                feeds,
                run_concurrently(
                    run.spark, *(partial(read_new_rows, feed) for feed in feeds)
                ),
            )
        ),
    )
