"""Loads that read the existing warehouse and the feeds directly from a data folder, bypassing the staging tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.model import schemas
from tillhouse.model.feeds import CUSTOMERS, FEEDS, ORDER_LINES, ORDERS, Feed
from tillhouse.operators.joins import lookup
from tillhouse.operators.unions import union_all
from tillhouse.quality.validation import filter_stageable_rows
from tillhouse.sinks.store import Run
from tillhouse.sources.tables import create_empty_df, read_table, table_path
from tillhouse.warehouse import deliveries, history, orders, sales
from tillhouse.warehouse.bookmarks import IncrementalFeed
from tillhouse.warehouse.tallies import append_with_stats


def initialize_warehouse(run: Run, data_dir: str) -> None:
    """Initialize a warehouse from the ``dw_`` tables in ``data_dir``, without copying or modifying them."""
    for name, (source_table, schema) in schemas.OPENING_TABLES.items():
        if name not in run.tables:
            run.adopt(name, table_path(data_dir, source_table), schema)


def import_prior_state(run: Run, data_dir: str) -> None:
    """Import the order facts, pending lines and customer history from the ``prior_`` tables, preserving their keys.

    The data is copied once, into a layout that lets later loads read and rewrite only the affected partitions.
    """
    if "fact_orders" in run.tables:
        return
    read_prior = partial(read_table, run.spark, data_dir)

    def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
        empty_df = create_empty_df(run.spark, schema)
        return union_all([empty_df, df]).select(*empty_df.columns)

    def read_with_order_ids(table: str, schema: str) -> DataFrame:
        order_ids_df = read_prior("prior_orders").select("order_key", "order_id")
        return conform_to_schema(
            lookup(read_prior(table), order_ids_df, ["order_key"]), schema
        )

    lines_df = read_with_order_ids("prior_order_lines", schemas.FACT_ORDER_LINES)
    valid_to = F.when(
        F.col("is_current"), timestamp_ntz_literal(history.OPEN_END)
    ).otherwise(F.col("valid_to"))
    versions_df = read_prior("prior_customer_history").withColumn("valid_to", valid_to)
    watermark_df = read_prior("prior_watermarks").filter(
        F.col("entity") == history.HISTORY_TABLE
    )
    run_concurrently(
        run.spark,
        lambda: orders.append_orders(
            run, conform_to_schema(read_prior("prior_orders"), schemas.FACT_ORDERS)
        ),
        lambda: append_with_stats(
            run, "fact_order_lines", lines_df, sort_by="order_id"
        ),
        lambda: append_with_stats(
            run,
            "fact_billing",
            read_with_order_ids("prior_billing", schemas.FACT_BILLING),
        ),
        lambda: orders.WAITING.shelve(
            run,
            read_prior("prior_waiting_lines").withColumn("lacks", F.lit("order_id")),
        ),
        lambda: history.HISTORY_VERSIONS.start_with(run, versions_df),
        lambda: run.append(
            "watermarks",
            watermark_df.select(F.lit(CUSTOMERS.name).alias("feed"), "mark"),
        ),
    )


def delivery_kind(feed: Feed, load_name: str) -> str:
    """Return the state key under which the store tracks the batches of ``feed`` ingested by the given load."""
    return f"{feed.name} for {load_name}"


def claim_new_staged_rows(
    run: Run, load_name: str, data_dir: str, *feeds: Feed
) -> list[DataFrame]:
    """Return, per feed, the staged rows of the batches that the given load has not yet ingested into this store."""

    def claim_feed_rows(feed: Feed) -> DataFrame:
        kind = delivery_kind(feed, load_name)
        incremental_feed = IncrementalFeed(run, kind, data_dir, feed)
        incremental_feed.mark_read(run)
        return filter_stageable_rows(
            deliveries.claim_new_rows(run, kind, incremental_feed.rows), feed
        )

    return run_concurrently(
        run.spark, *(partial(claim_feed_rows, feed) for feed in feeds)
    )


def load_sales_from_folder(run: Run, data_dir: str) -> DataFrame:
    """Load the dimensions and sales facts from the new batches in ``data_dir``; return the inserted facts."""
    initialize_warehouse(run, data_dir)
    return sales.load_dimensions_and_sales(
        run, dict(zip(FEEDS, claim_new_staged_rows(run, "sales", data_dir, *FEEDS)))
    )


def load_orders_from_folder(run: Run, data_dir: str) -> None:
    """Load the order and order line facts from the new batches in ``data_dir``."""
    orders_df, lines_df = claim_new_staged_rows(
        run, "orders", data_dir, ORDERS, ORDER_LINES
    )
    orders.load_order_facts(
        run, orders.OrderChanges(run, orders.IncomingOrders(orders_df)), lines_df
    )
