"""Load pending staged rows into the star schema and publish it."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.execution import run_concurrently
from tillhouse.functions.dates import utc_now
from tillhouse.model.feeds import CUSTOMERS, FEEDS, ORDER_LINES, ORDERS, PRODUCTS, Feed
from tillhouse.sinks.store import Run, TableStore
from tillhouse.warehouse import staging
from tillhouse.warehouse.dimensions import load_dimensions, load_static_dimensions
from tillhouse.warehouse.orders import (
    OrderChanges,
    IncomingOrders,
    load_billing,
    load_order_facts,
)
from tillhouse.warehouse.sales import load_sales

# Maps each star schema table to the column summed for its amount, or None if it has none.
TABLE_AMOUNTS = {
    "dim_date": None,
    "dim_order_status": None,
    "dim_category": None,
    "dim_customer": None,
    "dim_product": None,
    "fact_sales": "line_total",
    "fact_orders": "order_total",
    "fact_order_lines": "line_total",
    "fact_billing": "billed_total",
}
PRIMARY_KEYS = {
    "dim_date": "date_key",
    "dim_order_status": "status_key",
    "dim_category": "category_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "fact_sales": "sale_key",
    "fact_orders": "order_key",
    "fact_billing": "billing_key",
}
# The parent tables of each fact table. Each foreign key has the same name as the parent's primary key.
PARENTS = {
    "fact_sales": ("dim_date", "dim_category", "dim_customer", "dim_product"),
    "fact_orders": ("dim_order_status",),
    "fact_order_lines": ("fact_orders",),
    "fact_billing": ("fact_orders",),
}

_log = logging.getLogger(__name__)


def load_star(run: Run, staged: Mapping[Feed, DataFrame]) -> DataFrame:
    """Merge staged rows into all dimensions and then all facts; return the inserted sales facts.

    The number of Spark jobs and of scans of the stored tables does not depend on the number of batches.
    """
    order_lines_df = staged[ORDER_LINES]

    def prepare_orders() -> tuple[IncomingOrders, OrderChanges]:
        incoming_orders = IncomingOrders(staged[ORDERS])
        return incoming_orders, OrderChanges(run, incoming_orders)

    dimension_keys, (incoming_orders, order_changes) = run_concurrently(
        run.spark,
        lambda: load_dimensions(run, staged[CUSTOMERS], staged[PRODUCTS]),
        prepare_orders,
    )

    def load_orders_and_billing() -> None:
        load_order_facts(run, order_changes, order_lines_df)
        load_billing(run)

    new_sales_df, _ = run_concurrently(
        run.spark,
        lambda: load_sales(run, order_lines_df, incoming_orders, dimension_keys),
        load_orders_and_billing,
    )
    return new_sales_df


def load_batches(run: Run, batches: Collection[int]) -> DataFrame:
    """Run ``load_star`` on the given pending batches, which are marked processed when the run is published."""
    new_sales_df = load_star(
        run, {feed: staging.read_pending_rows(run, feed, batches) for feed in FEEDS}
    )
    staging.mark_processed(run, batches)
    return new_sales_df


def load_pending(store: TableStore, batches_per_run: int | None = None) -> None:
    """Load all pending batches, oldest first, and publish after every ``batches_per_run`` of them.

    By default all batches are loaded in a single run, which is cheapest. A failed run publishes nothing and is
    retried with half its batches, so a bad batch does not block earlier ones. When a single batch fails, its error is
    raised; that batch and all later ones stay pending until the next load.
    """
    if batches_per_run is not None and batches_per_run < 1:
        raise ValueError("batches_per_run must be at least 1")
    with store.run() as run:
        load_static_dimensions(run)
    while pending_batches := staging.get_pending_batches(store.published()):
        batches = pending_batches[:batches_per_run]
        try:
            with store.run() as run:
                load_batches(run, batches)
        except Exception:
            if len(batches) == 1:
                raise
            _log.warning(
                "Loading batches %s together failed; trying fewer.",
                batches,
                exc_info=True,
            )
            batches_per_run = len(batches) // 2


def load_warehouse(
    store: TableStore,
    run_time: datetime | None = None,
    batches_per_run: int | None = None,
) -> None:
    """Run ``load_pending``, then purge the staged rows that are past their retention period."""
    load_pending(store, batches_per_run)
    with store.run() as run:
        staging.purge(run, run_time or utc_now())
