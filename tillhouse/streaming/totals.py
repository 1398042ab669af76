"""Streaming aggregations backed by Spark's state store. Each micro-batch upserts only the keys it changed.

Rows are partially aggregated before the shuffle, so a hot key does not overload the task that holds its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.calendar import Calendar
from tillhouse.model.feeds import ARRIVAL_ORDER, ORDERS
from tillhouse.model.statuses import is_cancelled, status_key
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.quality.validation import filter_stageable_rows
from tillhouse.sinks.store import TableStore
from tillhouse.streaming.publishing import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    publish_micro_batches,
)

ORDER_STATUSES = KeyedTable(
    "order_statuses",
    "order_id bigint, status_key int, updated_at timestamp_ntz, sendings bigint, ever_cancelled boolean",
    ["order_id"],
)
DAILY_REVENUE = KeyedTable(
    "daily_revenue",
    "sale_date date, category string, line_count bigint, units bigint, revenue decimal(22,2)",
    ["sale_date", "category"],
)


def track_order_statuses(
    raw: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each order's latest status by arrival order; an older row delivered late never overwrites it."""
    grouped_orders = filter_stageable_rows(raw, ORDERS).groupBy("order_id")
    statuses = grouped_orders.agg(
        F.max(F.struct(*ARRIVAL_ORDER, status_key().alias("status_key"))).alias("last"),
        F.count("*").alias("sendings"),
        F.bool_or(is_cancelled()).alias("ever_cancelled"),
    )
    updates = statuses.selectExpr(
        "*", "last.status_key", "last.loaded_at AS updated_at"
    )
    return publish_micro_batches(
        ORDER_STATUSES.name, updates, store, ORDER_STATUSES.upsert, trigger, "update"
    )


def track_daily_revenue(
    sales: DataFrame,
    categories: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW,
    calendar: Calendar = Calendar(),
) -> StreamingQuery:
    """Maintain line count, units and revenue by sale date and category. The calendar range bounds the state size."""
    category_lookup = broadcast_if_small(categories.select("category_key", "category"))
    facts = sales.filter(calendar.covers()).join(category_lookup, "category_key")
    updates = facts.groupBy(calendar.day_of().alias("sale_date"), "category").agg(
        F.expr("count(*) AS line_count"),
        F.expr("sum(quantity) AS units"),
        F.expr("sum(line_total) AS revenue"),
    )
    return publish_micro_batches(
        DAILY_REVENUE.name, updates, store, DAILY_REVENUE.upsert, trigger, "update"
    )
