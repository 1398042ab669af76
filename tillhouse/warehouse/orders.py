"""Load the order, order line and billing fact tables.

Unlike sales facts, these need no matching dimension row, and a line may arrive in a different batch from its header.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.functions.dates import as_date
from tillhouse.functions.numbers import MONEY_SUM_TYPE, price_per_unit
from tillhouse.model import schemas
from tillhouse.model.feeds import ARRIVAL_ORDER
from tillhouse.model.statuses import status_key
from tillhouse.operators.buckets import Buckets, is_worth_bucketing
from tillhouse.operators.changes import (
    Changes,
    batch_order_window,
    overwritten,
    build_change_timeline,
)
from tillhouse.operators.joins import (
    broadcast_if_small,
    flag_redeliveries,
    flag_colocated_redeliveries,
    lookup,
)
from tillhouse.operators.keys import union_key_mappings
from tillhouse.operators.picking import last_per_key
from tillhouse.operators.prefilter import IdPrefilter, is_worth_prefiltering
from tillhouse.operators.unions import union_all
from tillhouse.sinks.store import Run
from tillhouse.sources.tables import create_empty_df
from tillhouse.warehouse.backlog import Backlog
from tillhouse.warehouse.dimensions import assign_next_keys
from tillhouse.warehouse.tallies import append_with_stats, tallied, tally_of

# Order lines have no line number, so these columns serve as the deduplication key.
LINE_IDENTITY = ("order_id", "product_id", "quantity", "line_total")

# Order keys per range partition. Keys are assigned by batch and id, so a partition holds orders of similar age and id.
KEYS_PER_RANGE = 2**21

WAITING = Backlog("waiting_order_lines", schemas.PENDING_ORDER_LINES, ["order_id"])

_ORDER_KEYS = ("order_id", "order_key", "first_batch")
# Row count deltas per table. A retried line has a null batch_no and leaves the backlog unless it is still unmatched.
_LINE_WEIGHTS = {
    "fact_order_lines": "int(lacks IS NULL)",
    WAITING.name: "int(lacks IS NOT NULL) - int(batch_no IS NULL)",
}


def deduplicate_orders_per_batch(staged: DataFrame) -> DataFrame:
    """Return one row per order and batch: the latest with a valid date (the *header*), else one with a null date."""
    parsed = staged.select(
        *ARRIVAL_ORDER,
        "order_id",
        "customer_id",
        as_date("order_date").alias("order_date"),
        "status",
    )
    flagged = parsed.withColumn("is_dated", F.isnotnull("order_date"))
    latest = last_per_key(
        flagged, ["order_id", "batch_no"], ["is_dated", *ARRIVAL_ORDER]
    )
    return latest.drop("is_dated", "load_id").withColumn("status_key", status_key())


def filter_dated_headers(deduplicated_orders: DataFrame) -> DataFrame:
    """Return the rows from ``deduplicate_orders_per_batch`` that have a valid order date."""
    return deduplicated_orders.filter("order_date IS NOT NULL")


class IncomingOrders:
    """A load's deduplicated orders, materialized for reuse across fact loads, with a ``prefilter`` on their ids."""

    def __init__(self, staged: DataFrame):
        self.sendings = materialize(deduplicate_orders_per_batch(staged), compact=True)
        self.prefilter = IdPrefilter(self.sendings, "order_id")


class OrderChanges:
    """The inserts and updates that a load's headers make to ``fact_orders``.

    ``new`` holds the first header of each new order, with its ``order_key`` and ``first_batch``. ``updates`` holds the
    headers that change a status, and ``ranges`` lists the key range partitions in which existing orders are updated.
    """

    def __init__(self, run: Run, incoming: IncomingOrders):
        existing = run.read("fact_orders", schemas.FACT_ORDERS).select(
            "order_id", "order_key", "status_key"
        )
        headers = filter_dated_headers(incoming.sendings).drop("status")
        events = build_change_timeline(
            incoming.prefilter.narrow(existing), headers, "order_id", ["status_key"]
        )
        keyed = events.withColumn(
            "order_key", F.first("order_key").over(batch_order_window("order_id"))
        )
        changes = Changes.among(keyed, _key_range())
        inserts = changes.that_are("inserted").withColumn(
            "first_batch", F.col("batch_no")
        )
        self.new = assign_next_keys(
            run, "fact_orders", inserts, changes.inserted, ["batch_no", "order_id"]
        )
        self.updates = changes.that_are("updated")
        self.ranges = changes.places


def detect_status_changes(headers: DataFrame) -> DataFrame:
    """Return a row for each header whose status differs from the previous header of the same order."""
    return headers.select(
        "order_id",
        "batch_no",
        F.lag("status_key")
        .over(batch_order_window("order_id"))
        .alias("old_status_key"),
        F.col("status_key").alias("new_status_key"),
        F.col("loaded_at").alias("changed_at"),
    ).filter("old_status_key <> new_status_key")


def join_lines_to_orders(
    lines: DataFrame, held: DataFrame, due: Sequence[DataFrame], order_keys: DataFrame
) -> DataFrame:
    """Join order keys to the new ``lines`` and to the backlog lines that are ``due`` for retry.

    Lines already in ``held`` or an earlier batch are dropped, but duplicates within a batch are kept. Lines with no
    matching order have ``lacks`` set.
    """
    new_lines = flag_redeliveries(lines, held, LINE_IDENTITY).filter("NOT is_resend")
    return _to_order_line_facts(
        lookup(union_all([new_lines, *due]), order_keys, ["order_id"])
    )


def attach_in_buckets(
    lines: DataFrame,
    held: DataFrame,
    due: Sequence[DataFrame],
    stored_orders: DataFrame,
    new_orders: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Bucketed ``join_lines_to_orders`` for large loads, which also returns ``new_orders`` with their totals.

    Lines and orders are bucketed by order id, so deduplication, key lookup and aggregation run within each bucket and
    the lines are shuffled only once.
    """
    retry_dfs = [df.withColumn("is_due", F.lit(True)) for df in due]
    all_lines = union_all([lines.withColumn("is_due", F.lit(False)), held, *retry_dfs])
    buckets = Buckets(all_lines, "order_id")
    tables = (all_lines, union_all([new_orders, stored_orders]))
    all_lines, orders = run_concurrently(
        lines.sparkSession, *(partial(buckets.store, df) for df in tables)
    )

    lines_to_load = flag_colocated_redeliveries(
        all_lines.in_buckets, LINE_IDENTITY
    ).filter("is_due OR NOT is_resend")
    bucketed_orders = orders.in_buckets.hint("merge")
    parts = [
        (
            _to_order_line_facts(
                lines_to_load.join(
                    bucketed_orders.select(*_ORDER_KEYS), "order_id", "left"
                )
            ),
            bucketed_orders,
        )
    ]
    if (skewed := all_lines.spread) is not None:
        order_keys = broadcast_if_small(orders.spread.select(*_ORDER_KEYS))
        line_facts = join_lines_to_orders(
            skewed.filter("NOT is_due"),
            skewed.filter("batch_no IS NULL"),
            [skewed.filter("is_due")],
            order_keys,
        )
        parts.append((line_facts, orders.spread))
    orders_with_totals = (
        with_initial_order_totals(
            orders_df.filter("first_batch IS NOT NULL"), line_facts
        )
        for line_facts, orders_df in parts
    )
    return union_all(line_facts for line_facts, _ in parts), union_all(
        orders_with_totals
    )


def load_order_lines(
    run: Run, staged_lines: DataFrame, new_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append the new and backlog lines that have a matching order to ``fact_order_lines``.

    Returns ``new_orders`` with their totals, and the unmatched lines. Only backlog partitions with a line for one of
    ``new_orders`` are reprocessed, and only those with an order from ``staged_lines`` are scanned to detect
    redeliveries.
    """
    loaded_lines = run.read("fact_order_lines", schemas.FACT_ORDER_LINES)
    pending_lines = WAITING.peek(
        run, {"order_id": staged_lines.select("order_id").distinct()}
    )
    prefilter = IdPrefilter(staged_lines, "order_id")
    orders = prefilter.narrow(
        run.read("fact_orders", schemas.FACT_ORDERS).select("order_id", "order_key")
    )
    existing_lines = prefilter.narrow(
        union_all([loaded_lines, pending_lines]).select(*LINE_IDENTITY)
    )
    lines = staged_lines.withColumnRenamed("total_price", "line_total").select(
        "load_id", "batch_no", *LINE_IDENTITY
    )
    # Compute any missing table statistics before partitions are removed.
    tally_of(run, WAITING.name)
    retry_dfs = (
        []
        if (retry_lines := WAITING.take(run, {"order_id": new_orders})) is None
        else [retry_lines]
    )

    def append_lines(line_facts: DataFrame) -> list[DataFrame]:
        with tallied(run, line_facts, _LINE_WEIGHTS) as observed:
            return run.append_split(
                observed.select(*loaded_lines.columns, "lacks"),
                F.expr(f"if(lacks IS NULL, 'fact_order_lines', '{WAITING.inbox}')"),
                {
                    "fact_order_lines": loaded_lines.columns,
                    WAITING.inbox: [*pending_lines.columns, "lacks"],
                },
                sort_by="order_id",
            )

    if is_worth_bucketing(staged_lines):
        line_facts, orders_with_totals = attach_in_buckets(
            lines, existing_lines, retry_dfs, orders, new_orders
        )
        return orders_with_totals, append_lines(line_facts)[1]
    added_lines, unmatched_lines = append_lines(
        join_lines_to_orders(
            lines,
            existing_lines,
            retry_dfs,
            union_key_mappings(orders, new_orders, "order_id", "order_key"),
        )
    )
    return with_initial_order_totals(new_orders, added_lines), unmatched_lines


def with_initial_order_totals(
    new_orders: DataFrame, added_lines: DataFrame
) -> DataFrame:
    """Add ``order_total``: the sum of the lines available in the order's first batch, or 0 if there are none."""
    totals = added_lines.groupBy("order_id", "loaded_batch").agg(
        F.sum("line_total").alias("order_total")
    )
    # No line loads before its order, so <= acts as equality. Keeping the id as the only equi-join key avoids
    # reshuffling bucketed tables.
    join_condition = F.expr("order_id = summed_id AND loaded_batch <= first_batch")
    joined = new_orders.join(
        totals.withColumnRenamed("order_id", "summed_id"), join_condition, "left"
    )
    return joined.select(
        *new_orders.columns,
        F.coalesce("order_total", F.lit(0)).cast(MONEY_SUM_TYPE).alias("order_total"),
    )


def load_orders(run: Run, changes: OrderChanges, orders_with_totals: DataFrame) -> None:
    """Upsert ``fact_orders``: insert new orders and apply status changes, keeping other attributes as first loaded.

    Only key range partitions with a status change are rewritten. If they are large, their unchanged orders are copied
    directly to new files without a shuffle.
    """
    merge_inputs = [orders_with_totals, changes.updates]
    copy_tasks = []
    if changes.ranges:
        # Compute any missing table statistics before partitions are dropped.
        tally_of(run, "fact_orders")
        existing = run.read_folders(
            "fact_orders", run.folders("fact_orders", changes.ranges)
        )
        run.drop_partitions("fact_orders", changes.ranges)
        update_prefilter = IdPrefilter(changes.updates, "order_id")
        merge_inputs.append(update_prefilter.narrow(existing))
        if is_worth_prefiltering(existing):
            unchanged = update_prefilter.far(existing).withColumn(
                "_key_range", _key_range()
            )
            copy_tasks.append(
                partial(
                    run.append,
                    "fact_orders",
                    unchanged,
                    "_key_range",
                    sort_by="order_id",
                )
            )
    immutable_columns = [
        "order_key",
        "customer_id",
        "order_date",
        "order_total",
        "first_batch",
    ]
    merged = overwritten(
        union_all(merge_inputs),
        ["order_id"],
        immutable_columns,
        ["status_key", "loaded_at"],
    )
    run_concurrently(
        run.spark,
        lambda: append_orders(run, merged, is_new="_is_new", is_update="_is_changed"),
        *copy_tasks,
    )


def append_orders(
    run: Run, orders: DataFrame, is_new: str = "true", is_update: str = "false"
) -> None:
    """Append rows to ``fact_orders``, partitioned by key range and sorted by order id."""
    rebalanced = orders.withColumn("_key_range", _key_range()).hint(
        "rebalance", "_key_range"
    )
    columns = [*create_empty_df(run.spark, schemas.FACT_ORDERS).columns, "_key_range"]
    with tallied(
        run, rebalanced, {"fact_orders": f"int({is_new})"}, is_update
    ) as observed:
        run.append(
            "fact_orders", observed.select(*columns), "_key_range", sort_by="order_id"
        )


def load_billing(run: Run) -> None:
    """Append one row to ``fact_billing`` for each unbilled order, regardless of status.

    The first run anti-joins against the existing bills. Order keys only increase and every order is billed, so later
    runs select the orders above the stored high-water mark and skip earlier partitions.
    """
    max_order_key = tally_of(run, "fact_orders").highest_key
    checkpoint = run.state.get("billing")
    if checkpoint:
        recent_ranges = range(
            checkpoint["up_to"] // KEYS_PER_RANGE, max_order_key // KEYS_PER_RANGE + 1
        )
        orders = run.read_folders(
            "fact_orders", run.folders("fact_orders", recent_ranges)
        )
        unbilled = orders.filter(F.col("order_key") > checkpoint["up_to"])
        key_offset = checkpoint["key_offset"]
    else:
        billed = run.read("fact_billing", schemas.FACT_BILLING)
        unbilled = run.read("fact_orders").join(billed, "order_key", "left_anti")
        key_offset = max(tally_of(run, "fact_billing").highest_key, 0)
    bills = unbilled.selectExpr(
        f"order_key + {key_offset} AS billing_key",
        "order_key",
        "order_id",
        "order_total AS billed_total",
        "first_batch AS billed_batch",
    )
    append_with_stats(run, "fact_billing", bills)
    run.state["billing"] = {"up_to": max_order_key, "key_offset": key_offset}


def load_order_facts(run: Run, changes: OrderChanges, staged_lines: DataFrame) -> None:
    """Load the order lines, then the orders with totals computed from those lines.

    Unmatched lines go to ``waiting_order_lines``, which is not affected by the staging purge.
    """
    orders_with_totals, unmatched_lines = load_order_lines(
        run, staged_lines, changes.new
    )
    run_concurrently(
        run.spark,
        lambda: load_orders(run, changes, orders_with_totals),
        lambda: WAITING.shelve(run, unmatched_lines),
    )


def _to_order_line_facts(keyed_lines: DataFrame) -> DataFrame:
    return keyed_lines.withColumns(
        {
            "unit_price": price_per_unit("line_total", "quantity"),
            "loaded_batch": F.greatest("batch_no", "first_batch"),
            "line_key": F.lit(None).cast("bigint"),
            "lacks": F.when(F.isnull("order_key"), "order_id"),
        }
    )


def _key_range() -> Column:
    return F.expr(f"order_key DIV {KEYS_PER_RANGE}")
