"""Reprocess quarantined sales once their missing header, customer, product, category or calendar date is available."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.execution import run_concurrently, materialize
from tillhouse.model import schemas
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.picking import last_per_key
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.sinks.store import Run, Snapshot
from tillhouse.warehouse import sales
from tillhouse.warehouse.dimensions import get_current_keys, get_stored_calendar
from tillhouse.warehouse.orders import (
    filter_dated_headers,
    deduplicate_orders_per_batch,
)

RECOVERIES_TABLE = "sales_recoveries"
_RECOVERIES_SCHEMA = "batch_no int, load_id bigint, reason string"


def reprocess_rejected_sales(run: Run, staged_orders: DataFrame) -> None:
    """Retry the lines in ``sales_rejects`` against each order's latest header and the current dimensions.

    A valid line moves to ``fact_sales``, unless its order and product are already loaded or also pass in an earlier
    batch. ``sales_recoveries`` records its original reject reason. Other lines stay rejected with their original reason.

    Only backlog partitions with a line waiting on a now-valid order or product are read. Their remaining lines are
    reindexed by their current missing dependency, so a run with nothing new reads no lines and writes nothing.
    """
    keys = get_current_keys(run)
    calendar = get_stored_calendar(run)
    backlog_prefilter = IdPrefilter(sales.REJECTS.index(run), "order_id")
    headers = sales.resolve_header_keys(
        _get_latest_headers(backlog_prefilter.narrow(staged_orders)), keys, calendar
    )
    valid_parents = {
        "order_id": headers.filter("date_key IS NOT NULL AND customer_key IS NOT NULL"),
        "product_id": lookup(
            keys.product_states,
            broadcast_if_small(keys.categories),
            ["category"],
            "left_semi",
        ),
    }
    if (retry_lines := sales.REJECTS.take(run, valid_parents)) is None:
        return

    prefilter = IdPrefilter(retry_lines, "order_id")
    lines = retry_lines.withColumnsRenamed(
        {"reason": "first_reason", "line_total": "total_price"}
    )
    headers = _get_latest_headers(prefilter.narrow(staged_orders))
    matched = materialize(
        sales.match_lines(
            lines, headers, keys, calendar, same_batch=False, carried=["first_reason"]
        )
    )
    validated = materialize(
        sales.reject_already_loaded(
            matched, sales.get_candidate_fact_keys(run, prefilter)
        )
    )
    recovered = validated.filter("reason IS NULL").selectExpr(
        "batch_no", "load_id", "first_reason AS reason"
    )
    run_concurrently(
        run.spark,
        lambda: run.append(RECOVERIES_TABLE, recovered),
        lambda: sales.append_sales(run, validated, "first_reason"),
    )


def get_recovered_sales(warehouse: Snapshot) -> DataFrame:
    """Return all recovered sales facts, each with its original reject ``reason``."""
    loaded = warehouse.read("fact_sales", schemas.FACT_SALES).filter(
        "load_id IS NOT NULL"
    )
    return lookup(
        loaded,
        warehouse.read(RECOVERIES_TABLE, _RECOVERIES_SCHEMA),
        ["batch_no", "load_id"],
        "inner",
    )


def _get_latest_headers(staged_orders: DataFrame) -> DataFrame:
    return last_per_key(
        filter_dated_headers(deduplicate_orders_per_batch(staged_orders)),
        ["order_id"],
        ["batch_no"],
    )
