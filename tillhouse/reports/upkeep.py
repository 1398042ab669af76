"""Incremental dashboard refresh for a warehouse that loads sales batch by batch."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, scratch_scope
from tillhouse.model.feeds import Feed
from tillhouse.quality.validation import filter_stageable_rows
from tillhouse.reports.dashboard import dashboard_contents, refresh_dashboard
from tillhouse.reports.star import Star
from tillhouse.sinks.store import Run, Snapshot, TableStore
from tillhouse.warehouse import deliveries
from tillhouse.warehouse.from_folder import delivery_kind
from tillhouse.warehouse.sales import load_dimensions_and_sales

UPKEEP_LOG = "upkeep_log"

_LOG_SCHEMA = (
    "batch_no int, filter_year string, filter_category string, report string, row_count bigint, "
    "revenue decimal(22,2), customers bigint, products bigint, leader string"
)


def load_and_refresh_reports(
    warehouse: TableStore, dashboard: TableStore, raw_feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Load each new sales batch, refresh the reports after it and return the per-batch log of report contents.

    Each batch loads concurrently with the refresh for the previous batch and is published only after that refresh.
    If the job is interrupted, the reports therefore lag by at most one batch, which the next job catches up on first.
    """
    offers = deliveries.IncomingBatches.of(raw_feeds)
    loaded_batches = deliveries.taken_batches(warehouse.published())
    with warehouse.run() as run:
        _register_batches(run, offers.only(loaded_batches))
    for batch_no in sorted(offers.newest.keys() - loaded_batches):
        staged_feeds = {
            feed: filter_stageable_rows(df.filter(F.col("batch_no") == batch_no), feed)
            for feed, df in raw_feeds.items()
        }
        with scratch_scope(warehouse.spark), warehouse.run() as run:
            _register_batches(run, offers.only([batch_no]))
            run.state["last_batch"] = batch_no
            refresh_previous_batch = partial(
                update_dashboard, dashboard, warehouse.published()
            )
            run_concurrently(
                run.spark,
                refresh_previous_batch,
                partial(load_dimensions_and_sales, run, staged_feeds),
            )
    update_dashboard(dashboard, warehouse.published())
    return dashboard.read(UPKEEP_LOG, _LOG_SCHEMA)


def update_dashboard(dashboard: TableStore, warehouse: Snapshot) -> None:
    """Atomically publish all reports for this warehouse snapshot, unless they are already up to date."""
    batch_no = warehouse.state.get("last_batch")
    snapshot_fingerprint = sha256(
        json.dumps([warehouse.store.root, warehouse.tables, batch_no]).encode()
    ).hexdigest()
    with scratch_scope(dashboard.spark), dashboard.run() as run:
        if run.state.get("shown") != snapshot_fingerprint:
            run.state["shown"] = snapshot_fingerprint
            refresh_dashboard(run, Star.published(warehouse))
            if batch_no is not None:
                contents = dashboard_contents(run).select(
                    F.lit(batch_no).alias("batch_no"), "*"
                )
                run.replace_batch(UPKEEP_LOG, contents, batch_no)


def _register_batches(run: Run, offers: deliveries.IncomingBatches) -> None:
    for feed, fingerprints in offers.fingerprints.items():
        deliveries.register_batches(run, delivery_kind(feed, "sales"), fingerprints)
