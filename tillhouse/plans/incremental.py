"""Daily incremental warehouse load: process each new batch in its own run, from validation to the staging purge."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, scratch_scope
from tillhouse.model import schemas
from tillhouse.model.feeds import CUSTOMERS, FEEDS, Feed
from tillhouse.plans.warehouse_load import TABLE_AMOUNTS, load_star
from tillhouse.sinks.housekeeping import delete_own_unused_folders, rows_left_on_disk
from tillhouse.sinks.store import Run, TableStore
from tillhouse.sources.tables import create_literal_df
from tillhouse.warehouse import staging, watermarks
from tillhouse.warehouse.deliveries import IncomingBatches
from tillhouse.warehouse.history import HISTORY_TABLE, load_history
from tillhouse.warehouse.orders import WAITING
from tillhouse.warehouse.tallies import (
    TableStats,
    get_row_count_and_amount,
    get_stats_for_tables,
)

LOAD_LOG = "load_log"

# Maps each logged table to its name in the load log.
_LOGGED_TABLES = {name: name for name in (*TABLE_AMOUNTS, HISTORY_TABLE)} | {
    WAITING.name: "waiting_lines"
}


def load_new_batches(
    store: TableStore, raw_feeds: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Load the feed batches that have not been processed yet, in order, and return the load log of all runs."""
    incoming = IncomingBatches.of(raw_feeds)
    if known_batches := staging.get_delivered_batches(store.published()):
        # Restaging known batches is idempotent, but raises an error if one of them has gained rows.
        with store.run() as run:
            replayed_feeds = {
                feed: df.filter(F.col("batch_no").isin(known_batches))
                for feed, df in raw_feeds.items()
            }
            staging.stage_feeds(
                run, replayed_feeds, offers=incoming.only(known_batches)
            )
    processed_batches = set(known_batches).difference(
        staging.get_pending_batches(store.published())
    )
    for batch_no in sorted(incoming.newest.keys() - processed_batches):
        batch_feeds = {
            feed: df.filter(F.col("batch_no") == batch_no)
            for feed, df in raw_feeds.items()
        }
        load_batch(
            store,
            batch_feeds,
            batch_no,
            incoming.newest[batch_no],
            incoming.only([batch_no]),
        )
    return store.read(LOAD_LOG, schemas.LOAD_LOG)


def load_batch(
    store: TableStore,
    batch_feeds: Mapping[Feed, DataFrame],
    batch_no: int,
    run_time: datetime,
    incoming: IncomingBatches | None = None,
) -> None:
    """Load one batch in an atomic run that reads only that batch and the stored state.

    The batch is validated and staged, merged into the star schema and the customer history, and logged. Staging is
    purged as of ``run_time``, then unused folders written by this ``store`` are deleted.
    """

    def load_customer_history() -> datetime:
        load_history(run, staged[CUSTOMERS])
        return watermarks.get_stored_watermark(run, CUSTOMERS.name)

    def purge_staging() -> int:
        staging.purge(run, run_time)
        return rows_left_on_disk(
            run, [staging.staging_table(feed.name) for feed in FEEDS]
        )

    previous_snapshot = store.published()
    with scratch_scope(store.spark), store.run() as run:
        stats_before, _ = run_concurrently(
            run.spark,
            lambda: get_stats_for_tables(run, _LOGGED_TABLES),
            lambda: staging.stage_feeds(run, batch_feeds, offers=incoming),
        )
        staged = {
            feed: staging.read_pending_rows(run, feed, [batch_no]) for feed in FEEDS
        }
        # No files are deleted until the run is published, so the purge can run concurrently with the loads.
        staging.mark_processed(run, [batch_no])
        _, watermark, staged_count = run_concurrently(
            run.spark,
            lambda: load_star(run, staged),
            load_customer_history,
            purge_staging,
        )
        entries = [
            (batch_no, *entry)
            for entry in _log_entries(run, stats_before, watermark, staged_count)
        ]
        run.replace_batch(
            LOAD_LOG, create_literal_df(run.spark, schemas.LOAD_LOG, entries), batch_no
        )
    delete_own_unused_folders(store, since=previous_snapshot)


def _log_entries(
    run: Run,
    stats_before: Mapping[str, TableStats],
    watermark: datetime,
    staged_count: int,
) -> Iterator[tuple]:
    """Yield each table's row count and amount after the run, its updated row count, and the history watermark.

    The staging count covers all rows on disk, including purged rows in files that the job is not allowed to delete.
    """
    for table, stats in get_stats_for_tables(run, _LOGGED_TABLES).items():
        updated_count = stats.updates - stats_before[table].updates
        yield _LOGGED_TABLES[table], *get_row_count_and_amount(
            table, stats
        ), updated_count, (watermark if table == HISTORY_TABLE else None)
    yield "staging", staged_count, None, 0, None
