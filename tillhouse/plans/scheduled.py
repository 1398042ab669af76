"""Scheduled end-to-end load: each run ingests the files and API responses that arrived since the previous run.

The exports, normalised store, staging, star schema and history share one table store here and are updated
atomically. A failed run leaves all of them unchanged, and the next run picks up the same input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, scratch_scope
from tillhouse.model.calendar import Calendar
from tillhouse.model.feeds import CUSTOMERS, FEEDS
from tillhouse.normalized import load as normalized
from tillhouse.plans import api_ingest, csv_ingest, warehouse_load
from tillhouse.plans.extraction import Source, export_summary
from tillhouse.plans.failures import unless_unreadable
from tillhouse.quality.validation import filter_valid_rows
from tillhouse.sinks.exports import has_export, read_export
from tillhouse.sinks.housekeeping import delete_own_unused_folders, rows_left_on_disk
from tillhouse.sinks.store import Run, TableStore
from tillhouse.sources.drops import FileSource
from tillhouse.sources.http import RetryPolicy
from tillhouse.sources.tables import create_literal_df
from tillhouse.warehouse import deliveries, staging
from tillhouse.warehouse.dimensions import load_calendar, load_statuses
from tillhouse.warehouse.from_folder import initialize_warehouse
from tillhouse.warehouse.history import HISTORY_TABLE, load_history
from tillhouse.warehouse.tallies import get_row_count_and_amount, get_stats_for_tables

START_LOG = "start_log"

_LOG_SCHEMA = "start_no int, table_name string, row_count bigint, amount decimal(22,2)"
_LOGGED = (*normalized.TABLE_AMOUNTS, *warehouse_load.TABLE_AMOUNTS, HISTORY_TABLE)
_TEXT_KINDS = tuple(map(csv_ingest.text_kind, FEEDS))


@dataclass(frozen=True)
class ScheduledSources:
    """The file and API sources of a scheduled run, both optional. Responses fetched ``live`` always count as new."""

    drop: FileSource | None = None
    responses: Source | None = None
    retry_policy: RetryPolicy = RetryPolicy()
    live: bool = False


def run_scheduled_load(
    store: TableStore,
    arrivals: ScheduledSources,
    run_time: datetime,
    opening_dir: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Load all new input as one batch, purge expired staging data, and return the log of all scheduled runs.

    A run is identified by its ``run_time``, and repeating it without new input is a no-op. An unreadable source is
    logged and retried on the next run. A new warehouse is initialised from the ``dw_`` tables in ``opening_dir``, or
    starts empty. Purged or replaced data is deleted from disk only if this ``store`` wrote it.
    """
    with scratch_scope(store.spark), store.run() as run:
        listing_before = run.listing()
        batch_no = staging.get_next_batch_no(run)
        if opening_dir:
            initialize_warehouse(run, opening_dir)
        routed, responses_df, *_ = run_concurrently(
            run.spark,
            partial(_ingest_new_files, run, arrivals, batch_no, run_time),
            partial(_ingest_new_responses, run, arrivals, batch_no, run_time),
            partial(load_calendar, run, calendar),
            partial(load_statuses, run),
        )
        run_history = run.state.setdefault("starts", {})
        run_entry = run_history.setdefault(
            run_time.isoformat(), {"number": len(run_history) + 1, "batches": []}
        )
        if routed is not None or responses_df is not None:
            run_entry["batches"].append(batch_no)
            _load(run, routed, responses_df, batch_no, run_time)

        expired_times = [
            time
            for time in run_history
            if datetime.fromisoformat(time) < run_time - staging.RETENTION
        ]
        expired_batches = [
            batch for time in expired_times for batch in run_history[time]["batches"]
        ]
        staging.purge_batches(
            run, expired_batches, [*staging.STAGED_KINDS, *_TEXT_KINDS]
        )
        if run.listing() != listing_before:
            entries = [(run_entry["number"], *entry) for entry in _log_entries(run)]
            run.drop_partitions(START_LOG, [run_entry["number"]])
            run.append(
                START_LOG,
                create_literal_df(run.spark, _LOG_SCHEMA, entries),
                "start_no",
            )
    delete_own_unused_folders(store)
    return store.read(START_LOG)


def _ingest_new_files(
    run: Run, arrivals: ScheduledSources, batch_no: int, run_time: datetime
) -> DataFrame | None:
    ingest = partial(csv_ingest.take_new_files, run, arrivals.drop, batch_no, run_time)
    return arrivals.drop and unless_unreadable(run, run_time, "csv_files", ingest)


def _ingest_new_responses(
    run: Run, arrivals: ScheduledSources, batch_no: int, run_time: datetime
) -> DataFrame | None:
    def ingest() -> DataFrame | None:
        if arrivals.live:
            return api_ingest.read_responses(
                arrivals.responses(), arrivals.retry_policy
            )
        return api_ingest.ingest_new_requests(
            run, arrivals.responses(), batch_no, run_time, arrivals.retry_policy
        )

    return arrivals.responses and unless_unreadable(
        run, run_time, "api_responses", ingest
    )


def _load(
    run: Run,
    routed: DataFrame | None,
    responses_df: DataFrame | None,
    batch_no: int,
    run_time: datetime,
) -> None:
    deliveries.register_batches(run, START_LOG, {batch_no: [0, 0]})
    tasks, valid_records = [], {}
    if routed is not None:
        tasks.append(partial(_load_records, run, routed, batch_no, run_time))
        valid_records["csv"] = [routed.filter("export_line IS NOT NULL")]
    if responses_df is not None:
        tasks.append(
            partial(api_ingest.ingest_records, run, run, responses_df, batch_no)
        )
        valid_records["api"] = [
            responses_df.filter("record_no IS NOT NULL AND failed = ''")
        ]
    run_concurrently(run.spark, *tasks, partial(export_summary, run, valid_records))
    staging.mark_processed(run, [batch_no], [*staging.STAGED_KINDS, *_TEXT_KINDS])


def _load_records(
    run: Run, routed: DataFrame, batch_no: int, run_time: datetime
) -> None:
    """Export and stage new CSV records, and load the normalised store, star schema and history concurrently."""
    file_numbers = csv_ingest.assign_file_numbers(routed.filter("outcome = 'file'"))
    records_df = routed.filter("outcome IN ('routed', 'too_long')").withColumn(
        "batch_no", F.lit(batch_no)
    )
    feed_rows_df = csv_ingest.as_feed_rows(records_df, file_numbers, run_time)
    raw_feeds = {
        feed: feed_rows_df.filter(F.col("route") == feed.route) for feed in FEEDS
    }

    def load_normalized_store() -> None:
        standard_file_rows = {
            feed: raw_feeds[feed].filter(F.col("file_name") == feed.file_name)
            for feed in FEEDS
        }
        valid_feeds = {
            feed: filter_valid_rows(
                standard_file_rows[feed].select(*feed.raw_columns), feed
            )
            for feed in FEEDS
        }
        normalized.NormalizedLoad(run, valid_feeds).everything()

    def load_warehouse() -> None:
        staging.stage_feeds(run, raw_feeds)
        staged = {
            feed: staging.read_pending_rows(run, feed, [batch_no]) for feed in FEEDS
        }
        run_concurrently(
            run.spark,
            partial(warehouse_load.load_star, run, staged),
            partial(load_history, run, staged[CUSTOMERS]),
        )

    run_concurrently(
        run.spark,
        partial(csv_ingest.ingest_records, run, run, routed, batch_no),
        load_normalized_store,
        load_warehouse,
    )


def _log_entries(run: Run) -> Iterator[tuple]:
    def count_exported_records() -> int:
        return (
            read_export(run, api_ingest.EXPORT_NAME).count()
            if has_export(run, api_ingest.EXPORT_NAME)
            else 0
        )

    count_tasks = {
        "api_export": count_exported_records,
        "staging": partial(
            rows_left_on_disk, run, [*map(staging.staging_table, _TEXT_KINDS)]
        ),
        "comments": partial(
            rows_left_on_disk, run, [staging.staging_table(staging.COMMENTS_KIND)]
        ),
    }
    yield from (
        (table, *get_row_count_and_amount(table, stats))
        for table, stats in get_stats_for_tables(run, _LOGGED).items()
    )
    yield from (
        (name, count, None)
        for name, count in zip(
            count_tasks, run_concurrently(run.spark, *count_tasks.values())
        )
    )
