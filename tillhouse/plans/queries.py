"""End-to-end jobs over a data folder. Each returns a summary of what it published.

The CSV jobs read the ``csv_files`` table, or files on disk if a ``drop_folder`` is given. A job that stages data
appends its delivery under the next unused batch number; pass ``batch_no`` only to retry a delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.functions.dates import timestamp_ntz_literal, utc_now
from tillhouse.model.feeds import FEEDS, ORDERS
from tillhouse.normalized.load import update_normalized_store
from tillhouse.operators.joins import lookup
from tillhouse.plans import api_ingest as api_steps
from tillhouse.plans import csv_ingest as csv_steps
from tillhouse.plans.etl import run_etl
from tillhouse.plans.extraction import Sources, export_summary
from tillhouse.plans.incremental import load_new_batches
from tillhouse.plans.intake import delivery_report, ingest_delivery
from tillhouse.plans.outputs import OutputStores
from tillhouse.plans.scheduled import START_LOG, ScheduledSources, run_scheduled_load
from tillhouse.plans.warehouse_load import (
    PARENTS,
    PRIMARY_KEYS,
    TABLE_AMOUNTS,
    load_batches,
    load_pending,
    load_star,
    load_warehouse,
)
from tillhouse.quality.drift import detect_drift
from tillhouse.quality.validation import read_staged, read_valid
from tillhouse.reports.star import Star
from tillhouse.sinks.store import Snapshot, TableStore
from tillhouse.sources import api
from tillhouse.sources.csv_files import scan_files
from tillhouse.sources.csv_folders import read_pieces
from tillhouse.sources.drops import FolderFileSource, TableFileSource
from tillhouse.sources.routing import routed_records
from tillhouse.sources.tables import read_feeds, read_table
from tillhouse.warehouse import staging
from tillhouse.warehouse.bookmarks import unread_feeds
from tillhouse.warehouse.dimensions import load_calendar, get_stored_calendar
from tillhouse.warehouse.from_folder import (
    load_sales_from_folder,
    claim_new_staged_rows,
    initialize_warehouse,
    import_prior_state,
)
from tillhouse.warehouse.recovery import reprocess_rejected_sales, get_recovered_sales
from tillhouse.warehouse.sales import with_dimension_values


def etl_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load new batches from the raw sources into the exports, normalised store, star schema and history."""
    return run_etl(
        spark,
        Sources.in_folder(spark, data_dir),
        output_dir,
        run_time,
        opening_dir=data_dir,
    ).totals()


def load_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end ETL job and count the feed rows by outcome for staging and each load step."""
    return run_etl(
        spark, Sources.in_folder(spark, data_dir), output_dir, opening_dir=data_dir
    ).row_outcomes()


def incremental_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update an existing warehouse and customer history batch by batch, and return each run's totals and changes."""
    store = TableStore(spark, output_dir)
    with store.run() as run:
        initialize_warehouse(run, data_dir)
        import_prior_state(run, data_dir)
    with unread_feeds(store, data_dir) as raw_feeds:
        return load_new_batches(store, raw_feeds)


def late_sales_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: date = date(2027, 12, 31),
) -> DataFrame:
    """Load sales, extend the calendar to ``last_day``, and return the quarantined lines recovered by reprocessing."""
    store = TableStore(spark, output_dir)
    with store.run() as run:
        load_sales_from_folder(run, data_dir)
    with store.run() as run:
        calendar = get_stored_calendar(run)
        load_calendar(run, replace(calendar, last_day=max(last_day, calendar.last_day)))
        reprocess_rejected_sales(run, read_staged(spark, data_dir, ORDERS))
    return with_dimension_values(get_recovered_sales(run), run).select(
        *("load_id", "reason", "order_id", "customer_id", "product_id", "category"),
        *("date_key", "quantity", "unit_price", "line_total", "status"),
    )


def recurring_delivery_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_offs: Sequence[datetime] = (
        datetime(2027, 1, 4, 1, 15),
        datetime(2027, 1, 4, 1, 35),
    ),
) -> DataFrame:
    """Split the files and API responses into deliveries at ``cut_offs``, ingest them, and report on each.

    Files are assigned by modification time and requests by the time of their first response. The last delivery is
    replayed under its batch number to verify that it was fully ingested, simulating a scheduler retry after a missed
    acknowledgement.
    """
    store = TableStore(spark, output_dir)
    files_df, responses_df = (
        read_table(spark, data_dir, name) for name in ("csv_files", "api_responses")
    )
    request_starts_df = materialize(
        responses_df.groupBy("request_id").agg(F.min("received_at").alias("started_at"))
    )

    def get_period_index(time_column: str) -> Column:
        return sum(
            (
                (F.col(time_column) >= timestamp_ntz_literal(cut_off)).cast("int")
                for cut_off in cut_offs
            ),
            F.lit(0),
        )

    def ingest_period(period: int, batch_no: int | None = None) -> int:
        csv_source = partial(
            scan_files, files_df.filter(get_period_index("modified_at") == period)
        )
        requests_df = request_starts_df.filter(get_period_index("started_at") == period)
        return ingest_delivery(
            store,
            csv_source,
            partial(responses_df.join, requests_df, "request_id", "left_semi"),
            batch_no,
        )

    batches = [ingest_period(period) for period in range(len(cut_offs) + 1)]
    ingest_period(len(cut_offs), batches[-1])
    return delivery_report(store.published(), batches)


def scheduled_source_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    start_times: Sequence[datetime] = (
        datetime(2027, 1, 5),
        datetime(2027, 1, 25),
        datetime(2027, 2, 14),
    ),
    files_before: Sequence[datetime] = (datetime(2027, 1, 4, 1, 20),),
    requests_before: Sequence[datetime] = (datetime(2027, 1, 4, 1, 20),) * 2,
) -> DataFrame:
    """Load the new files and API responses at each of ``start_times``, and return the table totals after each run.

    ``files_before`` and ``requests_before`` hold one cut-off for each of the first runs. A run sees only the
    ``csv_files`` rows modified before its file cut-off, and all responses to requests whose first response arrived
    before its request cut-off. Later runs have no cut-off and see all data.
    """
    store = TableStore(spark, output_dir)

    def read_files(cut_off: datetime | None) -> DataFrame:
        df = read_table(spark, data_dir, "csv_files")
        return (
            df.filter(F.col("modified_at") < timestamp_ntz_literal(cut_off))
            if cut_off
            else df
        )

    def read_responses(cut_off: datetime | None) -> DataFrame:
        df = read_table(spark, data_dir, "api_responses")
        request_ids_df = (
            cut_off
            and df.filter(F.col("received_at") < timestamp_ntz_literal(cut_off))
            .select("request_id")
            .distinct()
        )
        return (
            lookup(df, request_ids_df, ["request_id"], "left_semi") if cut_off else df
        )

    cut_offs = (chain(times, repeat(None)) for times in (files_before, requests_before))
    for run_time, file_cut_off, request_cut_off in zip(start_times, *cut_offs):
        file_source = (
            FolderFileSource(spark, [drop_folder])
            if drop_folder
            else TableFileSource(partial(read_files, file_cut_off))
        )
        run_scheduled_load(
            store,
            ScheduledSources(file_source, partial(read_responses, request_cut_off)),
            run_time,
            opening_dir=data_dir,
        )
    return store.read(START_LOG)


def store_warehouse_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the normalised store and the star schema from the same feeds, and return the mismatches between them."""
    outputs = OutputStores(spark, output_dir)
    with outputs.warehouse.run() as staging_run:
        initialize_warehouse(staging_run, data_dir)
        staging.stage_feeds(staging_run, read_feeds(spark, data_dir))
    load_tasks = partial(
        update_normalized_store, outputs.normalized, staging_run
    ), partial(load_pending, outputs.warehouse)
    run_concurrently(spark, *load_tasks)
    drift_df = detect_drift(
        outputs.normalized.published(),
        outputs.warehouse.published(),
        Star.in_folder(spark, data_dir),
    )
    with outputs.audits.run() as run:
        return run.replace("store_warehouse_drift", drift_df).select(
            "entity", "source_key", "finding", "differing"
        )


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Validate, export and stage the records of the incoming CSV files, and return the audit log for every file."""
    routed_df = materialize(routed_records(read_pieces(spark, data_dir, drop_folder)))
    with TableStore(spark, output_dir).run() as run:
        file_log_df = csv_steps.ingest_records(
            run, run, routed_df, staging.get_next_batch_no(run, batch_no)
        )
    return file_log_df.drop("folder", "batch_no")


def csv_files_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load the incoming CSV files into the star schema as one batch, and return the inserted sales."""
    routed_df = materialize(routed_records(read_pieces(spark, data_dir, drop_folder)))
    with TableStore(spark, output_dir).run() as run:
        initialize_warehouse(run, data_dir)
        batch_no = staging.get_next_batch_no(run)
        csv_steps.ingest_records(run, run, routed_df, batch_no)
        files_df = csv_steps.stage_ingested_batch(run, batch_no, run_time or utc_now())
        new_sales_df = load_batches(run, [batch_no]).withColumns(
            csv_steps.decode_load_id()
        )
    return lookup(
        with_dimension_values(new_sales_df, run), files_df, ["file_no"]
    ).select(
        *("file_id", "record_no", "order_id", "sale_date", "full_name", "country"),
        *("product_id", "category", "quantity", "unit_price", "line_total"),
    )


def api_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Validate and export the records in the API responses, and stage the comments."""
    responses_df = api_steps.read_responses(
        read_table(spark, data_dir, "api_responses")
    )
    with TableStore(spark, output_dir).run() as run:
        return api_steps.ingest_records(
            run, run, responses_df, staging.get_next_batch_no(run, batch_no)
        )


def _load_star_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Snapshot:
    with TableStore(spark, output_dir).run() as run:
        initialize_warehouse(run, data_dir)
        load_star(
            run, dict(zip(FEEDS, claim_new_staged_rows(run, "star", data_dir, *FEEDS)))
        )
    return run
