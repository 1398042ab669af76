"""Unattended ingestion of recurring deliveries of CSV files and API responses."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, scratch_scope
from tillhouse.functions.dates import utc_now
from tillhouse.functions.numbers import count_sum
from tillhouse.model.feeds import FEEDS
from tillhouse.operators.unions import union_all, union_tagged
from tillhouse.plans import api_ingest, csv_ingest
from tillhouse.plans.extraction import Source
from tillhouse.plans.failures import unless_unreadable
from tillhouse.sinks.exports import read_group_lines
from tillhouse.sinks.store import Run, Snapshot, TableStore
from tillhouse.sources import api
from tillhouse.sources.routing import ROUTE_EXPR, routed_records
from tillhouse.warehouse import deliveries, staging

INTAKE_LOG = "intake_log"

# Maps each target to its staging kind and to the export and output group that hold its valid records.
_TARGETS = {
    feed.route: (csv_ingest.text_kind(feed), csv_ingest.EXPORT, feed.file_name)
    for feed in FEEDS
} | {
    staging.COMMENTS_KIND: (
        staging.COMMENTS_KIND,
        api_ingest.EXPORT_NAME,
        api.COMMENTS.path,
    )
}


def ingest_delivery(
    store: TableStore,
    csv_source: Source,
    api_source: Source,
    batch_no: int | None = None,
    run_time: datetime | None = None,
) -> int:
    """Audit, export and stage one delivery, and return its batch number.

    A new delivery gets the next batch number, even if it is empty. Pass ``batch_no`` only to retry: retries are
    idempotent, and different rows under that number raise ``BatchConflictError``. An unreadable source is logged and
    skipped, and a retry can still ingest it. A failed write aborts the run without publishing anything.
    """
    run_time = run_time or utc_now()
    with scratch_scope(store.spark), store.run() as run:
        batch_no, listing_before = (
            staging.get_next_batch_no(run, batch_no),
            run.listing(),
        )
        routed_df, responses_df = run_concurrently(
            run.spark,
            lambda: unless_unreadable(
                run,
                run_time,
                "csv_files",
                lambda: materialize(routed_records(csv_source())),
            ),
            lambda: unless_unreadable(
                run,
                run_time,
                "api_responses",
                lambda: api_ingest.read_responses(api_source()),
            ),
        )
        run_concurrently(
            run.spark,
            lambda: routed_df is None
            or csv_ingest.ingest_records(run, run, routed_df, batch_no),
            lambda: responses_df is None
            or api_ingest.ingest_records(run, run, responses_df, batch_no),
        )
        if run.listing() != listing_before:
            deliveries.register_batches(run, INTAKE_LOG, {batch_no: [0, 0]})
            run.replace_batch(INTAKE_LOG, _count_exported_rows(run), batch_no)
    return batch_no


def delivery_report(snapshot: Snapshot, batches: Collection[int]) -> DataFrame:
    """Return the rows staged, sources skipped and resulting export row count for each delivery and target."""

    def read_batch_table(table: str, *columns: str) -> DataFrame:
        return snapshot.read(
            table, ", ".join(["batch_no int", *(f"{name} string" for name in columns)])
        )

    staged = {
        target: read_batch_table(staging.staging_table(kind)).select("batch_no")
        for target, (kind, _, _) in _TARGETS.items()
    }
    unreadable_df = read_batch_table(
        csv_ingest.FILE_LOG, "file_name", "file_state"
    ).filter("file_state = 'unreadable'")
    requests_df = read_batch_table(
        api_ingest.REQUEST_LOG, "endpoint", "outcome"
    ).filter(F.col("endpoint") == api.COMMENTS.path)
    metric_dfs = [
        snapshot.read(INTAKE_LOG),
        union_tagged(staged, "target").withColumn("staged", F.lit(1)),
        unreadable_df.selectExpr(
            "batch_no", f"{ROUTE_EXPR} AS target", "1 AS skipped"
        ).filter("target IS NOT NULL"),
        requests_df.filter("outcome = 'failed'").selectExpr(
            "batch_no", f"'{staging.COMMENTS_KIND}' AS target", "1 AS skipped"
        ),
    ]
    grouped = (
        union_all(metric_dfs)
        .filter(F.col("batch_no").isin(*batches))
        .groupBy("batch_no", "target")
    )
    return grouped.agg(
        F.count("staged").alias("rows_staged"),
        F.count("skipped").alias("sources_skipped"),
        count_sum("rows_exported").alias("rows_exported"),
    )


def _count_exported_rows(run: Run) -> DataFrame:
    outputs = {
        target: read_group_lines(run, export, group)
        for target, (_, export, group) in _TARGETS.items()
    }
    counts = {
        target: lines_df.selectExpr("count(*) AS rows_exported")
        for target, lines_df in outputs.items()
    }
    return union_tagged(counts, "target")
