"""The end-to-end ETL pipeline, from raw sources to exports, normalized store, star schema and customer history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.execution import run_concurrently
from tillhouse.functions.dates import utc_now
from tillhouse.model.calendar import Calendar
from tillhouse.normalized.load import update_normalized_store
from tillhouse.plans.extraction import Extraction, Sources
from tillhouse.plans.outputs import OutputStores
from tillhouse.plans.warehouse_load import load_pending
from tillhouse.warehouse import staging
from tillhouse.warehouse.dimensions import load_calendar
from tillhouse.warehouse.from_folder import initialize_warehouse
from tillhouse.warehouse.history import update_history


def run_etl(
    spark: SparkSession,
    sources: Sources,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    opening_dir: str | None = None,
    calendar: Calendar | None = None,
    batches_per_run: int | None = None,
) -> OutputStores:
    """Validate, export and stage all new batches, then load the normalized store, warehouse and history.

    Sources are read once, into staging; the three loads then read from staging concurrently. Staging is purged only
    after all have finished. After an interruption, each load resumes from its first unfinished batch, and a run with
    no new batches is a no-op. A new warehouse is seeded from the ``dw_`` tables in ``opening_dir``, or starts empty.
    """
    outputs = OutputStores(spark, output_dir)
    run_time = run_time or utc_now()
    # Exports are published first: if staging then fails, the next run sees the batches as new and redoes both.
    with outputs.warehouse.run() as run, outputs.exports.run() as exports:
        if opening_dir:
            initialize_warehouse(run, opening_dir)
        if calendar:
            load_calendar(run, calendar)
        Extraction(run, exports, sources, run_time).extract()

    staging_snapshot = outputs.warehouse.published()
    run_concurrently(
        spark,
        lambda: update_normalized_store(outputs.normalized, staging_snapshot),
        lambda: load_pending(outputs.warehouse, batches_per_run),
        lambda: update_history(outputs.history, staging_snapshot),
    )
    with outputs.warehouse.run() as run:
        staging.purge(run, run_time)
    return outputs
