"""Ingest CSV files from a drop folder: log each file, export the valid records, and stage the routed ones.

Records are staged in two steps. Ingestion stores them as raw text, exactly as received. The second step validates
them against their feed's rules, regardless of file name, and stages them as a pending warehouse batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.model.feeds import FEEDS, Feed
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.sinks.exports import export_grouped_lines
from tillhouse.sinks.store import Run
from tillhouse.sources.csv_files import FILE_COLUMNS
from tillhouse.sources.drops import FileSource
from tillhouse.sources.routing import routed_records
from tillhouse.warehouse import deliveries, staging
from tillhouse.warehouse.ledger import Ledger

EXPORT = "csv"
FILE_LOG = "csv_file_log"
FILE_LEDGER = Ledger("csv_file_ledger", {"folder": "string", "file_name": "string"})
QUARANTINE_TABLE = "quarantine_csv_records"
_QUARANTINE_COLUMNS = (
    "file_id",
    "folder",
    "file_name",
    "record_no",
    "failed",
    "too_long",
    "raw",
)
_IDENTITY_COLUMNS = (*FILE_COLUMNS, "record_no", "export_line", "raw")

# load_id = (file_no << _RECORD_BITS) + record_no, where file_no is the file's position in the batch.
_RECORD_BITS = 31


def text_kind(feed: Feed) -> str:
    """Return the staging kind that holds a feed's records as raw text."""
    return f"csv_{feed.route}"


def take_new_files(
    run: Run, drop: FileSource, batch_no: int, run_time: datetime
) -> DataFrame | None:
    """Return the materialized, routed records of the files not yet ingested, or None if there is nothing new.

    The files count as ingested in ``batch_no`` once the run is published.
    """
    if (new_files_df := FILE_LEDGER.untaken(run, drop.catalogue(), run_time)) is None:
        return None
    routed = materialize(routed_records(drop.pieces(new_files_df)))
    state_sql = "CASE WHEN any(file_state = 'unreadable') THEN 'unreadable' WHEN max(record_no) > 0 THEN 'taken' END"
    states_df = routed.groupBy("file_id").agg(
        F.expr(f"coalesce({state_sql}, 'empty') AS state")
    )
    return (
        routed
        if FILE_LEDGER.note(
            run, new_files_df.join(states_df, "file_id"), run_time, batch_no
        )
        else None
    )


def register_delivery(run: Run, routed: DataFrame, batch_no: int) -> bool:
    """Register a batch and return True if it is new, or False if it is a retry.

    Reusing a batch number for different records raises ``BatchConflictError``.
    """
    return bool(
        deliveries.register_batches(
            run,
            "csv_files",
            {batch_no: deliveries.compute_fingerprint(routed, _IDENTITY_COLUMNS)},
        )
    )


def stage_as_text(run: Run, routed: DataFrame, batch_no: int) -> None:
    """Append raw routed records to ``staging_csv_<route>`` as a pending batch, and quarantine rejected ones."""
    lineage_columns = ["file_id", "record_no", "route", "source", "batch_no"]
    columns_by_table = {
        staging.staging_table(text_kind(feed)): [*lineage_columns, *feed.columns]
        for feed in FEEDS
    }
    columns_by_table[QUARANTINE_TABLE] = [*_QUARANTINE_COLUMNS, "batch_no"]
    records_df = routed.filter("outcome IN ('routed', 'invalid', 'too_long')").drop(
        "export_line"
    )
    records_df = records_df.withColumns(
        {"source": F.lit("CSV"), "batch_no": F.lit(batch_no)}
    )
    target_table = F.expr(
        f"if(outcome = 'routed', concat('staging_csv_', route), '{QUARANTINE_TABLE}')"
    )
    run.append_split(records_df, target_table, columns_by_table, "batch_no")
    for feed in FEEDS:
        staging.mark_pending(run, text_kind(feed), [batch_no])


def read_staged_records(run: Run, batch_no: int) -> dict[Feed, DataFrame]:
    """Return the raw staged records of one batch, keyed by feed."""
    staged_by_feed = {
        feed: run.read(staging.staging_table(text_kind(feed))) for feed in FEEDS
    }
    return {
        feed: df.filter(F.col("batch_no") == batch_no)
        for feed, df in staged_by_feed.items()
    }


def summarize_files(routed: DataFrame) -> DataFrame:
    """Return one row of record counts per file, including files that were not read."""
    return routed.groupBy(*FILE_COLUMNS, "route").agg(
        F.expr("count_if(outcome <> 'file') AS rows_read"),
        F.expr("count_if(outcome NOT IN ('file', 'invalid')) AS rows_valid"),
        F.expr("count_if(outcome = 'invalid') AS rows_invalid"),
        F.expr("count_if(outcome = 'routed') AS rows_staged"),
    )


def ingest_records(
    run: Run, exports: Run, routed: DataFrame, batch_no: int
) -> DataFrame:
    """Log, export and stage ``routed`` records, which should be materialized. Return the batch's ``csv_file_log`` rows.

    ``exports``, which may be the same run, receives the valid records as JSON, one output per file name. Retrying a
    batch is a no-op.
    """
    valid_df = routed.filter("export_line IS NOT NULL")
    writes = (
        lambda: log_files(run, routed, batch_no),
        lambda: export_grouped_lines(
            exports, EXPORT, valid_df, "export_line", "file_name"
        ),
        lambda: stage_as_text(run, routed, batch_no),
    )
    deliveries.ingest_once(
        run, "csv_files", batch_no, routed, _IDENTITY_COLUMNS, *writes
    )
    return run.read(FILE_LOG).filter(F.col("batch_no") == batch_no)


def log_files(run: Run, routed: DataFrame, batch_no: int) -> None:
    """Record every file of a batch in ``csv_file_log``."""
    run.replace_batch(FILE_LOG, summarize_files(routed), batch_no)


def stage_ingested_batch(run: Run, batch_no: int, run_time: datetime) -> DataFrame:
    """Stage an ingested batch for the warehouse, as if its records had arrived in file and record order.

    Return each ``file_id`` with its ``file_no``, the file's position in that order.
    """
    file_numbers_df = assign_file_numbers(
        run.read(FILE_LOG).filter(F.col("batch_no") == batch_no)
    )
    raw_by_feed = read_staged_records(run, batch_no)
    staging.stage_feeds(
        run,
        {
            feed: as_feed_rows(df, file_numbers_df, run_time)
            for feed, df in raw_by_feed.items()
        },
    )
    staging.mark_processed(run, [batch_no], map(text_kind, FEEDS))
    return file_numbers_df


def assign_file_numbers(files_df: DataFrame) -> DataFrame:
    """Assign each distinct ``file_id`` a sequential ``file_no``, starting at 1 in ``file_id`` order."""
    return assign_surrogate_keys(
        materialize(files_df.select("file_id").distinct()), 0, "file_no", ["file_id"]
    )


def as_feed_rows(
    records_df: DataFrame, file_numbers_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Add a ``load_id`` that follows file and record order, and set ``loaded_at`` to ``run_time``."""
    load_cols = {
        "load_id": F.expr(f"shiftleft(file_no, {_RECORD_BITS}) + record_no"),
        "loaded_at": timestamp_ntz_literal(run_time),
    }
    return lookup(records_df, file_numbers_df, ["file_id"]).withColumns(load_cols)


def decode_load_id() -> dict[str, Column]:
    """Return the ``file_no`` and ``record_no`` that ``stage_ingested_batch`` encoded in a row's ``load_id``."""
    return {
        "file_no": F.shiftright("load_id", _RECORD_BITS),
        "record_no": F.expr(f"int(load_id & {(1 << _RECORD_BITS) - 1})"),
    }
