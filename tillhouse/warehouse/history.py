"""SCD type 2 customer history: one row per version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.functions.dates import timestamp_ntz_literal, format_timestamp
from tillhouse.model import schemas
from tillhouse.model.feeds import ARRIVAL_ORDER, CUSTOMERS
from tillhouse.operators.changes import Changes
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.picking import last_per_key
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.quality.cleansing import clean_customer_versions
from tillhouse.quality.validation import validate_rows, filter_stageable_rows
from tillhouse.sinks.store import Run, Snapshot, TableStore
from tillhouse.sources.tables import create_literal_df
from tillhouse.warehouse import staging, watermarks
from tillhouse.warehouse.dimensions import assign_next_keys
from tillhouse.warehouse.ranges import RANGE, RangePartitionedTable

HISTORY_TABLE = "dim_customer_history"
OPEN_END = datetime(9999, 12, 31)

# A change in any of these columns creates a new version. The segment is stored with each version but is not tracked.
TRACKED_COLUMNS = ("first_name", "last_name", "email", "city", "country")

HISTORY_VERSIONS = RangePartitionedTable(
    HISTORY_TABLE,
    schemas.DIM_CUSTOMER_HISTORY,
    "customer_id",
    TRACKED_COLUMNS,
    "is_current",
)

_OUTCOMES = ("inserted", "updated", "skipped")


def load_history(run: Run, staged_customers: DataFrame) -> DataFrame:
    """Apply the customer rows staged after the stored watermark to the history, and advance the watermark.

    Each batch contributes its latest row per customer among those newer than the watermark left by earlier batches.
    The history, watermark and ``history_audit`` counts are written in one run, so a rerun never duplicates a version.
    Only range partitions with a new version are rewritten, and closed versions never are. Returns the audit rows.
    """
    watermark = watermarks.get_stored_watermark(run, CUSTOMERS.name)
    recent_df = watermarks.filter_after_watermark(staged_customers, watermark)
    batch_watermarks = watermarks.compute_feed_watermarks(recent_df, watermark)

    def batch_watermark_expr(bound_index: int) -> Column:
        cases = (
            F.when(
                F.col("batch_no") == batch_no,
                timestamp_ntz_literal(bounds[bound_index]),
            )
            for batch_no, bounds in batch_watermarks.items()
        )
        return F.coalesce(*cases, timestamp_ntz_literal(watermark))

    incoming_df = clean_customer_versions(
        recent_df.where(F.col("loaded_at") > batch_watermark_expr(0))
    )
    latest_df = last_per_key(
        incoming_df, ["customer_id", "batch_no"], ARRIVAL_ORDER
    ).withColumnRenamed("loaded_at", "valid_from")
    changes = HISTORY_VERSIONS.changes(
        run,
        latest_df.drop("load_id"),
        IdPrefilter(recent_df, "customer_id"),
        audited=True,
    )

    count_exprs = (
        F.expr(f"count_if(outcome = '{name}') AS {name}") for name in _OUTCOMES
    )
    audit_columns = {
        "feed": F.lit(CUSTOMERS.name),
        "mark_before": batch_watermark_expr(0),
        "mark_after": batch_watermark_expr(1),
    }
    watermark_rows = [
        (CUSTOMERS.name, watermark_after)
        for _, watermark_after in batch_watermarks.values()
    ]
    audit_df, _, _ = run_concurrently(
        run.spark,
        lambda: run.append(
            "history_audit",
            changes.sendings.groupBy("batch_no")
            .agg(*count_exprs)
            .withColumns(audit_columns),
        ),
        lambda: _write_versions(run, changes),
        lambda: watermarks.upsert_watermarks(
            run,
            create_literal_df(
                run.spark, "feed string, mark_after timestamp_ntz", watermark_rows
            ),
        ),
    )
    return audit_df


def load_history_with_metrics(run: Run, raw_customers_df: DataFrame) -> DataFrame:
    """Run ``load_history`` on raw rows. Returns per-batch counts of rows read, rejected and missed, and of outcomes."""
    audit_df = load_history(run, filter_stageable_rows(raw_customers_df, CUSTOMERS))
    validated_df = validate_rows(raw_customers_df, CUSTOMERS).selectExpr(
        "batch_no", "loaded_at", "raw IS NULL AS staged"
    )
    # A batch has no audit row if the watermark filtered out all of its rows.
    grouped_by_batch = lookup(
        validated_df, broadcast_if_small(audit_df), ["batch_no"]
    ).groupBy("batch_no")
    return grouped_by_batch.agg(
        F.expr("count(*) AS rows_read"),
        F.expr("count_if(NOT staged) AS rows_rejected"),
        F.expr(
            "count_if(staged AND (loaded_at > mark_before) IS NOT TRUE) AS rows_missed"
        ),
        *(F.expr(f"coalesce(max({name}), 0) AS {name}") for name in _OUTCOMES),
    )


def update_history(store: TableStore, staging_snapshot: Snapshot) -> None:
    """Load the staged customer batches that ``store`` has not yet ingested."""
    with store.run() as run:
        if batches := staging.claim_batches(run, staging_snapshot, [CUSTOMERS])[
            CUSTOMERS
        ]:
            load_history(
                run, staging.read_staged_batches(staging_snapshot, CUSTOMERS, batches)
            )


def _write_versions(run: Run, changes: Changes) -> None:
    """Insert a new version for each change and close the previous version."""
    new_versions_df = changes.that_are("inserted", "updated")
    row_count = changes.inserted + changes.updated
    HISTORY_VERSIONS.rewrite(
        run,
        changes,
        assign_next_keys(
            run, HISTORY_TABLE, new_versions_df, row_count, ["batch_no", "customer_id"]
        ),
        _assign_version_keys_and_periods,
    )


def _assign_version_keys_and_periods(versions: DataFrame) -> DataFrame:
    """Number new versions consecutively after the stored ones, and close each at the next version's ``valid_from``."""
    window = Window.partitionBy(RANGE, "customer_id").orderBy(
        F.asc_nulls_first("batch_no"), "version_no"
    )
    next_valid_from = F.lead("valid_from").over(window)
    return versions.withColumns(
        {
            "_is_new": F.isnotnull("batch_no"),
            "_is_changed": F.col("is_current") & next_valid_from.isNotNull(),
            "version_no": F.coalesce(F.first("version_no").over(window), F.lit(1))
            + F.row_number().over(window)
            - 1,
            "valid_to": F.coalesce(
                F.when(~F.col("is_current"), F.col("valid_to")),
                next_valid_from,
                timestamp_ntz_literal(OPEN_END),
            ),
            "is_current": next_valid_from.isNull(),
        }
    )


def format_validity_bounds(versions: DataFrame) -> DataFrame:
    """Format ``valid_from`` and ``valid_to`` as strings, since ``OPEN_END`` is outside the pandas timestamp range."""
    return versions.withColumns(
        {name: format_timestamp(name) for name in ("valid_from", "valid_to")}
    )
