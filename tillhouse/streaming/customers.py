"""Maintain the customer dimension and SCD Type 2 history from a stream of out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.execution import run_concurrently, materialize
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.model.feeds import ARRIVAL_ORDER, CUSTOMERS
from tillhouse.operators.changes import find_version_starts
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import find_new_business_keys, highest_key
from tillhouse.operators.picking import last_per_key
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.operators.ranking import with_rank
from tillhouse.operators.unions import union_all
from tillhouse.quality.cleansing import clean_customer_versions, clean_customers
from tillhouse.quality.validation import validate_rows, filter_stageable_rows
from tillhouse.sinks.store import Run, TableStore
from tillhouse.streaming.publishing import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    publish_micro_batches,
)
from tillhouse.warehouse import history

# Each row stores the arrival-order columns of its source feed row; they are null if it did not come from the feed.
CURRENT_CUSTOMERS = KeyedTable(
    "current_customers",
    "customer_key bigint, customer_id bigint, full_name string, email string, phone string, city string, "
    "country string, segment string, batch_no int, loaded_at timestamp_ntz, load_id bigint",
    ["customer_id"],
    sort_by="customer_id",
)
CUSTOMER_VERSIONS = KeyedTable(
    "customer_versions",
    "load_id bigint, customer_id bigint, first_name string, last_name string, email string, city string, "
    "country string, segment string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    ["load_id"],
    sort_by="customer_id",
)
QUARANTINE_TABLE = "quarantine_customer_stream"
_CUSTOMER_EVENTS_TABLE = "customer_sendings"


def upsert_customers(
    raw: DataFrame,
    store: TableStore,
    initial_path: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each customer's latest row by arrival order, bootstrapping from the dimension at ``initial_path``.

    New customers get the next surrogate keys, which never change. Rows that fail validation are quarantined.
    """
    if initial_path:
        with store.run() as run:
            CURRENT_CUSTOMERS.start_from(run, initial_path)
    validated = validate_rows(raw, CUSTOMERS)
    return publish_micro_batches(
        CURRENT_CUSTOMERS.name, validated, store, _upsert_customers, trigger
    )


def _upsert_customers(run: Run, rows: DataFrame) -> None:
    """Compare incoming rows with the stored rows, and upsert the customers whose latest row is an incoming one."""
    validated = materialize(rows, run.spark)
    staged = validated.filter("failed = '' AND too_long = ''")
    prefilter = IdPrefilter(staged, "customer_id")
    new_keys, _ = run_concurrently(
        run.spark,
        lambda: _assign_new_keys(run, staged, prefilter),
        lambda: run.append(
            QUARANTINE_TABLE, validated.filter("failed <> '' OR too_long <> ''")
        ),
    )
    incoming = clean_customers(staged).withColumn("is_sent", F.lit(True))
    candidates = union_all(
        [incoming, CURRENT_CUSTOMERS.read(run, prefilter), new_keys.drop("first_batch")]
    )
    latest = last_per_key(
        candidates, ["customer_id"], ARRIVAL_ORDER, F.max("customer_key").alias("key")
    )
    CURRENT_CUSTOMERS.upsert(
        run, latest.filter("is_sent").withColumn("customer_key", F.col("key"))
    )


def _assign_new_keys(run: Run, staged: DataFrame, prefilter: IdPrefilter) -> DataFrame:
    """Assign surrogate keys to new customers. The max key is kept in run state, so only the first batch scans for it."""
    existing = run.read(CURRENT_CUSTOMERS.name, CURRENT_CUSTOMERS.schema)
    max_key = run.state.get("highest_customer_key") or highest_key(
        existing, "customer_key"
    )
    new_customers = find_new_business_keys(
        staged, prefilter.near(existing), "customer_id"
    )
    ranked = with_rank(new_customers, ["first_batch", "customer_id"], "customer_key")
    run.state["highest_customer_key"] = max_key + ranked.count()
    return ranked.withColumn("customer_key", F.col("customer_key") + max_key)


def track_customer_history(
    raw: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one SCD Type 2 version per customer change, ordered by load time, however late the event arrives.

    A late event can split a version or make the next one redundant. All events are therefore retained, and a
    customer's versions are recomputed starting from the one in effect at their earliest new event.
    """
    events = clean_customer_versions(filter_stageable_rows(raw, CUSTOMERS)).drop(
        "batch_no"
    )
    dated_events = events.withColumnRenamed("loaded_at", "valid_from")
    return publish_micro_batches(
        CUSTOMER_VERSIONS.name, dated_events, store, _rebuild_history, trigger
    )


def _rebuild_history(run: Run, rows: DataFrame) -> None:
    """Append new events and recompute each affected customer's history from the last version starting before them."""
    is_first_batch = _CUSTOMER_EVENTS_TABLE not in run.tables
    new_events = run.append(_CUSTOMER_EVENTS_TABLE, rows, sort_by="customer_id")
    if is_first_batch:
        CUSTOMER_VERSIONS.upsert(run, _derive_versions(new_events))
        return

    prefilter = IdPrefilter(new_events, "customer_id")
    existing = CUSTOMER_VERSIONS.read(run, prefilter)
    earliest = new_events.groupBy("customer_id").agg(
        F.min("valid_from").alias("earliest")
    )
    effective_versions = lookup(
        existing,
        earliest,
        ["customer_id"],
        "left_semi",
        "valid_from < earliest AND earliest <= valid_to",
    )
    anchors = effective_versions.selectExpr(
        "customer_id", "struct(valid_from, load_id) AS anchor"
    )
    rebuild_bounds = materialize(earliest.join(anchors, "customer_id", "left"))

    def filter_to_rebuild_range(df: DataFrame) -> DataFrame:
        return lookup(
            df,
            rebuild_bounds,
            ["customer_id"],
            "left_semi",
            "anchor IS NULL OR (valid_from, load_id) >= anchor",
        )

    versions = materialize(
        _derive_versions(
            filter_to_rebuild_range(prefilter.near(run.read(_CUSTOMER_EVENTS_TABLE)))
        )
    )
    tombstones = (
        filter_to_rebuild_range(existing)
        .join(versions, "load_id", "left_anti")
        .withColumn("deleted", F.lit(True))
    )
    CUSTOMER_VERSIONS.upsert(run, union_all([versions, tombstones]))


def _derive_versions(events: DataFrame) -> DataFrame:
    version_starts = find_version_starts(
        events, "customer_id", "valid_from", "load_id", history.TRACKED_COLUMNS
    )
    validity_cols = {
        "valid_to": F.coalesce("until", timestamp_ntz_literal(history.OPEN_END)),
        "is_current": F.isnull("until"),
    }
    return version_starts.withColumns(validity_cols).drop("until")
