"""Staging layer for validated batches awaiting load.

Each feed, and the comments, has a staging table and a quarantine table, both partitioned by batch. A batch
is *pending* until a load marks it *processed*. That state is published with the tables, per batch rather
than per row, so status updates rewrite no data and reading pending rows scans only their partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.model.feeds import FEEDS, Feed, max_length_rule
from tillhouse.operators.joins import lookup
from tillhouse.operators.rules import failed_rules
from tillhouse.operators.unions import union_all, union_tagged
from tillhouse.quality.validation import validate_rows, cast_numeric_fields
from tillhouse.sinks.store import Run, Snapshot
from tillhouse.sources.tables import create_empty_df
from tillhouse.warehouse import deliveries

COMMENTS_KIND = "comments"
STAGED_KINDS = (*(feed.name for feed in FEEDS), COMMENTS_KIND)
RETENTION = timedelta(days=30)

# Bitmap of the load IDs of purged feed rows, stored as 64-bit words with one bit per ID.
_PURGED_IDS_TABLE = "purged_load_ids"
_COMMENT_LIMITS = {
    "name": max_length_rule("name", 500),
    "email": max_length_rule("email", 200),
}


def staging_table(kind: str) -> str:
    return f"staging_{kind}"


def quarantine_table(kind: str) -> str:
    return f"quarantine_{kind}"


def get_pending_batches(
    snapshot: Snapshot, kinds: Iterable[str] = STAGED_KINDS
) -> list[int]:
    """Return the pending batch numbers, oldest first."""
    return sorted(
        {
            batch
            for kind in kinds
            for batch in _get_staging_state(snapshot, kind, "pending")
        }
    )


def get_delivered_batches(
    snapshot: Snapshot, kinds: Collection[str] = STAGED_KINDS
) -> list[int]:
    """Return every batch number ever staged, whether pending, processed or purged."""
    processed = {
        batch
        for kind in kinds
        for batch in _get_staging_state(snapshot, kind, "processed")
    }
    return sorted(processed.union(get_pending_batches(snapshot, kinds)))


def get_next_batch_no(snapshot: Snapshot, retry_batch_no: int | None = None) -> int:
    """Return the next batch number for an unnumbered delivery, or ``retry_batch_no`` if given."""
    used_batches = [
        *get_delivered_batches(snapshot),
        *deliveries.taken_batches(snapshot),
    ]
    return (
        max(used_batches, default=0) + 1 if retry_batch_no is None else retry_batch_no
    )


def stage_feed(
    run: Run,
    feed: Feed,
    raw: DataFrame,
    source: str = "CSV",
    offers: deliveries.IncomingBatches | None = None,
) -> list[int]:
    """Append a feed's new batches to staging, quarantining rows that are invalid or exceed length limits.

    Rows are not shuffled, cleansed or deduplicated. Previously delivered batches are skipped, so retries are
    idempotent; ``BatchConflictError`` is raised if one of them contains new rows. Returns the new batch numbers.
    Pass ``offers`` to reuse precomputed fingerprints and avoid an extra scan of ``raw``.
    """
    fingerprints = (
        offers.fingerprints[feed]
        if offers
        else deliveries.compute_feed_fingerprints(raw)
    )
    delivered_batches = get_delivered_batches(run, [feed.name])
    if conflicting_batches := deliveries.find_conflicting_batches(
        run, feed.name, fingerprints
    ):
        _check_no_new_rows(run, feed, raw, conflicting_batches)
    new_batches = sorted(fingerprints.keys() - delivered_batches)
    if new_batches or staging_table(feed.name) not in run.tables:
        _append_feed(run, feed, raw.filter(F.col("batch_no").isin(new_batches)), source)
        deliveries.update_fingerprints(
            run, feed.name, {batch: fingerprints[batch] for batch in new_batches}
        )
        mark_pending(run, feed.name, new_batches)
    return new_batches


def stage_stream_rows(
    run: Run, feed: Feed, raw: DataFrame, source: str = "CSV"
) -> None:
    """Stage streaming rows, which arrive exactly once but may extend any batch at any time.

    A processed batch that receives more rows becomes pending again, for the new rows only.
    """
    fingerprints = deliveries.compute_feed_fingerprints(raw)
    processed = set(_get_staging_state(run, feed.name, "processed"))
    if reopened := processed.intersection(fingerprints):
        loaded_folders = run.folders(staging_table(feed.name), reopened)
        _set_staging_state(
            run,
            feed.name,
            "loaded_folders",
            [*_get_staging_state(run, feed.name, "loaded_folders"), *loaded_folders],
        )
        _set_staging_state(run, feed.name, "processed", processed - reopened)
    _append_feed(run, feed, raw, source)
    deliveries.update_fingerprints(run, feed.name, fingerprints)
    mark_pending(run, feed.name, fingerprints)


def stage_feeds(
    run: Run,
    raw: Mapping[Feed, DataFrame],
    source: str = "CSV",
    offers: deliveries.IncomingBatches | None = None,
) -> dict[Feed, list[int]]:
    """Run ``stage_feed`` for several feeds concurrently."""
    tasks = (
        partial(stage_feed, run, feed, df, source, offers) for feed, df in raw.items()
    )
    return dict(zip(raw, run_concurrently(run.spark, *tasks)))


def prepare_comments_for_staging(validated_df: DataFrame) -> DataFrame:
    """Map validated comments to the staging schema. Only rows with empty ``failed`` and ``too_long`` get staged."""
    return validated_df.withColumn(
        "too_long", failed_rules(_COMMENT_LIMITS)
    ).selectExpr(
        "request_id",
        "record_no",
        "id AS comment_id",
        "post_id",
        "name",
        "email",
        "body",
        "'API' AS source",
        "received_at AS loaded_at",
        "failed",
        "too_long",
        "raw",
    )


def stage_comments(run: Run, validated_df: DataFrame, batch_no: int) -> None:
    """Append validated comments to staging or quarantine as a pending batch.

    Retries are idempotent; reusing a batch number for different records raises ``BatchConflictError``.
    """
    comments_df = prepare_comments_for_staging(validated_df)

    def write_batch() -> None:
        _append_validated_rows(
            run, COMMENTS_KIND, comments_df.withColumn("batch_no", F.lit(batch_no))
        )
        mark_pending(run, COMMENTS_KIND, [batch_no])

    deliveries.ingest_once(
        run, COMMENTS_KIND, batch_no, comments_df, comments_df.columns, write_batch
    )


def read_staging(snapshot: Snapshot, kind: str) -> DataFrame:
    """Read a staging table, adding a ``processed`` flag to each row."""
    is_processed = F.col("batch_no").isin(
        _get_staging_state(snapshot, kind, "processed")
    )
    return snapshot.read(staging_table(kind)).withColumn("processed", is_processed)


def read_staged_batches(
    snapshot: Snapshot, feed: Feed, batches: Collection[int]
) -> DataFrame:
    """Read the staged rows of the given batches. The result is empty if the feed has never been staged."""
    if not batches or staging_table(feed.name) not in snapshot.tables:
        return cast_numeric_fields(
            create_empty_df(snapshot.spark, feed.raw_schema), feed
        )
    table = staging_table(feed.name)
    return snapshot.read_folders(table, snapshot.folders(table, batches)).drop("source")


def read_valid_batches(
    snapshot: Snapshot, feed: Feed, batches: Collection[int]
) -> DataFrame:
    """Read the valid rows of the given batches, including those quarantined only for exceeding length limits."""
    staged_df = read_staged_batches(snapshot, feed, batches)
    if not batches or not feed.length_rules:
        return staged_df
    quarantined_df = snapshot.read(quarantine_table(feed.name)).filter(
        F.col("batch_no").isin(*batches)
    )
    return staged_df.unionByName(
        quarantined_df.filter("failed = ''").select(*staged_df.columns)
    )


def read_pending_rows(
    snapshot: Snapshot, feed: Feed, batches: Collection[int] | None = None
) -> DataFrame:
    """Read a feed's staged rows that have not been loaded yet, optionally restricted to ``batches``."""
    table = staging_table(feed.name)
    loaded_folders = _get_staging_state(snapshot, feed.name, "loaded_folders")
    pending = [
        batch
        for batch in get_pending_batches(snapshot, [feed.name])
        if batches is None or batch in batches
    ]
    if not loaded_folders:
        return read_staged_batches(snapshot, feed, pending)
    return snapshot.read_folders(
        table, set(snapshot.folders(table, pending)).difference(loaded_folders)
    ).drop("source")


def mark_pending(run: Run, kind: str, batches: Iterable[int]) -> None:
    """Mark the given batches of a staging table as pending."""
    _set_staging_state(
        run, kind, "pending", {*_get_staging_state(run, kind, "pending"), *batches}
    )


def mark_processed(
    run: Run, batches: Collection[int], kinds: Iterable[str] = STAGED_KINDS
) -> None:
    """Mark all rows of these batches as processed, including those that the load dropped."""
    for kind in kinds:
        pending = set(_get_staging_state(run, kind, "pending"))
        if completed := pending.intersection(batches):
            _set_staging_state(run, kind, "pending", pending - completed)
            _set_staging_state(
                run,
                kind,
                "processed",
                completed.union(_get_staging_state(run, kind, "processed")),
            )


def claim_batches(
    consumer: Run, staging: Snapshot, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, list[int]]:
    """Claim and return the batches a downstream store has not consumed. Claims persist only if its run is published."""
    claimed = {}
    for feed in feeds:
        consumed = consumer.state.get("taken_batches", {}).get(feed.name, [])
        claimed[feed] = sorted(
            set(get_delivered_batches(staging, [feed.name])).difference(consumed)
        )
        if claimed[feed]:
            consumer.state.setdefault("taken_batches", {})[feed.name] = sorted(
                consumed + claimed[feed]
            )
    return claimed


def get_delivery_counts(
    snapshot: Snapshot, batches: Mapping[Feed, Collection[int]]
) -> DataFrame:
    """Count the read, invalid, too-long and staged rows per feed and batch, based on the written tables."""

    def read_outcomes(feed: Feed) -> DataFrame:
        staged_df = snapshot.read(staging_table(feed.name)).selectExpr(
            "batch_no", "loaded_at"
        )
        quarantined_df = snapshot.read(quarantine_table(feed.name)).selectExpr(
            "batch_no", "failed <> '' AS invalid"
        )
        return union_all([staged_df, quarantined_df]).filter(
            F.col("batch_no").isin(*batches[feed])
        )

    outcomes_df = union_tagged(
        {feed.name: read_outcomes(feed) for feed in batches}, "feed"
    )
    return outcomes_df.groupBy("feed", "batch_no").agg(
        F.expr("count(*) AS rows_read"),
        F.expr("count_if(invalid) AS rows_invalid"),
        F.expr("count_if(NOT invalid) AS rows_too_long"),
        F.expr("count(loaded_at) AS rows_staged"),
        F.expr("max(loaded_at) AS last_loaded_at"),
    )


def purge(run: Run, now: datetime, retention: timedelta = RETENTION) -> dict[str, int]:
    """Delete processed staging rows older than ``retention`` and return the number deleted per table.

    Partitions of fully expired batches are dropped; only partially expired batches are rewritten.
    Pending rows are retained regardless of age.
    """
    is_expired = F.col("loaded_at") < timestamp_ntz_literal(now - retention)
    kinds = [
        kind
        for kind in STAGED_KINDS
        if run.folders(staging_table(kind))
        and _get_staging_state(run, kind, "processed")
    ]
    if not kinds:
        return dict.fromkeys(STAGED_KINDS, 0)
    processed_df = union_tagged(
        {kind: read_staging(run, kind).filter("processed") for kind in kinds}, "kind"
    )
    by_batch = processed_df.groupBy("kind", "batch_no")
    expired_counts = (
        by_batch.agg(F.count_if(is_expired).alias("old"), F.count("*").alias("rows"))
        .filter("old > 0")
        .collect()
    )

    def purge_table(kind: str) -> int:
        table = staging_table(kind)
        table_counts = [batch for batch in expired_counts if batch.kind == kind]
        partially_expired = [
            batch.batch_no for batch in table_counts if batch.old < batch.rows
        ]
        retained_df = (
            run.read(table).filter(
                F.col("batch_no").isin(partially_expired) & ~is_expired
            )
            if partially_expired
            else None
        )
        run.drop_partitions(table, [batch.batch_no for batch in table_counts])
        if retained_df is not None:
            run.append(table, retained_df, "batch_no")
        return sum(batch.old for batch in table_counts)

    tasks = [partial(purge_table, kind) for kind in STAGED_KINDS]
    if any(batch.kind != COMMENTS_KIND for batch in expired_counts):
        tasks.append(
            partial(
                _record_purged_ids,
                run,
                processed_df.filter(is_expired & (F.col("kind") != COMMENTS_KIND)),
            )
        )
    return dict(zip(STAGED_KINDS, run_concurrently(run.spark, *tasks)))


def purge_batches(run: Run, batches: Collection[int], kinds: Iterable[str]) -> None:
    """Drop the staging partitions of any processed ``batches`` without scanning their data."""
    for kind in kinds:
        run.drop_partitions(
            staging_table(kind),
            set(batches).intersection(_get_staging_state(run, kind, "processed")),
        )


def summarize_staging(snapshot: Snapshot) -> DataFrame:
    """Return the pending and processed row counts and the earliest load time for each staging table."""
    agg_exprs = (
        "count_if(NOT processed) AS kept_pending",
        "count_if(processed) AS kept_processed",
        "min(loaded_at) AS oldest_kept",
    )
    kinds = [kind for kind in STAGED_KINDS if staging_table(kind) in snapshot.tables]
    return union_tagged(
        {kind: read_staging(snapshot, kind).selectExpr(*agg_exprs) for kind in kinds},
        "table_name",
    )


def _record_purged_ids(run: Run, purged: DataFrame) -> None:
    by_word = purged.groupBy(
        "kind", "batch_no", F.expr("shiftright(load_id, 6) AS word")
    )
    run.append(
        _PURGED_IDS_TABLE,
        by_word.agg(F.expr("bit_or(shiftleft(1L, int(load_id & 63))) AS bits")),
    )


def _check_no_new_rows(
    snapshot: Snapshot, feed: Feed, raw: DataFrame, batches: list[int]
) -> None:
    """Raise unless every row of ``batches`` is already staged, quarantined or purged. Partial redelivery is allowed."""
    in_batches = F.col("batch_no").isin(batches)
    join_keys = ["batch_no", "load_id"]
    existing_df = union_all(
        snapshot.read(table_name_fn(feed.name)).select(*join_keys)
        for table_name_fn in (staging_table, quarantine_table)
    )
    unmatched_df = (
        raw.filter(in_batches)
        .select(*join_keys)
        .join(existing_df.filter(in_batches), join_keys, "left_anti")
    )
    purged_ids_df = snapshot.read(
        _PURGED_IDS_TABLE, "kind string, batch_no int, word bigint, bits bigint"
    )
    was_purged = f"kind = '{feed.name}' AND bit_get(bits, int(load_id & 63)) = 1"
    with_word_df = unmatched_df.withColumn("word", F.shiftright("load_id", 6))
    new_counts_df = (
        lookup(
            with_word_df, purged_ids_df, ["batch_no", "word"], "left_anti", was_purged
        )
        .groupBy("batch_no")
        .count()
    )
    if conflict := new_counts_df.orderBy("batch_no").first():
        raise deliveries.BatchConflictError(
            feed.name, conflict.batch_no, f"{conflict['count']} further rows"
        )


def _append_feed(run: Run, feed: Feed, raw: DataFrame, source: str) -> None:
    _append_validated_rows(
        run,
        feed.name,
        validate_rows(raw.select(*feed.raw_columns), feed).withColumn(
            "source", F.lit(source)
        ),
    )


def _append_validated_rows(run: Run, kind: str, validated_df: DataFrame) -> None:
    staging = staging_table(kind)
    quarantine = quarantine_table(kind)
    staging_columns = [
        name
        for name in validated_df.columns
        if name not in ("raw", "failed", "too_long")
    ]
    destination = F.expr(
        f"if(failed = '' AND too_long = '', '{staging}', '{quarantine}')"
    )
    run.append_split(
        validated_df,
        destination,
        {staging: staging_columns, quarantine: validated_df.columns},
        "batch_no",
    )


def _get_staging_state(snapshot: Snapshot, kind: str, state_key: str) -> list:
    return snapshot.state.get("staging", {}).get(kind, {}).get(state_key, [])


def _set_staging_state(run: Run, kind: str, state_key: str, entries: Iterable) -> None:
    run.state.setdefault("staging", {}).setdefault(kind, {})[state_key] = sorted(
        entries
    )
