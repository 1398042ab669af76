"""Idempotent batch ingestion: distinguish a retried batch from different rows that reuse its batch number.

The store records a fingerprint for every ingested batch: its row count and the sum of its row hashes.
A matching fingerprint is a retry and is skipped. A mismatch raises an error instead of silently dropping rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.model.feeds import ARRIVAL_ORDER, Feed
from tillhouse.operators.unions import union_tagged
from tillhouse.sinks.store import Run, Snapshot

Fingerprint = list[int]


class BatchConflictError(ValueError):
    """Raised when an already ingested batch number is delivered again with different rows."""

    def __init__(self, kind: str, batch_no: int, difference: str):
        super().__init__(
            f"Batch {batch_no} of {kind} was taken in before and now has {difference}; use a new number."
        )


@dataclass(frozen=True)
class IncomingBatches:
    """Summary of incoming batches: ``fingerprints`` by feed and batch, and the ``newest`` load time per batch."""

    fingerprints: dict[Feed, dict[int, Fingerprint]]
    newest: dict[int, datetime]

    @classmethod
    def of(cls, raw_feeds: Mapping[Feed, DataFrame]) -> IncomingBatches:
        """Build the summary in a single pass over the arrival columns of all feeds."""
        incoming = cls({feed: {} for feed in raw_feeds}, {})
        feeds_by_name = {feed.name: feed for feed in raw_feeds}
        arrivals_df = union_tagged(
            {feed.name: df.select(*ARRIVAL_ORDER) for feed, df in raw_feeds.items()},
            "feed",
        )
        batch_stats_df = arrivals_df.groupBy("feed", "batch_no").agg(
            *_fingerprint_exprs(["load_id"]), F.max("loaded_at")
        )
        for (
            feed_name,
            batch_no,
            row_count,
            hash_sum,
            max_loaded_at,
        ) in batch_stats_df.collect():
            incoming.fingerprints[feeds_by_name[feed_name]][batch_no] = [
                row_count,
                int(hash_sum),
            ]
            incoming.newest[batch_no] = max(
                max_loaded_at, incoming.newest.get(batch_no, max_loaded_at)
            )
        return incoming

    def only(self, batches: Collection[int]) -> IncomingBatches:
        def filter_batches(by_batch: dict) -> dict:
            return {
                batch_no: by_batch[batch_no] for batch_no in by_batch.keys() & batches
            }

        return IncomingBatches(
            {
                feed: filter_batches(fingerprints)
                for feed, fingerprints in self.fingerprints.items()
            },
            filter_batches(self.newest),
        )


def compute_fingerprint(df: DataFrame, key_columns: Sequence[str]) -> Fingerprint:
    """Compute the fingerprint of one delivery from the columns that identify its rows."""
    return [
        int(value or 0) for value in df.agg(*_fingerprint_exprs(key_columns)).first()
    ]


def compute_feed_fingerprints(raw_df: DataFrame) -> dict[int, Fingerprint]:
    """Compute the fingerprint of each batch in a feed. Load ids are unique per feed, so no other column is hashed."""
    batch_stats = (
        raw_df.groupBy("batch_no").agg(*_fingerprint_exprs(["load_id"])).collect()
    )
    return {
        batch_no: [row_count, int(hash_sum)]
        for batch_no, row_count, hash_sum in batch_stats
    }


def taken_batches(snapshot: Snapshot, kind: str | None = None) -> list[int]:
    """Return the ingested batch numbers for one delivery kind, or for all kinds if ``kind`` is None."""
    fingerprints_by_kind = snapshot.state.get("deliveries", {})
    return sorted(
        {
            int(batch_no)
            for name, fingerprints in list(fingerprints_by_kind.items())
            if kind in (None, name)
            for batch_no in list(fingerprints)
        }
    )


def find_conflicting_batches(
    snapshot: Snapshot, kind: str, fingerprints: Mapping[int, Fingerprint]
) -> list[int]:
    """Return the incoming batch numbers that were already ingested with a different fingerprint."""
    stored_fingerprints = snapshot.state.get("deliveries", {}).get(kind, {})
    return sorted(
        batch_no
        for batch_no, fingerprint in fingerprints.items()
        if stored_fingerprints.get(str(batch_no), fingerprint) != fingerprint
    )


def register_batches(
    run: Run, kind: str, fingerprints: Mapping[int, Fingerprint]
) -> list[int]:
    """Record incoming batches and return the new ones; raise ``BatchConflictError`` if a known batch differs."""
    if conflicts := find_conflicting_batches(run, kind, fingerprints):
        raise BatchConflictError(kind, conflicts[0], "other rows")
    new_batches = {
        batch_no: fingerprints[batch_no]
        for batch_no in fingerprints.keys() - taken_batches(run, kind)
    }
    update_fingerprints(run, kind, new_batches)
    return sorted(new_batches)


def ingest_once(
    run: Run,
    kind: str,
    batch_no: int,
    df: DataFrame,
    key_columns: Sequence[str],
    *writes: Callable[[], object],
) -> None:
    """Run a new delivery's ``writes`` concurrently with fingerprinting. On a retry, only verify the fingerprint."""
    pending_writes = () if batch_no in taken_batches(run, kind) else writes
    fingerprint, *_ = run_concurrently(
        run.spark, lambda: compute_fingerprint(df, key_columns), *pending_writes
    )
    register_batches(run, kind, {batch_no: fingerprint})


def update_fingerprints(run: Run, kind: str, deltas: Mapping[int, Fingerprint]) -> None:
    """Add partial fingerprints to the stored ones, since a stream delivers a batch incrementally."""
    for batch_no, delta in deltas.items():
        stored_fingerprints = run.state.setdefault("deliveries", {}).setdefault(
            kind, {}
        )
        stored_fingerprints[str(batch_no)] = [
            a + b for a, b in zip(stored_fingerprints.get(str(batch_no), [0, 0]), delta)
        ]


def claim_new_rows(run: Run, kind: str, raw_df: DataFrame) -> DataFrame:
    """Return the rows of batches not yet ingested for ``kind``. They count as ingested once the run is published."""
    ingested_batches = taken_batches(run, kind)
    register_batches(run, kind, compute_feed_fingerprints(raw_df))
    return raw_df.filter(~F.col("batch_no").isin(ingested_batches))


def _fingerprint_exprs(key_columns: Sequence[str]) -> list[Column]:
    return [F.count("*"), F.sum(F.xxhash64(*key_columns).cast("decimal(28)"))]
