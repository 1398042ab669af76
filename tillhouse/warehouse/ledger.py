"""Ingestion ledger for sources that list previously ingested files or requests alongside new ones.

The ledger has one entry per state an item has reached, with the item's content digest at that time:

``taken``       Produced records and is never ingested again.
``empty``       Produced no records and is retried if its content changes.
``unreadable``  Could not be read and is retried on every run.
``waiting``     Arrived while no batch was open and is included in the next one.
``changed``     Content changed after ingestion. The change is reported but not loaded.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize_with_metrics
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.joins import lookup
from tillhouse.sinks.store import Run, Snapshot

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ledger:
    """Ingestion state stored in table ``name``. ``identity`` maps each key column of an item to its type."""

    name: str
    identity: Mapping[str, str]

    def entries(self, snapshot: Snapshot) -> DataFrame:
        key_schema = ", ".join(map(" ".join, self.identity.items()))
        state_schema = (
            "digest string, state string, batch_no int, noted_at timestamp_ntz"
        )
        return snapshot.read(self.name, f"{key_schema}, {state_schema}")

    def untaken(
        self, run: Run, source_items: DataFrame, run_time: datetime
    ) -> DataFrame | None:
        """Return the ``source_items`` that still need ingesting, or None. Each item must have a ``digest``.

        As a side effect, items that changed after ingestion are reported, once per new digest.
        """
        item_history = (
            self.entries(run)
            .groupBy(*self.identity)
            .agg(
                F.expr("max(if(state = 'taken', digest, NULL)) AS taken"),
                F.expr("collect_set((digest, state)) AS noted"),
            )
        )
        states_for_digest = F.expr(
            "coalesce(filter(noted, entry -> entry.digest <=> digest).state, array())"
        )
        with_history = lookup(
            source_items, item_history, list(self.identity)
        ).withColumn("noted", states_for_digest)
        is_pending = "(taken IS NULL OR taken <> digest) AND NOT arrays_overlap(noted, array('changed'))"
        items, metrics = materialize_with_metrics(
            with_history.filter(is_pending).filter(
                "taken IS NOT NULL OR NOT array_contains(noted, 'empty')"
            ),
            items=F.count("*"),
            changed=F.count("taken"),
        )
        if metrics["changed"]:
            self.report(run, items.filter("taken IS NOT NULL"), "changed", run_time)
        return (
            items.filter("taken IS NULL")
            if metrics["items"] > metrics["changed"]
            else None
        )

    def note(
        self,
        run: Run,
        items: DataFrame,
        run_time: datetime,
        batch_no: int | None = None,
    ) -> int:
        """Record the ``state`` of items from ``untaken``, unless already recorded. Return the number of new entries."""
        audit_columns = {
            "batch_no": F.lit(batch_no).cast("int"),
            "noted_at": timestamp_ntz_literal(run_time),
        }
        new_entries = items.filter("NOT array_contains(noted, state)").select(
            *self.identity, "digest", "state"
        )
        new_entries, metrics = materialize_with_metrics(
            new_entries.withColumns(audit_columns), entries=F.count("*")
        )
        if metrics["entries"]:
            run.append(self.name, new_entries)
        return metrics["entries"]

    def report(
        self, run: Run, items: DataFrame, state: str, run_time: datetime
    ) -> None:
        """Record non-empty items that were not loaded, and log a warning if any entries are new."""
        if count := self.note(run, items.withColumn("state", F.lit(state)), run_time):
            _log.warning(
                "%d items were not loaded; the table %s lists them as '%s'.",
                count,
                self.name,
                state,
            )
