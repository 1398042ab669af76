"""Publish micro-batches to a table store exactly once, and maintain keyed tables with upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.execution import scratch_scope
from tillhouse.operators.picking import last_per_key
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.sinks.store import Run, Snapshot, TableStore

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass ``{"processingTime": "1 minute"}`` to keep a stream running.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def publish_micro_batches(
    name: str,
    stream: DataFrame,
    store: TableStore,
    write_batch: Callable[[Run, DataFrame], object],
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch with ``write_batch`` in its own ``store`` run.

    The batch ID is committed with the tables, making writes idempotent: if the stream stops before Spark has
    checkpointed the batch, the replay is detected and skipped. Progress is tracked by stream ``name``, so several
    streams can share a store, writing one at a time. Scratch files are cleaned up after each micro-batch.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.run() as run:
            progress = run.state.setdefault("streams", {}).setdefault(name, {})
            if batch_id > progress.get("micro_batch", -1):
                write_batch(run, batch_df)
                progress["micro_batch"] = batch_id
            else:
                # Spark's state store only advances if the batch is consumed.
                batch_df.write.save(format="noop", mode="append")

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{store.root}/streams/{name}").start()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    To avoid a full rewrite on every micro-batch, changed rows are appended and readers select the latest row
    per key. The table is compacted once every ``compact_after`` upserts.
    Files are sorted by ``sort_by``, so a prefilter on that column can skip irrelevant data.
    """

    name: str
    schema: str
    key: Sequence[str]
    compact_after: int = 16
    sort_by: str | None = None

    def start_from(self, run: Run, path: str) -> None:
        """Bootstrap the table, if it does not exist yet, from existing Parquet files without modifying them."""
        if self.name not in run.tables:
            run.adopt(self.name, path, self._stored_schema)

    def read(
        self, snapshot: Snapshot, prefilter: IdPrefilter | None = None
    ) -> DataFrame:
        """Return the current rows. An optional ``prefilter`` limits them to rows near its IDs before the shuffle."""
        df = snapshot.read(self.name, self._stored_schema)
        if prefilter:
            df = prefilter.near(df)
        if snapshot.write_count(self.name) > 1:
            df = last_per_key(df, self.key, ["run_no"])
        return df.filter("deleted IS NOT TRUE").drop("run_no", "deleted")

    def upsert(self, run: Run, df: DataFrame) -> None:
        """Upsert rows, one per key. A row whose optional ``deleted`` column is true is a tombstone for its key."""
        existing = run.read(self.name, self._stored_schema)
        deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        changes = df.withColumns(
            {"run_no": F.lit(run.number), "deleted": deleted}
        ).select(*existing.columns)
        if run.write_count(self.name) < self.compact_after:
            run.append(self.name, changes, sort_by=self.sort_by)
        else:
            latest = last_per_key(existing.unionByName(changes), self.key, ["run_no"])
            run.replace(
                self.name, latest.filter("deleted IS NOT TRUE"), sort_by=self.sort_by
            )

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, run_no int, deleted boolean"
