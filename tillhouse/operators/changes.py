"""Change detection for slowly changing dimensions (SCD).

A load may cover many batches. Instead of looping over them, each key's existing row and its incoming rows (one per
batch) are ordered into a timeline, where each row is compared with the previous one. This matches loading the
batches sequentially, takes a single shuffle, and bounds the rows per key by the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.execution import materialize_with_metrics
from tillhouse.operators.ranking import SLICE_POSITION, SLICE_ID, sort_into_slices


def batch_order_window(key: str) -> WindowSpec:
    """Return a per-key window in batch order. The existing row has a null ``batch_no`` and sorts first."""
    return Window.partitionBy(key).orderBy(F.asc_nulls_first("batch_no"))


def build_change_timeline(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    compare_columns: Sequence[Column | str],
) -> DataFrame:
    """Union existing and incoming rows, adding an ``outcome`` of 'stored', 'inserted', 'updated' or 'skipped'.

    ``incoming`` must have at most one row per key and ``batch_no``. The comparison is null-safe.
    """
    values = F.struct(*compare_columns)
    rows = existing.unionByName(incoming, allowMissingColumns=True)
    rows = rows.withColumns(
        {"_now": values, "_before": F.lag(values).over(batch_order_window(key))}
    )
    outcome = """
        CASE WHEN batch_no IS NULL THEN 'stored' WHEN _before IS NULL THEN 'inserted'
             WHEN _before <=> _now THEN 'skipped' ELSE 'updated' END"""
    return rows.withColumn("outcome", F.expr(outcome)).drop("_now", "_before")


@dataclass(frozen=True)
class Changes:
    """Materialised incoming rows (``sendings``), insert and update counts, and affected partitions (``places``)."""

    sendings: DataFrame
    inserted: int
    updated: int
    places: list[int]

    @classmethod
    def among(
        cls, events: DataFrame, partition_id: Column, with_skipped: bool = False
    ) -> Changes:
        """Materialise a timeline's inserts and updates. ``partition_id`` gives each row's partition of the table."""
        is_change = F.col("outcome").isin("inserted", "updated")
        incoming, metrics = materialize_with_metrics(
            events.filter("outcome <> 'stored'" if with_skipped else is_change),
            compact=True,
            inserted=F.count_if(F.col("outcome") == "inserted"),
            updated=F.count_if(F.col("outcome") == "updated"),
            places=F.collect_set(F.when(is_change, partition_id)),
        )
        return cls(
            incoming, metrics["inserted"], metrics["updated"], list(metrics["places"])
        )

    def __bool__(self) -> bool:
        return bool(self.inserted or self.updated)

    def that_are(self, *outcomes: str) -> DataFrame:
        return self.sendings.filter(F.col("outcome").isin(*outcomes)).drop("outcome")


def overwritten(
    rows: DataFrame, keys: Sequence[str], kept: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Merge each key's existing row, if any, and its incoming changes into one SCD Type 1 row.

    ``tracked`` columns take their last values and ``kept`` columns their first. ``_is_new`` and ``_is_changed`` flag
    whether the key was inserted or updated.
    """
    first_and_last = rows.groupBy(*keys).agg(
        F.min(F.struct("batch_no", *kept)).alias("_first"),
        F.max(F.struct("batch_no", *tracked)).alias("_last"),
    )
    return first_and_last.selectExpr(
        *keys,
        *(f"_first.{name}" for name in kept),
        *(f"_last.{name}" for name in tracked),
        "_first.batch_no IS NOT NULL AS _is_new",
        "_first.batch_no IS NULL AND _last.batch_no IS NOT NULL AS _is_changed",
    )


def find_version_starts(
    events: DataFrame,
    key: str,
    time_column: str,
    tie_break: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Return the events that change a key's ``tracked`` values, with the time of the next change as ``until``.

    A key may have any number of events. They are sorted into evenly sized slices, which may split a key, and
    consecutive duplicates are dropped within each slice. Only a slice's first two and last remaining rows are
    compared across slices: the first may duplicate the end of the previous slice, in which case the second
    closes that version.
    """
    slice_window = Window.partitionBy(key, SLICE_ID).orderBy(SLICE_POSITION)
    values = F.struct(*tracked)
    slice_changes = (
        sort_into_slices(events, [key, time_column, tie_break])
        .withColumn("_repeats", values.eqNullSafe(F.lag(values).over(slice_window)))
        .filter("NOT _repeats")
        .withColumns(
            {
                "_nth": F.row_number().over(slice_window),
                "until": F.lead(time_column).over(slice_window),
            }
        )
        .withColumn(
            "_meeting", F.expr(f"if(_nth <= 2 OR until IS NULL, -1, {SLICE_ID})")
        )
    )
    boundary_window = Window.partitionBy(key, "_meeting").orderBy(
        SLICE_ID, SLICE_POSITION
    )
    return (
        slice_changes.withColumn(
            "_repeats", values.eqNullSafe(F.lag(values).over(boundary_window))
        )
        .filter("_nth > 1 OR NOT _repeats")
        .select(
            *events.columns,
            F.coalesce("until", F.lead(time_column).over(boundary_window)).alias(
                "until"
            ),
        )
    )
