"""Dimension tables range-partitioned by business key, so that a change rewrites one partition instead of the table.

Each partition is named after its lower bound. One that reaches twice the target size is split at key quantiles, so
partitions stay balanced regardless of key distribution. The target size grows with the square root of the table size,
which limits both the number of partitions and the cost of rewriting one.

Every row is stored with a digest of its tracked attributes. Change detection reads only keys and digests; the other
columns are read only for the partitions being rewritten.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import Changes, build_change_timeline
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.operators.unions import union_all
from tillhouse.sinks.store import Run, Snapshot
from tillhouse.warehouse.tallies import tallied, tally_of

DIGEST, RANGE = "_digest", "_range"
MIN_RANGE_ROWS = 256

_LOWEST_KEY = -(2**63)
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table with one current row per ``key``, using the SQL expressions in ``compared`` for change detection.

    Rows that do not satisfy ``is_current`` are stored outside the range partitions and never rewritten. An adopted
    table is partitioned by the first load that changes it.
    """

    name: str
    schema: str
    key: str
    compared: Sequence[str]
    is_current: str = "true"

    def start_with(self, run: Run, initial_rows: DataFrame) -> None:
        """Partition and write the initial rows of a new table."""
        flags = {"_is_new": F.lit(True), "_is_changed": F.lit(False)}
        self._write(
            run,
            (),
            self._with_digest(initial_rows),
            initial_rows.count(),
            lambda df: df.withColumns(flags),
        )

    def changes(
        self,
        snapshot: Snapshot,
        incoming: DataFrame,
        prefilter: IdPrefilter,
        audited: bool = False,
    ) -> Changes:
        """Detect the changes in ``incoming`` (one row per key and batch). ``places`` lists the affected partitions."""
        existing = prefilter.narrow(
            self._current_rows(snapshot, self._bounds(snapshot)).select(
                self.key, DIGEST
            )
        )
        events = build_change_timeline(
            existing, self._with_digest(incoming), self.key, [DIGEST]
        )
        return Changes.among(events, self._range_among(self._bounds(snapshot)), audited)

    def rewrite(
        self,
        run: Run,
        changes: Changes,
        incoming: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions affected by ``changes``.

        ``merge`` receives the union of their existing rows and ``incoming``, partitioned by ``RANGE``. It must return
        the rows to write, with the flags ``_is_new`` and ``_is_changed``.
        """
        if changes or self.name not in run.tables:
            self._write(run, changes.places, incoming, changes.inserted, merge)

    def _write(
        self,
        run: Run,
        affected_ranges: Collection[int],
        incoming: DataFrame,
        insert_count: int,
        merge: Callable,
    ) -> None:
        is_partitioned = self._is_laid_out(run)
        full_table = run.read(self.name, self.schema)
        combined = union_all(
            [
                (
                    self._current_rows(run, affected_ranges)
                    if is_partitioned
                    else self._with_digest(full_table)
                ),
                incoming,
            ]
        )
        bounds = self._with_cuts(
            self._bounds(run), combined, tally_of(run, self.name).rows + insert_count
        )
        merged = merge(
            combined.withColumn(RANGE, self._range_among(bounds)).repartition(RANGE)
        )
        with tallied(
            run, merged, {self.name: "int(_is_new)"}, "_is_changed"
        ) as observed:
            if is_partitioned:
                run.drop_partitions(self.name, affected_ranges)
            else:
                run.drop(self.name)
            output = observed.selectExpr(
                *full_table.columns,
                DIGEST,
                f"if({self.is_current}, {RANGE}, NULL) AS {RANGE}",
            )
            run.append(self.name, output, RANGE, sort_by=self.key, hidden=[DIGEST])

    def _with_cuts(
        self, bounds: list[int], df: DataFrame, table_row_count: int
    ) -> list[int]:
        """Add split points for oversized partitions in ``df``, sampling about one key in ``sqrt(table_row_count)``."""
        sample_interval = max(
            isqrt(table_row_count), MIN_RANGE_ROWS // _SAMPLES_PER_RANGE
        )
        if table_row_count < 2 * _SAMPLES_PER_RANGE * sample_interval:
            return bounds
        sample = (
            df.select(self.key)
            .filter(F.xxhash64(self.key) % sample_interval == 0)
            .toArrow()[self.key]
            .unique()
        )
        split_points = []
        for _, keys in groupby(
            sorted(sample.to_pylist()), lambda key: bisect_right(bounds, key)
        ):
            split_points += [*keys][
                _SAMPLES_PER_RANGE : 1 - _SAMPLES_PER_RANGE : _SAMPLES_PER_RANGE
            ]
        return sorted([*bounds, *split_points])

    def _range_among(self, bounds: Sequence[int]) -> Column:
        """Binary search the ascending ``bounds`` for the greatest one that is less than or equal to each row's key."""
        bounds_sql = f"array({', '.join(f'{bound}L' for bound in bounds)})"
        steps = ", ".join(
            str(2**power) for power in reversed(range(len(bounds).bit_length()))
        )
        search_step_sql = f"(place, step) -> if(get({bounds_sql}, place + step) <= {self.key}, place + step, place)"
        return F.expr(f"{bounds_sql}[aggregate(array({steps}), 0, {search_step_sql})]")

    def _current_rows(self, snapshot: Snapshot, ranges: Collection[int]) -> DataFrame:
        if self._is_laid_out(snapshot):
            return snapshot.read_folders(
                self.name, snapshot.folders(self.name, ranges), {DIGEST: "binary"}
            )
        return self._with_digest(
            snapshot.read(self.name, self.schema).filter(self.is_current)
        )

    def _with_digest(self, df: DataFrame) -> DataFrame:
        values = ", ".join(f"string({value})" for value in self.compared)
        return df.withColumn(
            DIGEST,
            F.expr(f"substring(unhex(sha2(to_json(array({values})), 256)), 1, 16)"),
        )

    def _is_laid_out(self, snapshot: Snapshot) -> bool:
        return any(f"/{RANGE}=" in folder for folder in snapshot.folders(self.name))

    def _bounds(self, snapshot: Snapshot) -> list[int]:
        partition_names = (
            snapshot.partitions(self.name) if self._is_laid_out(snapshot) else ()
        )
        return sorted(
            {
                _LOWEST_KEY,
                *(int(name) for name in partition_names if name.lstrip("-").isdigit()),
            }
        )
