"""Materialized aggregates that let a dashboard refresh read only the facts added since the previous refresh.

Totals are stored by day, customer and product within each year and category. They use surrogate keys rather than
names, so changes to a customer or product also apply to its earlier sales. Distinct counts come from bitmaps of the
customer and product keys, which are exact and can be merged across both batches and filter combinations.

Each refresh appends the totals of its new facts. The totals are compacted every ``COMPACT_AFTER`` appends.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.unions import union_all, union_tagged
from tillhouse.reports.star import (
    DISTINCT_COUNT_COLUMNS,
    MEASURES,
    AllFiltersScope,
    FactPart,
    Star,
    fact_measure_exprs,
    sum_measures,
)
from tillhouse.sinks.store import Run

COMPACT_AFTER = 16

_CELL = ("year", "category_key")
_TOTALS = {
    "date_key": "totals_by_day",
    "customer_key": "totals_by_customer",
    "product_key": "totals_by_product",
}
_BITMAPS = "key_bitmaps"


class MaterializedTotalsScope(AllFiltersScope):
    """All-filters scope backed by the materialized totals in ``run``, which are updated on construction.

    If the previously aggregated facts no longer match those in ``star``, the totals are fully rebuilt.
    """

    def __init__(self, run: Run, star: Star):
        super().__init__(star)
        self._run = run
        parts = star.sales_parts()
        previous_fingerprint = run.state.get("summed_parts", {"count": 0})
        processed_count = (
            previous_fingerprint["count"]
            if self._stamp(parts[: previous_fingerprint["count"]])
            == previous_fingerprint
            else 0
        )
        if not processed_count:
            self._drop_all()
            self._add(star.facts())
        elif processed_count < len(parts):
            self._add(star.with_sales_of(parts[processed_count:]).facts())
        run.state["summed_parts"] = self._stamp(parts)
        self._kept = {grain: run.read(name) for grain, name in _TOTALS.items()}

    def totals(self, grain: str) -> DataFrame:
        return self._kept.get(grain, self._kept["date_key"])

    def distinct_counts(self) -> DataFrame:
        merged_bitmaps = self.group(self._run.read(_BITMAPS), "counted", "bucket").agg(
            F.bitmap_or_agg("bitmap").alias("bits")
        )
        count_exprs = (
            f"if(counted = '{name}', bitmap_count(bits), 0) AS {name}"
            for name in DISTINCT_COUNT_COLUMNS
        )
        return merged_bitmaps.selectExpr(*self.keys, *count_exprs)

    def _add(self, facts: DataFrame) -> None:
        """Aggregate the facts at all three grains in one scan, then append the totals and their key bitmaps."""
        totals = facts.groupingSets(
            [[*_CELL, grain] for grain in _TOTALS], *_CELL, *_TOTALS
        ).agg(*fact_measure_exprs())
        if self._run.write_count(_BITMAPS) >= COMPACT_AFTER:
            combined_totals = union_all(
                [totals, *map(self._run.read, _TOTALS.values())]
            )
            totals = combined_totals.groupBy(*_CELL, *_TOTALS).agg(
                *sum_measures(*MEASURES)
            )
            self._drop_all()
        target_table = F.coalesce(
            *(F.when(F.isnotnull(grain), name) for grain, name in _TOTALS.items())
        )
        columns_by_table = {
            name: [*_CELL, grain, *MEASURES] for grain, name in _TOTALS.items()
        }
        appended_by_grain = dict(
            zip(_TOTALS, self._run.append_split(totals, target_table, columns_by_table))
        )

        key_dfs = {
            name: appended_by_grain[key].selectExpr(*_CELL, f"{key} AS key")
            for name, key in DISTINCT_COUNT_COLUMNS.items()
        }
        bucket = F.expr("bitmap_bucket_number(key) AS bucket")
        buckets = union_tagged(key_dfs, "counted").groupBy(*_CELL, "counted", bucket)
        self._run.append(
            _BITMAPS,
            buckets.agg(
                F.expr("bitmap_construct_agg(bitmap_bit_position(key)) AS bitmap")
            ),
        )

    def _drop_all(self) -> None:
        for name in (*_TOTALS.values(), _BITMAPS):
            self._run.drop(name)

    def _stamp(self, parts: Sequence[FactPart]) -> dict:
        payload = json.dumps([self.star.calendar.first_day.isoformat(), *parts])
        return {"count": len(parts), "digest": sha256(payload.encode()).hexdigest()}
