"""Deduplicate to one row per key.

These use aggregations rather than window functions: partial aggregation reduces each task's rows to one per key
before the shuffle, so even a heavily skewed key sends only one row per task to its reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any ``extra_aggs`` computed over all rows of the key."""
    return _pick_per_key(F.min, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any ``extra_aggs`` computed over all rows of the key."""
    return _pick_per_key(F.max, df, keys, order_by, extra_aggs)


def _pick_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    struct_fields = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*struct_fields)).alias("_picked"), *extra_aggs
    )
    columns = (name if name in keys else f"_picked.{name}" for name in df.columns)
    return aggregated_df.selectExpr(*columns, *aggregated_df.columns[len(keys) + 1 :])
