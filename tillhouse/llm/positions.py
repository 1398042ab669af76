"""Skew-resistant row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, materialize_for_join
from tillhouse.operators.ranking import SLICE_POSITION, SLICE_ID, sort_into_slices


def with_positions(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, sorted by ``order_by``, and the group's ``size``.

    Rows are sorted into evenly sized slices, which split large groups. The window runs over one row per group and slice.
    """
    slices = sort_into_slices(df, [group_col, *order_by])
    slice_stats = slices.groupBy(group_col, SLICE_ID).agg(
        F.count("*").alias("rows"), F.min(SLICE_POSITION).alias("first")
    )
    group_window = Window.partitionBy(group_col)
    offset = (
        F.sum("rows").over(group_window.orderBy(SLICE_ID))
        - F.col("rows")
        - F.col("first")
    )
    offsets = materialize_for_join(
        slice_stats.select(
            group_col,
            SLICE_ID,
            offset.alias("shift"),
            F.sum("rows").over(group_window).alias("size"),
        )
    )
    return lookup(slices, offsets, [group_col, SLICE_ID]).selectExpr(
        *df.columns, f"{SLICE_POSITION} + shift AS position", "size"
    )
