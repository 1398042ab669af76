"""Global ranks and running totals that avoid moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize

SLICE_ID = "_slice"
SLICE_POSITION = "_place"

# monotonically_increasing_id() stores a row's position within its partition in the lowest 33 bits.
_POSITION_MASK = (1 << 33) - 1


def sort_into_slices(
    df: DataFrame, order_by: Sequence[Column | str], compact: bool = False
) -> DataFrame:
    """Sort ``df`` into similarly sized range partitions (slices), adding ``SLICE_ID`` and ``SLICE_POSITION``.

    Spark samples the range boundaries, so the result is materialized to give every later read the same slices.
    """
    tagged_df = df.orderBy(*order_by).selectExpr(
        "*",
        f"spark_partition_id() AS {SLICE_ID}",
        f"monotonically_increasing_id() & {_POSITION_MASK} AS {SLICE_POSITION}",
    )
    return materialize(tagged_df, compact=compact)


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    running_totals: Mapping[str, str] | None = None,
    compact: bool = False,
) -> DataFrame:
    """Add ``rank_col``, a 1-based global rank by ``order_by``, which should have no ties.

    ``running_totals`` maps new column names to the columns to sum cumulatively, including the current row.
    Each slice is ranked independently; only one row of totals per slice is collected, to offset later slices.
    ``compact`` is passed to ``materialize`` when the slices are stored.
    """
    running_totals = running_totals or {}
    sliced_df = sort_into_slices(df, order_by, compact)
    sums = [F.sum(column).alias(name) for name, column in running_totals.items()]
    slice_totals_df = sliced_df.groupBy(SLICE_ID).agg(
        F.count("*").alias(rank_col), *sums
    )
    slice_totals = sorted(slice_totals_df.collect())
    dtypes = dict(slice_totals_df.dtypes)

    window = (
        Window.partitionBy(SLICE_ID)
        .orderBy(SLICE_POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_cols = {rank_col: F.col(SLICE_POSITION) + 1} | {
        name: F.sum(column).over(window) for name, column in running_totals.items()
    }
    global_cols = {
        name: (value + _slice_offset(slice_totals, name).cast(dtypes[name])).cast(
            dtypes[name]
        )
        for name, value in local_cols.items()
    }
    return sliced_df.withColumns(global_cols).drop(SLICE_ID, SLICE_POSITION)


def _slice_offset(slice_totals: list[Row], column: str) -> Column:
    total_by_slice = {row[SLICE_ID]: row[column] or 0 for row in slice_totals}
    offsets = accumulate(
        (
            total_by_slice.get(slice_id, 0)
            for slice_id in range(max(total_by_slice, default=0))
        ),
        initial=0,
    )
    return F.expr(f"array({', '.join(map(str, offsets))})[{SLICE_ID}]")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``order_by``, with their ``rank``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    candidates_df = df if group_by else df.orderBy(*order_by).limit(n)
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= n)
