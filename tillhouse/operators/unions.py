"""Helpers for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs_by_name: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Like ``union_all``, but prepend a ``tag_col`` column holding each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )
