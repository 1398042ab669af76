"""Helpers that avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns`` while blocking predicate pushdown on them, e.g. for text parsing.

    Spark pushes a filter below a projection by inlining the expression, so a parsed column would be
    re-parsed for every reference. It does not do this for generator output. Filters on the other
    columns are still pushed down to the scan.
    """
    generated = F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, generated).selectExpr(
        *dict.fromkeys([*rows.columns, *columns])
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would re-evaluate each reference inside a lambda."""
    return F.transform(F.array(value), func)[0]
