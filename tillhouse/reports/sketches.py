"""Approximate aggregations using fixed-size sketches that tasks build independently and merge losslessly."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.star import AllFiltersScope, Star, sum_measures

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DISTINCT_COUNT_COLUMNS = {
    "customers": "customer_key",
    "products": "product_key",
    "order_count": "order_id",
}

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_summaries(star: Star) -> DataFrame:
    """Return the fact count and HyperLogLog sketches of customers, products and orders per year and category."""
    sketches = (
        F.hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    return (
        star.facts()
        .groupBy("year", "category_key")
        .agg(F.count("*").alias("line_count"), *sketches)
    )


def estimate_distinct_counts(star: Star, summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts for every non-empty filter combination without scanning the fact table."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    )
    scope = AllFiltersScope(star)
    return scope.deliver(
        scope.group(summaries).agg(*sum_measures("line_count"), *estimates)
    )


def estimate_line_total_quantiles(star: Star, rank_error: float = 0.001) -> DataFrame:
    """Estimate line total quantiles per year and category.

    Each estimate is an observed value whose relative rank is within ``rank_error`` of the requested quantile.
    """
    quantiles = F.percentile_approx(
        "line_total", list(QUANTILES.values()), ceil(1 / rank_error)
    )
    grouped = star.facts().groupBy("year", "category")
    summaries = grouped.agg(
        F.expr("count(*) AS line_count"),
        F.expr("min(line_total) AS min_total"),
        F.expr("max(line_total) AS max_total"),
        quantiles.alias("quantiles"),
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return summaries.selectExpr(
        "year", "category", "line_count", "min_total", *quantile_exprs, "max_total"
    )


def estimate_best_sellers(
    order_lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all products with at least ``min_share`` of the order lines, and none below ``min_share - tolerance``.

    The error of a frequent-items sketch is at most 3.5 times the row count divided by the sketch size. The sketch
    is sized for a third of the tolerance, and the cutoff is half the tolerance below ``min_share``. Only the
    sketches are shuffled, never the order lines.
    """
    top_k = ceil(1 / (min_share - tolerance))
    max_items_tracked = ceil(3 * 3.5 / tolerance)
    summary = order_lines.selectExpr(
        f"approx_top_k(product_id, {top_k}, {max_items_tracked}) AS top",
        "count(*) AS all_lines",
    )
    products = summary.selectExpr("inline(top) AS (product_id, est_lines)", "all_lines")
    return products.filter(
        F.col("est_lines") >= F.col("all_lines") * (min_share - tolerance / 2)
    )
