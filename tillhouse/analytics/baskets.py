"""Market basket analysis. Each product is counted once per order, regardless of order size."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.operators.cooccurrence import (
    MAX_SMALL_BASKET_SIZE,
    top_partners,
    count_cooccurrences,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.unions import union_all


def find_product_associations(
    sales_df: DataFrame,
    top_n: int = 5,
    min_shared_orders: int = 2,
    short_basket: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return each product's most frequently co-purchased products, with association rule confidence and lift."""
    items_df = _get_order_items(sales_df)
    top_pairs_df, total_orders = run_concurrently(
        sales_df.sparkSession,
        lambda: top_partners(items_df, min_shared_orders, top_n, short_basket),
        lambda: _count_orders(items_df),
    )
    item_counts_df = _count_orders_per_item(items_df)
    pairs_with_counts_df = lookup(top_pairs_df, item_counts_df, ["item"])
    return lookup(
        pairs_with_counts_df,
        item_counts_df.toDF("partner", "partner_orders"),
        ["partner"],
    ).selectExpr(
        "item AS product_key",
        "rank",
        "partner AS partner_key",
        "shared AS shared_orders",
        "shared / orders AS confidence",
        f"shared / orders * {total_orders} / partner_orders AS lift",
    )


def find_frequent_itemsets(
    sales_df: DataFrame,
    min_orders: int = 5,
    min_support: float = 0.0005,
    min_size: int = 2,
    max_size: int = 4,
    short_basket: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the itemsets that occur in at least ``min_orders`` orders and ``min_support`` of all orders.

    Itemsets grow one product at a time, as in Apriori (Agrawal and Srikant, 1994). Orders are only matched
    against candidates whose subsets are all frequent; an order's own subsets are never enumerated. Products
    are sorted by ascending frequency, so a best seller comes last in an itemset and is not used as a prefix.
    Unlike FP-growth, the search stops at ``max_size``.
    """
    items_df = _get_order_items(sales_df)
    total_orders = _count_orders(items_df)
    min_count = max(min_orders, ceil(Fraction(str(min_support)) * total_orders))
    frequent_items_df = materialize(
        _count_orders_per_item(items_df).filter(F.col("orders") >= min_count)
    )
    items_df = materialize(lookup(items_df, frequent_items_df, ["item"], "left_semi"))

    pairs_df = lookup(
        count_cooccurrences(items_df, min_count, short_basket),
        frequent_items_df,
        ["item"],
    )
    pairs_df = lookup(
        pairs_df, frequent_items_df.toDF("partner", "partner_orders"), ["partner"]
    )
    ordered_pairs_df = pairs_df.filter(
        "orders < partner_orders OR (orders = partner_orders AND item < partner)"
    )
    levels = [
        materialize(
            ordered_pairs_df.selectExpr(
                "array(item, partner) AS products", "shared AS order_count"
            )
        )
    ]

    occurrences_df = _holders(
        items_df.selectExpr("basket", "array(item) AS products"), levels[0], items_df
    )
    for size in range(3, max_size + 1):
        candidates_df = materialize(_generate_candidates(levels[-1], size))
        if candidates_df.isEmpty():
            break
        occurrences_df = materialize(_holders(occurrences_df, candidates_df, items_df))
        counts_df = occurrences_df.groupBy("products").agg(
            F.count("*").alias("order_count")
        )
        levels.append(counts_df.filter(F.col("order_count") >= min_count))

    itemsets_df = union_all(levels).selectExpr(
        "array_join(CAST(sort_array(products) AS array<string>), ',') AS product_keys",
        "size(products) AS set_size",
        "order_count",
        f"try_divide(order_count, {total_orders}) AS support",
    )
    return itemsets_df.filter(F.col("set_size").between(min_size, max_size))


def _get_order_items(sales_df: DataFrame) -> DataFrame:
    return materialize(
        sales_df.selectExpr("order_id AS basket", "product_key AS item").distinct()
    )


def _count_orders(items_df: DataFrame) -> int:
    return items_df.select("basket").distinct().count()


def _count_orders_per_item(items_df: DataFrame) -> DataFrame:
    return items_df.groupBy("item").agg(F.count("*").alias("orders"))


def _generate_candidates(frequent_df: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of ``size`` products whose subsets of ``size - 1`` are all in ``frequent_df``."""
    prefixes_df = frequent_df.selectExpr(
        "products[0] AS first", f"slice(products, 2, {size - 2}) AS middle"
    )
    suffixes_df = frequent_df.selectExpr(
        f"slice(products, 1, {size - 2}) AS middle", "products"
    )
    candidates_df = prefixes_df.join(suffixes_df, "middle").selectExpr(
        "array_prepend(products, first) AS products"
    )
    for drop_index in range(1, size - 1):
        subsets_df = candidates_df.selectExpr(
            "products", f"array_remove(products, products[{drop_index}]) AS subset"
        )
        candidates_df = lookup(
            subsets_df,
            frequent_df.selectExpr("products AS subset"),
            ["subset"],
            "left_semi",
        )
    return candidates_df.select("products")


def _holders(
    prefix_baskets_df: DataFrame, itemsets_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Return the baskets containing each itemset, given those containing its prefix (all but the last product)."""
    extensions_df = itemsets_df.selectExpr(
        "slice(products, 1, size(products) - 1) AS products",
        "element_at(products, -1) AS item",
    )
    matched_df = lookup(
        lookup(prefix_baskets_df, extensions_df, ["products"], "inner"),
        items_df,
        ["basket", "item"],
        "left_semi",
    )
    return matched_df.selectExpr("basket", "array_append(products, item) AS products")
