"""Detect drift between the normalised store and the star schema, which are loaded from the same feeds.

Their load rules differ: the store keeps the first valid row per key, while the dimensions keep the last. The sales
fact accepts duplicate lines, but not lines whose order header arrived in another batch. This audit reports the
resulting mismatches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import schemas
from tillhouse.model.statuses import status_key
from tillhouse.normalized import load as normalized
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.operators.unions import union_all, union_tagged
from tillhouse.quality.cleansing import (
    CASE_INSENSITIVE_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    clean_customers,
    clean_products,
)
from tillhouse.reports.star import Star
from tillhouse.sinks.store import Snapshot


def detect_drift(store: Snapshot, warehouse: Snapshot, baseline: Star) -> DataFrame:
    """Return one row per mismatched ``entity`` and ``source_key``, with the values of both sides as JSON.

    ``finding`` is 'store_only', 'warehouse_only' or 'differs'; for 'differs', ``differing`` lists the columns. The
    store's customers and products are first cleansed with the same rules as the dimensions. Rows that were in the
    ``baseline`` warehouse before the store existed are never reported as 'warehouse_only'.
    """

    def read_store_table(table: normalized.TableSpec) -> DataFrame:
        return store.read(table.name, table.schema)

    def read_dimension(name: str, key: str, baseline_df: DataFrame) -> DataFrame:
        return warehouse.read(name).join(
            baseline_df.selectExpr(key, "true AS predates"), key, "left"
        )

    customers_df = clean_customers(
        read_store_table(normalized.CUSTOMER_TABLE).withColumnRenamed(
            "registered_at", "loaded_at"
        )
    )
    categories_df = store.read("store_categories", normalized.CATEGORIES).select(
        "category_id", "category"
    )
    products_df = lookup(
        read_store_table(normalized.PRODUCT_TABLE),
        broadcast_if_small(categories_df),
        ["category_id"],
    )
    products_df = clean_products(
        products_df.withColumnRenamed("created_at", "loaded_at")
    )
    orders_df = read_store_table(normalized.ORDER_TABLE).withColumn(
        "status_key", status_key()
    )
    order_facts_df = warehouse.read("fact_orders", schemas.FACT_ORDERS).withColumn(
        "predates", F.lit(False)
    )
    lines_df = read_store_table(normalized.LINE_TABLE)
    mismatches_by_entity = {
        "customer": _find_mismatches(
            customers_df,
            read_dimension("dim_customer", "customer_id", baseline.customers),
            ["customer_id"],
            CUSTOMER_ATTRIBUTES,
        ),
        "product": _find_mismatches(
            products_df,
            read_dimension("dim_product", "product_id", baseline.products),
            ["product_id"],
            PRODUCT_ATTRIBUTES,
        ),
        "order": _find_mismatches(
            orders_df,
            order_facts_df,
            ["order_id"],
            ["customer_id", "order_date", "status_key"],
        ),
        "sale": _find_mismatches(
            lines_df,
            _aggregate_sales(warehouse, lines_df),
            ["order_id", "product_id"],
            ["quantity", "line_total"],
        ),
    }
    return union_tagged(mismatches_by_entity, "entity")


def _aggregate_sales(warehouse: Snapshot, lines_df: DataFrame) -> DataFrame:
    """Sum the sales facts by order and product, including duplicate lines.

    An order with no rows in ``lines_df`` whose facts all predate the store cannot mismatch, so it may be filtered out.
    """
    facts_df = warehouse.read("fact_sales")
    order_ids_df = union_all(
        df.select("order_id")
        for df in (lines_df, facts_df.filter("load_id IS NOT NULL"))
    )
    totals_df = (
        IdPrefilter(order_ids_df, "order_id")
        .narrow(facts_df)
        .groupBy("order_id", "product_key")
        .agg(
            *(F.sum(name).alias(name) for name in ("quantity", "line_total")),
            F.expr("any(load_id IS NULL) AS predates"),
        )
    )
    return lookup(
        totals_df,
        warehouse.read("dim_product").select("product_key", "product_id"),
        ["product_key"],
    )


def _find_mismatches(
    store_df: DataFrame,
    warehouse_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Full outer join both sides on ``keys`` and return the missing or differing rows.

    Both sides have one row per key, so the join is not skewed.
    """

    def build_value_expr(side: str, name: str) -> str:
        return (
            f"upper({side}.{name})"
            if name in CASE_INSENSITIVE_ATTRIBUTES
            else f"{side}.{name}"
        )

    store_values_df = store_df.select(*keys, F.struct(*compare_columns).alias("store"))
    warehouse_values_df = warehouse_df.select(
        *keys, F.struct(*compare_columns).alias("warehouse"), "predates"
    )
    diff_exprs = (
        f"if({build_value_expr('store', name)} <=> {build_value_expr('warehouse', name)}, NULL, '{name}')"
        for name in compare_columns
    )
    joined_df = store_values_df.join(
        warehouse_values_df, list(keys), "full"
    ).selectExpr(
        "*",
        "CASE WHEN warehouse IS NULL THEN 'store_only' WHEN store IS NULL THEN 'warehouse_only' END AS absence",
        f"if(absence IS NULL, concat_ws(',', {', '.join(diff_exprs)}), '') AS differing",
    )
    return joined_df.filter(
        "differing <> '' OR (absence IS NOT NULL AND predates IS NOT TRUE)"
    ).select(
        F.concat_ws("/", *keys).alias("source_key"),
        F.coalesce("absence", F.lit("differs")).alias("finding"),
        "differing",
        *(
            F.to_json(side, {"ignoreNullFields": "false"}).alias(f"{side}_values")
            for side in ("store", "warehouse")
        ),
    )
