"""Analytics and machine learning jobs over the ``dw_`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.baskets import (
    find_product_associations,
    find_frequent_itemsets,
)
from tillhouse.analytics.cancellations import predict_cancellation_risk
from tillhouse.analytics.duplicates import group_duplicate_customers
from tillhouse.analytics.forecast import forecast_revenue
from tillhouse.analytics.recommendations import recommend_products
from tillhouse.analytics.segments import segment_customers
from tillhouse.reports.star import Star
from tillhouse.sources.tables import read_table


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return find_product_associations(read_table(spark, data_dir, "dw_sales"))


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 5,
    min_support: float = 0.0005,
    min_size: int = 2,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets, by default of two to four products."""
    return find_frequent_itemsets(
        read_table(spark, data_dir, "dw_sales"),
        min_orders,
        min_support,
        min_size,
        max_size,
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are transitively connected by shared emails or phones."""
    return group_duplicate_customers(read_table(spark, data_dir, "dw_customers"))


def revenue_forecast(
    spark: SparkSession, data_dir: str, days: int = 28, held_out: bool = True
) -> DataFrame:
    """Forecast daily revenue per category, by default backtesting against the last four weeks of actuals."""
    return forecast_revenue(Star.in_folder(spark, data_dir), days, held_out)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers into segments by recency, frequency and revenue."""
    return segment_customers(read_table(spark, data_dir, "dw_sales"), segments)


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out_days: int = 90
) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the latest days for evaluation."""
    return recommend_products(
        read_table(spark, data_dir, "dw_sales"), held_out_days=held_out_days
    )


def order_cancellation_risk(
    spark: SparkSession, data_dir: str, held_out_days: int = 180
) -> DataFrame:
    """Predict the cancellation probability of recent orders with a model trained on earlier ones."""
    return predict_cancellation_risk(
        read_table(spark, data_dir, "dw_sales"), held_out_days
    )
