"""Validation, cleansing and audit jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import recover_date
from tillhouse.model.feeds import CUSTOMERS, FEEDS, ORDER_LINES, ORDERS, PRODUCTS, Feed
from tillhouse.operators.unions import union_all
from tillhouse.quality import cleansing
from tillhouse.quality.validation import (
    validate_rows,
    read_staged,
    write_validation_results,
)
from tillhouse.sinks.store import TableStore
from tillhouse.sources.tables import read_table


def validate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw customers into valid and rejected rows, listing the fields that fail validation."""
    return _validate(spark, data_dir, output_dir, CUSTOMERS)


def validate_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw products into valid and rejected rows, listing the fields that fail validation."""
    return _validate(spark, data_dir, output_dir, PRODUCTS)


def validate_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw order headers into valid and rejected rows, listing the fields that fail validation."""
    return _validate(spark, data_dir, output_dir, ORDERS)


def validate_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw order lines into valid and rejected rows, listing the fields that fail validation."""
    return _validate(spark, data_dir, output_dir, ORDER_LINES)


def deduplicate_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse and deduplicate the staged customers, counting the occurrences of each distinct row."""
    cleansed_df = cleansing.clean_customers(read_staged(spark, data_dir, CUSTOMERS))
    return cleansed_df.groupBy("customer_id", *cleansing.CUSTOMER_ATTRIBUTES).agg(
        F.count("*").alias("copies")
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently cast the numeric fields of all order lines and flag the rows whose required fields are castable."""
    coerced_df = cleansing.coerce_numbers(
        read_table(spark, data_dir, ORDER_LINES.name), ORDER_LINES
    )
    return coerced_df.select("load_id", *ORDER_LINES.columns, "castable")


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each order row using the four supported date formats."""
    orders_df = read_table(spark, data_dir, ORDERS.name)
    return orders_df.select(
        "load_id", recover_date("order_date").alias("recovered")
    ).select("load_id", "recovered.*")


def _validate(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    with TableStore(spark, output_dir).run() as run:
        results_df = write_validation_results(
            run, feed.name, validate_rows(read_table(spark, data_dir, feed.name), feed)
        )
    return results_df.select(
        "load_id",
        *(field.name for field in feed.fields if field.read),
        "is_valid",
        "failed",
    )
