"""Job entry points that run the streams over a data folder.

Each job reads its tables as file streams, processes all available data, and returns the stored result.
When restarted with the same ``output_dir``, it processes only files added since the previous run.
``max_files`` limits the number of files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.feeds import CUSTOMERS, ORDER_LINES, ORDERS
from tillhouse.operators.unions import union_all
from tillhouse.sinks.store import TableStore
from tillhouse.sources.tables import read_table, stream_table, table_path
from tillhouse.streaming import customers, lines, totals
from tillhouse.warehouse.history import format_validity_bounds


def stream_stage_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stage or quarantine incoming order lines, and count them by batch and first failing field."""
    store = TableStore(spark, output_dir)
    lines.stage_lines(
        stream_table(spark, data_dir, ORDER_LINES.name, max_files), store
    ).awaitTermination()
    snapshot = store.published()
    staged = snapshot.read(
        lines.STAGED_LINES_TABLE, "batch_no int, total_price decimal(12,2)"
    )
    quarantined = snapshot.read(
        lines.QUARANTINED_LINES_TABLE, "batch_no int, failed string"
    )
    outcomes = union_all(
        [
            staged.selectExpr("batch_no", "'staged' AS outcome", "total_price"),
            quarantined.selectExpr(
                "batch_no", "substring_index(failed, ',', 1) AS outcome"
            ),
        ]
    )
    per_outcome = outcomes.groupBy("batch_no", "outcome")
    return per_outcome.agg(
        F.count("*").alias("row_count"), F.sum("total_price").alias("amount")
    )


def stream_new_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Deduplicate incoming order lines, keeping the first occurrence of each."""
    store = TableStore(spark, output_dir)
    lines.deduplicate_lines(
        stream_table(spark, data_dir, ORDER_LINES.name, max_files), store
    ).awaitTermination()
    return store.read(lines.NEW_LINES_TABLE, lines.NEW_LINES_SCHEMA)


def stream_lines_to_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Join order lines to their order headers loaded up to 30 days before or after them."""
    store = TableStore(spark, output_dir)
    raw_lines, raw_orders = (
        stream_table(spark, data_dir, feed.name, max_files)
        for feed in (ORDER_LINES, ORDERS)
    )
    lines.match_lines_to_orders(raw_lines, raw_orders, store).awaitTermination()
    return store.read(lines.MATCHED_LINES_TABLE, lines.MATCHED_LINES_SCHEMA)


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Track the current status of every order."""
    store = TableStore(spark, output_dir)
    totals.track_order_statuses(
        stream_table(spark, data_dir, ORDERS.name, max_files), store
    ).awaitTermination()
    return totals.ORDER_STATUSES.read(store.published())


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally aggregate revenue by day and category as sales facts arrive."""
    store = TableStore(spark, output_dir)
    sales = stream_table(spark, data_dir, "dw_sales", max_files)
    totals.track_daily_revenue(
        sales, read_table(spark, data_dir, "dw_categories"), store
    ).awaitTermination()
    return totals.DAILY_REVENUE.read(store.published())


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Upsert incoming customer records into the customer dimension."""
    store = TableStore(spark, output_dir)
    raw = stream_table(spark, data_dir, CUSTOMERS.name, max_files)
    customers.upsert_customers(
        raw, store, table_path(data_dir, "dw_customers")
    ).awaitTermination()
    current = customers.CURRENT_CUSTOMERS.read(store.published())
    return current.drop("batch_no", "loaded_at").withColumnRenamed(
        "load_id", "last_load_id"
    )


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of every customer change, including late-arriving rows."""
    store = TableStore(spark, output_dir)
    raw = stream_table(spark, data_dir, CUSTOMERS.name, max_files)
    customers.track_customer_history(raw, store).awaitTermination()
    return format_validity_bounds(customers.CUSTOMER_VERSIONS.read(store.published()))
