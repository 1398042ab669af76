"""Dimension loads. Each accepts staged rows from any number of batches and applies them in batch order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize_with_metrics
from tillhouse.functions.text import folded
from tillhouse.model import schemas, statuses
from tillhouse.model.calendar import Calendar
from tillhouse.model.feeds import ARRIVAL_ORDER
from tillhouse.operators.changes import batch_order_window, overwritten
from tillhouse.operators.keys import union_key_mappings, assign_surrogate_keys
from tillhouse.operators.picking import first_per_key, last_per_key
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.operators.unions import union_all
from tillhouse.quality.cleansing import (
    CASE_INSENSITIVE_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    clean_customers,
    clean_products,
)
from tillhouse.sinks.store import Run, Snapshot
from tillhouse.sources.tables import create_empty_df
from tillhouse.warehouse.ranges import DIGEST, RANGE, RangePartitionedTable
from tillhouse.warehouse.tallies import KEY_COLUMNS, append_with_stats, tally_of

# Default values for new dimension rows.
NEW_CATEGORY_DESCRIPTION = "Categoría importada desde staging"
NEW_PRODUCT_STATE = "ACTIVO"

DIM_CUSTOMER = RangePartitionedTable(
    "dim_customer",
    schemas.DIM_CUSTOMER,
    "customer_id",
    [
        f"upper({name})" if name in CASE_INSENSITIVE_ATTRIBUTES else name
        for name in CUSTOMER_ATTRIBUTES
    ],
)
DIM_PRODUCT = RangePartitionedTable(
    "dim_product", schemas.DIM_PRODUCT, "product_id", PRODUCT_ATTRIBUTES
)


@dataclass(frozen=True)
class DimensionKeys:
    """Key mappings that let a fact load look up the dimensions as of each batch.

    Categories and customers carry the ``first_batch`` that inserted them, or null if they already existed.
    Products have one row per state, valid from ``from_batch`` until ``to_batch``.
    """

    categories: DataFrame
    customers: DataFrame
    product_states: DataFrame


def get_current_keys(snapshot: Snapshot) -> DimensionKeys:
    """Return the current dimension keys, valid for lines of any batch."""

    def read_with_null_bounds(
        table: str, columns: list[str], *bound_columns: str
    ) -> DataFrame:
        return snapshot.read(table).selectExpr(
            *columns, *(f"int(NULL) AS {name}" for name in bound_columns)
        )

    return DimensionKeys(
        read_with_null_bounds(
            "dim_category", ["category", "category_key"], "first_batch"
        ),
        read_with_null_bounds(
            "dim_customer", ["customer_id", "customer_key"], "first_batch"
        ),
        read_with_null_bounds(
            "dim_product",
            ["product_id", "product_key", "category"],
            "from_batch",
            "to_batch",
        ),
    )


def get_stored_calendar(snapshot: Snapshot) -> Calendar:
    """Return the calendar that the warehouse's date keys refer to."""
    return Calendar(*map(date.fromisoformat, snapshot.state.get("calendar", [])))


def load_calendar(run: Run, calendar: Calendar | None = None) -> None:
    """Write ``dim_date`` if it does not exist, or if ``calendar`` ends later than the stored one."""
    stored_calendar = get_stored_calendar(run)
    calendar = calendar or stored_calendar
    if "dim_date" in run.tables:
        if calendar == stored_calendar:
            return
        if (
            calendar.first_day != stored_calendar.first_day
            or calendar.last_day < stored_calendar.last_day
        ):
            raise ValueError(
                f"Facts are keyed by {stored_calendar}; it can only be extended at its end."
            )
    run.drop("dim_date")
    append_with_stats(run, "dim_date", calendar.table(run.spark))
    run.state["calendar"] = [
        calendar.first_day.isoformat(),
        calendar.last_day.isoformat(),
    ]


def load_statuses(run: Run) -> None:
    """Insert any entries of the fixed status catalogue that are missing from ``dim_order_status``."""
    if run.state.get("statuses") != statuses.STATUS_KEYS:
        existing_df = run.read("dim_order_status", schemas.DIM_ORDER_STATUS)
        append_with_stats(
            run,
            "dim_order_status",
            statuses.catalogue(run.spark).join(existing_df, "status_key", "left_anti"),
        )
        run.state["statuses"] = statuses.STATUS_KEYS


def load_static_dimensions(run: Run) -> None:
    """Load the date and order status dimensions, which do not depend on any feed."""
    run_concurrently(run.spark, lambda: load_calendar(run), lambda: load_statuses(run))


def extract_categories(staged_products_df: DataFrame) -> DataFrame:
    """Return the cleansed category of every staged product row that has one, including superseded rows."""
    return staged_products_df.select(
        folded("category").alias("category"), *ARRIVAL_ORDER
    ).filter("category <> ''")


def load_categories(run: Run, staged_products_df: DataFrame) -> DataFrame:
    """Append new categories to ``dim_category``; return the keys of all categories."""
    existing_df = run.read("dim_category", schemas.DIM_CATEGORY)
    deduplicated_df = first_per_key(
        extract_categories(staged_products_df), ["category"], ARRIVAL_ORDER
    )
    new_df, metrics = materialize_with_metrics(
        deduplicated_df.join(existing_df, "category", "left_anti"), count=F.count("*")
    )
    inserted_df = assign_next_keys(
        run, "dim_category", new_df, metrics["count"], ["batch_no", "category"]
    )
    if metrics["count"] or "dim_category" not in run.tables:
        with_description_df = inserted_df.withColumn(
            "description", F.lit(NEW_CATEGORY_DESCRIPTION)
        )
        append_with_stats(
            run, "dim_category", with_description_df.select(*existing_df.columns)
        )
    return union_key_mappings(
        existing_df,
        inserted_df.withColumnRenamed("batch_no", "first_batch"),
        "category",
        "category_key",
    )


def load_customers(run: Run, staged: DataFrame) -> DataFrame:
    """Upsert staged rows into ``dim_customer`` (SCD type 1); return the keys of all customers.

    A customer's latest row in each batch overwrites the stored values only if an attribute differs. Email and
    phone are compared case-insensitively. The surrogate key, registration date and active flag never change.
    """
    existing_df = run.read(DIM_CUSTOMER.name, DIM_CUSTOMER.schema)
    incoming_df = clean_customers(staged).selectExpr(
        "*", "date(loaded_at) AS registered_on", "true AS is_active"
    )
    inserted_df, _ = _upsert_dimension(
        run, DIM_CUSTOMER, incoming_df, CUSTOMER_ATTRIBUTES
    )
    return union_key_mappings(
        existing_df,
        inserted_df.withColumnRenamed("batch_no", "first_batch"),
        "customer_id",
        "customer_key",
    )


def load_products(run: Run, staged: DataFrame) -> DataFrame:
    """Upsert staged rows into ``dim_product`` (SCD type 1); return each product's key and category by batch range."""
    existing_df = run.read(DIM_PRODUCT.name, DIM_PRODUCT.schema)
    incoming_df = clean_products(staged).withColumn(
        "product_state", F.lit(NEW_PRODUCT_STATE)
    )
    window = batch_order_window("product_id")
    return union_all(
        [
            existing_df,
            *_upsert_dimension(run, DIM_PRODUCT, incoming_df, PRODUCT_ATTRIBUTES),
        ]
    ).select(
        "product_id",
        F.first("product_key").over(window).alias("product_key"),
        "category",
        F.col("batch_no").alias("from_batch"),
        F.lead("batch_no").over(window).alias("to_batch"),
    )


def assign_next_keys(
    run: Run, table: str, new_df: DataFrame, row_count: int, order_by: list[str]
) -> DataFrame:
    """Assign the table's next surrogate keys to ``row_count`` materialized rows, ordered by ``order_by``."""
    if not row_count:
        return new_df.limit(0).withColumn(
            KEY_COLUMNS[table], F.lit(None).cast("bigint")
        )
    return assign_surrogate_keys(
        new_df, tally_of(run, table).highest_key, KEY_COLUMNS[table], order_by
    )


def load_dimensions(
    run: Run, customers_df: DataFrame, products_df: DataFrame
) -> DimensionKeys:
    """Load the date, status, category, customer and product dimensions concurrently."""
    *key_mappings, _ = run_concurrently(
        run.spark,
        lambda: load_categories(run, products_df),
        lambda: load_customers(run, customers_df),
        lambda: load_products(run, products_df),
        lambda: load_static_dimensions(run),
    )
    return DimensionKeys(*key_mappings)


def get_pending_product_changes(existing_df: DataFrame, staged: DataFrame) -> DataFrame:
    """Return existing products whose latest staged row differs from the dimension, with old and new values."""
    latest_df = last_per_key(
        clean_products(staged), ["product_id"], ARRIVAL_ORDER
    ).alias("new")
    change_condition = " OR ".join(
        f"NOT (old.{name} <=> new.{name})" for name in PRODUCT_ATTRIBUTES
    )
    return (
        latest_df.join(existing_df.alias("old"), "product_id")
        .filter(change_condition)
        .selectExpr(
            "product_id",
            "load_id",
            "old.product_name AS old_name",
            "new.product_name AS new_name",
            "old.category AS old_category",
            "new.category AS new_category",
            "old.price AS old_price",
            "new.price AS new_price",
        )
    )


def _upsert_dimension(
    run: Run,
    table: RangePartitionedTable,
    incoming_df: DataFrame,
    attributes: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest row per key and batch. Returns the inserted rows and the updated rows."""
    latest_df = last_per_key(incoming_df, [table.key, "batch_no"], ARRIVAL_ORDER)
    changes, _ = run_concurrently(
        run.spark,
        lambda: table.changes(run, latest_df, IdPrefilter(incoming_df, table.key)),
        lambda: tally_of(run, table.name),
    )
    inserted_df = assign_next_keys(
        run,
        table.name,
        changes.that_are("inserted"),
        changes.inserted,
        ["batch_no", table.key],
    )
    updated_df = changes.that_are("updated")
    tracked_columns = [*attributes, "loaded_at", DIGEST]
    preserved_columns = [
        name
        for name in create_empty_df(run.spark, table.schema).columns
        if name not in (table.key, *tracked_columns)
    ]
    merge_fn = partial(
        overwritten,
        keys=[RANGE, table.key],
        kept=preserved_columns,
        tracked=tracked_columns,
    )
    table.rewrite(run, changes, union_all([inserted_df, updated_df]), merge_fn)
    return inserted_df, updated_df
