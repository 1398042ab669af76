"""Cleansing rules that standardise customers and products for storage and comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import folded, fill_empty, strip_white_space
from tillhouse.model.feeds import ARRIVAL_ORDER, Feed
from tillhouse.quality.validation import cast_numeric_fields

# The placeholders that the warehouse stores for blank values.
MISSING_CONTACT = "N/A"
UNKNOWN = "DESCONOCIDO"
DEFAULT_SEGMENT = "GENERAL"
DEFAULT_CATEGORY = "SIN CATEGORÍA"

CUSTOMER_ATTRIBUTES = ("full_name", "email", "phone", "city", "country", "segment")
PRODUCT_ATTRIBUTES = ("product_name", "category", "price")
# These attributes are stored in their original case but compared case-insensitively.
CASE_INSENSITIVE_ATTRIBUTES = ("email", "phone")


def clean_customers(staged_df: DataFrame) -> DataFrame:
    """Clean customers for the customer dimension. Only spaces are trimmed, and email and phone keep their case."""
    return staged_df.select(
        *ARRIVAL_ORDER,
        "customer_id",
        F.expr("upper(concat(trim(first_name), ' ', trim(last_name))) AS full_name"),
        fill_empty(F.trim("email"), MISSING_CONTACT).alias("email"),
        fill_empty(F.trim("phone"), MISSING_CONTACT).alias("phone"),
        fill_empty(folded("city"), UNKNOWN).alias("city"),
        fill_empty(folded("country"), UNKNOWN).alias("country"),
        fill_empty(folded("segment"), DEFAULT_SEGMENT).alias("segment"),
    )


def clean_customer_versions(staged_df: DataFrame) -> DataFrame:
    """Clean customers for the history table.

    First and last names stay separate, phone is dropped, and all leading and trailing whitespace is stripped.
    """

    def upper_or_default(name: str, placeholder: str = UNKNOWN) -> Column:
        return fill_empty(F.upper(strip_white_space(name)), placeholder).alias(name)

    return staged_df.select(
        *ARRIVAL_ORDER,
        "customer_id",
        upper_or_default("first_name"),
        upper_or_default("last_name"),
        fill_empty(strip_white_space("email"), MISSING_CONTACT).alias("email"),
        upper_or_default("city"),
        upper_or_default("country"),
        upper_or_default("segment", DEFAULT_SEGMENT),
    )


def clean_products(staged_df: DataFrame) -> DataFrame:
    """Clean products for the product dimension, dropping the stock column."""
    return staged_df.select(
        *ARRIVAL_ORDER,
        "product_id",
        folded("product_name").alias("product_name"),
        fill_empty(folded("category"), DEFAULT_CATEGORY).alias("category"),
        "price",
    )


def coerce_numbers(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast a feed's numeric fields leniently, without dropping any rows.

    Surrounding whitespace of any kind is ignored. Unparseable integers become null and unparseable amounts become 0.
    The ``castable`` column indicates whether every required numeric field was parsed.
    """
    numeric_fields = [field for field in feed.fields if field.read]
    typed_df = cast_numeric_fields(
        raw_df.withColumns(
            {field.name: strip_white_space(field.name) for field in numeric_fields}
        ),
        feed,
    )
    castable_expr = " AND ".join(
        f"{field.name} IS NOT NULL" for field in numeric_fields if field.rule
    )
    amount_types = {
        name: dtype
        for name, dtype in typed_df.dtypes
        if name in feed.columns and dtype.startswith("decimal")
    }
    zero_filled_amounts = {
        name: F.coalesce(name, F.lit(0).cast(dtype))
        for name, dtype in amount_types.items()
    }
    return typed_df.withColumn("castable", F.expr(castable_expr)).withColumns(
        zero_filled_amounts
    )
