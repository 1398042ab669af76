"""Surrogate key generation for the business keys received from source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.operators.joins import BROADCAST_BYTES, stored_bytes
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.operators.ranking import with_rank


def highest_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum value of ``key_col``, or 0 for an empty table."""
    return df.selectExpr(f"coalesce(max({key_col}), 0)").first()[0]


def assign_surrogate_keys(
    new_df: DataFrame, max_key: int, key_col: str, order_by: list[str]
) -> DataFrame:
    """Assign consecutive keys to the materialized ``new_df`` in ``order_by`` order, starting at ``max_key + 1``.

    Keys depend only on the row values, not on partitioning. Gaps in existing keys are never filled. Inputs that are
    small on disk are numbered in a single task to avoid the extra jobs of a distributed sort.
    """
    if stored_bytes(new_df) <= BROADCAST_BYTES:
        sorted_df = new_df.coalesce(1).sortWithinPartitions(*order_by)
        ranked_df = materialize(
            sorted_df.withColumn(key_col, F.monotonically_increasing_id() + 1)
        )
    else:
        ranked_df = with_rank(new_df, order_by, key_col, compact=True)
    return ranked_df.withColumn(key_col, F.col(key_col) + max_key)


def generate_new_keys(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    business_key: str,
    key_col: str,
    prefilter: IdPrefilter,
) -> DataFrame:
    """Return a new surrogate key and the ``first_batch`` for each incoming business key not in ``existing_df``.

    Keys are ordered by batch first, so loading batches together or one at a time produces the same keys.
    """
    new_keys_df, max_key = run_concurrently(
        existing_df.sparkSession,
        lambda: materialize(
            find_new_business_keys(
                incoming_df, prefilter.narrow(existing_df), business_key
            )
        ),
        lambda: highest_key(existing_df, key_col),
    )
    return assign_surrogate_keys(
        new_keys_df, max_key, key_col, ["first_batch", business_key]
    )


def find_new_business_keys(
    incoming_df: DataFrame, existing_df: DataFrame, business_key: str
) -> DataFrame:
    """Return each incoming business key not in ``existing_df``, with the ``first_batch`` it appears in."""
    first_seen_df = incoming_df.groupBy(business_key).agg(
        F.min("batch_no").alias("first_batch")
    )
    return first_seen_df.join(existing_df, business_key, "left_anti")


def union_key_mappings(
    existing_df: DataFrame, new_df: DataFrame, business_key: str, key_col: str
) -> DataFrame:
    """Union the existing and new key mappings; ``first_batch`` is null for existing keys."""
    existing_keys_df = existing_df.selectExpr(
        business_key, key_col, "int(NULL) AS first_batch"
    )
    return existing_keys_df.unionByName(new_df.select(*existing_keys_df.columns))
