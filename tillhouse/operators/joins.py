"""Joins that are robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.unions import union_all

BROADCAST_BYTES = 4 * 2**20


def stored_bytes(table: DataFrame) -> int:
    """Estimate the size of a table's source files after column pruning, without running a job."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed table if it is small enough; otherwise leave it to be shuffled.

    Use this for low-cardinality keys, such as categories or batches, on which facts should not be shuffled.
    """
    return F.broadcast(table) if stored_bytes(table) <= BROADCAST_BYTES else table


def materialize_for_join(table: DataFrame) -> DataFrame:
    """Materialise a derived table, so that its actual size decides between a broadcast and a shuffle join."""
    return broadcast_if_small(materialize(table))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` that has few rows per key and no null keys.

    Spark broadcasts the table if its size allows. Otherwise adaptive query execution (AQE) splits each skewed
    partition across tasks, but only if both sides come directly from their own shuffle and nothing downstream
    relies on that partitioning; a table just grouped by the same keys silently disables skew join handling.
    Null-safe equality partitions differently from any grouping, which keeps it enabled.

    ``where`` is an additional SQL join condition on the columns of both sides.
    """
    right_keys = {key: f"_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = rows.join(
        table.withColumnsRenamed(right_keys),
        F.expr(f"{key_condition} AND ({where})"),
        how,
    )
    return joined.drop(*right_keys.values())


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], by: str, how: str = "left"
) -> DataFrame:
    """Run ``lookup`` against a file-backed ``table``, salting on ``by`` to spread each key over all partitions.

    AQE cannot split a hot key more finely than the map tasks that wrote it, so use this for rows that may already be
    co-located by key. Each table row is replicated only to the salts that occur for its key. A small table is
    broadcast instead.
    """
    if stored_bytes(table) <= BROADCAST_BYTES:
        return lookup(rows, F.broadcast(table), keys, how)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(by), F.lit(num_salts)))
    replicated = lookup(salted.select(*keys, "salt").distinct(), table, keys, "inner")
    return lookup(salted, replicated, [*keys, "salt"], how).drop("salt")


def flag_redeliveries(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], loadable: str = "true"
) -> DataFrame:
    """Add ``is_resend``: whether a row's key is in ``existing`` or in a ``loadable`` row of an earlier batch.

    This makes reloads idempotent. Duplicates within one batch do not count as redeliveries. Keys are aggregated
    before the shuffle, and only the few that recur are joined back.
    """
    key_occurrences = union_all(
        [rows.filter(loadable).select(*keys, "batch_no"), existing.select(*keys)]
    )
    key_stats = key_occurrences.groupBy(*keys).agg(
        F.expr("any(batch_no IS NULL) AS _held"),
        F.expr("min(batch_no) AS _first"),
        F.expr("max(batch_no) AS _last"),
    )
    recurring_keys = key_stats.filter(
        "_first < _last OR (_held AND _first IS NOT NULL)"
    ).drop("_last")
    is_resend = F.expr("(_held OR batch_no > _first) IS TRUE")
    return (
        lookup(rows, recurring_keys, keys)
        .withColumn("is_resend", is_resend)
        .drop("_held", "_first")
    )


def flag_colocated_redeliveries(
    rows: DataFrame, keys: Sequence[str], loadable: str = "true"
) -> DataFrame:
    """Shuffle-free ``flag_redeliveries`` for rows co-located by key. Existing keys are rows with a null ``batch_no``."""
    key_window = Window.partitionBy(*keys)
    key_exists = F.expr("any(batch_no IS NULL)").over(key_window)
    first_batch = F.expr(f"min(if({loadable}, batch_no, NULL))").over(key_window)
    return rows.withColumn(
        "is_resend", (key_exists | (F.col("batch_no") > first_batch)).eqNullSafe(True)
    )
