"""Tests for bucketed joins of order headers and lines in the normalised store. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.comparing import assert_same_rows, final_plan, collect_rows, run_sql
from tests.support.stores import get_input_files
from tillhouse.execution import materialize
from tillhouse.model.feeds import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from tillhouse.normalized import expected_sql, load, queries
from tillhouse.operators import buckets
from tillhouse.quality.validation import filter_valid_rows


def feeds(spark, num_lines):
    """Yield (feed, DataFrame) pairs with one order per ten lines, skewed so that order 1 has a third of all lines."""
    feed_specs = {
        CUSTOMERS: (1, "1, 'A', 'B', '', '', '', '', ''"),
        PRODUCTS: (num_lines, "id + 1, 'Saw', 'Tools', 1, 1"),
        ORDERS: (num_lines // 10, "id + 1, 1, '2024-01-01', ''"),
        ORDER_LINES: (
            num_lines,
            "CASE id % 3 WHEN 0 THEN 1 ELSE id DIV 10 + 1 END, id + 1, 1, 5, 5",
        ),
    }
    for feed, (count, exprs) in feed_specs.items():
        string_exprs = (f"string({expr})" for expr in exprs.split(", "))
        raw_df = spark.range(0, count, 1, 8).selectExpr(
            "1", "TIMESTAMP_NTZ '2024-01-01 00:00:00'", "id", *string_exprs
        )
        yield feed, filter_valid_rows(materialize(raw_df.toDF(*feed.raw_columns)), feed)


def test_header_join_and_deduplication_need_no_shuffle(spark, store, monkeypatch):
    def capture_plan(candidates, key, find_duplicates=load._losers_by_rank):
        plans[len(key)] = final_plan(find_duplicates(candidates, key))
        return find_duplicates(candidates, key)

    plans = {}
    monkeypatch.setattr(load, "_losers_by_rank", capture_plan)
    with store.run() as run:
        assert (
            load.NormalizedLoad(run, dict(feeds(spark, 300))).order_lines().count()
            == 300
        )
    assert "SortMergeJoin" in plans[2] and plans[2].count("Bucketed: true") == 2
    assert not any("Exchange" in plan for plan in plans.values())
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


@pytest.mark.parametrize(
    ("rows_per_core", "buckets_per_core"), [(300, 1), (2500, 3), (9000, 5)]
)
def test_bucket_count_scales_with_row_count(
    spark, monkeypatch, configure, rows_per_core, buckets_per_core
):
    cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": str(5 * cores)})
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 1000, raising=False)
    lines_df = spark.range(rows_per_core * cores).toDF("order_id")
    bucketed_df = buckets.Buckets(lines_df, "order_id").store(lines_df).in_buckets
    assert (
        len(get_input_files(bucketed_df)) == buckets_per_core * cores
        and bucketed_df.count() == rows_per_core * cores
    )


def test_skewed_order_is_spread_across_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(buckets, "HOT_ROWS", 1000)
    with store.run() as run:
        inserted_df = load.NormalizedLoad(run, dict(feeds(spark, 30_000))).order_lines()
    rows_per_task = [
        pq.ParquetFile(file).read(["order_id"])["order_id"].to_pylist().count(1)
        for file in get_input_files(inserted_df)
    ]
    assert (
        inserted_df.count() == 30_000
        and max(rows_per_task) < inserted_df.filter(F.col("order_id") == 1).count() / 3
    )


@pytest.mark.parametrize("hot_rows", [0, 30])
def test_skew_handling_does_not_change_rejected_rows(
    spark, awkward_dir, monkeypatch, hot_rows
):
    monkeypatch.setattr(buckets, "HOT_ROWS", hot_rows)
    _, expected = run_sql(awkward_dir, expected_sql.STORE_REFUSALS)
    assert_same_rows(collect_rows(queries.store_refusals(spark, awkward_dir)), expected)


def test_parent_lookup_avoids_shuffle_when_parents_are_too_large_to_broadcast(
    spark, store, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    products_df = spark.range(-128, 128, 2).selectExpr(
        "id AS product_id", "if(id % 4 = 0, 1, 3) AS batch_no"
    )
    lines_df = spark.range(-130, 130).selectExpr("id AS product_id", "2 AS batch_no")
    with store.run() as run:
        flagged_df = load.NormalizedLoad(run, {ORDER_LINES: lines_df})._with_parent(
            lines_df, load.PRODUCT_TABLE, products_df
        )
    expected = [(n, True if n % 4 == 0 and n < 128 else None) for n in range(-130, 130)]
    assert_same_rows(collect_rows(flagged_df, "product_id", "has_product_id"), expected)
    assert "hashpartitioning" not in final_plan(flagged_df)
