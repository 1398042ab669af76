"""Tests for bucketed joins of order headers and lines in large star schema loads. All data is synthetic."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import (
    assert_same_rows,
    expected_sql,
    final_plan,
    collect_rows,
    run_sql,
)
from tests.support.stores import get_input_files
from tests.test_buckets import feeds
from tillhouse.catalogue import get_all_jobs
from tillhouse.execution import run_concurrently
from tillhouse.operators import buckets
from tillhouse.plans.warehouse_load import load_star
from tillhouse.warehouse import orders, sales

SALES_JOBS = ("fact_sales_load", "fact_sales_rejects")
ORDER_JOBS = ("fact_orders_load", "fact_order_lines_load", "waiting_order_lines")


@pytest.fixture(autouse=True)
def every_load_is_large(monkeypatch):
    monkeypatch.setattr(buckets, "SMALL_TABLE_BYTES", -1)


def test_header_join_deduplication_keys_and_totals_need_no_shuffle(
    spark, store, monkeypatch, configure
):
    def capture_plans(func, *args):
        result = func(*args)
        plans.extend(map(final_plan, result if isinstance(result, tuple) else [result]))
        return result

    plans = []
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        sales, "assess_in_buckets", partial(capture_plans, sales.assess_in_buckets)
    )
    monkeypatch.setattr(
        orders, "attach_in_buckets", partial(capture_plans, orders.attach_in_buckets)
    )
    with store.run() as run:
        assert load_star(run, dict(feeds(spark, 300))).count() == 300
    assert len(plans) == 3 and all(
        "SortMergeJoin" in plan and "Exchange" not in plan for plan in plans
    )


def test_skewed_order_is_spread_across_tasks_with_correct_total(
    spark, store, monkeypatch, many_partitions
):
    monkeypatch.setattr(buckets, "HOT_ROWS", 1000)
    with store.run() as run:
        load_star(run, dict(feeds(spark, 30_000)))
    for fact_df in map(store.read, ("fact_sales", "fact_order_lines")):
        rows_per_task = [
            pq.ParquetFile(file).read()["order_id"].to_pylist().count(1)
            for file in get_input_files(fact_df)
        ]
        assert (
            fact_df.count() == 30_000
            and sum(rows_per_task) == 10_006
            and max(rows_per_task) < sum(rows_per_task) / 3
        )
    assert collect_rows(
        store.read("fact_orders").filter("order_id = 1"), "order_total"
    ) == [(50_030,)]


@pytest.mark.parametrize(
    ("folder", "hot_rows"),
    [("awkward_dir", 10**6), ("awkward_dir", 0), ("empty_dir", 0)],
)
def test_facts_match_reference_sql(request, spark, monkeypatch, folder, hot_rows):
    def assert_matches_sql(job):
        assert_same_rows(
            collect_rows(job(spark, data_dir)), run_sql(data_dir, expected_sql(job))[1]
        )

    data_dir = request.getfixturevalue(folder)
    monkeypatch.setattr(buckets, "HOT_ROWS", hot_rows)
    run_concurrently(
        spark,
        *(
            partial(assert_matches_sql, get_all_jobs()[name])
            for name in SALES_JOBS + ORDER_JOBS
        ),
    )
