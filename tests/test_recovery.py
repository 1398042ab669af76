"""Test recovery from source failures and interrupted runs, and reruns with no new data."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support.comparing import assert_same_rows, collect_rows, run_sql
from tillhouse.model.feeds import ORDERS
from tillhouse.plans import expected_sql, warehouse_load
from tillhouse.plans.etl import run_etl
from tillhouse.plans.extraction import Sources
from tillhouse.plans.outputs import OutputStores
from tillhouse.sinks.store import Run
from tillhouse.sources.tables import read_table
from tillhouse.warehouse import staging


def get_published_listings(outputs):
    return [store.published().listing() for store in vars(outputs).values()]


def test_interrupted_run_resumes_and_rerun_is_noop(
    spark, small_dir, tmp_path, monkeypatch
):
    def run_pipeline():
        sources = Sources.in_folder(spark, small_dir)
        return run_etl(spark, sources, str(tmp_path), opening_dir=small_dir)

    def fail_on_fourth_batch(run, load_billing=warehouse_load.load_billing):
        if not run.read("fact_orders").filter("first_batch = 4").isEmpty():
            raise OSError("disk full")
        load_billing(run)

    def fail_on_order_staging(
        run, df, table, columns, *args, append_split=Run.append_split, **kwargs
    ):
        if "staging_order_feed" in columns:
            raise OSError("disk full")
        return append_split(run, df, table, columns, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Run, "append_split", fail_on_order_staging)
        run_pipeline()
    assert (
        staging.get_delivered_batches(
            OutputStores(spark, str(tmp_path)).warehouse.published()
        )
        == []
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(warehouse_load, "load_billing", fail_on_fourth_batch)
        run_pipeline()
    partial_snapshot = OutputStores(spark, str(tmp_path)).warehouse.published()
    assert staging.get_pending_batches(partial_snapshot) == [4, 5, 6]
    assert collect_rows(
        partial_snapshot.read("fact_sales").selectExpr("max(batch_no)")
    ) == [(3,)]

    outputs = run_pipeline()
    assert_same_rows(
        collect_rows(outputs.totals()), run_sql(small_dir, expected_sql.ETL_RUN)[1]
    )
    key_columns = {
        "dim_customer": ("customer_id", "customer_key"),
        "fact_sales": ("load_id", "sale_key"),
    }
    for table, columns in key_columns.items():
        assert set(collect_rows(partial_snapshot.read(table), *columns)) < set(
            collect_rows(outputs.warehouse.read(table), *columns)
        )

    final_listings = get_published_listings(outputs)
    assert get_published_listings(run_pipeline()) == final_listings


def test_feeds_and_csv_files_are_mutually_exclusive(spark, small_dir):
    with pytest.raises(ValueError, match="either feeds or CSV files"):
        run_etl(
            spark,
            replace(
                Sources.in_folder(spark, small_dir), csv_pieces=lambda: spark.range(0)
            ),
        )


def test_task_retry_does_not_stage_duplicates(spark, small_dir, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    raw_df = read_table(spark, small_dir, ORDERS.name)
    with store.run() as run:
        staging.stage_feed(
            run,
            ORDERS,
            raw_df.repartition(3).mapInArrow(fail_on_first_attempt, raw_df.schema),
        )
    staged_df, quarantined_df = (
        store.read(f"{prefix}_order_feed").select("load_id")
        for prefix in ("staging", "quarantine")
    )
    assert collect_rows(staged_df.union(quarantined_df)) == collect_rows(
        raw_df, "load_id"
    )
