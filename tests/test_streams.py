"""Tests that streaming results are independent of row order, micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparing import (
    assert_same_rows,
    expected_sql,
    collect_rows,
    run_sql,
)
from tests.support.tables import parse_feed_rows, frame, write_part, write_tables
from tillhouse.catalogue import get_package_jobs
from tillhouse.execution import get_checkpoint_dir
from tillhouse.files import HadoopFileSystem
from tillhouse.model.feeds import ORDER_LINES
from tillhouse.plans.warehouse_load import load_pending
from tillhouse.streaming.publishing import KeyedTable

STREAMING_JOBS = get_package_jobs("streaming")
STREAMED_TABLES = ("customer_feed", "order_feed", "order_line_feed", "dw_sales")
NUM_PARTS = 3


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_handles_shuffled_rows_and_crashes_before_and_after_publish(
    spark, awkward, tmp_path, monkeypatch, name
):
    data_dir = write_tables(
        tmp_path / "data",
        **{table: awkward[table] for table in ("dw_categories", "dw_customers")},
    )
    shuffled = {
        table: random.Random(6).sample(awkward[table], len(awkward[table]))
        for table in STREAMED_TABLES
    }

    def write_part_and_run(part):
        for table, rows in shuffled.items():
            write_part(data_dir, table, rows[part::NUM_PARTS], part)
        return STREAMING_JOBS[name](spark, data_dir, str(tmp_path / "out"), max_files=1)

    def run_with_crash(part, after_publish, create_text=HadoopFileSystem.create_text):
        def failing_create_text(fs, path, text):
            is_target_batch = f'"micro_batch": {part}' in text
            if after_publish or not is_target_batch:
                create_text(fs, path, text)
            if is_target_batch:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(HadoopFileSystem, "create_text", failing_create_text)
            write_part_and_run(part)

    run_with_crash(0, after_publish=True)
    run_with_crash(1, after_publish=False)
    rows, (_, expected) = collect_rows(write_part_and_run(2)), run_sql(
        data_dir, expected_sql(STREAMING_JOBS[name])
    )
    if name == "stream_customer_upsert":
        # The set of surrogate keys is the same, but their assignment to new customers depends on arrival order.
        assert sorted(row[0] for row in rows) == sorted(row[0] for row in expected)
        assert {row[:2] for row in awkward["dw_customers"]} < {row[:2] for row in rows}
        rows, expected = ([row[1:] for row in table] for table in (rows, expected))
    assert_same_rows(rows, expected)


def test_streams_share_a_store_and_clean_up_checkpoints(spark, awkward_dir, store):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    initial_paths = set(checkpoint_dir.glob("*/*"))
    for name in (
        "stream_stage_lines",
        "stream_new_lines",
        "stream_customer_upsert",
        "stream_customer_history",
    ):
        rows = collect_rows(STREAMING_JOBS[name](spark, awkward_dir, store.root))
        assert_same_rows(
            rows, run_sql(awkward_dir, expected_sql(STREAMING_JOBS[name]))[1]
        )
    assert set(checkpoint_dir.glob("*/*")) == initial_paths


def test_warehouse_loads_streamed_lines_exactly_once_even_if_batch_was_processed(
    spark, store, tmp_path
):
    data_dir = write_tables(tmp_path / "data")
    lines = parse_feed_rows(ORDER_LINES, 1, "2024-03-01", "1,1,1,1\n2,1,1,1")
    for part, line in enumerate(lines):
        write_part(data_dir, ORDER_LINES.name, [line], part)
        STREAMING_JOBS["stream_stage_lines"](spark, data_dir, store.root)
        load_pending(store)
    for table in ("sales_rejects", "waiting_order_lines"):
        assert collect_rows(store.read(table), "load_id") == [(100,), (101,)]


def test_compaction_preserves_keyed_table_contents(spark, store):
    table = KeyedTable("values", "key int, value int", ["key"], compact_after=2)
    updates = [
        [(1, 10, False), (2, 20, False)],
        [(1, 5, False), (2, 0, True)],
        [(3, 30, False)],
        [(2, 1, False)],
    ]
    expected, write_counts = {}, []
    for update in updates:
        with store.run() as run:
            table.upsert(
                run, frame(spark, "key int, value int, deleted boolean", update)
            )
        expected |= {key: None if deleted else value for key, value, deleted in update}
        assert_same_rows(
            collect_rows(table.read(store.published())),
            [row for row in expected.items() if row[1]],
        )
        write_counts.append(run.write_count(table.name))
    assert write_counts == [1, 2, 1, 2]
