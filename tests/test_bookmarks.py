"""Tests that incremental loads read only the feed files added since the last load. All data is synthetic."""

import os
from itertools import count
from pathlib import Path

import pytest

from tests.support.comparing import collect_rows
from tests.support.stores import unreadable
from tests.support.tables import parse_feed_rows, write_part, write_tables
from tillhouse.model.feeds import ORDER_LINES, ORDERS
from tillhouse.warehouse.bookmarks import unread_feeds
from tillhouse.warehouse.deliveries import BatchConflictError
from tillhouse.warehouse.from_folder import load_orders_from_folder


@pytest.fixture
def data_dir(tmp_path):
    folder = write_tables(tmp_path / "drop [1]")
    for file in Path(folder).glob("*/part-*"):
        os.utime(file, (1000, 1000))
    return folder


@pytest.fixture
def drop(data_dir):
    """Return a function that writes a single-order file to the order feed, advancing the mtime one second per file."""
    mtimes = count(2000)

    def write_order_file(part, batch_no, order_id, time=None):
        rows = parse_feed_rows(
            ORDERS, batch_no, "2024-01-01", f"{order_id},1,2024-01-01,Pending"
        )
        write_part(
            data_dir, ORDERS.name, [row | {"load_id": order_id} for row in rows], part
        )
        file = Path(data_dir, f"{ORDERS.name}.parquet", f"part-{part}.parquet")
        time = time or next(mtimes)
        os.utime(file, (time, time))
        return file

    return write_order_file


def take(store, data_dir):
    with unread_feeds(store, data_dir) as raw_dfs:
        assert raw_dfs[ORDER_LINES].isEmpty()
        return [
            int(order_id) for (order_id,) in collect_rows(raw_dfs[ORDERS], "order_id")
        ]


def test_each_file_is_read_only_once(store, data_dir, drop):
    processed_files = [drop(9, 1, 11), drop(8, 2, 12)]
    assert take(store, data_dir) == [11, 12]
    drop(7, 3, 13)
    with unreadable(processed_files):
        assert take(store, data_dir) == [13]
    version = store.published().number
    assert take(store, data_dir) == [] and store.published().number == version


def test_files_stay_unread_if_load_fails_or_they_arrive_mid_load(store, data_dir, drop):
    drop(1, 1, 11)
    with pytest.raises(OSError, match="disk full"), unread_feeds(store, data_dir):
        raise OSError("disk full")
    with unread_feeds(store, data_dir) as raw_dfs:
        drop(2, 2, 12)
        assert collect_rows(raw_dfs[ORDERS], "order_id") == [("11",)]
    assert take(store, data_dir) == [12]


def test_any_change_before_the_bookmark_triggers_a_full_reread(store, data_dir, drop):
    drop(1, 1, 11)
    second_file = drop(2, 2, 12)
    take(store, data_dir)
    drop(3, 3, 13, time=1500)
    assert take(store, data_dir) == [11, 12, 13]
    drop(1, 4, 14)
    assert take(store, data_dir) == [12, 13, 14]
    second_file.unlink()
    drop(5, 5, 15)
    assert take(store, data_dir) == [13, 14, 15]


def test_partitioned_feed_is_always_read_in_full(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    orders_df = spark.createDataFrame(
        [(1, 1, "11")], "load_id bigint, batch_no int, order_id string"
    )
    orders_df.write.partitionBy("batch_no").parquet(
        f"{data_dir}/{ORDERS.name}.parquet", mode="overwrite"
    )
    assert take(store, data_dir) == take(store, data_dir) == [11]


def test_fact_load_skips_processed_files_and_rejects_new_rows_for_a_loaded_batch(
    store, data_dir, drop
):
    def load_orders():
        with store.run() as run:
            load_orders_from_folder(run, data_dir)
        return collect_rows(store.read("fact_orders"), "order_id", "first_batch")

    first_file = drop(1, 1, 11)
    assert load_orders() == [(11, 1)]
    drop(2, 2, 12)
    with unreadable([first_file]):
        assert load_orders() == load_orders() == [(11, 1), (12, 2)]
    drop(3, 1, 13)
    with pytest.raises(BatchConflictError, match="Batch 1"):
        load_orders()
