"""Tests that backlogged lines are read only when their parent record arrives. All data is synthetic."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import collect_rows
from tests.support.stores import get_input_files, folders_with_removed_files, unreadable
from tests.support.tables import parse_feed_rows, frame
from tillhouse.model.feeds import CUSTOMERS, FEEDS, ORDER_LINES, ORDERS, PRODUCTS
from tillhouse.operators import prefilter
from tillhouse.quality.validation import filter_stageable_rows
from tillhouse.sinks.housekeeping import find_unused_folders
from tillhouse.warehouse import backlog, orders, sales
from tillhouse.warehouse.recovery import reprocess_rejected_sales, get_recovered_sales


def staged(spark, feed, batch_no, text):
    return filter_stageable_rows(
        frame(
            spark, feed.raw_schema, parse_feed_rows(feed, batch_no, "2024-01-01", text)
        ),
        feed,
    )


def order_header_lines(*order_ids, customer_id=1):
    return "\n".join(
        f"{order_id},{customer_id},2024-01-01,Pending" for order_id in order_ids
    )


@pytest.fixture(autouse=True)
def small_shelves(monkeypatch):
    monkeypatch.setattr(backlog, "SHELF_BYTES", 100)


def deliver_orders(store, batch_no, order_text, line_text=""):
    """Load the order facts for one batch and return the data files of ``waiting_order_lines``."""
    with store.run() as run:
        changes = orders.OrderChanges(
            run, orders.IncomingOrders(staged(run.spark, ORDERS, batch_no, order_text))
        )
        orders.load_order_facts(
            run, changes, staged(run.spark, ORDER_LINES, batch_no, line_text)
        )
    return get_input_files(store.read("waiting_order_lines"))


def test_deduplication_reads_only_partitions_of_incoming_orders(store, monkeypatch):
    files = deliver_orders(
        store, 1, "", "\n".join(f"{order_id},7,1,2.50" for order_id in range(1, 61))
    )
    pruned_files = {
        file
        for file in files
        if not {2, 59} & set(pq.ParquetFile(file).read()["order_id"].to_pylist())
    }
    assert len(pruned_files) == len(files) - 2 > 1

    # Order 2 has one duplicate line and one new line, order 61 is new, and the header for order 59 arrives.
    monkeypatch.setattr(prefilter, "SMALL_TABLE_BYTES", 0)
    with unreadable(pruned_files):
        deliver_orders(
            store, 2, order_header_lines(59), "2,7,1,2.50\n2,8,1,2.50\n61,7,1,2.50"
        )
    still_waiting = sorted(
        [(2, 8), *((order_id, 7) for order_id in range(1, 62) if order_id != 59)]
    )
    assert (
        collect_rows(store.read("waiting_order_lines"), "order_id", "product_id")
        == still_waiting
    )
    assert collect_rows(store.read("fact_order_lines"), "order_id", "loaded_batch") == [
        (59, 2)
    ]


def test_late_header_rewrites_only_the_partition_containing_its_lines(store):
    load_batch = partial(deliver_orders, store)
    initial_files = load_batch(
        1, "", "\n".join(f"{10 * n},7,1,2.50" for n in range(1, 91))
    )
    assert len(initial_files) > 3 and not any(
        "inbox" in folder for folder in find_unused_folders(store)
    )
    assert load_batch(2, order_header_lines(5, 455, 1000)) == initial_files
    assert (
        len(
            folders_with_removed_files(
                initial_files, load_batch(3, order_header_lines(450))
            )
        )
        == 1
    )
    assert collect_rows(store.read("fact_order_lines"), "order_id", "loaded_batch") == [
        (450, 3)
    ]
    assert collect_rows(store.read("waiting_order_lines"), "order_id") == [
        (10 * n,) for n in range(1, 91) if n != 45
    ]

    assert load_batch(4, order_header_lines(*range(10, 901, 10))) == set()
    assert (
        store.read("fact_order_lines").count() == 90
        and orders.WAITING.index(store.published()).isEmpty()
    )


def test_recovery_reads_only_lines_whose_parent_has_arrived(spark, store):
    def load_batch(batch_no, text_by_feed):
        with store.run() as run:
            staged_dfs = {
                feed: staged(spark, feed, batch_no, text_by_feed.get(feed, ""))
                for feed in FEEDS
            }
            sales.load_dimensions_and_sales(run, staged_dfs)

    def recover(order_text, readable_ids):
        """Run recovery with only the reject files for ``readable_ids`` readable; return all recovered lines."""
        rejects_df = store.read("sales_rejects")
        pruned_files = {
            file
            for file in get_input_files(rejects_df)
            if not readable_ids & {row.order_id for row in read_rows(file)}
        }
        with unreadable(pruned_files), store.run() as run:
            reprocess_rejected_sales(run, staged(spark, ORDERS, 9, order_text))
        assert pruned_files <= get_input_files(store.read("sales_rejects"))
        return collect_rows(get_recovered_sales(run), "order_id", "reason")

    def read_rows(file):
        return spark.read.parquet(str(file)).collect()

    # Order 1 is missing its header, order 2 its header and product, order 3 its product, and order 4 its customer.
    lines = "\n".join(
        f"{order_id},{8 if order_id in (2, 3) else 7},1,5"
        for order_id in (1, 2, 3, 4, *range(50, 60))
    )
    headers = f"{order_header_lines(3)}\n{order_header_lines(4, customer_id=2)}"
    load_batch(
        1,
        {
            CUSTOMERS: "1,A,B,,,,",
            PRODUCTS: "7,Saw,Tools,1,1",
            ORDERS: headers,
            ORDER_LINES: lines,
        },
    )
    version = store.published().number
    assert (
        recover(headers, readable_ids=set()) == []
        and store.published().number == version
    )

    headers += f"\n{order_header_lines(1, 2)}"
    assert (
        recover(headers, readable_ids={1, 2})
        == recover(headers, readable_ids=set())
        == [(1, "no_header")]
    )
    load_batch(2, {CUSTOMERS: "2,A,B,,,,", PRODUCTS: "8,Saw,Tools,1,1"})
    assert recover(headers, readable_ids={2, 3, 4})[1:] == [
        (2, "no_header"),
        (3, "no_product"),
        (4, "no_customer"),
    ]
    assert collect_rows(store.read("sales_rejects"), "order_id") == [
        *zip(range(50, 60))
    ]
