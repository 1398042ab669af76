"""Test which range partitions the dimension and history loads rewrite, using synthetic customers and products."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import collect_rows
from tests.support.stores import get_input_files, folders_with_removed_files
from tests.support.tables import parse_feed_rows, frame
from tillhouse.model.feeds import CUSTOMERS, PRODUCTS
from tillhouse.quality.validation import filter_stageable_rows
from tillhouse.warehouse.dimensions import load_customers, load_products
from tillhouse.warehouse.from_folder import initialize_warehouse
from tillhouse.warehouse.history import HISTORY_TABLE, load_history

# Table -> (load function, feed, record template, tracked column). Templates take the ID and the tracked value.
LOADS = {
    "dim_customer": (
        load_customers,
        CUSTOMERS,
        "{},Ana,Ruiz,a@example.com,1,{},Peru",
        "city",
    ),
    "dim_product": (load_products, PRODUCTS, "{},Saw,{},10,1", "category"),
    HISTORY_TABLE: (
        load_history,
        CUSTOMERS,
        "{},Ana,Ruiz,a@example.com,1,{},Peru",
        "city",
    ),
}
# Dense IDs, followed by sparse IDs spread over the 63-bit range.
IDS = [*range(1, 2001), *sorted(random.Random(1).sample(range(10**6, 2**63 - 1), 2000))]


def deliver(store, table, day, values_by_id):
    """Load one batch and return the table's data files after the load."""
    load_fn, feed, template, _ = LOADS[table]
    csv_text = "\n".join(template.format(*item) for item in values_by_id.items())
    raw_df = frame(
        store.spark,
        feed.raw_schema,
        parse_feed_rows(feed, day, f"2024-01-{day:02d}", csv_text),
    )
    with store.run() as run:
        load_fn(run, filter_stageable_rows(raw_df, feed))
    return get_input_files(store.read(table))


@pytest.mark.parametrize("table", LOADS)
def test_only_partition_with_changed_row_is_rewritten(store, table):
    initial_files = deliver(store, table, 1, dict.fromkeys(IDS, "Old"))
    assert len({file.parent for file in initial_files}) > 2
    assert deliver(store, table, 2, dict.fromkeys(IDS[::7], " OLD")) == initial_files

    updated_files = deliver(
        store, table, 3, dict.fromkeys(IDS[::7], "Old") | {IDS[3000]: "New"}
    )
    assert len(folders_with_removed_files(initial_files, updated_files)) == 1
    assert dict(collect_rows(store.read(table).groupBy(LOADS[table][-1]).count())) == {
        "NEW": 1,
        "OLD": len(IDS) - (table != HISTORY_TABLE),
    }
    closed_version_files = {
        file for file in updated_files if not file.parent.name[-1].isdigit()
    }
    assert len(closed_version_files) == (
        table == HISTORY_TABLE
    ) and closed_version_files <= deliver(store, table, 4, {IDS[3000]: "Newer"})


def test_oversized_range_partition_is_split_at_quantiles(store):
    initial_files = deliver(store, "dim_product", 1, dict.fromkeys(IDS, "Old"))
    updated_files = deliver(
        store, "dim_product", 2, dict.fromkeys(range(10_000, 22_000), "New")
    )
    partition_sizes = Counter()
    for file in updated_files:
        partition_sizes[file.parent.name] += pq.read_metadata(file).num_rows
    assert (
        len(folders_with_removed_files(initial_files, updated_files)) == 1
        and sum(partition_sizes.values()) == 16_000
        and max(partition_sizes.values()) < 5000
    )
    assert collect_rows(store.read("dim_product"), "product_key") == [
        *zip(range(1, 16_001))
    ]


def test_external_dimension_is_copied_only_on_first_change(store, small_dir):
    with store.run() as run:
        initialize_warehouse(run, small_dir)
    initial_rows = collect_rows(store.read("dim_product"))
    assert all(small_dir in str(file) for file in deliver(store, "dim_product", 1, {}))
    assert all(
        store.root in str(file)
        for file in deliver(store, "dim_product", 2, {2**62: "New"})
    )
    assert collect_rows(store.read("dim_product"))[:-1] == initial_rows
