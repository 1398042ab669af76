"""Test the cost of a status update in a large orders table, using synthetic orders."""

import pytest

from tests.support.comparing import collect_rows
from tests.support.tables import parse_feed_rows, frame
from tillhouse.model.feeds import ORDER_LINES, ORDERS
from tillhouse.operators import prefilter
from tillhouse.quality.validation import filter_stageable_rows
from tillhouse.warehouse import orders
from tillhouse.warehouse.tallies import TableStats, tally_of


def deliver(store, day, headers, lines):
    """Load one batch and return the resulting table statistics for fact_orders."""

    def create_staged_df(feed, records):
        rows = parse_feed_rows(feed, day, f"2024-01-{day:02d}", "\n".join(records))
        return filter_stageable_rows(frame(store.spark, feed.raw_schema, rows), feed)

    with store.run() as run:
        changes = orders.OrderChanges(
            run, orders.IncomingOrders(create_staged_df(ORDERS, headers))
        )
        orders.load_order_facts(run, changes, create_staged_df(ORDER_LINES, lines))
    return tally_of(run, "fact_orders")


@pytest.mark.parametrize("ids_fit_a_filter", [True, False])
def test_unchanged_orders_bypass_merge_and_are_counted_once(
    store, monkeypatch, ids_fit_a_filter
):
    def spy_on_merge(df, *columns, merge=orders.overwritten):
        merged_ids.update(order_id for (order_id,) in collect_rows(df, "order_id"))
        return merge(df, *columns)

    order_ids, merged_ids = range(1, 201), set()
    deliver(
        store,
        1,
        (f"{n},1,2024-01-01,Pending" for n in order_ids),
        (f"{n},1,1,2.50,2.50" for n in order_ids),
    )
    unchanged_rows = collect_rows(store.read("fact_orders").filter("order_id <> 25"))

    monkeypatch.setattr(prefilter, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(orders, "overwritten", spy_on_merge)
    if not ids_fit_a_filter:
        monkeypatch.setattr(prefilter.IdPrefilter, "_filter", None)
    headers = [
        "5,1,2024-01-01,Pending",
        "25,2,2024-01-02,Shipped",
        "999,1,2024-01-02,Pending",
    ]
    stats = deliver(store, 2, headers, ["999,1,1,7,7"])

    facts_df = store.read("fact_orders")
    assert merged_ids == ({25, 999} if ids_fit_a_filter else {*order_ids, 999})
    assert collect_rows(facts_df.filter("order_id NOT IN (25, 999)")) == unchanged_rows
    assert collect_rows(
        facts_df.filter("order_id = 25"), "order_key", "customer_id", "status_key"
    ) == [(25, 1, 3)]
    assert (
        stats == TableStats(rows=facts_df.count(), cents=50_700, top_key=201, updates=1)
        and stats.rows == 201
    )
