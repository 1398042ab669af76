"""Tests for which sales are aggregated when reconciling the store with the warehouse. All sales are synthetic."""

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import frame
from tillhouse.operators import prefilter
from tillhouse.quality import drift


def test_aggregation_skips_preexisting_orders_that_cannot_drift(
    spark, store, monkeypatch
):
    monkeypatch.setattr(prefilter, "SMALL_TABLE_BYTES", 0)
    schema = "order_id bigint, product_key bigint, quantity int, line_total bigint, load_id bigint"
    facts = [
        *((order_id, 1, 1, 5, None) for order_id in range(100)),
        (7, 1, 2, 10, 1),
        (200, 1, 3, 15, 2),
    ]
    with store.run() as run:
        run.append("fact_sales", frame(spark, schema, facts))
        run.append(
            "dim_product",
            frame(spark, "product_key bigint, product_id bigint", [(1, 9)]),
        )
    totals_df = drift._aggregate_sales(
        run, frame(spark, "order_id bigint", [(3,), (300,)])
    )
    expected = [(3, 9, 1, True), (7, 9, 3, True), (200, 9, 3, False)]
    assert_same_rows(
        collect_rows(totals_df, "order_id", "product_id", "quantity", "predates"),
        expected,
    )
