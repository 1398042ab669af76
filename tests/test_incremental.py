"""Tests for incremental batch loads into a pre-populated warehouse, including which data is scanned and rewritten."""

import re
from copy import deepcopy
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.awkward import BATCH_TIMES
from tests.support.comparing import assert_same_rows, final_plan, collect_rows
from tests.support.row_by_row import ReferenceWarehouse, fits, valid
from tests.support.tables import parse_feed_rows, frame, write_tables
from tillhouse.model import schemas
from tillhouse.model.feeds import FEEDS, ORDER_LINES, ORDERS
from tillhouse.operators import prefilter
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.plans import incremental, queries
from tillhouse.quality.validation import filter_stageable_rows
from tillhouse.sinks.store import TableStore
from tillhouse.warehouse import orders
from tillhouse.warehouse.history import HISTORY_TABLE

EARLIER = datetime(2020, 1, 1)


def with_existing_history(tables):
    """Seed prior state: customer history, plus every other line of the first orders as already loaded or pending."""
    lines = [
        line for line in valid(tables["order_line_feed"]) if line["order_id"] <= 12
    ][::2]
    line_values = [
        (line["order_id"], line["product_id"], line["quantity"], line["total_price"])
        for line in lines
    ]
    customer_attrs = ("ANA", "RUIZ", "N/A", "LIMA", "PERU", "GENERAL")
    return tables | {
        "prior_orders": [
            (n * 7, n, 1, date(2024, 1, 1), n % 5 + 1, Decimal(n), EARLIER)
            for n in range(1, 7)
        ],
        "prior_order_lines": [
            (k, o * 7, p, q, t, t, EARLIER)
            for k, (o, p, q, t) in enumerate(line_values)
            if o <= 6
        ],
        "prior_billing": [(50 - n, n * 7, Decimal(n), EARLIER) for n in (1, 3, 6)],
        "prior_waiting_lines": [
            (10**15 + k, *line, EARLIER)
            for k, line in enumerate(line_values * 2)
            if line[0] > 6
        ],
        "prior_customer_history": [
            (n, n, 1, *customer_attrs, EARLIER, None, True) for n in range(1, 6)
        ],
        "prior_watermarks": [
            (1, "other", datetime(2030, 1, 1)),
            (2, HISTORY_TABLE, min(BATCH_TIMES.values())),
        ],
    }


def expected_log(tables):
    """Yield the expected load log rows from the reference model, seeded with the same prior state."""
    model = ReferenceWarehouse(tables)
    line_columns = ("load_id", "order_id", "product_id", "quantity", "total_price")
    model.orders = {row[1]: [*row[2:6], None, row[6]] for row in tables["prior_orders"]}
    model.waiting = [
        dict(zip(line_columns, row)) for row in tables["prior_waiting_lines"]
    ]
    model.seen_lines = {
        (key // 7, p, q, t) for _, key, p, q, _, t, _ in tables["prior_order_lines"]
    }
    model.seen_lines |= {row[1:5] for row in tables["prior_waiting_lines"]}
    model.history = {
        row[1]: [list(row[3:])] for row in tables["prior_customer_history"]
    }
    model.mark, staged_rows = tables["prior_watermarks"][1][2], []
    totals = {
        line["load_id"]: line["total_price"]
        for line in [*valid(tables["order_line_feed"]), *model.waiting]
    }
    prior_totals = [row[5] for row in tables["prior_order_lines"]]

    for batch_no in BATCH_TIMES:
        previous = deepcopy(model)
        model.load(batch_no)
        batch = [
            row
            for feed in FEEDS
            for row in tables[feed.name]
            if row["batch_no"] == batch_no
        ]
        retention_cutoff = max(row["loaded_at"] for row in batch) - timedelta(days=30)
        staged_rows = [
            row
            for row in [*staged_rows, *filter(fits, valid(batch))]
            if row["loaded_at"] >= retention_cutoff
        ]

        def count_updated(name):
            return sum(
                getattr(model, name)[key] != row
                for key, row in getattr(previous, name).items()
            )

        closed_count = sum(
            len(model.history[key]) > len(versions)
            for key, versions in previous.history.items()
        )
        yield batch_no, "dim_customer_history", sum(
            map(len, model.history.values())
        ), None, closed_count, model.mark
        yield batch_no, "dim_customer", len(model.customers), None, count_updated(
            "customers"
        ), None
        yield batch_no, "dim_product", len(model.products), None, count_updated(
            "products"
        ), None
        counts = {
            "dim_date": 1461,
            "dim_order_status": 5,
            "dim_category": len(model.categories),
        }
        yield batch_no, "staging", len(staged_rows), None, 0, None
        yield from (
            (batch_no, name, count, None, 0, None) for name, count in counts.items()
        )
        amounts_by_table = {
            "fact_sales": [row[7] for row in tables["dw_sales"]]
            + [totals[sale[0]] for sale in model.sales],
            "fact_orders": [order[3] for order in model.orders.values()],
            "fact_billing": [order[3] for order in model.orders.values()],
            "fact_order_lines": prior_totals
            + [totals[load_id] for load_id, *_ in model.order_lines],
            "waiting_lines": [line["total_price"] for line in model.waiting],
        }
        for name, amounts in amounts_by_table.items():
            yield batch_no, name, len(amounts), sum(amounts), (
                count_updated("orders") if name == "fact_orders" else 0
            ), None


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("incremental")
    tables = with_existing_history(awkward)
    data_dir = write_tables(base_dir / "data", **tables)
    store = TableStore(spark, str(base_dir / "out"))
    return (
        tables,
        data_dir,
        store,
        collect_rows(queries.incremental_warehouse_load(spark, data_dir, store.root)),
    )


def test_load_log_matches_reference_model(loaded):
    tables, _, _, log = loaded
    assert_same_rows(log, expected_log(tables))


def test_rerun_is_idempotent(spark, loaded):
    _, data_dir, store, log = loaded
    version_before = store.published().number
    assert (
        collect_rows(queries.incremental_warehouse_load(spark, data_dir, store.root))
        == log
    )
    assert store.published().number == version_before


def test_purge_deletes_staging_rows_from_disk_and_preserves_inputs(loaded):
    _, data_dir, store, log = loaded
    rows_on_disk = sum(
        pq.read_metadata(file).num_rows
        for file in Path(store.root).glob("**/_table=staging_*/**/part-*")
    )
    assert (
        rows_on_disk
        == [row_count for _, name, row_count, *_ in log if name == "staging"][-1]
    )
    assert len(list(Path(data_dir).glob("*/part-*"))) == len(schemas.INPUT_TABLES)


def test_prefiltering_all_tables_does_not_change_results(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(prefilter, "SMALL_TABLE_BYTES", 0)
    tables = with_existing_history(awkward)
    first_two_batches = {
        feed.name: [row for row in tables[feed.name] if row["batch_no"] <= 2]
        for feed in FEEDS
    }
    log_df = queries.incremental_warehouse_load(
        spark, write_tables(tmp_path, **tables | first_two_batches)
    )
    assert_same_rows(
        collect_rows(log_df), [row for row in expected_log(tables) if row[0] <= 2]
    )


def test_status_update_rewrites_only_affected_partition(spark, store, monkeypatch):
    def load_batch(batch_no, csv_text):
        with store.run() as run:
            raw_df = frame(
                spark,
                ORDERS.raw_schema,
                parse_feed_rows(ORDERS, batch_no, "2024-01-01", csv_text),
            )
            incoming = orders.IncomingOrders(filter_stageable_rows(raw_df, ORDERS))
            lines_df = frame(spark, ORDER_LINES.raw_schema, [])
            orders.load_order_facts(
                run,
                orders.OrderChanges(run, incoming),
                filter_stageable_rows(lines_df, ORDER_LINES),
            )
        return set(run.read("fact_orders").inputFiles())

    monkeypatch.setattr(orders, "KEYS_PER_RANGE", 10)
    files_before = load_batch(
        1, "\n".join(f"{n},1,2024-01-01,Pending" for n in range(1, 46))
    )
    files_after = load_batch(
        2, "5,1,2024-01-01,Pending\n25,1,2024-01-01,Shipped\n99,1,2024-01-01,Pending"
    )
    assert {Path(file).parent.name for file in files_before - files_after} == {
        "_key_range=2"
    }
    upserted_df = store.read("fact_orders").filter("status_key = 3 OR first_batch = 2")
    assert (
        collect_rows(upserted_df, "order_key", "order_id") == [(25, 25), (46, 99)]
        and store.read("fact_orders").count() == 46
    )


def test_incoming_id_ranges_are_pushed_down_to_fact_scan(spark, store, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    with store.run() as run:
        facts_df = run.append(
            "facts",
            spark.range(5000).toDF("order_id").repartition(2),
            sort_by="order_id",
        )
    filtered_df = IdPrefilter(
        frame(spark, "order_id bigint", zip([70, 130, 4000])), "order_id"
    ).near(facts_df)
    bounds = re.findall(r"ThanOrEqual\(order_id,(\d+)\)", final_plan(filtered_df))
    assert bounds == ["64", "191", "3968", "4031"] and collect_rows(filtered_df) == [
        (70,),
        (130,),
        (4000,),
    ]
    for file in Path(store.root).glob("**/part-*"):
        assert (ids := pq.ParquetFile(file).read()["order_id"].to_pylist()) == sorted(
            ids
        )
