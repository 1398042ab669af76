"""Compare the set-based loads with a row-by-row reference model for different groupings of batches into runs."""

from datetime import datetime

import pytest

from tests.support.awkward import BATCH_TIMES
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.row_by_row import ReferenceWarehouse
from tests.support.tables import write_part, write_tables
from tillhouse.execution import run_concurrently
from tillhouse.model.feeds import FEEDS
from tillhouse.plans import warehouse_load
from tillhouse.plans.etl import run_etl
from tillhouse.plans.extraction import Sources
from tillhouse.warehouse.sales import with_dimension_values

RUN_TIME = datetime(2027, 1, 1)


@pytest.fixture(scope="module")
def model(awkward):
    reference = ReferenceWarehouse(awkward)
    for batch_no in BATCH_TIMES:
        reference.load(batch_no)
    return reference


@pytest.fixture(scope="module")
def loads(spark, awkward, tmp_path_factory):
    """Return the ETL outputs from loading all batches in one run, and in three runs with a purge after each."""
    first, second, third, fourth = BATCH_TIMES

    def load_batch_groups(base_dir, *batch_groups):
        data_dir = write_tables(
            base_dir / "data",
            **{name: rows for name, rows in awkward.items() if "feed" not in name},
        )
        for part_no, batches in enumerate(batch_groups, 1):
            for feed in FEEDS:
                write_part(
                    data_dir,
                    feed.name,
                    [row for row in awkward[feed.name] if row["batch_no"] in batches],
                    part_no,
                )
            outputs = run_etl(
                spark,
                Sources.in_folder(spark, data_dir),
                str(base_dir / "out"),
                RUN_TIME,
                data_dir,
            )
        return outputs

    base_dirs = [tmp_path_factory.mktemp("loads") for _ in range(2)]
    single_run, multi_run = run_concurrently(
        spark,
        lambda: load_batch_groups(base_dirs[0], list(BATCH_TIMES)),
        lambda: load_batch_groups(base_dirs[1], [first], [second, third], [fourth]),
    )
    return {"together": single_run, "in_turn": multi_run}


@pytest.fixture(params=["together", "in_turn"])
def outputs(request, loads):
    return loads[request.param]


def to_keyed_rows(table):
    return [(key, *values) for key, values in table.items()]


def test_input_data_covers_every_branch(model):
    assert len({reason for _, reason in model.rejects}) == 7
    assert len({reason for *_, reason in model.refusals}) == 8
    assert model.waiting and max(map(len, model.history.values())) > 2


def test_dimensions(outputs, model):
    warehouse = outputs.warehouse.published()
    assert_same_rows(
        collect_rows(warehouse.read("dim_category"), "category", "loaded_at"),
        model.categories.items(),
    )
    assert_same_rows(
        collect_rows(warehouse.read("dim_customer").drop("customer_key")),
        to_keyed_rows(model.customers),
    )
    assert_same_rows(
        collect_rows(warehouse.read("dim_product").drop("product_key")),
        to_keyed_rows(model.products),
    )


def test_sales_and_rejects(outputs, model):
    warehouse = outputs.warehouse.published()
    new_sales_df = with_dimension_values(
        warehouse.read("fact_sales").filter("batch_no IS NOT NULL"), warehouse
    )
    columns = (
        "load_id",
        "order_id",
        "product_id",
        "customer_id",
        "category",
        "sale_date",
        "unit_price",
        "status",
    )
    assert_same_rows(collect_rows(new_sales_df, *columns), model.sales)
    assert_same_rows(
        collect_rows(warehouse.read("sales_rejects"), "load_id", "reason"),
        model.rejects,
    )


def test_order_facts(outputs, model):
    warehouse = outputs.warehouse.published()
    lines_df = warehouse.read("fact_order_lines")
    billing_df = warehouse.read("fact_billing")
    assert_same_rows(
        collect_rows(warehouse.read("fact_orders").drop("order_key")),
        to_keyed_rows(model.orders),
    )
    assert_same_rows(
        collect_rows(lines_df, "load_id", "unit_price", "loaded_batch"),
        model.order_lines,
    )
    assert_same_rows(
        collect_rows(warehouse.read("waiting_order_lines"), "load_id"),
        [[line["load_id"]] for line in model.waiting],
    )
    assert_same_rows(
        collect_rows(billing_df, "order_id", "billed_total", "billed_batch"),
        [(order_id, *order[3:5]) for order_id, order in model.orders.items()],
    )


def test_customer_history(outputs, model):
    expected = [
        (key, version_no, *version)
        for key, versions in model.history.items()
        for version_no, version in enumerate(versions, 1)
    ]
    assert_same_rows(
        collect_rows(outputs.history.read("dim_customer_history").drop("version_key")),
        expected,
    )
    assert collect_rows(outputs.history.read("watermarks")) == [
        ("customer_feed", model.mark)
    ]


def test_normalized_store(outputs, model):
    store = outputs.normalized.published()
    for table, expected_load_ids in zip(
        ("customers", "products", "orders", "order_lines"), model.stored.values()
    ):
        assert_same_rows(
            collect_rows(store.read(f"store_{table}"), "load_id"),
            zip(expected_load_ids.values()),
        )
    assert_same_rows(
        collect_rows(store.read("store_categories"), "category"),
        zip(model.spellings.values()),
    )
    assert_same_rows(collect_rows(store.read("store_refusals")), model.refusals)


@pytest.mark.parametrize(
    ("store", "table"),
    [
        *(
            ("warehouse", name)
            for name in warehouse_load.TABLE_AMOUNTS
            if name != "fact_sales"
        ),
        ("history", "dim_customer_history"),
        ("normalized", "store_products"),
    ],
)
def test_rows_and_surrogate_keys_are_independent_of_batch_grouping(loads, store, table):
    single_run_rows, multi_run_rows = (
        collect_rows(getattr(outputs, store).read(table)) for outputs in loads.values()
    )
    assert single_run_rows == multi_run_rows


def test_row_outcomes_accumulate_across_runs(loads):
    assert collect_rows(loads["together"].row_outcomes()) == collect_rows(
        loads["in_turn"].row_outcomes()
    )
