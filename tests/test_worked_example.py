"""End-to-end CLI tests on two CSV deliveries small enough to verify by hand. All personal data is fictional."""

import json
import re
from datetime import date
from decimal import Decimal

import pytest

from tests.support.comparing import final_plan, collect_rows
from tillhouse.cli import main
from tillhouse.model.calendar import Calendar
from tillhouse.plans.outputs import OutputStores
from tillhouse.reports import dashboard
from tillhouse.reports.star import SingleFilterScope, Star
from tillhouse.warehouse.dimensions import load_calendar

FIRST_DELIVERY = {
    "customers.csv": """CustomerID,FirstName,LastName,Email,Phone,City,Country
1, ana ,Ruiz,Ana@example.com,555-01,lima,peru
2,Ben,Ode,,,,
3,Ana,Ruiz,ana2@example.com,555-03,Cusco,Peru
0,Zero,Key,z@example.com,555-00,Lima,Peru
x,Bad,Key,b@example.com,555-09,Lima,Peru
4,,NoName,n@example.com,555-04,Lima,Peru""",
    "products.csv": """ProductID,ProductName,Category,Price,Stock
10,hammer, tools ,10.00,5
11,Saw,TOOLS,20.00,0
12,Kite,Toys,5.00,9
13,Mystery,,1.00,1
14,Refund,Toys,-1,1""",
    "orders.csv": """OrderID,CustomerID,OrderDate,Status
100,1,2024-01-06,Pending
101,2,2024-01-08,Cancelled
102,3,2024-02-29,lost
103,99,2024-02-01,Shipped
104,1,2022-12-31,Delivered
105,2,2024-02-02,Pending""",
    "order_details.csv": """OrderID,ProductID,Quantity,TotalPrice
100,10,2,20.00
100,10,1,10.00
100,13,1,1.00
101,11,3,50.00
102,12,4,20.00
103,10,1,10.00
104,10,1,10.00
999,10,1,10.00
101,12,0,0.00""",
}
SECOND_DELIVERY = {
    "customers.csv": """CustomerID,FirstName,LastName,Email,Phone,City,Country
1,Ana,Ruiz,Ana@example.com,555-01,Arequipa,Peru
2,Ben,Ode,,555-02,,
3,Ana,Ruiz,ana2@example.com,555-03,Cusco,Peru
5,Kim,Lee,kim@example.com,555-05,Quito,Ecuador""",
    "orders.csv": "OrderID,CustomerID,OrderDate,Status\n100,1,2024-01-06,Shipped",
    "order_details.csv": "OrderID,ProductID,Quantity,TotalPrice\n100,10,5,50.00\n100,12,1,5.00",
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load both deliveries; return the outputs and the warehouse and normalized snapshots after the first load."""
    base_dir = tmp_path_factory.mktemp("example")
    outputs = OutputStores(spark, str(base_dir / "out"))
    snapshots = []
    for run_date, files in {
        "2024-03-01": FIRST_DELIVERY,
        "2024-03-02": SECOND_DELIVERY,
    }.items():
        (base_dir / run_date).mkdir()
        for name, text in files.items():
            (base_dir / run_date / name).write_text(text)
        settings = {
            "output_dir": str(base_dir / "out"),
            "csv_folders": [str(base_dir / run_date)],
            "calendar": {"first_day": "2023-07-01", "last_day": "2024-12-31"},
        }
        (base_dir / "settings.json").write_text(json.dumps(settings))
        main(["etl", str(base_dir / "settings.json"), "--run-time", run_date])
        snapshots.append(
            (outputs.warehouse.published(), outputs.normalized.published())
        )
    return outputs, *snapshots[0]


def collect_column(df, column, order_by):
    return [
        value
        for _, value in collect_rows(df.selectExpr(f"{order_by} AS place", column))
    ]


def test_first_delivery_populates_star_schema(loaded):
    _, warehouse, _ = loaded
    assert collect_column(warehouse.read("dim_category"), "category", "category") == [
        "TOOLS",
        "TOYS",
    ]
    assert collect_column(warehouse.read("dim_customer"), "city", "customer_id") == [
        "LIMA",
        "DESCONOCIDO",
        "CUSCO",
    ]
    assert collect_column(warehouse.read("fact_sales"), "unit_price", "order_id") == [
        10,
        10,
        Decimal("16.67"),
        5,
    ]
    reasons = ["no_category", "no_customer", "outside_calendar", "no_header"]
    assert (
        collect_column(warehouse.read("sales_rejects"), "reason", "order_id") == reasons
    )
    assert collect_column(warehouse.read("fact_orders"), "status_key", "order_id") == [
        2,
        5,
        1,
        3,
        4,
        2,
    ]
    assert collect_column(
        warehouse.read("fact_billing"), "billed_total", "order_id"
    ) == [31, 50, 20, 10, 10, 0]


def test_first_delivery_produces_expected_reports(loaded):
    scope = SingleFilterScope(Star.published(loaded[1]))
    assert collect_rows(dashboard.kpi_summary(scope)) == [(4, 3, 3, 100, 25.0, 10)]
    monthly_df = dashboard.sales_by_month(scope)
    assert collect_rows(monthly_df, "period", "revenue") == [
        ("February 2024", 20),
        ("January 2024", 80),
    ]
    assert collect_column(
        dashboard.sales_by_day_type(scope), "day_type", "revenue"
    ) == ["Fin de Semana", "Día Laboral"]
    assert collect_rows(
        dashboard.top_customers(scope), "rank", "full_name", "line_count", "revenue"
    ) == [
        (1, "ANA RUIZ", 3, 50),
        (2, "BEN ODE", 1, 50),
    ]


def test_year_filter_prunes_partitions(loaded):
    report_df = dashboard.daily_revenue(
        SingleFilterScope(Star.published(loaded[1]), year=2024)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*sale_year#\d+ = 2024", final_plan(report_df)
    )


def test_first_delivery_populates_normalized_store(loaded):
    *_, store = loaded
    assert collect_column(
        store.read("store_categories"), "category", "category_id"
    ) == ["tools", "Toys"]
    tables = ("customers", "products", "orders", "order_lines")
    assert [store.read(f"store_{name}").count() for name in tables] == [3, 3, 5, 4]


def test_cli_report_and_sql_commands(loaded, capsys):
    root = loaded[0].warehouse.root
    main(["report", "sales_by_category", root, "--year", "2024", "--category", "TOYS"])
    assert "|TOYS    |2         |5    |25.00  |" in capsys.readouterr().out
    main(
        [
            "sql",
            root,
            "SELECT failed FROM quarantine_csv_records WHERE file_name = 'customers.csv'",
        ]
    )
    assert "first_name" in capsys.readouterr().out


def test_calendar_can_only_be_extended_forward(store):
    with store.run() as run:
        load_calendar(run)
        load_calendar(run, Calendar(last_day=date(2027, 1, 31)))
        with pytest.raises(ValueError, match="extended at its end"):
            load_calendar(run, Calendar(date(2022, 1, 1), date(2030, 1, 1)))
    assert store.read("dim_date").count() == 1461 + 31
