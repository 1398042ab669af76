"""Tie and boundary cases with manually computed expected results. All test data is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.tables import parse_feed_rows, write_tables
from tillhouse.catalogue import get_all_jobs
from tillhouse.model.calendar import Calendar
from tillhouse.model.feeds import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS

THEN = datetime(2023, 1, 1)
CATEGORIES = [(1, "TOOLS", None, THEN)]
MARCH_1 = "2024-03-01"
MARCH_2 = "2024-03-02"
MARCH_3 = "2024-03-03"


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job_name, **tables):
        return collect_rows(
            get_all_jobs()[job_name](spark, write_tables(tmp_path, **tables))
        )

    return run_job


def sale(sale_date, total, customer=1, product=1, order_id=1):
    keys = {
        "customer_key": customer,
        "product_key": product,
        "category_key": 1,
        "order_id": order_id,
    }
    return keys | {
        "sale_key": 1,
        "date_key": Calendar().key(date.fromisoformat(sale_date)),
        "line_total": Decimal(total),
    }


def products(*ids):
    return [(n, n, "SAW", "TOOLS", Decimal(10), "ACTIVO", THEN) for n in ids]


def test_revenue_growth_resets_ytd_and_has_null_ratio_for_zero_baseline(result):
    sales = [
        sale("2023-01-31", 10),
        sale("2023-02-01", 5),
        sale("2023-12-31", 20),
        sale("2024-01-01", 40),
    ]
    monthly_rows = result("revenue_growth", dw_sales=sales, dw_categories=CATEGORIES)
    assert [row[1:] for row in monthly_rows] == [
        (2023, 1, 10, 10, None, None),
        (2023, 2, 5, 15, 0.5, None),
        (2023, 3, 0, 15, 0.0, None),
        *((2023, month, 0, 15, None, None) for month in range(4, 12)),
        (2023, 12, 20, 35, None, None),
        (2024, 1, 40, 40, 2.0, 4.0),
    ]


def test_cohorts_count_calendar_months_not_days(result):
    sales = [
        sale("2023-12-31", 1),
        sale("2024-01-01", 2),
        sale("2024-01-31", 4),
        sale("2023-12-01", 8, customer=2),
    ]
    assert result(
        "customer_cohorts", dw_sales=[*sales, sale("2024-01-01", 16, customer=3)]
    ) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 9),
        (date(2023, 12, 1), 1, 2, 1, 0.5, 6),
        (date(2024, 1, 1), 0, 1, 1, 1.0, 16),
    ]


def test_abc_classes_change_at_exactly_80_and_95_percent(result):
    sales = [
        sale(MARCH_1, total, product=n)
        for n, total in {1: 15, 2: 40, 3: 40, 4: 5}.items()
    ]
    assert result(
        "product_abc_classes", dw_sales=sales, dw_products=products(1, 2, 3, 4, 5)
    ) == [
        (1, 3, 15, 95, "B"),
        (2, 1, 40, 40, "A"),
        (3, 2, 40, 80, "A"),
        (4, 4, 5, 100, "C"),
        (5, 5, 0, 100, "C"),
    ]


def test_as_of_join_uses_customer_country_at_start_of_order_date(result):
    customers = parse_feed_rows(CUSTOMERS, 1, MARCH_1, "1,A,B,,,,Peru\n2,A,B,,,,Peru")
    customers += parse_feed_rows(CUSTOMERS, 2, MARCH_2, "1,A,B,,,,Chile")
    customers += parse_feed_rows(CUSTOMERS, 3, f"{MARCH_2} 00:00:01", "2,A,B,,,,Chile")
    orders = parse_feed_rows(
        ORDERS,
        1,
        MARCH_1,
        f"1,1,{MARCH_2},\n2,2,{MARCH_2},\n3,1,2020-01-01,\n4,9,{MARCH_2},",
    )
    lines = parse_feed_rows(ORDER_LINES, 1, MARCH_1, "1,1,1,1\n2,1,1,2\n3,1,1,4")
    assert result(
        "revenue_by_country_as_of",
        customer_feed=customers,
        order_feed=orders,
        order_line_feed=lines,
    ) == [
        (2020, "PERU", 1, 4, 1),
        (2024, "CHILE", 1, 1, 0),
        (2024, "DESCONOCIDO", 1, 0, 0),
        (2024, "PERU", 1, 2, 1),
    ]


def test_user_activity_keeps_latest_record_for_duplicate_id(result):
    comments = [
        (7, "a@example.com"),
        (8, " A@example.com"),
        (8, " "),
        (9, "b"),
        (6, "c"),
    ]
    pages = {
        "/users": [
            {"id": n, "username": name}
            for n, name in ((1, "old"), (1, "new"), (2, "quiet"))
        ],
        "/posts": [
            {"id": n, "userId": user_id}
            for n, user_id in ((7, 2), (7, 1), (8, 1), (9, 3))
        ],
        "/comments": [
            {"id": n, "postId": post_id, "email": email}
            for n, (post_id, email) in enumerate(comments)
        ],
    }
    defaults = dict.fromkeys(["name", "email", "title", "body"], "")
    bodies = {
        endpoint: json.dumps([defaults | record for record in page])
        for endpoint, page in pages.items()
    }
    responses = [
        (n, endpoint, 1, 200, THEN, body)
        for n, (endpoint, body) in enumerate(bodies.items())
    ]
    assert result("api_user_activity", api_responses=responses) == [
        (1, "new", 2, 3, 1),
        (2, "quiet", 0, 0, 0),
    ]


def test_changed_products_compares_prices_rounded_to_cents(result):
    feed = parse_feed_rows(
        PRODUCTS,
        1,
        MARCH_1,
        "1, saw ,tools,10.004,1\n2,Saw,Tools,10.005,1\n3,Axe,Tools,10,1\n9,Axe,,1,1",
    )
    feed += parse_feed_rows(
        PRODUCTS, 2, MARCH_1, "3,Saw,Tools,10,5\n4,Axe,Tools,10,1\n4,Saw, ,10,1"
    )
    assert result(
        "changed_products", product_feed=feed, dw_products=products(1, 2, 3, 4)
    ) == [
        (2, 101, "SAW", "SAW", "TOOLS", "TOOLS", 10, Decimal("10.01")),
        (4, 202, "SAW", "SAW", "TOOLS", "SIN CATEGORÍA", 10, 10),
    ]


def test_status_changes_use_latest_header_with_valid_date_per_batch(result):
    feed = parse_feed_rows(
        ORDERS, 1, MARCH_1, f"1,1,{MARCH_1},Shipped\n2,1,{MARCH_1},lost"
    )
    feed += parse_feed_rows(
        ORDERS,
        2,
        MARCH_2,
        f"1,1,{MARCH_1},Cancelled\n1,1,{MARCH_1}, SHIPPED\n2,1,{MARCH_1},",
    )
    feed += parse_feed_rows(
        ORDERS, 3, MARCH_3, f"1,1,{MARCH_1},pending\n1,1,never,Delivered"
    )
    assert result("order_status_changes", order_feed=feed) == [
        (1, 3, 3, 2, datetime(2024, 3, 3))
    ]


def test_row_exactly_at_watermark_is_counted_as_missed(result):
    feed = parse_feed_rows(ORDERS, 1, MARCH_2, "1,1,,\n1,1,,") + parse_feed_rows(
        ORDERS, 2, MARCH_2, "2,1,,"
    )
    feed += [
        *parse_feed_rows(ORDERS, 3, MARCH_3, "3,1,,"),
        {**feed[0], "load_id": 399, "batch_no": 3},
    ]
    initial = datetime(2000, 1, 1)
    march_2 = datetime(2024, 3, 2)
    march_3 = datetime(2024, 3, 3)
    expected = [
        (1, initial, march_2, 2, 0),
        (2, march_2, march_2, 0, 1),
        (3, march_2, march_3, 1, 1),
    ]
    assert_same_rows(
        result("advance_watermarks", order_feed=feed),
        [("order_feed", *row) for row in expected],
    )


def test_late_sales_recovery_uses_earliest_line_batch_and_latest_header(result):
    lines = parse_feed_rows(
        ORDER_LINES, 1, MARCH_1, "1,1,2,5\n1,1,2,5\n2,1,1,1\n3,1,1,1,0.5"
    )
    orders = parse_feed_rows(ORDERS, 1, MARCH_1, "2,1,2028-01-01,a\n3,1,2027-12-31,b")
    orders += parse_feed_rows(ORDERS, 3, MARCH_3, "1,1,2023-01-01,c") + parse_feed_rows(
        ORDERS, 4, MARCH_3, "1,1,2023-01-02,d"
    )
    assert result(
        "late_sales_recovery",
        customer_feed=parse_feed_rows(CUSTOMERS, 4, MARCH_3, "1,A,B,,,,"),
        order_feed=orders,
        order_line_feed=lines + parse_feed_rows(ORDER_LINES, 2, MARCH_2, "1,1,9,9"),
        dw_products=products(1),
        dw_categories=CATEGORIES,
    ) == [
        (100, "no_header", 1, 1, 1, "TOOLS", 2, 2, 2.5, 5, "d"),
        (101, "no_header", 1, 1, 1, "TOOLS", 2, 2, 2.5, 5, "d"),
        (103, "outside_calendar", 3, 1, 1, "TOOLS", 1826, 1, 0.5, 1, "b"),
    ]
