"""Definitions of the four source feeds: their fields, parsers and validation rules.

A feed row is *valid* if it passes every field's rule, and *staged* if it also passes every length
limit. A *batch* is one delivery: the rows across all feeds that share a ``batch_no``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from tillhouse.functions.numbers import as_amount, as_count, as_integer, as_line_total

# Ingestion metadata columns present on every feed row. Sorting by them gives the arrival order.
ARRIVAL_ORDER = ("batch_no", "loaded_at", "load_id")

POSITIVE = "{} > 0"
NOT_NEGATIVE = "{} >= 0"
NOT_EMPTY = "{} <> ''"
PRESENT = "{} IS NOT NULL"


@dataclass(frozen=True)
class Field:
    """One field of a feed.

    ``header`` is its alias in CSV files, and ``if_absent`` is the default when a file has neither column name.
    ``rule`` is a SQL predicate on the value parsed by ``read``; a field without a parser remains a string.
    """

    name: str
    header: str
    rule: str | None = None
    read: Callable[[Column | str], Column] | None = None
    max_length: int | None = None
    if_absent: str | None = ""


@dataclass(frozen=True)
class Feed:
    """A source feed. Files whose name contains ``route`` are routed to it; ``file_name`` is the standard name."""

    name: str
    route: str
    file_name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_columns(self) -> list[str]:
        return [*ARRIVAL_ORDER, *self.columns]

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw table: the ingestion metadata columns, then every field as a string."""
        fields_ddl = ", ".join(f"{name} string" for name in self.columns)
        return f"load_id bigint, batch_no int, loaded_at timestamp_ntz, {fields_ddl}"

    @property
    def rules(self) -> dict[str, str]:
        """The SQL predicates that a valid row must satisfy, by field name."""
        return {
            field.name: field.rule.format(field.name)
            for field in self.fields
            if field.rule
        }

    @property
    def length_rules(self) -> dict[str, str]:
        """The length predicates that a staged row must also satisfy, by field name."""
        return {
            field.name: max_length_rule(field.name, field.max_length)
            for field in self.fields
            if field.max_length
        }


def max_length_rule(column: str, max_length: int) -> str:
    """Return a SQL predicate that ``column`` is null or has at most ``max_length`` characters."""
    return f"({column} IS NULL OR length({column}) <= {max_length})"


CUSTOMERS = Feed(
    "customer_feed",
    route="customer",
    file_name="customers.csv",
    fields=(
        Field("customer_id", "CustomerID", POSITIVE, as_integer),
        Field("first_name", "FirstName", NOT_EMPTY, max_length=100),
        Field("last_name", "LastName", NOT_EMPTY, max_length=100),
        Field("email", "Email", PRESENT, max_length=200),
        Field("phone", "Phone", PRESENT, max_length=100),
        Field("city", "City", PRESENT, max_length=100),
        Field("country", "Country", PRESENT, max_length=100),
        Field("segment", "segmento", max_length=50, if_absent="General"),
    ),
)

PRODUCTS = Feed(
    "product_feed",
    route="product",
    file_name="products.csv",
    fields=(
        Field("product_id", "ProductID", POSITIVE, as_integer),
        Field("product_name", "ProductName", NOT_EMPTY, max_length=200),
        Field("category", "Category", PRESENT, max_length=100),
        Field("price", "Price", NOT_NEGATIVE, as_amount, if_absent="0"),
        Field("stock", "Stock", NOT_NEGATIVE, as_count, if_absent="0"),
    ),
)

ORDERS = Feed(
    "order_feed",
    route="order",
    file_name="orders.csv",
    fields=(
        Field("order_id", "OrderID", POSITIVE, as_integer),
        Field("customer_id", "CustomerID", POSITIVE, as_integer),
        Field("order_date", "OrderDate", PRESENT, max_length=50),
        Field("status", "Status", PRESENT, max_length=50),
    ),
)

ORDER_LINES = Feed(
    "order_line_feed",
    route="order_detail",
    file_name="order_details.csv",
    fields=(
        Field("order_id", "OrderID", POSITIVE, as_integer),
        Field("product_id", "ProductID", POSITIVE, as_integer),
        Field("quantity", "Quantity", POSITIVE, as_count, if_absent="0"),
        Field("total_price", "TotalPrice", NOT_NEGATIVE, as_line_total, if_absent="0"),
        Field("unit_price", "Price", read=as_amount, if_absent=None),
    ),
)

FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES)
