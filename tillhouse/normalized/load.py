"""Load valid feed rows into the normalised store.

The load is insert-only and does no cleansing. A row is *eligible* if it meets its table's constraints and its
parent rows were loaded in the same or an earlier batch. The first eligible row per key is inserted, so a rejected
row does not block a later one. Loading several batches at once gives the same result as loading them sequentially.

Order headers and lines are shuffled once, into matching buckets by order id. Joining lines to headers and
deduplicating both then need no further exchange. Only the rows of orders too large for a bucket stay unbucketed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, materialize_with_metrics
from tillhouse.functions.dates import as_date
from tillhouse.functions.numbers import PRICE_TYPE, price_per_unit
from tillhouse.model.feeds import (
    ARRIVAL_ORDER,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Feed,
    max_length_rule,
)
from tillhouse.operators.buckets import Bucketed, Buckets
from tillhouse.operators.joins import broadcast_if_small, lookup, materialize_for_join
from tillhouse.operators.picking import first_per_key
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.operators.rules import Rules, combine_rules, first_failed_rule
from tillhouse.operators.unions import union_all
from tillhouse.sinks.store import Run, Snapshot, TableStore
from tillhouse.warehouse import staging
from tillhouse.warehouse.dimensions import assign_next_keys
from tillhouse.warehouse.tallies import append_with_stats, tallied

# Default values for new rows.
DEFAULT_SEGMENT = "General"
NEW_PRODUCT_STATE = "Activo"

CATEGORIES = "category_id bigint, category string, created_at timestamp_ntz"
_REFUSAL_COLUMNS = ("feed", "load_id", "batch_no", "reason")
_CATEGORY_FITS = max_length_rule("trim(category)", 100)


@dataclass(frozen=True)
class TableSpec:
    """Definition of a normalised table. A row's reject reason is the name of the first constraint it violates."""

    name: str
    feed: Feed
    key: tuple[str, ...]
    schema: str
    constraints: Rules


CUSTOMER_TABLE = TableSpec(
    "store_customers",
    CUSTOMERS,
    ("customer_id",),
    "customer_id bigint, first_name string, last_name string, email string, phone string, city string, "
    "country string, segment string, registered_at timestamp_ntz, is_active boolean, batch_no int, load_id bigint",
    {
        "too_long": combine_rules(
            {**CUSTOMERS.length_rules, "phone": max_length_rule("phone", 50)}
        )
    },
)
PRODUCT_TABLE = TableSpec(
    "store_products",
    PRODUCTS,
    ("product_id",),
    "product_id bigint, product_name string, category_id bigint, price decimal(10,2), stock int, "
    "product_state string, created_at timestamp_ntz, batch_no int, load_id bigint",
    {
        "too_long": f"{max_length_rule('product_name', 200)} AND {_CATEGORY_FITS}",
        "no_category": "category_id IS NOT NULL",
    },
)
ORDER_TABLE = TableSpec(
    "store_orders",
    ORDERS,
    ("order_id",),
    "order_id bigint, customer_id bigint, order_date date, status string, loaded_at timestamp_ntz, "
    "batch_no int, load_id bigint",
    {
        "too_long": max_length_rule("status", 50),
        "bad_date": "order_date IS NOT NULL",
        "no_customer": "has_customer_id",
    },
)
LINE_TABLE = TableSpec(
    "store_order_lines",
    ORDER_LINES,
    ("order_id", "product_id"),
    "order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), line_total decimal(12,2), "
    "batch_no int, load_id bigint",
    {
        "out_of_range": "unit_price IS NOT NULL",
        "no_order": "has_order_id",
        "no_product": "has_product_id",
    },
)
_TABLES = (CUSTOMER_TABLE, PRODUCT_TABLE, ORDER_TABLE, LINE_TABLE)

# Maps each table to the column summed for its total amount, if any.
TABLE_AMOUNTS = {
    "store_categories": None,
    "store_customers": None,
    "store_products": "price",
    "store_orders": None,
    "store_order_lines": "line_total",
}


class NormalizedLoad:
    """A single load of ``valid`` feed rows. Each table's method loads its parent tables first."""

    def __init__(self, run: Run, valid: Mapping[Feed, DataFrame]):
        self._run = run
        self._valid = valid
        self._stored = {
            table.name: run.read(table.name, table.schema) for table in _TABLES
        }
        self._prefilter = cache(
            lambda id_column: IdPrefilter(self._mentions(id_column), id_column)
        )
        self._outcomes: list[DataFrame] = []

    def customers(self) -> DataFrame:
        """Load the customers without cleansing and return the inserted rows."""
        rows = self._valid[CUSTOMERS].fillna({"segment": DEFAULT_SEGMENT})
        return self._load(
            CUSTOMER_TABLE,
            rows.selectExpr("*", "loaded_at AS registered_at", "true AS is_active"),
        )

    def categories(self) -> DataFrame:
        """Get or create a category per name, ignoring case and keeping the first spelling; return all categories."""
        existing = self._run.read("store_categories", CATEGORIES)
        products = self._valid[PRODUCTS].filter(
            f"trim(category) <> '' AND {_CATEGORY_FITS}"
        )
        names = products.selectExpr(
            *ARRIVAL_ORDER,
            "trim(category) AS category",
            "upper(trim(category)) AS name",
        )
        new_names = first_per_key(names, ["name"], ARRIVAL_ORDER).join(
            _category_ids_by_name(existing), "name", "left_anti"
        )
        new_names, metrics = materialize_with_metrics(new_names, count=F.count("*"))
        if metrics["count"] or "store_categories" not in self._run.tables:
            with_ids = assign_next_keys(
                self._run,
                "store_categories",
                new_names,
                metrics["count"],
                list(ARRIVAL_ORDER),
            )
            new_categories = with_ids.selectExpr(
                "category_id", "category", "loaded_at AS created_at"
            )
            append_with_stats(self._run, "store_categories", new_categories)
        return self._run.read("store_categories")

    def products(self) -> DataFrame:
        """Load the categories and then the products; return the inserted products."""
        rows = self._valid[PRODUCTS].selectExpr(
            "*",
            "upper(trim(category)) AS name",
            f"'{NEW_PRODUCT_STATE}' AS product_state",
            "loaded_at AS created_at",
        )
        return self._load(
            PRODUCT_TABLE,
            lookup(rows, _category_ids_by_name(self.categories()), ["name"]),
        )

    def orders(self) -> DataFrame:
        """Load the customers and then their orders; return the inserted orders."""
        customers, buckets = run_concurrently(
            self._run.spark, self.customers, self._order_buckets
        )
        return self._insert(ORDER_TABLE, self._order_claims(customers, buckets))

    def order_lines(self) -> DataFrame:
        """Load orders, products and order lines, deriving the unit price; return the inserted lines."""
        spark = self._run.spark
        customers, products, buckets = run_concurrently(
            spark, self.customers, self.products, self._order_buckets
        )
        orders, lines = run_concurrently(
            spark,
            partial(self._order_claims, customers, buckets),
            partial(self._line_claims, products, buckets),
        )
        claims = {
            ORDER_TABLE.name: orders,
            LINE_TABLE.name: _check_lines_with_headers(lines, orders),
        }
        inserts = (
            partial(self._insert, table, claims[table.name])
            for table in (ORDER_TABLE, LINE_TABLE)
        )
        return run_concurrently(spark, *inserts)[-1]

    def everything(self) -> None:
        """Load all five tables and append the inserted, skipped and rejected row counts to ``store_audit``."""
        self.order_lines()
        counts = (
            union_all(self._outcomes)
            .groupBy("feed", "batch_no")
            .agg(
                F.expr("count_if(reason IS NULL) AS inserted"),
                F.expr("count_if(reason = 'duplicate') AS skipped"),
                F.expr("count_if(reason <> 'duplicate') AS refused"),
            )
        )
        self._run.append("store_audit", counts)

    def _mentions(self, id_column: str) -> DataFrame:
        return union_all(
            rows.select(id_column)
            for feed, rows in self._valid.items()
            if id_column in feed.columns
        )

    def _nearby_keys(self, table: TableSpec) -> DataFrame:
        """Return a superset of the existing keys that this load's rows contain or reference."""
        return self._prefilter(table.key[0]).narrow(
            self._stored[table.name].select(*table.key)
        )

    def _order_buckets(self) -> Buckets:
        return Buckets(
            union_all([self._mentions("order_id"), self._nearby_keys(LINE_TABLE)]),
            "order_id",
        )

    def _order_claims(
        self, inserted_customers: DataFrame, buckets: Buckets
    ) -> Bucketed:
        rows = self._valid[ORDERS].withColumn("order_date", as_date("order_date"))
        claims = self._claims(
            ORDER_TABLE, self._with_parent(rows, CUSTOMER_TABLE, inserted_customers)
        )
        return buckets.store(_check_constraints(claims, ORDER_TABLE))

    def _line_claims(self, inserted_products: DataFrame, buckets: Buckets) -> Bucketed:
        rows = (
            self._valid[ORDER_LINES]
            .withColumnRenamed("total_price", "line_total")
            .drop("unit_price")
        )
        return buckets.store(
            self._claims(
                LINE_TABLE, self._with_parent(rows, PRODUCT_TABLE, inserted_products)
            )
        )

    def _with_parent(
        self, rows: DataFrame, parent: TableSpec, inserted_parents: DataFrame
    ) -> DataFrame:
        """Add the foreign key flag ``has_<key>``, true where the parent was loaded in the same or an earlier batch.

        Parent keys are joined as an exact bitmap, which can still be broadcast when the ids themselves are too large.
        """
        (key,) = parent.key
        parent_keys = union_all(
            [
                inserted_parents.selectExpr(key, "batch_no AS since"),
                self._nearby_keys(parent),
            ]
        )
        word_index = F.shiftright(key, 6).alias("word")
        bit_mask = f"shiftleft(1L, int({key} & 63))"
        bitmap = materialize_for_join(
            parent_keys.groupBy(word_index, "since").agg(
                F.expr(f"bit_or({bit_mask}) AS bits")
            )
        )
        parent_exists = (
            f"(bits & {bit_mask}) <> 0 AND (since IS NULL OR since <= batch_no)"
        )
        joined = lookup(
            rows.select("*", word_index), bitmap, ["word"], where=parent_exists
        )
        return joined.select(
            *rows.columns, F.when(F.isnotnull("bits"), True).alias(f"has_{key}")
        )

    def _claims(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Return the key claims: the incoming rows plus the table's existing keys, which have a null ``batch_no``."""
        return union_all([rows, self._nearby_keys(table)])

    def _load(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        claims = materialize(
            _check_constraints(self._claims(table, rows), table), compact=True
        )
        return self._insert(table, Bucketed(None, claims))

    def _insert(self, table: TableSpec, claims: Bucketed) -> DataFrame:
        """Append and return the first eligible row per new key; write all other rows to ``store_refusals``."""
        strategies = (
            (_losers_by_rank, claims.in_buckets),
            (_find_duplicates_by_aggregation, claims.spread),
        )
        flagged = union_all(
            flag_duplicates(rows, list(table.key))
            for flag_duplicates, rows in strategies
            if rows is not None
        )
        existing = self._stored[table.name]
        classified = flagged.filter("batch_no IS NOT NULL").selectExpr(
            *existing.columns,
            "coalesce(reason, if(loses, 'duplicate', NULL)) AS reason",
            f"'{table.feed.name}' AS feed",
        )
        destination = F.expr(f"if(reason IS NULL, '{table.name}', 'store_refusals')")
        columns = {table.name: existing.columns, "store_refusals": _REFUSAL_COLUMNS}
        with tallied(
            self._run, classified, {table.name: "int(reason IS NULL)"}
        ) as observed:
            inserted, rejected = self._run.append_split(
                observed, destination, columns, sort_by=table.key[0]
            )
        self._outcomes.extend(
            [
                rejected,
                inserted.select(F.lit(table.feed.name).alias("feed"), "batch_no"),
            ]
        )
        return inserted


def update_normalized_store(store: TableStore, staged: Snapshot) -> None:
    """Incrementally load the staged batches that ``store`` has not processed yet."""
    with store.run() as run:
        batches = staging.claim_batches(run, staged)
        if any(batches.values()):
            valid = {
                feed: staging.read_valid_batches(staged, feed, batch_nos)
                for feed, batch_nos in batches.items()
            }
            NormalizedLoad(run, valid).everything()


def _check_constraints(claims: DataFrame, table: TableSpec) -> DataFrame:
    return claims.withColumn(
        "reason", F.when(F.isnotnull("batch_no"), first_failed_rule(table.constraints))
    )


def _check_lines_with_headers(lines: Bucketed, orders: Bucketed) -> Bucketed:
    """Derive unit prices and check line constraints, given already checked ``orders`` with the same bucketing."""

    def summarize_headers(claims: DataFrame) -> DataFrame:
        eligible = claims.filter("reason IS NULL").groupBy("order_id")
        return eligible.agg(
            F.expr("any(batch_no IS NULL) AS was_stored"),
            F.expr("min(batch_no) AS since"),
        )

    def check_lines(claims: DataFrame, headers: DataFrame) -> DataFrame:
        priced = claims.withColumn(
            "unit_price", price_per_unit("line_total", "quantity").try_cast(PRICE_TYPE)
        )
        joined = priced.join(headers, "order_id", "left")
        return _check_constraints(
            joined.withColumn(
                "has_order_id", F.expr("was_stored OR since <= batch_no")
            ),
            LINE_TABLE,
        )

    in_buckets = check_lines(
        lines.in_buckets, summarize_headers(orders.in_buckets).hint("merge")
    )
    if lines.spread is None:
        return Bucketed(in_buckets, None)
    # Safe to broadcast: the number of hot orders is capped at the bucket count.
    return Bucketed(
        in_buckets,
        check_lines(lines.spread, F.broadcast(summarize_headers(orders.spread))),
    )


def _losers_by_rank(claims: DataFrame, key: list[str]) -> DataFrame:
    """Flag duplicates among rows co-located by key: ``loses`` is true for every eligible row but the first."""
    key_window = Window.partitionBy(*key, "reason").orderBy(*ARRIVAL_ORDER)
    return claims.withColumn("loses", F.row_number().over(key_window) > 1)


def _find_duplicates_by_aggregation(claims: DataFrame, key: list[str]) -> DataFrame:
    """Add the ``loses`` flag for possibly skewed keys by aggregating first and joining back only duplicated keys."""
    arrival = F.struct(*ARRIVAL_ORDER)
    key_stats = (
        claims.filter("reason IS NULL")
        .groupBy(*key)
        .agg(F.count("*").alias("n"), F.min(arrival).alias("first"))
    )
    joined = lookup(claims, key_stats.filter("n > 1"), key)
    return joined.withColumn("loses", arrival > F.col("first")).drop("n", "first")


def _category_ids_by_name(categories: DataFrame) -> DataFrame:
    return broadcast_if_small(
        categories.selectExpr("upper(category) AS name", "category_id")
    )
