"""Load the sales fact table: one row per order line whose header arrived in the same batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.functions.numbers import LINE_TOTAL_TYPE, price_per_unit
from tillhouse.model import schemas
from tillhouse.model.calendar import Calendar
from tillhouse.model.feeds import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, Feed
from tillhouse.operators.buckets import Buckets, is_worth_bucketing
from tillhouse.operators.joins import (
    broadcast_if_small,
    flag_redeliveries,
    flag_colocated_redeliveries,
    lookup,
)
from tillhouse.operators.prefilter import IdPrefilter
from tillhouse.operators.rules import first_failed_rule
from tillhouse.operators.unions import union_all
from tillhouse.sinks.store import Run, Snapshot
from tillhouse.sources.tables import create_empty_df
from tillhouse.warehouse.backlog import Backlog
from tillhouse.warehouse.dimensions import (
    DimensionKeys,
    load_dimensions,
    get_stored_calendar,
)
from tillhouse.warehouse.orders import IncomingOrders
from tillhouse.warehouse.tallies import tallied, tally_of

REJECTS = Backlog("sales_rejects", schemas.SALES_REJECTS, ["order_id", "product_id"])
REJECT_COLUMNS = (
    "load_id",
    "batch_no",
    "order_id",
    "product_id",
    "line_total",
    "reason",
)

_SALE_IDENTITY = ("order_id", "product_key")
_KNOWN_BY_THEN = "first_batch IS NULL OR first_batch <= batch_no"
_STATE_AT_THE_TIME = "(from_batch IS NULL OR from_batch <= batch_no) AND (to_batch IS NULL OR batch_no < to_batch)"

# Validation rules for sales lines. The name of the first failed rule becomes the reject reason.
_LINE_RULES = {
    "no_header": "status IS NOT NULL",
    "bad_date": "order_date IS NOT NULL",
    "outside_calendar": "date_key IS NOT NULL",
    "no_customer": "customer_key IS NOT NULL",
    "no_product": "product_key IS NOT NULL",
    "no_category": f"category_key IS NOT NULL AND ({_KNOWN_BY_THEN})",
}
# Maps a reject reason to the key of the missing dependency: a valid order header or a valid product.
_LACKS = """
    CASE WHEN reason IN ('no_product', 'no_category') THEN 'product_id'
         WHEN reason <> 'already_loaded' THEN 'order_id' END"""


def resolve_header_keys(
    sendings: DataFrame, keys: DimensionKeys, calendar: Calendar
) -> DataFrame:
    """Look up the ``date_key`` and ``customer_key`` of each order header, leaving unmatched keys null."""
    headers = sendings.select(
        "order_id", "batch_no", "customer_id", "order_date", "status"
    )
    headers = headers.withColumn("date_key", calendar.key_of(F.col("order_date")))
    customers = IdPrefilter(sendings, "customer_id").narrow(keys.customers)
    return lookup(headers, customers, ["customer_id"], where=_KNOWN_BY_THEN).drop(
        "first_batch"
    )


def match_lines(
    lines: DataFrame,
    sendings: DataFrame,
    keys: DimensionKeys,
    calendar: Calendar,
    same_batch: bool = True,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Join each staged line to its header and dimension keys, setting a reject ``reason`` if any is missing.

    Customers are looked up per header and categories per product, so the lines need only two joins. If ``same_batch``
    is False, ``sendings`` must have one row per order. ``carried`` lists additional columns to pass through.
    """
    headers = resolve_header_keys(sendings, keys, calendar)
    if same_batch:
        with_header = lookup(lines, headers, ["order_id", "batch_no"])
    else:
        with_header = lookup(lines, headers.drop("batch_no"), ["order_id"])
    return _with_reject_reason(
        _join_products(with_header, keys, IdPrefilter(lines, "product_id")), carried
    )


def reject_already_loaded(matched: DataFrame, facts: DataFrame) -> DataFrame:
    """Reject as 'already_loaded' the lines whose order and product are in ``facts`` or in an earlier batch.

    Duplicates within a batch are kept, because an order may list the same product twice.
    """
    return _apply_already_loaded_reason(
        flag_redeliveries(matched, facts, _SALE_IDENTITY, loadable="reason IS NULL")
    )


def assess_in_buckets(
    lines: DataFrame,
    sendings: DataFrame,
    keys: DimensionKeys,
    calendar: Calendar,
    facts: DataFrame,
) -> DataFrame:
    """Bucketed ``match_lines`` and ``reject_already_loaded`` for large loads, shuffling lines by order id only once.

    The lines and the keys of ``facts`` are co-located with the headers, so each bucket is processed independently.
    """
    buckets = Buckets(
        union_all(df.select("order_id") for df in (lines, facts)), "order_id"
    )
    lines_and_facts, headers = run_concurrently(
        lines.sparkSession,
        lambda: buckets.store(
            union_all(
                [_join_products(lines, keys, IdPrefilter(lines, "product_id")), facts]
            )
        ),
        lambda: buckets.store(resolve_header_keys(sendings, keys, calendar)),
    )
    # Use BETWEEN because an equality would make the batch a second join key, and Spark would shuffle on both.
    join_condition = F.expr(
        "order_id = sent_id AND batch_no BETWEEN sent_batch AND sent_batch"
    )
    bucketed_headers = headers.in_buckets.withColumnsRenamed(
        {"order_id": "sent_id", "batch_no": "sent_batch"}
    )
    matched = _with_reject_reason(
        lines_and_facts.in_buckets.join(
            bucketed_headers.hint("merge"), join_condition, "left"
        )
    )
    parts = [
        flag_colocated_redeliveries(matched, _SALE_IDENTITY, loadable="reason IS NULL")
    ]
    if lines_and_facts.spread is not None:
        matched = _with_reject_reason(
            lookup(
                lines_and_facts.spread,
                broadcast_if_small(headers.spread),
                ["order_id", "batch_no"],
            )
        )
        parts.append(
            flag_redeliveries(
                matched,
                lines_and_facts.spread.filter("batch_no IS NULL"),
                _SALE_IDENTITY,
                "reason IS NULL",
            )
        )
    return _apply_already_loaded_reason(union_all(parts).filter("batch_no IS NOT NULL"))


def get_candidate_fact_keys(snapshot: Snapshot, orders: IdPrefilter) -> DataFrame:
    """Return the order id and product key of existing facts for the given orders. May include other orders."""
    return orders.narrow(
        snapshot.read("fact_sales", schemas.FACT_SALES).select(*_SALE_IDENTITY)
    )


def load_sales(
    run: Run, lines: DataFrame, incoming: IncomingOrders, keys: DimensionKeys
) -> DataFrame:
    """Append each staged line to either ``fact_sales`` or ``sales_rejects``; return the added facts."""
    if is_worth_bucketing(lines):
        candidate_facts = get_candidate_fact_keys(run, incoming.prefilter)
        return append_sales(
            run,
            assess_in_buckets(
                lines,
                incoming.sendings,
                keys,
                get_stored_calendar(run),
                candidate_facts,
            ),
        )
    matched, candidate_facts, _ = run_concurrently(
        run.spark,
        lambda: materialize(
            match_lines(lines, incoming.sendings, keys, get_stored_calendar(run))
        ),
        lambda: get_candidate_fact_keys(run, incoming.prefilter),
        lambda: tally_of(run, "fact_sales"),
    )
    return append_sales(run, reject_already_loaded(matched, candidate_facts))


def load_dimensions_and_sales(run: Run, staged: Mapping[Feed, DataFrame]) -> DataFrame:
    """Load the dimensions and sales facts used by the reports from the four staged feeds; return the added facts."""
    keys, incoming = run_concurrently(
        run.spark,
        lambda: load_dimensions(run, staged[CUSTOMERS], staged[PRODUCTS]),
        lambda: IncomingOrders(staged[ORDERS]),
    )
    return load_sales(run, staged[ORDER_LINES], incoming, keys)


def append_sales(
    run: Run, validated: DataFrame, reason_column: str = "reason"
) -> DataFrame:
    """Append matched lines to ``fact_sales``, or to ``sales_rejects`` if they have a reason; return the added facts.

    A reject is indexed by the missing dependency that ``reason`` implies, but its stored reason comes from
    ``reason_column``.
    """
    # Nothing references sale_key, so it only has to be unique. It is generated in the write task, whose output is
    # committed once even if the task is retried. Consecutive keys would require sorting all new facts.
    keyed = validated.withColumns(
        {
            "sale_key": F.monotonically_increasing_id()
            + (tally_of(run, "fact_sales").highest_key + 1),
            "sale_year": F.expr("if(reason IS NULL, sale_year, year(loaded_at))"),
            "lacks": F.expr(_LACKS),
            "reason": F.expr(f"if(reason IS NULL, NULL, {reason_column})"),
        }
    )
    target_table = F.expr(f"if(reason IS NULL, 'fact_sales', '{REJECTS.inbox}')")
    table_schemas = {
        "fact_sales": schemas.FACT_SALES,
        REJECTS.inbox: f"{REJECTS.schema}, lacks string",
    }
    columns = {
        name: create_empty_df(run.spark, schema).columns
        for name, schema in table_schemas.items()
    }
    with tallied(run, keyed, {"fact_sales": "int(reason IS NULL)"}) as observed:
        added, rejected = run.append_split(
            observed, target_table, columns, "sale_year", sort_by="order_id"
        )
    REJECTS.shelve(run, rejected)
    return added


def with_dimension_values(facts: DataFrame, warehouse: Snapshot) -> DataFrame:
    """Enrich sales facts with business keys and attributes from the current dimensions."""
    customers = warehouse.read("dim_customer").select(
        "customer_key", "customer_id", "full_name", "country"
    )
    products = warehouse.read("dim_product").select("product_key", "product_id")
    categories = broadcast_if_small(
        warehouse.read("dim_category").select("category_key", "category")
    )
    enriched = lookup(
        lookup(facts, categories, ["category_key"]), customers, ["customer_key"]
    )
    return lookup(enriched, products, ["product_key"]).withColumn(
        "sale_date", get_stored_calendar(warehouse).day_of()
    )


def _join_products(
    lines: DataFrame, keys: DimensionKeys, product_prefilter: IdPrefilter
) -> DataFrame:
    products = lookup(
        product_prefilter.narrow(keys.product_states),
        broadcast_if_small(keys.categories),
        ["category"],
    )
    return lookup(lines, products, ["product_id"], where=_STATE_AT_THE_TIME).drop(
        "category", "from_batch", "to_batch"
    )


def _with_reject_reason(joined: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    return joined.select(
        *(
            "load_id",
            "batch_no",
            "loaded_at",
            "order_id",
            "product_id",
            "quantity",
            "status",
        ),
        *("customer_key", "product_key", "category_key", "date_key", *carried),
        F.year("order_date").alias("sale_year"),
        F.coalesce("unit_price", price_per_unit("total_price", "quantity"))
        .cast(LINE_TOTAL_TYPE)
        .alias("unit_price"),
        F.col("total_price").alias("line_total"),
        first_failed_rule(_LINE_RULES).alias("reason"),
    )


def _apply_already_loaded_reason(flagged: DataFrame) -> DataFrame:
    reason = F.expr("coalesce(reason, if(is_resend, 'already_loaded', NULL))")
    return flagged.withColumn("reason", reason).drop("is_resend")
