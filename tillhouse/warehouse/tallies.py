"""Incremental statistics for loaded tables: row count, total amount, maximum key and update count.

Statistics are collected as Spark observed metrics during writes and published with the tables, so neither surrogate key
generation nor run logging needs a table scan. Only a table imported from elsewhere is scanned, once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.sinks.store import Run

# Amount column whose sum is tracked for each table.
AMOUNT_COLUMNS = {
    "fact_sales": "line_total",
    "fact_orders": "order_total",
    "fact_order_lines": "line_total",
    "fact_billing": "billed_total",
    "waiting_order_lines": "line_total",
    "store_products": "price",
    "store_order_lines": "line_total",
}
# Surrogate key column whose maximum is tracked for each table.
KEY_COLUMNS = {
    "dim_category": "category_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_customer_history": "version_key",
    "fact_sales": "sale_key",
    "fact_orders": "order_key",
    "fact_billing": "billing_key",
    "store_categories": "category_id",
}


@dataclass(frozen=True)
class TableStats:
    """Cumulative statistics for a table. ``updates`` counts each change a run has made to a pre-existing row."""

    rows: int = 0
    cents: int = 0
    top_key: int | None = None
    updates: int = 0

    @property
    def highest_key(self) -> int:
        """The maximum surrogate key, used as the offset for new keys; 0 for an empty table."""
        return self.top_key or 0

    def __add__(self, other: TableStats) -> TableStats:
        max_key = max(
            (key for key in (self.top_key, other.top_key) if key is not None),
            default=None,
        )
        return TableStats(
            self.rows + other.rows,
            self.cents + other.cents,
            max_key,
            self.updates + other.updates,
        )


def tally_of(run: Run, table: str) -> TableStats:
    """Return a table's current statistics in this run, scanning the table if none are stored."""
    if table not in run.tables:
        return TableStats()
    if table not in run.state.get("tallies", {}):
        _store_stats(
            run,
            table,
            _stats_from_values(
                run.read(table).agg(*_stats_exprs(table, "1", "false")).first()
            ),
        )
    return TableStats(**run.state["tallies"][table])


def get_stats_for_tables(run: Run, tables: Iterable[str]) -> dict[str, TableStats]:
    """Return statistics for several tables, running any required scans concurrently."""
    tasks = {table: partial(tally_of, run, table) for table in tables}
    return dict(zip(tasks, run_concurrently(run.spark, *tasks.values())))


def get_row_count_and_amount(
    table: str, stats: TableStats
) -> tuple[int, Decimal | None]:
    """Return the row count and total amount from ``stats``; the amount is None if the table has no amount column."""
    return stats.rows, (
        Decimal(stats.cents).scaleb(-2) if table in AMOUNT_COLUMNS else None
    )


@contextmanager
def tallied(
    run: Run, rows: DataFrame, weights: Mapping[str, str], is_update: str = "false"
) -> Iterator[DataFrame]:
    """Yield ``rows`` with observed metrics attached, then update the table statistics on exit.

    The caller must write the yielded DataFrame inside the block with no further shuffle. ``weights`` maps each table to
    a SQL expression: 1 for an added row, -1 for a removed row, and 0 otherwise. Only write tasks contribute to the
    metrics, and each is counted once even if retried.
    """
    initial_stats = {table: tally_of(run, table) for table in weights}
    observation = Observation()
    metrics = {
        table: {
            f"{table}_{index}": expr
            for index, expr in enumerate(_stats_exprs(table, weight, is_update))
        }
        for table, weight in weights.items()
    }
    yield rows.observe(
        observation,
        *(
            expr.alias(name)
            for exprs in metrics.values()
            for name, expr in exprs.items()
        ),
    )
    observed_values = observation.get
    for table, names in metrics.items():
        _store_stats(
            run,
            table,
            initial_stats[table]
            + _stats_from_values(observed_values[name] for name in names),
        )


def append_with_stats(
    run: Run, table: str, rows: DataFrame, sort_by: str | None = None
) -> DataFrame:
    """Append ``rows`` with ``Run.append`` and update the table's statistics."""
    with tallied(run, rows, {table: "1"}) as observed_df:
        return run.append(table, observed_df, sort_by=sort_by)


def _stats_exprs(table: str, weight: str, is_update: str) -> list[Column]:
    amount = AMOUNT_COLUMNS.get(table, 0)
    return [
        F.expr(f"sum({weight})"),
        # Use CASE because multiplying by the weight would require arbitrary-precision arithmetic for every amount.
        F.expr(f"sum(CASE {weight} WHEN 1 THEN {amount} WHEN -1 THEN -{amount} END)"),
        F.expr(
            f"max(if({weight} > 0, {KEY_COLUMNS.get(table, 'bigint(NULL)')}, NULL))"
        ),
        F.expr(f"sum(int({is_update}))"),
    ]


def _stats_from_values(values: Iterable) -> TableStats:
    row_count, amount, max_key, update_count = values
    return TableStats(
        row_count or 0, int(100 * (amount or 0)), max_key, update_count or 0
    )


def _store_stats(run: Run, table: str, stats: TableStats) -> None:
    run.state.setdefault("tallies", {})[table] = asdict(stats)
