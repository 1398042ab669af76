"""Order line streams. Late rows must never be dropped, so none of these sets an event-time watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import as_date
from tillhouse.model.feeds import ORDER_LINES, ORDERS
from tillhouse.model.statuses import status_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.unions import union_all
from tillhouse.quality.validation import filter_stageable_rows
from tillhouse.sinks.store import Run, TableStore
from tillhouse.streaming.publishing import AVAILABLE_NOW, Trigger, publish_micro_batches
from tillhouse.warehouse import staging
from tillhouse.warehouse.orders import LINE_IDENTITY

STAGED_LINES_TABLE = staging.staging_table(ORDER_LINES.name)
QUARANTINED_LINES_TABLE = staging.quarantine_table(ORDER_LINES.name)
NEW_LINES_TABLE = "new_lines"
NEW_LINES_SCHEMA = (
    "order_id bigint, product_id bigint, quantity int, line_total decimal(12,2)"
)
MATCHED_LINES_TABLE = "matched_lines"
MATCHED_LINES_SCHEMA = (
    "line_load_id bigint, order_load_id bigint, order_id bigint, customer_id bigint, order_date date, "
    "status_key int, product_id bigint, quantity int, line_total decimal(12,2)"
)

_LINE_COLUMNS = ("line_load_id", "order_id", "product_id", "quantity", "line_total")
_HEADER_COLUMNS = (
    "order_load_id",
    "order_id",
    "customer_id",
    "order_date",
    "status_key",
)
_MATCH_COLUMNS = (
    "line_load_id",
    *_HEADER_COLUMNS,
    "product_id",
    "quantity",
    "line_total",
)


def stage_lines(
    raw: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Stage valid lines for the next warehouse load, and quarantine the rest with their failure reasons."""

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        staging.stage_stream_rows(run, ORDER_LINES, batch_df)

    return publish_micro_batches(STAGED_LINES_TABLE, raw, store, write_batch, trigger)


def deduplicate_lines(
    raw: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the first occurrence of each distinct line to ``new_lines``.

    ``dropDuplicates`` would shuffle every duplicate of a line to one task, while an aggregation combines them
    map-side. Its state holds each line's first and latest micro-batch timestamps, which are equal for a new line.
    """
    lines = filter_stageable_rows(raw, ORDER_LINES).withColumnRenamed(
        "total_price", "line_total"
    )
    grouped_lines = lines.withColumn("seen_at", F.current_timestamp()).groupBy(
        *LINE_IDENTITY
    )
    updates = grouped_lines.agg(F.expr("min(seen_at) = max(seen_at) AS is_new"))
    new_lines = updates.filter("is_new").drop("is_new")

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        run.append(NEW_LINES_TABLE, batch_df)

    return publish_micro_batches(
        NEW_LINES_TABLE, new_lines, store, write_batch, trigger, "update"
    )


def match_lines_to_orders(
    raw_lines: DataFrame,
    raw_orders: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW,
    join_window: timedelta = staging.RETENTION,
) -> StreamingQuery:
    """Join each line to every dated header of its order loaded within ``join_window``, appending to ``matched_lines``.

    A stream-stream join would have to drop late rows or keep unbounded state, and could not split a hot key.
    Instead, both sides are stored in tables partitioned into periods of length ``join_window``. New rows are
    joined only to the same and adjacent periods of the other side, using a batch join that adapts to skew.
    """
    window_seconds = int(join_window.total_seconds())
    period_expr = f"floor(timestampdiff(SECOND, TIMESTAMP_NTZ'0001-01-01', loaded_at) / {window_seconds}) AS period"

    def join_within_window(lines: DataFrame, headers: DataFrame) -> DataFrame:
        header_events = headers.selectExpr(*_HEADER_COLUMNS, "loaded_at AS sent_at")
        within_window = f"abs(loaded_at - sent_at) <= INTERVAL {window_seconds} SECONDS"
        return lookup(
            lines, header_events, ["order_id"], "inner", where=within_window
        ).select(*_MATCH_COLUMNS)

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        existing_tables = [
            run.read(name)
            for name in ("seen_lines", "seen_headers")
            if name in run.tables
        ]
        new_lines, new_headers = run.append_split(
            batch_df,
            F.expr("if(line_load_id IS NULL, 'seen_headers', 'seen_lines')"),
            {
                "seen_lines": [*_LINE_COLUMNS, "loaded_at", "period"],
                "seen_headers": [*_HEADER_COLUMNS, "loaded_at", "period"],
            },
            "period",
        )
        matches = [join_within_window(new_lines, new_headers)]
        if existing_tables:
            old_lines, old_headers = existing_tables
            matches.append(
                join_within_window(
                    new_lines, _filter_to_nearby_periods(old_headers, new_lines)
                )
            )
            matches.append(
                join_within_window(
                    _filter_to_nearby_periods(old_lines, new_headers), new_headers
                )
            )
        run.append(MATCHED_LINES_TABLE, union_all(matches))

    combined = union_all(
        [_prepare_lines(raw_lines), _prepare_headers(raw_orders)]
    ).selectExpr("*", period_expr)
    return publish_micro_batches(
        MATCHED_LINES_TABLE, combined, store, write_batch, trigger
    )


def _prepare_lines(raw: DataFrame) -> DataFrame:
    lines = filter_stageable_rows(raw, ORDER_LINES).withColumnsRenamed(
        {"load_id": "line_load_id", "total_price": "line_total"}
    )
    return lines.select(*_LINE_COLUMNS, "loaded_at")


def _prepare_headers(raw: DataFrame) -> DataFrame:
    orders = filter_stageable_rows(raw, ORDERS).withColumnRenamed(
        "load_id", "order_load_id"
    )
    typed = orders.withColumns(
        {"order_date": as_date("order_date"), "status_key": status_key()}
    )
    return typed.filter("order_date IS NOT NULL").select(*_HEADER_COLUMNS, "loaded_at")


def _filter_to_nearby_periods(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    periods = {
        row.period + offset
        for row in incoming.select("period").distinct().collect()
        for offset in (-1, 0, 1)
    }
    return existing.filter(F.col("period").isin(sorted(periods)))
