"""High watermarks: the latest load time an incremental reader has seen for each feed.

A watermark never decreases, so a late-arriving row with a load time at or before it is never read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.model import schemas
from tillhouse.operators.changes import batch_order_window
from tillhouse.operators.unions import union_all
from tillhouse.sinks.store import Run, Snapshot

INITIAL_WATERMARK = datetime(2000, 1, 1)


def get_stored_watermark(snapshot: Snapshot, feed: str) -> datetime:
    """Return a feed's watermark, or ``INITIAL_WATERMARK`` if none is stored."""
    if "watermarks" not in snapshot.tables:
        return INITIAL_WATERMARK
    row = snapshot.read("watermarks").filter(F.col("feed") == feed).first()
    return row.mark if row else INITIAL_WATERMARK


def filter_after_watermark(df: DataFrame, watermark: datetime) -> DataFrame:
    """Return rows loaded strictly after ``watermark``. Predicate pushdown lets the scan skip older row groups."""
    return df.filter(F.col("loaded_at") > timestamp_ntz_literal(watermark))


def compute_watermarks_per_batch(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Compute ``mark_before`` and ``mark_after`` per ``feed`` and ``batch_no``, starting from the stored watermarks."""
    batch_max_df = df.groupBy("feed", "batch_no").agg(F.max("loaded_at").alias("mark"))
    combined_df = union_all(
        [batch_max_df, snapshot.read("watermarks", schemas.WATERMARKS)]
    )
    preceding_window = batch_order_window("feed").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stored_watermark = F.coalesce(
        F.max(F.expr("if(batch_no IS NULL, mark, NULL)")).over(preceding_window),
        timestamp_ntz_literal(INITIAL_WATERMARK),
    )
    return (
        combined_df.withColumn(
            "mark_before",
            F.greatest(F.max("mark").over(preceding_window), stored_watermark),
        )
        .filter("batch_no IS NOT NULL")
        .selectExpr(
            "feed",
            "batch_no",
            "mark_before",
            "greatest(mark_before, mark) AS mark_after",
        )
    )


def compute_feed_watermarks(
    incremental_df: DataFrame, watermark: datetime
) -> dict[int, tuple[datetime, datetime]]:
    """Return the (before, after) watermarks in batch order, given one feed's rows loaded after ``watermark``."""
    watermarks = {}
    for batch_no, max_loaded_at in sorted(
        incremental_df.groupBy("batch_no").agg(F.max("loaded_at")).collect()
    ):
        watermarks[batch_no] = watermark, (watermark := max(watermark, max_loaded_at))
    return watermarks


def upsert_watermarks(run: Run, watermarks_df: DataFrame) -> None:
    """Upsert each feed's latest ``mark_after`` into the ``watermarks`` table."""
    combined_df = run.read("watermarks", schemas.WATERMARKS).unionByName(
        watermarks_df.selectExpr("feed", "mark_after AS mark")
    )
    run.replace(
        "watermarks",
        combined_df.coalesce(1).groupBy("feed").agg(F.max("mark").alias("mark")),
    )
