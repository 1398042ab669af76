"""Output stores of the end-to-end ETL job and summary reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import new_scratch_path
from tillhouse.model.feeds import ORDER_LINES
from tillhouse.normalized import load as normalized
from tillhouse.operators.unions import union_all, union_tagged
from tillhouse.plans import api_ingest, warehouse_load
from tillhouse.plans.failures import SOURCE_FAILURES
from tillhouse.quality.audits import row_totals, table_totals
from tillhouse.sinks.exports import has_export, read_export
from tillhouse.sinks.store import TableStore
from tillhouse.warehouse.history import HISTORY_TABLE


class OutputStores:
    """The table stores in an output folder. Each is published independently and tracks its own loaded batches."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        root = output_dir or new_scratch_path(spark, "etl")
        self.exports = TableStore(spark, f"{root}/exports")
        self.normalized = TableStore(spark, f"{root}/normalized")
        self.warehouse = TableStore(spark, f"{root}/warehouse")
        self.history = TableStore(spark, f"{root}/history")
        self.audits = TableStore(spark, f"{root}/audits")

    def totals(self) -> DataFrame:
        """Return the row count and amount of every loaded table, and the number of exported API records."""
        exports = self.exports.published()
        has_api_export = has_export(exports, api_ingest.EXPORT_NAME)
        api_records_df = (
            read_export(exports, api_ingest.EXPORT_NAME)
            if has_api_export
            else exports.spark.range(0)
        )
        return union_all(
            [
                table_totals(self.normalized.published(), normalized.TABLE_AMOUNTS),
                table_totals(self.warehouse.published(), warehouse_load.TABLE_AMOUNTS),
                table_totals(self.history.published(), {HISTORY_TABLE: None}),
                union_tagged({"api_export": row_totals(api_records_df)}, "table_name"),
            ]
        )

    def source_failures(self) -> DataFrame:
        """Return the sources and queries that failed in any run, with their errors."""
        schema = "source string, failed_at timestamp_ntz, error string"
        return union_all(
            store.read(SOURCE_FAILURES, schema)
            for store in (self.warehouse, self.exports)
        )

    def row_outcomes(self) -> DataFrame:
        """Count the feed rows of all runs by ``step``, ``feed`` and ``outcome``."""

        def read_audit_counts(
            store: TableStore, table: str, *count_columns: str
        ) -> DataFrame:
            audit_df = store.read(
                table,
                "feed string, " + ", ".join(f"{name} bigint" for name in count_columns),
            )
            unpivoted_df = audit_df.unpivot(
                "feed", list(count_columns), "outcome", "row_count"
            )
            return unpivoted_df.withColumn(
                "outcome", F.regexp_replace("outcome", "^rows_", "")
            )

        loaded_sales_df = self.warehouse.read("fact_sales", "batch_no int").filter(
            "batch_no IS NOT NULL"
        )
        lines_df = union_all(
            [
                loaded_sales_df.select("batch_no"),
                self.warehouse.read("sales_rejects", "reason string"),
            ]
        )
        counts_by_step = {
            "staging": read_audit_counts(
                self.warehouse,
                "staging_audit",
                "rows_staged",
                "rows_invalid",
                "rows_too_long",
            ),
            "normalized": read_audit_counts(
                self.normalized, "store_audit", "inserted", "skipped", "refused"
            ),
            "history": read_audit_counts(
                self.history, "history_audit", "inserted", "updated", "skipped"
            ),
            "sales": lines_df.selectExpr(
                f"'{ORDER_LINES.name}' AS feed",
                "coalesce(reason, 'inserted') AS outcome",
                "1L AS row_count",
            ),
        }
        grouped = union_tagged(counts_by_step, "step").groupBy(
            "step", "feed", "outcome"
        )
        return grouped.agg(F.sum("row_count").alias("row_count")).filter(
            "row_count > 0"
        )
