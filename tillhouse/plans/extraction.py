"""The extract phase of the ETL pipeline: every source is read once, validated, exported and staged."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.execution import run_concurrently, materialize
from tillhouse.model.feeds import FEEDS, Feed
from tillhouse.operators.unions import union_all
from tillhouse.plans import api_ingest, csv_ingest, database_extract
from tillhouse.plans.failures import unless_unreadable
from tillhouse.sinks.exports import export_json, has_export, read_export
from tillhouse.sinks.store import Run
from tillhouse.sources.database import Database, NamedQuery
from tillhouse.sources.http import RetryPolicy
from tillhouse.sources.routing import routed_records
from tillhouse.sources.tables import create_empty_df, read_table
from tillhouse.warehouse import staging

# Sources are opened lazily, so that a failure to open one can be recorded like any other read failure.
Source = Callable[[], DataFrame]

SOURCE_KINDS = ("csv", "sql", "api")


@dataclass(frozen=True)
class Sources:
    """The inputs of a run; all are optional.

    ``feeds`` provide raw rows that carry their own batch numbers. ``csv_pieces`` provides scanned CSV files, which
    become one additional batch. API responses and database query results are assigned to the latest batch.
    For recorded responses, only requests not ingested by an earlier run are read; with ``live_api``, all count as new.
    """

    feeds: Mapping[Feed, Source] = field(default_factory=dict)
    csv_pieces: Source | None = None
    api_responses: Source | None = None
    retry_policy: RetryPolicy = RetryPolicy()
    database: Database | None = None
    queries: Sequence[NamedQuery] = ()
    live_api: bool = False

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Create sources for the four feeds and the recorded API responses from the tables in ``data_dir``."""
        table_source = partial(partial, read_table, spark, data_dir)
        return cls(
            {feed: table_source(feed.name) for feed in FEEDS},
            api_responses=table_source("api_responses"),
        )


class Extraction:
    """Stages ``sources`` into ``run`` and exports their valid records into ``exports``."""

    def __init__(self, run: Run, exports: Run, sources: Sources, run_time: datetime):
        if sources.feeds and (sources.csv_pieces or csv_ingest.FILE_LOG in run.tables):
            raise ValueError(
                "A warehouse takes either feeds or CSV files; their batch numbers would collide."
            )
        self._run = run
        self._exports = exports
        self._sources = sources
        self._run_time = run_time
        self._unless_unreadable = partial(unless_unreadable, run, run_time)

    def extract(self) -> None:
        """Ingest all new data, updating the exports and the summary with this run's records."""
        spark = self._run.spark
        feeds = self._sources.feeds
        staged_batches = run_concurrently(
            spark, *(partial(self._stage_feed, feed) for feed in feeds)
        )
        new_batches = {
            feed: batches for feed, batches in zip(feeds, staged_batches) if batches
        }
        # Feeds carry their own batch numbers. Without feeds, each run creates a new batch.
        last_batch_no = staging.get_next_batch_no(self._run) - (1 if feeds else 0)

        csv_dfs, api_dfs, database_dfs = run_concurrently(
            spark,
            lambda: self._export_feeds(new_batches)
            + self._deliver_files(last_batch_no),
            lambda: self._ingest_answers(last_batch_no),
            lambda: self._extract_queries() if new_batches or not feeds else [],
        )
        valid_records = {"csv": csv_dfs, "sql": database_dfs, "api": api_dfs}
        if any(valid_records.values()) or not has_export(self._exports, "summary"):
            export_summary(self._exports, valid_records)

    def _stage_feed(self, feed: Feed) -> list[int] | None:
        source = self._sources.feeds[feed]
        return self._unless_unreadable(
            feed.name, lambda: staging.stage_feed(self._run, feed, source())
        )

    def _export_feeds(self, new_batches: Mapping[Feed, list[int]]) -> list[DataFrame]:
        valid_by_feed = {
            feed.name: staging.read_valid_batches(self._run, feed, batches)
            for feed, batches in new_batches.items()
        }
        if valid_by_feed:
            run_concurrently(
                self._run.spark,
                lambda: self._run.append(
                    "staging_audit", staging.get_delivery_counts(self._run, new_batches)
                ),
                *(
                    partial(export_json, self._exports, name, df, "gzip")
                    for name, df in valid_by_feed.items()
                ),
            )
        return list(valid_by_feed.values())

    def _deliver_files(self, batch_no: int) -> list[DataFrame]:
        csv_source = self._sources.csv_pieces
        routed_df = csv_source and self._unless_unreadable(
            "csv_files", lambda: materialize(routed_records(csv_source()))
        )
        if routed_df is None:
            return []
        csv_ingest.ingest_records(self._run, self._exports, routed_df, batch_no)
        csv_ingest.stage_ingested_batch(self._run, batch_no, self._run_time)
        return [routed_df.filter("export_line IS NOT NULL")]

    def _ingest_answers(self, batch_no: int) -> list[DataFrame]:
        records_df = self._sources.api_responses and self._unless_unreadable(
            "api_responses", lambda: self._answers(batch_no)
        )
        if records_df is None:
            return []
        api_ingest.ingest_records(self._run, self._exports, records_df, batch_no)
        return [records_df.filter("record_no IS NOT NULL AND failed = ''")]

    def _answers(self, batch_no: int) -> DataFrame | None:
        """Return the API records for a batch. If it already has responses, new ones are deferred to the next batch."""
        api_source = self._sources.api_responses
        policy = self._sources.retry_policy
        is_batch_open = batch_no not in staging.get_delivered_batches(
            self._run, [staging.COMMENTS_KIND]
        )
        if self._sources.live_api:
            return (
                api_ingest.read_responses(api_source(), policy)
                if is_batch_open
                else None
            )
        target_batch_no = batch_no if is_batch_open else None
        return api_ingest.ingest_new_requests(
            self._run, api_source(), target_batch_no, self._run_time, policy
        )

    def _extract_queries(self) -> list[DataFrame]:
        database = self._sources.database
        queries = self._sources.queries
        if not database:
            return []
        extracted_queries = database_extract.extract_queries(
            self._exports, database, queries, self._run_time
        )
        return [
            read_export(self._exports, database_extract.export_name(query))
            for query in extracted_queries
        ]


def export_summary(run: Run, valid_records: Mapping[str, Sequence[DataFrame]]) -> None:
    """Overwrite the ``summary`` export with one row of valid record counts, per source kind and in total."""
    tagged_dfs = [
        df.selectExpr(f"'{kind}' AS kind")
        for kind, dfs in valid_records.items()
        for df in dfs
    ]
    count_exprs = [
        f"count_if(kind = '{kind}') AS {kind}_records" for kind in SOURCE_KINDS
    ]
    records_df = union_all([create_empty_df(run.spark, "kind string"), *tagged_dfs])
    export_json(
        run, "summary", records_df.selectExpr(*count_exprs, "count(*) AS total_records")
    )
