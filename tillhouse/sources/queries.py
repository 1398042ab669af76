"""Jobs that ingest incoming CSV files and recorded API responses from a data folder.

The CSV jobs read the ``csv_files`` table, or actual files when ``drop_folder`` is given. Staging jobs append
their data under the next unused batch number; pass ``batch_no`` only to retry a batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.model.feeds import FEEDS
from tillhouse.operators.unions import union_all, union_tagged
from tillhouse.plans import csv_ingest
from tillhouse.quality.validation import read_valid, write_validation_results
from tillhouse.sinks.store import TableStore
from tillhouse.sources import api, csv_files
from tillhouse.sources.csv_folders import read_pieces
from tillhouse.sources.routing import ROUTED_COLUMNS, routed_records
from tillhouse.sources.tables import read_table
from tillhouse.warehouse import staging


def csv_folder_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Read every field of every incoming CSV file as a string, and record unreadable files."""
    csv_chunks = materialize(read_pieces(spark, data_dir, drop_folder))
    with TableStore(spark, output_dir).run() as run:
        run.replace("unreadable_csv_files", csv_files.get_unreadable_files(csv_chunks))
    return csv_files.explode_field_values(csv_chunks)


def csv_route_and_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Route CSV records by file name, map their headers to the feed's columns, and stage them."""
    routed = materialize(routed_records(read_pieces(spark, data_dir, drop_folder)))
    with TableStore(spark, output_dir).run() as run:
        batch_no = staging.get_next_batch_no(run, batch_no)
        if csv_ingest.register_delivery(run, routed, batch_no):
            steps = (csv_ingest.log_files, csv_ingest.stage_as_text)
            run_concurrently(
                spark, *(partial(step, run, routed, batch_no) for step in steps)
            )
    staged = union_all(csv_ingest.read_staged_records(run, batch_no).values())
    return staged.select("file_id", "record_no", "route", *ROUTED_COLUMNS)


def api_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retry policy to each request's recorded attempts and return its outcome."""
    return api.get_request_outcomes(read_table(spark, data_dir, "api_responses"))


def validate_api_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the user records and split them into valid and rejected records."""
    return _validate(spark, data_dir, output_dir, api.USERS)


def validate_api_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the post records and split them into valid and rejected records."""
    return _validate(spark, data_dir, output_dir, api.POSTS)


def validate_api_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the comment records and split them into valid and rejected records."""
    return _validate(spark, data_dir, output_dir, api.COMMENTS)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid records of all four feeds, tagged with the feed name, for cross-feed queries."""
    return union_tagged(
        {feed.name: read_valid(spark, data_dir, feed) for feed in FEEDS}, "feed"
    )


def stage_api_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Stage valid comments as a pending batch, and quarantine those that are invalid or exceed length limits."""
    comments = materialize(
        api.get_endpoint_records(
            read_table(spark, data_dir, "api_responses"), api.COMMENTS
        )
    )
    with TableStore(spark, output_dir).run() as run:
        batch_no = staging.get_next_batch_no(run, batch_no)
        staging.stage_comments(run, comments, batch_no)
    return (
        run.read(staging.staging_table(staging.COMMENTS_KIND))
        .filter(F.col("batch_no") == batch_no)
        .drop("batch_no")
    )


def _validate(
    spark: SparkSession, data_dir: str, output_dir: str | None, endpoint: api.Endpoint
) -> DataFrame:
    validated = api.get_endpoint_records(
        read_table(spark, data_dir, "api_responses"), endpoint
    )
    with TableStore(spark, output_dir).run() as run:
        results = write_validation_results(run, endpoint.path.strip("/"), validated)
    return results.drop("received_at")
