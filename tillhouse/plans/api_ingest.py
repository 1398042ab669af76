"""Ingest API responses: log the requests, export the valid records, and stage the comments."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize
from tillhouse.functions.numbers import count_sum
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.unions import union_all
from tillhouse.sinks.exports import export_grouped_lines
from tillhouse.sinks.store import Run
from tillhouse.sources import api
from tillhouse.sources.http import RetryPolicy
from tillhouse.warehouse import deliveries, staging
from tillhouse.warehouse.ledger import Ledger

EXPORT_NAME = "api"
REQUEST_LOG = "api_request_log"
REQUEST_LEDGER = Ledger("api_request_ledger", {"request_id": "bigint"})
_QUARANTINE_COLUMNS = ("request_id", "endpoint", "record_no", "failed", "raw")
_IDENTITY_COLUMNS = ("request_id", "endpoint", "outcome", "record_no", "line")


def read_responses(
    responses_df: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Explode and validate every response once, and materialize the result for ``ingest_records``."""
    validated_df = api.validate_records(
        api.explode_response_records(responses_df, policy)
    )
    return materialize(validated_df.withColumn("line", api.export_line()), compact=True)


def ingest_new_requests(
    run: Run,
    responses_df: DataFrame,
    batch_no: int | None,
    run_time: datetime,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame | None:
    """Apply ``read_responses`` to the requests that have not been ingested yet; return None if there are none.

    They count as ingested in ``batch_no`` once the run is published. If ``batch_no`` is None, they are reported as
    waiting and None is returned.
    """
    response_hash = F.xxhash64(F.to_json(F.struct(*sorted(responses_df.columns)))).cast(
        "decimal(28)"
    )
    digests_df = responses_df.groupBy("request_id").agg(
        F.sum_distinct(response_hash).cast("string").alias("digest")
    )
    if (new_requests_df := REQUEST_LEDGER.untaken(run, digests_df, run_time)) is None:
        return None
    if batch_no is None:
        REQUEST_LEDGER.report(run, new_requests_df, "waiting", run_time)
        return None
    request_ids_df = broadcast_if_small(new_requests_df.select("request_id"))
    rows = read_responses(
        lookup(responses_df, request_ids_df, ["request_id"], "left_semi"), policy
    )
    states_df = rows.groupBy("request_id").agg(
        F.expr("if(count(record_no) > 0, 'taken', 'empty') AS state")
    )
    REQUEST_LEDGER.note(
        run, new_requests_df.join(states_df, "request_id"), run_time, batch_no
    )
    return rows


def ingest_records(run: Run, exports: Run, rows: DataFrame, batch_no: int) -> DataFrame:
    """Log, export and stage the ``rows`` returned by ``read_responses``, and return the counts per endpoint.

    ``run`` receives ``api_request_log``, ``quarantine_api_records`` and the comments, staged as ``batch_no``.
    ``exports``, which may be the same run, receives the valid records as JSON, one output per endpoint.
    Retrying a batch is a no-op; reusing its number for different records raises ``BatchConflictError``.
    """
    write = partial(_write_batch, run, exports, rows, batch_no)
    deliveries.ingest_once(
        run, "api_responses", batch_no, rows, _IDENTITY_COLUMNS, write
    )
    in_batch = F.col("batch_no") == batch_no
    log_df = run.read(REQUEST_LOG).filter(in_batch)
    staged_df = staging.read_staging(run, staging.COMMENTS_KIND).filter(in_batch)
    combined_df = union_all(
        [
            log_df,
            staged_df.select(
                F.lit(api.COMMENTS.path).alias("endpoint"), F.expr("true AS staged")
            ),
        ]
    )
    return combined_df.groupBy("endpoint").agg(
        F.expr("count(request_id) AS requests"),
        F.expr("count_if(outcome = 'failed') AS failed_requests"),
        count_sum("rows_read").alias("rows_read"),
        count_sum(F.expr("rows_read - rows_invalid")).alias("rows_valid"),
        count_sum("rows_invalid").alias("rows_invalid"),
        F.expr("count(staged) AS rows_staged"),
    )


def _write_batch(run: Run, exports: Run, rows: DataFrame, batch_no: int) -> None:
    records_df = rows.filter("record_no IS NOT NULL")
    is_comment = F.col("endpoint") == api.COMMENTS.path
    rejected_df = records_df.filter(~is_comment).filter("failed <> ''")
    request_log_df = rows.groupBy("request_id", "endpoint", "outcome", "attempts").agg(
        F.expr("count(record_no) AS rows_read"),
        F.expr("count_if(record_no IS NOT NULL AND failed <> '') AS rows_invalid"),
    )
    run_concurrently(
        run.spark,
        lambda: run.replace_batch(REQUEST_LOG, request_log_df, batch_no),
        lambda: run.replace_batch(
            "quarantine_api_records", rejected_df.select(*_QUARANTINE_COLUMNS), batch_no
        ),
        lambda: export_grouped_lines(
            exports, EXPORT_NAME, records_df.filter("failed = ''"), "line", "endpoint"
        ),
        lambda: staging.stage_comments(run, records_df.filter(is_comment), batch_no),
    )
