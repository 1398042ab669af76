"""Parse recorded or live API responses into validated records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import json_values
from tillhouse.operators.columns import with_columns_no_pushdown
from tillhouse.operators.rules import failed_rules
from tillhouse.sources.http import RetryPolicy


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint and its record fields. Optional fields may be missing or null."""

    path: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.required + self.optional


USERS = Endpoint(
    "/users", ("id", "name", "username", "email"), optional=("phone", "website")
)
POSTS = Endpoint("/posts", ("id", "user_id", "title", "body"))
COMMENTS = Endpoint("/comments", ("id", "post_id", "name", "email", "body"))
ENDPOINTS = (USERS, POSTS, COMMENTS)

# Integer columns and their accepted JSON keys, in order of precedence. All other columns are strings.
_INTEGER_FIELD_ALIASES = {
    "id": ("id",),
    "user_id": ("userId", "user_id"),
    "post_id": ("postId", "post_id"),
}


def select_final_responses(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return one row per request with its ``outcome``, ``attempts``, ``received_at`` and ``elements``.

    Uses the first HTTP 200 response within the retry limit. The outcome is 'ok' if its body is a
    JSON array, 'no_array' for any other body, and 'failed' if there is no such response.
    """
    successful_attempt = f"if(http_status = 200 AND attempt >= 1 AND attempt <= {policy.attempts}, attempt, NULL)"
    requests_df = responses.groupBy("request_id", "endpoint").agg(
        F.expr(
            f"min_by(struct(attempt, received_at, body), {successful_attempt}) AS answer"
        )
    )
    return with_columns_no_pushdown(
        requests_df, {"elements": json_values.split_json_array("answer.body")}
    ).selectExpr(
        "request_id",
        "endpoint",
        "CASE WHEN answer IS NULL THEN 'failed' WHEN elements IS NULL THEN 'no_array' ELSE 'ok' END AS outcome",
        f"coalesce(answer.attempt, {policy.attempts}) AS attempts",
        "answer.received_at",
        "elements",
    )


def get_request_outcomes(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return each request's outcome, attempts, record count and total backoff in seconds under the retry policy."""
    return select_final_responses(responses, policy).selectExpr(
        "request_id",
        "endpoint",
        "outcome",
        "attempts",
        f"int({policy.delay_seconds} * attempts * (attempts - 1) / 2) AS waited_seconds",
        "bigint(coalesce(array_size(elements), 0)) AS records",
    )


def explode_response_records(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return one row per ``record``, numbered from 1 per request. Requests with no records get a null ``record_no``."""
    requests_df = select_final_responses(responses, policy)
    request_cols = [name for name in requests_df.columns if name != "elements"]
    exploded_df = requests_df.selectExpr(
        *request_cols, "posexplode_outer(elements) AS (place, record)"
    )
    return exploded_df.selectExpr(*request_cols, "place + 1 AS record_no", "record")


def get_tagged_records(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return every ``record`` as unvalidated JSON text, tagged with its request and endpoint."""
    records = explode_response_records(responses, policy).filter(
        "record_no IS NOT NULL"
    )
    return records.select(
        "request_id",
        "endpoint",
        "record_no",
        json_values.minify_json("record").alias("record"),
    )


def validate_records(
    records: DataFrame, endpoints: Sequence[Endpoint] = ENDPOINTS
) -> DataFrame:
    """Replace ``record`` with the endpoints' typed columns and a ``failed`` column.

    ``failed`` lists the fields that are missing or have the wrong JSON type. For unknown endpoints, any object passes
    and other elements fail as 'no_object'. Invalid records and those from unknown endpoints keep their JSON in ``raw``.
    """
    columns = list(
        dict.fromkeys(name for endpoint in endpoints for name in endpoint.columns)
    )
    raw_cols = {
        f"_{name}": json_values.member(
            F.col("members"), *_INTEGER_FIELD_ALIASES.get(name, [name])
        )
        for name in columns
    }
    parsers = dict.fromkeys(_INTEGER_FIELD_ALIASES, json_values.json_integer)
    typed_cols = {
        name: parsers.get(name, json_values.json_string)(f"_{name}") for name in columns
    }
    parsed_df = with_columns_no_pushdown(
        records, {"members": json_values.members("record")}
    )
    typed_df = with_columns_no_pushdown(
        with_columns_no_pushdown(parsed_df, raw_cols), typed_cols
    )

    failures = (
        _when_endpoint(endpoint, failed_rules(_build_validation_rules(endpoint)))
        for endpoint in endpoints
    )
    validated_df = typed_df.withColumn(
        "failed",
        F.coalesce(*failures, F.when(~json_values.is_object("record"), "no_object")),
    )
    raw_json = F.when(
        ~F.col("failed").eqNullSafe(""), json_values.minify_json("record")
    )
    return (
        validated_df.withColumn("raw", raw_json)
        .fillna({"failed": ""})
        .drop("record", "members", *raw_cols)
    )


def get_endpoint_records(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one endpoint's records with their validation results."""
    records = explode_response_records(
        responses.filter(F.col("endpoint") == endpoint.path)
    ).filter("record_no IS NOT NULL")
    return validate_records(records, [endpoint]).drop("endpoint", "outcome", "attempts")


def export_line() -> Column:
    """Serialize a validated record as JSON, using the typed columns for known endpoints and ``raw`` otherwise."""
    json_options = {"ignoreNullFields": "false"}
    typed_json = (
        _when_endpoint(endpoint, F.to_json(F.struct(*endpoint.columns), json_options))
        for endpoint in ENDPOINTS
    )
    return F.coalesce(*typed_json, "raw")


def _when_endpoint(endpoint: Endpoint, value: Column) -> Column:
    return F.when(F.col("endpoint") == endpoint.path, value)


def _build_validation_rules(endpoint: Endpoint) -> dict[str, str]:
    return {name: f"{name} IS NOT NULL" for name in endpoint.required} | {
        name: f"{name} IS NOT NULL OR _{name} IS NULL OR _{name} = 'null'"
        for name in endpoint.optional
    }
