"""Tests for fetching and validating API records. The service and its responses are mocked; no socket is opened."""

import io
import json
import time
import urllib.error
import urllib.request
import urllib.response
from contextlib import nullcontext
from datetime import datetime
from types import SimpleNamespace

import pytest

from tests.support.comparing import collect_rows
from tests.support.tables import frame
from tillhouse.model.schemas import API_RESPONSES
from tillhouse.plans.api_ingest import ingest_records, read_responses
from tillhouse.sources import api, http


def create_responses_df(spark, **bodies):
    rows = [
        (n, f"/{name}", 1, 200, datetime(2026, 1, 1), body)
        for n, (name, body) in enumerate(bodies.items())
    ]
    return frame(spark, API_RESPONSES, rows)


def test_failures_are_retried_with_backoff_and_fetch_is_not_recomputed(spark, tmp_path):
    wait_log = tmp_path / "waits"

    def fake_transport(request, attempt, timeout):
        assert (
            timeout == 30
            and request["url"] == f"https://api.example.com{request['endpoint']}"
        )
        if request["endpoint"] == "/down" or (request["endpoint"], attempt) == (
            "/flaky",
            1,
        ):
            raise ConnectionError
        if (request["endpoint"], attempt) == ("/flaky", 2):
            return 503, "[0]"
        return 200, "{}" if request["endpoint"] == "/object" else '[{"id": 1}, null]'

    def record_wait(seconds):
        with wait_log.open("a") as log_file:
            log_file.write(f"{seconds}\n")

    requests = http.build_endpoint_requests(
        spark, "https://api.example.com/", ["/fine", "/flaky", "/down", "/object"]
    )
    responses = http.fetch(requests, transport=fake_transport, wait=record_wait)
    assert collect_rows(api.get_request_outcomes(responses)) == [
        (1, "/fine", "ok", 1, 0, 2),
        (2, "/flaky", "ok", 3, 6, 2),
        (3, "/down", "failed", 3, 6, 0),
        (4, "/object", "no_array", 1, 0, 0),
    ]
    assert collect_rows(api.get_tagged_records(responses).filter("request_id = 2")) == [
        (2, "/flaky", 1, '{"id":1}'),
        (2, "/flaky", 2, "null"),
    ]
    assert sorted(wait_log.read_text().split()) == ["2", "2", "4", "4"]


def test_requests_within_a_task_run_concurrently(spark, tmp_path):
    def fake_transport(request, attempt, timeout):
        (tmp_path / str(request["request_id"])).touch()
        deadline = time.monotonic() + timeout
        while len(list(tmp_path.iterdir())) < 4 and time.monotonic() < deadline:
            time.sleep(0.01)
        return 200, str(len(list(tmp_path.iterdir())))

    requests = http.build_endpoint_requests(
        spark, "https://api.example.com", ["/a", "/b", "/c", "/d"]
    )
    assert (
        collect_rows(http.fetch(requests, transport=fake_transport, tasks=1), "body")
        == [("4",)] * 4
    )


@pytest.mark.parametrize(
    ("status", "expected"), [(200, (200, '["ñ"]')), (429, (429, None))]
)
def test_http_get_returns_status_and_body(monkeypatch, status, expected):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), timeout) == ("GET", 30)
        if status != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "refused", {}, io.BytesIO()
            )
        return urllib.response.addinfourl(
            io.BytesIO('["ñ"]'.encode()), {}, request.full_url, status
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http.http_get({"url": "https://api.example.com/users"}, 1, 30) == expected


def test_http_get_times_out_on_endless_response(monkeypatch):
    endless_response = SimpleNamespace(read1=lambda size: b" ")
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, timeout: nullcontext(endless_response),
    )
    with pytest.raises(TimeoutError):
        http.http_get({"url": "https://api.example.com/users"}, 1, 0.05)


def test_null_in_preferred_field_does_not_fall_back_to_alias(spark):
    posts = '[{"id": 1, "userId": null, "user_id": 2, "title": "", "body": ""}, {"ID": 1, "user_id": "2", "title": 5}]'
    records_df = api.get_endpoint_records(
        create_responses_df(spark, posts=posts), api.POSTS
    )
    assert collect_rows(records_df, "record_no", "user_id", "failed") == [
        (1, None, "user_id"),
        (2, 2, "id,title,body"),
    ]


def test_duplicate_json_key_does_not_affect_other_records(spark):
    posts = """[{"id": 1, "id": 2, "userId": 3, "title": "", "body": ""}, 7,
                {"id": 4, "userId": 5, "title": "", "body": ""}]"""
    records_df = api.get_endpoint_records(
        create_responses_df(spark, posts=posts), api.POSTS
    )
    assert collect_rows(records_df, "record_no", "id", "failed") == [
        (1, 2, ""),
        (2, None, "id,user_id,title,body"),
        (3, 4, ""),
    ]


def test_oversized_or_double_encoded_elements_are_validated_independently(spark):
    template = (
        '{"id": 1, "name": "", "username": "", "e\\u006dail": "a\\"@example.com"%s}'
    )
    deeply_nested = "[" * 5000 + '{"id": "]"}' + "]" * 5000
    extras = [
        "",
        f', "big": {"9" * 1100}',
        f', "deep": {deeply_nested}',
        f', "{"n" * 60_000}": 0',
    ]
    elements = [
        template % extra for extra in [*extras, ', "address": {"id": 2, "id": 3}']
    ] + [json.dumps(template % "")]
    records_df = api.get_endpoint_records(
        create_responses_df(spark, users=f"[{', '.join(elements)}]"), api.USERS
    )
    expected = [(n, 1, 'a"@example.com', "") for n in range(1, 6)] + [
        (6, None, None, "id,name,username,email")
    ]
    assert collect_rows(records_df, "record_no", "id", "email", "failed") == expected
