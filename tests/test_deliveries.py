"""Tests for successive deliveries and retries into one output directory. Files and API responses are synthetic."""

import json
from datetime import datetime
from functools import partial

import pytest

from tests.support.comparing import collect_rows
from tests.support.tables import write_tables
from tillhouse.catalogue import get_all_jobs
from tillhouse.plans.intake import delivery_report, ingest_delivery
from tillhouse.sinks.store import Run, TableStore
from tillhouse.sources.csv_folders import read_pieces
from tillhouse.sources.tables import read_table
from tillhouse.warehouse import staging
from tillhouse.warehouse.deliveries import BatchConflictError

NOW = datetime(2027, 1, 1)
STAGES = {
    "csv_ingest": ("csv_order", "status"),
    "csv_route_and_stage": ("csv_order", "status"),
    "api_ingest": ("comments", "body"),
    "stage_api_comments": ("comments", "body"),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """Return the input directories of two deliveries that differ only in order status and comment body."""

    def write_delivery(label):
        orders = (
            f"OrderID,CustomerID,OrderDate,Status\n1,1,2026-01-01,{label}\n".encode()
        )
        comments = json.dumps(
            [{"id": 1, "postId": 1, "name": "", "email": "", "body": label}]
        )
        files = [(1, "branch", "orders.csv", NOW, orders)]
        responses = [(1, "/comments", 1, 200, NOW, comments)]
        return write_tables(
            tmp_path_factory.mktemp(label), csv_files=files, api_responses=responses
        )

    return write_delivery("first"), write_delivery("second")


@pytest.mark.parametrize("name", STAGES)
def test_new_delivery_appends_retry_is_idempotent_and_batch_conflict_raises(
    spark, folders, tmp_path, name
):
    job, (record_type, column) = (
        partial(get_all_jobs()[name], spark, output_dir=str(tmp_path)),
        STAGES[name],
    )
    job(folders[0])
    assert collect_rows(job(folders[1])) == collect_rows(job(folders[1], batch_no=2))
    with pytest.raises(BatchConflictError, match="Batch 1"):
        job(folders[1], batch_no=1)

    snapshot = TableStore(spark, str(tmp_path)).published()
    assert collect_rows(
        staging.read_staging(snapshot, record_type), "batch_no", column
    ) == [(1, "first"), (2, "second")]
    assert staging.get_pending_batches(snapshot, [record_type]) == [1, 2]


def test_ingest_skips_unreadable_source_but_aborts_on_write_failure(
    spark, store, folders, tmp_path, monkeypatch
):
    def raise_disk_full(*args, **kwargs):
        raise OSError("disk full")

    def get_export_counts():
        return collect_rows(
            delivery_report(store.published(), [1]).filter("rows_staged > 0"),
            "target",
            "rows_exported",
        )

    read_files = partial(read_pieces, spark, folders[0])
    read_responses = partial(read_table, spark, folders[0], "api_responses")
    assert (
        ingest_delivery(
            store, partial(read_files, str(tmp_path / "missing")), read_responses
        )
        == 1
    )
    assert collect_rows(store.read("source_failures"), "source") == [
        ("csv_files",)
    ] and get_export_counts() == [("comments", 1)]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Run, "append_split", raise_disk_full)
        ingest_delivery(store, read_files, read_responses, batch_no=1)
    assert store.published().number == 1
    ingest_delivery(store, read_files, read_responses, batch_no=1)
    assert get_export_counts() == [("comments", 1), ("order", 1)]
