"""Test consecutive scheduled runs over a drop folder and recorded API responses, using synthetic data."""

import json
from datetime import datetime, timedelta
from functools import partial

import pytest

from tests.support.comparing import collect_rows
from tests.support.stores import read_exports
from tests.support.tables import parse_feed_rows, frame
from tillhouse.cli import main
from tillhouse.model import schemas
from tillhouse.model.feeds import ORDERS
from tillhouse.plans import api_ingest, csv_ingest, scheduled
from tillhouse.plans.extraction import Extraction, Sources
from tillhouse.sinks.store import TableStore
from tillhouse.sources.drops import FolderFileSource

DAY_ONE = datetime(2026, 1, 1)
FILES = {
    "customers.csv": "CustomerID,FirstName,LastName,Email,Phone,City,Country\n1,Ana,Ruiz,,,Lima,Peru",
    "products.csv": "ProductID,ProductName,Category,Price,Stock\n7,Saw,Tools,10,1",
    "orders.csv": "OrderID,CustomerID,OrderDate,Status\n1,1,2026-01-01,Pending",
    "order_details.csv": "OrderID,ProductID,Quantity,TotalPrice\n1,7,2,20",
    "more_order_details.csv": "OrderID,ProductID,Quantity,TotalPrice\n1,7,1,9.50",
}
# Contents of a .crc file with a mismatched checksum, which makes reading the corresponding data file fail.
CORRUPT_CHECKSUM = b"crc\0\0\0\2\0" + bytes(4)


def answers(spark, bodies):
    comment = {"id": 1, "postId": 1, "name": "", "email": ""}
    rows = [
        (
            request_id,
            "/comments",
            1,
            200,
            DAY_ONE,
            json.dumps([comment | {"body": body}]),
        )
        for request_id, body in bodies.items()
    ]
    return frame(spark, schemas.API_RESPONSES, rows * len(rows))


@pytest.fixture
def drop(tmp_path):
    (tmp_path / "drop").mkdir()
    for name, text in FILES.items():
        (tmp_path / "drop" / name).write_text(text)
    return tmp_path / "drop"


def test_scheduled_loads_are_incremental_and_atomic(spark, store, drop, monkeypatch):
    def run_load(day_offset, bodies, *tables):
        sources = scheduled.ScheduledSources(
            FolderFileSource(spark, [str(drop)]), partial(answers, spark, bodies)
        )
        log = collect_rows(
            scheduled.run_scheduled_load(
                store, sources, DAY_ONE + timedelta(day_offset)
            )
        )
        return [
            count
            for table in tables
            for run_no, name, count, _ in log
            if (run_no, name) == (log[-1][0], table)
        ]

    def raise_disk_full(*_):
        raise OSError("disk full")

    assert run_load(
        0, {1: "a"}, "fact_sales", "store_order_lines", "staging", "comments"
    ) == [2, 1, 5, 1]
    listing = store.published().listing()
    exports = read_exports(store)
    assert {file.suffix for file in exports} == {".json"}
    run_load(0, {1: "a"})
    assert (store.published().listing(), read_exports(store)) == (listing, exports)

    (drop / "customers_moved.csv").write_text(
        FILES["customers.csv"].replace("Lima", "Cusco")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(scheduled, "_log_entries", raise_disk_full)
        run_load(30, {1: "a", 2: "b"})
    assert (store.published().listing(), read_exports(store)) == (listing, exports)

    tables = ("fact_sales", "dim_customer_history", "staging", "comments", "api_export")
    assert run_load(30, {1: "a", 2: "b"}, *tables) == [2, 2, 6, 2, 1]
    assert run_load(31, {1: "a", 2: "b"}, *tables) == [2, 2, 1, 1, 1]
    assert collect_rows(store.read("dim_customer"), "city") == [("CUSCO",)]


def test_changed_file_is_reported_and_unreadable_file_is_retried(spark, store, drop):
    def ingest():
        with store.run() as run:
            routed_df = csv_ingest.take_new_files(
                run, FolderFileSource(spark, [str(drop)]), run.number + 1, DAY_ONE
            )
        return routed_df and [
            name
            for (name,) in collect_rows(routed_df.filter("record_no > 0"), "file_name")
        ]

    (drop / ".orders.csv.crc").write_bytes(CORRUPT_CHECKSUM)
    (drop / "late_orders.csv").write_text("")
    assert ingest() == sorted(FILES.keys() - {"orders.csv"})
    assert ingest() is None and store.published().number == 1

    # Move the corrupt checksum to an already ingested file, so that any attempt to reread it fails.
    (drop / ".orders.csv.crc").rename(drop / ".customers.csv.crc")
    (drop / "late_orders.csv").write_text(FILES["orders.csv"])
    (drop / "products.csv").write_text(FILES["products.csv"] + "\n8,Axe,Tools,5,1")
    assert ingest() == ["late_orders.csv", "orders.csv"] and ingest() is None
    assert collect_rows(
        csv_ingest.FILE_LEDGER.entries(store.published()).filter("state <> 'taken'"),
        "file_name",
        "state",
    ) == [
        ("late_orders.csv", "empty"),
        ("orders.csv", "unreadable"),
        ("products.csv", "changed"),
    ]


def test_new_responses_for_ingested_batch_are_reported_and_deferred_to_next_batch(
    spark, store, caplog
):
    def extract(batch_numbers, bodies):
        rows = [
            row
            for batch_no in batch_numbers
            for row in parse_feed_rows(
                ORDERS, batch_no, "2026-01-01", "1,1,2026-01-01,a"
            )
        ]
        feeds = {ORDERS: partial(frame, spark, ORDERS.raw_schema, rows)}
        with store.run() as run:
            Extraction(
                run,
                run,
                Sources(feeds, api_responses=partial(answers, spark, bodies)),
                DAY_ONE,
            ).extract()
        return collect_rows(run.read("staging_comments"), "batch_no", "body")

    assert extract([1], {1: "a"}) == extract([1], {1: "a", 2: "b"}) == [(1, "a")]
    assert "lists them as 'waiting'" in caplog.text
    assert extract([1, 2], {1: "edited", 2: "b"}) == [(1, "a"), (2, "b")]
    assert collect_rows(
        api_ingest.REQUEST_LEDGER.entries(store.published()),
        "request_id",
        "state",
        "batch_no",
    ) == [
        (1, "changed", None),
        (1, "taken", 1),
        (2, "taken", 2),
        (2, "waiting", None),
    ]


def test_cli_start_runs_scheduled_load(spark, drop, tmp_path):
    settings = {"output_dir": str(tmp_path / "out"), "csv_folders": [str(drop)]}
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    main(["start", str(tmp_path / "settings.json")])
    assert collect_rows(
        TableStore(spark, settings["output_dir"]).read("fact_billing"), "billed_total"
    ) == [(29.5,)]
