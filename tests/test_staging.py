from datetime import datetime, timedelta

import pytest

from tests.support.comparing import collect_rows
from tests.support.tables import parse_feed_rows, frame
from tillhouse.model.feeds import ORDERS
from tillhouse.quality.validation import validate_rows, write_validation_results
from tillhouse.warehouse import staging
from tillhouse.warehouse.deliveries import BatchConflictError

FIRST_BATCH = parse_feed_rows(
    ORDERS,
    1,
    "2024-03-01",
    "1,1,2024-01-06, Pending\n1,1,2024-01-06, Pending\nx,1,2024-01-06",
)
SECOND_BATCH = parse_feed_rows(
    ORDERS, 2, "2024-03-02", f"2,1,never,\n3,1,never,{'s' * 51}"
)
LATE_ARRIVING_ROWS = [
    {**SECOND_BATCH[0], "load_id": 299, "loaded_at": datetime(2024, 1, 1)}
]


@pytest.fixture
def stage(spark, store):
    def stage_rows(rows):
        with store.run() as run:
            return staging.stage_feed(
                run, ORDERS, frame(spark, ORDERS.raw_schema, rows)
            )

    return stage_rows


def get_staged_ids(store):
    return [
        load_id
        for (load_id,) in collect_rows(
            staging.read_staging(store.published(), ORDERS.name), "load_id"
        )
    ]


def test_validation_writes_and_counts_valid_and_invalid_rows_ignoring_length_limits(
    spark, store
):
    with store.run() as run:
        write_validation_results(
            run,
            "orders",
            validate_rows(
                frame(spark, ORDERS.raw_schema, FIRST_BATCH + SECOND_BATCH), ORDERS
            ),
        )
    assert store.published().state["validation_counts"] == {
        "orders": {"valid": 4, "invalid": 1}
    }
    assert collect_rows(store.read("rejected_orders"), "order_id", "raw.order_id") == [
        (None, "x")
    ]


def test_rows_are_staged_unmodified_or_quarantined_with_raw_values(store, stage):
    assert stage(FIRST_BATCH + SECOND_BATCH) == [1, 2]
    staged_df = staging.read_staging(store.published(), ORDERS.name)
    assert collect_rows(staged_df, "order_id", "status", "source", "processed") == [
        (1, " Pending", "CSV", False),
        (1, " Pending", "CSV", False),
        (2, "", "CSV", False),
    ]
    assert collect_rows(
        store.read("quarantine_order_feed"), "raw.order_id", "failed", "too_long"
    ) == [
        ("3", "", "status"),
        ("x", "order_id,status", ""),
    ]


def test_staging_is_idempotent_and_append_only(store, stage):
    stage(FIRST_BATCH)
    initial_files = set(store.read("staging_order_feed").inputFiles())
    assert (stage(FIRST_BATCH + SECOND_BATCH), stage(SECOND_BATCH)) == ([2], [])
    assert get_staged_ids(store) == [100, 101, 200]
    assert initial_files < set(store.read("staging_order_feed").inputFiles())
    assert store.published().number == 2


def test_new_row_in_already_staged_batch_raises_conflict(store, stage):
    stage(FIRST_BATCH + SECOND_BATCH)
    with pytest.raises(
        BatchConflictError,
        match="Batch 2 of order_feed was taken in before and now has 1 further",
    ):
        stage(FIRST_BATCH + SECOND_BATCH + LATE_ARRIVING_ROWS)
    assert store.published().number == 1


def test_purge_removes_only_processed_rows_older_than_thirty_days(store, stage):
    def purge(now):
        with store.run() as run:
            return staging.purge(run, now)[ORDERS.name]

    stage(FIRST_BATCH + SECOND_BATCH + LATE_ARRIVING_ROWS)
    assert purge(datetime(2030, 1, 1)) == 0
    with store.run() as run:
        staging.mark_processed(run, [2])
    assert collect_rows(
        staging.read_pending_rows(store.published(), ORDERS), "load_id"
    ) == [(100,), (101,)]

    retention_boundary = datetime(2024, 4, 1)
    assert (purge(retention_boundary), purge(retention_boundary)) == (1, 0)
    assert get_staged_ids(store) == [100, 101, 200]
    assert purge(retention_boundary + timedelta(seconds=1)) == 1
    assert stage(SECOND_BATCH) == []
    assert get_staged_ids(store) == [100, 101]
