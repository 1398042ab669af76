from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import collect_rows
from tillhouse.execution import (
    run_concurrently,
    materialize,
    materialize_and_clean_up,
    get_checkpoint_dir,
)
from tillhouse.sinks.housekeeping import delete_own_unused_folders, find_unused_folders
from tillhouse.sinks.store import TableStore


def create_range_df(spark, *bounds):
    return spark.range(*bounds).selectExpr("id", "int(id % 3) AS part")


def test_writes_are_visible_to_readers_only_after_commit(spark, store):
    with store.run() as run:
        run.append("a", create_range_df(spark, 2))
        assert run.read("a").count() == 2
        assert store.read("a", "id bigint").count() == 0
    assert TableStore(spark, store.root).read("a").count() == 2


def test_failed_run_leaves_store_unchanged(spark, store):
    with store.run() as run:
        run.append("a", create_range_df(spark, 2))
    initial_listing = store.published().listing()
    with pytest.raises(Exception, match="disk full"), store.run() as run:
        run.replace("a", create_range_df(spark, 5))
        run.state["done"] = True
        run.append(
            "b",
            spark.range(1).select(F.raise_error("disk full").cast("int").alias("id")),
        )
    assert store.published().listing() == initial_listing


def test_snapshot_is_isolated_from_later_runs(spark, store):
    with store.run() as run:
        run.append("a", create_range_df(spark, 2))
    snapshot = store.published()
    with store.run() as run:
        run.replace("a", run.read("a").filter("id = 1"))
    assert (snapshot.read("a").count(), store.read("a").count()) == (2, 1)


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.run() as slow_run:
        with store.run() as quick_run:
            quick_run.state["writer"] = "quick"
        slow_run.state["writer"] = "slow"
    assert store.published().state == {"writer": "quick"}


def test_partition_overwrite_preserves_other_partitions(spark, store):
    with store.run() as run:
        initial_files = set(
            run.append("a", create_range_df(spark, 6), "part").inputFiles()
        )
        run.drop_partitions("a", [1])
        run.append("a", create_range_df(spark, 10, 11), "part")
    assert collect_rows(store.read("a")) == [(0, 0), (2, 2), (3, 0), (5, 2), (10, 1)]
    assert initial_files & set(store.read("a").inputFiles()) == {
        file for file in initial_files if "part=1" not in file
    }


def test_append_split_writes_multiple_tables_in_one_pass(spark, store):
    with store.run() as run:
        columns_by_table = {"low": ["id"], "high": ["part", "id"], "none": ["id"]}
        run.append_split(
            create_range_df(spark, 4),
            F.expr("if(id < 3, 'low', 'high')"),
            columns_by_table,
            "part",
        )
    assert [collect_rows(store.read(name)) for name in columns_by_table] == [
        [(0,), (1,), (2,)],
        [(0, 3)],
        [],
    ]


def test_cleanup_deletes_only_folders_written_by_current_job(spark, store):
    with TableStore(spark, store.root).run() as other_run:
        other_job_files = other_run.append("a", create_range_df(spark, 3)).inputFiles()
    for _ in range(2):
        with store.run() as run:
            run.replace("a", create_range_df(spark, 3))
    assert len(delete_own_unused_folders(store)) == 1 and store.read("a").count() == 3
    assert [folder in other_job_files[0] for folder in find_unused_folders(store)] == [
        True
    ]


def test_intermediate_files_are_deleted_after_materialization(spark):
    def build():
        intermediate_dfs.extend(
            run_concurrently(spark, lambda: materialize(spark.range(3)))
        )
        return intermediate_dfs[0]

    intermediate_dfs = []
    assert materialize_and_clean_up(spark, build).count() == 3
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_schema_mismatch_and_missing_table_raise_descriptive_errors(spark, store):
    with pytest.raises(ValueError, match="has the columns"), store.run() as run:
        run.append("a", create_range_df(spark, 1))
        run.append("a", spark.range(1))
    with pytest.raises(LookupError, match="no table a"):
        store.read("a")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert all(
        str(checkpoint_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_raises_after_other_steps_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
