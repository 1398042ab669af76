"""Helpers for materializing intermediate results to shared storage and running Spark actions concurrently."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.files import HadoopFileSystem

SCRATCH_NAME = "tillhouse"
# Parquet v2 pages delta-encode ids, keys and timestamps, which works well for tables sorted by those columns.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": "65536",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_roots: dict[str, str] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the session names it in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the current scope or the application ends."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_roots:
        _scratch_roots[checkpoint_dir] = HadoopFileSystem(
            spark, checkpoint_dir
        ).create_temporary_folder(checkpoint_dir, SCRATCH_NAME)
    return f"{_current_scope.get() or _scratch_roots[checkpoint_dir]}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch files created inside the block on exit. They must not be read afterwards."""
    scope_dir = new_scratch_path(spark, "scope")
    with HadoopFileSystem(spark, scope_dir).own_folder(scope_dir):
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as that action finishes.

    Otherwise they remain until the next garbage collection, so a multi-step job needs disk space for all of them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(
    df: DataFrame, reader_session: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, using ``reader_session`` if given.

    Unlike cached blocks, the files survive executor loss. They also allow column pruning downstream and
    give Spark an accurate size for broadcast decisions. Use ``compact`` only for full records: a narrow
    table of ids would compress so well that its file size would underestimate the cost of a broadcast.
    """
    spark = reader_session or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, compact: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it along with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df, compact=compact), observation.get


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it materialized."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to Spark concurrently and return their results in order.

    If a step fails, its error is raised only after the others finish, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
