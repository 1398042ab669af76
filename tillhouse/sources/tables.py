"""Read input tables, stored as ``<name>.parquet`` (a single file or a folder of files) in a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.files import FileEntry, HadoopFileSystem, literally
from tillhouse.model.feeds import FEEDS, Feed
from tillhouse.model.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> list[FileEntry]:
    """List an input table's data files, oldest first. The list is empty if the path has subfolders or is a glob."""
    fs = HadoopFileSystem(spark, data_dir)
    path = table_path(data_dir, name)
    entries = fs.entries(path) if fs.exists(path) else []
    if any(entry.is_folder for entry in entries):
        return []
    return [
        entry
        for entry in entries
        if not entry.path.rpartition("/")[2].startswith(("_", "."))
    ]


def read_table_files(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read a subset of the files returned by ``list_table_files``."""
    schema = INPUT_TABLES[name]
    return (
        spark.read.schema(schema).parquet(*map(literally, paths))
        if paths
        else create_empty_df(spark, schema)
    )


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, data_dir, feed.name) for feed in feeds}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source rejects a single-file path, but accepts a glob that matches either a file or a folder.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS nothing) LIMIT 0"
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, using Arrow to avoid a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
