"""A Parquet table store with atomic multi-table commits.

Data files are never overwritten. A run writes to new folders and then commits a small JSON manifest that
lists the folders of every table, along with metadata such as the batches already loaded::

    <root>/data/_write=<id>/_table=<name>/[<column>=<value>/]part-*.parquet
    <root>/published/00000007.json

Readers only need the highest-numbered manifest. An interrupted run leaves only unreferenced folders,
so it is always safe to retry. A store supports a single writer at a time.

Files that external tools read at a fixed path are staged as drafts and moved into place only after the commit.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import COMPACT_PARQUET_OPTIONS, new_scratch_path
from tillhouse.files import HadoopFileSystem
from tillhouse.operators.unions import union_all
from tillhouse.sinks.installing import DRAFTS, InstallSpec, complete_installs
from tillhouse.sources.tables import create_empty_df


class TableStore:
    """A table store at ``root``, or a temporary store scoped to the application if ``root`` is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "store")
        self.files = HadoopFileSystem(spark, self.root)
        self.own_writes: set[str] = set()

    def published(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        return self.published().read(name, schema)

    @contextmanager
    def run(self) -> Iterator[Run]:
        """Open a transaction whose changes are committed atomically if the block exits without an error.

        First completes any installs that the previous run committed but did not finish.
        """
        run = Run(self)
        complete_installs(self.files, self.root, run.installs, run.number)
        run.installs = {}
        initial_manifest = run.listing()
        try:
            yield run
        except BaseException:
            run.clear_drafts()
            raise
        if run.listing() != initial_manifest:
            self.files.create_text(
                f"{self.root}/published/{run.number + 1:08d}.json", run.listing()
            )
            complete_installs(self.files, self.root, run.installs, run.number + 1)
        run.clear_drafts()


class Snapshot:
    """A consistent view of all tables and the ``state`` committed with them."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark
        manifest_dir = f"{store.root}/published"
        latest = max(
            (
                name
                for name in store.files.names_in(manifest_dir)
                if name.endswith(".json")
            ),
            default=None,
        )
        manifest = (
            json.loads(store.files.read_text(f"{manifest_dir}/{latest}"))
            if latest
            else {}
        )
        self.number = int(latest.removesuffix(".json")) if latest else 0
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.state: dict[str, Any] = manifest.get("state", {})
        self.installs: dict[str, InstallSpec] = manifest.get("installs", {})

    def listing(self) -> str:
        """Serialize this snapshot as a JSON manifest."""
        manifest = {
            "tables": self.tables,
            "state": self.state,
            "installs": self.installs,
        }
        return json.dumps(manifest, indent=1, sort_keys=True)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. If it does not exist, return an empty DataFrame with ``schema``, or raise if none is given."""
        if name not in self.tables:
            if schema is None:
                raise LookupError(
                    f"{self.store.root} has no table {name}; it has: {', '.join(self.tables) or 'none'}"
                )
            return create_empty_df(self.spark, schema)
        table = self.tables[name]
        if "adopted" not in table:
            return self._scan(table["columns"], table["folders"])
        external_df = self.spark.read.schema(_to_schema_ddl(table["columns"])).parquet(
            table["adopted"]
        )
        return (
            external_df.unionByName(self._scan(table["columns"], table["folders"]))
            if table["folders"]
            else external_df
        )

    def read_folders(
        self,
        name: str,
        folders: Collection[str],
        hidden: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the given folders of a table without opening or listing any other files.

        ``hidden`` maps additional columns stored in those folders to their data types.
        """
        return self._scan(
            [*self.tables[name]["columns"], *(hidden or {}).items()], sorted(folders)
        )

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def folders(
        self, name: str, partitions: Collection[int | bool] | None = None
    ) -> list[str]:
        """Return a table's folders relative to ``<root>/data``, optionally filtered to ``partitions``."""
        folders = self.tables.get(name, {}).get("folders", [])
        partition_values = set(map(json.dumps, partitions or ()))
        return [
            folder
            for folder in folders
            if partitions is None or _parse_partition_value(folder) in partition_values
        ]

    def write_count(self, name: str) -> int:
        """Return the number of writes that make up a table. Adopted external files count as one write."""
        write_dirs = {folder.partition("/")[0] for folder in self.folders(name)}
        return len(write_dirs) + ("adopted" in self.tables.get(name, {}))

    def partitions(self, name: str) -> set[str]:
        """Return the partition values of a partitioned table as strings."""
        return {_parse_partition_value(folder) for folder in self.folders(name)}

    def _scan(
        self, columns: Sequence[Sequence[str]], folders: Sequence[str]
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, _to_schema_ddl(columns))
        base_path = f"{self.store.root}/data"
        paths_by_layout = {}
        for folder in folders:
            paths_by_layout.setdefault(
                folder.rpartition("/")[2].partition("=")[0], []
            ).append(f"{base_path}/{folder}")
        reader = self.spark.read.schema(_to_schema_ddl(columns)).option(
            "basePath", base_path
        )
        return union_all(
            reader.parquet(*paths).selectExpr(*dict(columns))
            for paths in paths_by_layout.values()
        )


class Run(Snapshot):
    """An open transaction. Reads include its uncommitted changes."""

    def __init__(self, store: TableStore):
        super().__init__(store)
        self._lock = Lock()
        self._drafts: list[str] = []

    def new_draft(self) -> str:
        """Return a unique staging path, relative to the store root, for an ``installs`` entry."""
        draft = f"{DRAFTS}/{uuid4().hex}"
        self._drafts.append(draft)
        return draft

    def clear_drafts(self) -> None:
        """Delete any remaining drafts created by this run."""
        for draft in self._drafts:
            self.store.files.remove_own(f"{self.store.root}/{draft}")

    def adopt(self, name: str, path: str, schema: str) -> None:
        """Register external Parquet files as a table without copying them. Missing columns are read as null."""
        columns = create_empty_df(self.spark, schema).dtypes
        self.tables[name] = {
            "columns": columns,
            "folders": [],
            "adopted": HadoopFileSystem(self.spark, path).absolute(path),
        }

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        sort_by: str | None = None,
        hidden: Collection[str] = (),
    ) -> DataFrame:
        """Append rows to a table and return them, read back from the new files.

        ``hidden`` columns are stored but excluded from the table schema, as is a ``partition_by`` column whose name
        starts with ``_``. Each file is sorted by ``sort_by`` to enable data skipping for range filters on that column.
        """
        write_dir = self._write(
            rows, f"_table={name}", [partition_by] if partition_by else [], sort_by
        )
        excluded_cols = (
            [*hidden, partition_by]
            if partition_by and partition_by.startswith("_")
            else hidden
        )
        columns = [column for column in rows.dtypes if column[0] not in excluded_cols]
        return self._add(name, columns, f"{write_dir}/_table={name}", partition_by)

    def append_split(
        self,
        rows: DataFrame,
        table: Column,
        columns: Mapping[str, Sequence[str]],
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> list[DataFrame]:
        """Route each row to the table named by ``table`` in a single pass. ``columns`` lists each table's columns.

        Returns the rows appended to each table, in the order of ``columns``.
        """
        partition_cols = ["_table", partition_by] if partition_by else ["_table"]
        write_dir = self._write(
            rows.withColumn("_table", table), "", partition_cols, sort_by
        )
        dtypes = dict(rows.dtypes)
        return [
            self._add(
                name,
                [(column, dtypes[column]) for column in col_names],
                f"{write_dir}/_table={name}",
                partition_by,
            )
            for name, col_names in columns.items()
        ]

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``rows``, which may be derived from its current contents."""
        self.drop(name)
        return self.append(name, rows, partition_by, sort_by)

    def replace_batch(self, name: str, rows: DataFrame, batch_no: int) -> DataFrame:
        """Overwrite the partition for ``batch_no`` with ``rows``, making batch writes idempotent."""
        self.drop_partitions(name, [batch_no])
        return self.append(
            name, rows.withColumn("batch_no", F.lit(batch_no)), "batch_no"
        )

    def drop(self, name: str) -> None:
        self.tables.pop(name, None)

    def discard(self, name: str) -> None:
        """Drop a temporary table written by this run and delete its files immediately."""
        for write_dir in self.store.own_writes & {
            folder.partition("/")[0] for folder in self.folders(name)
        }:
            self.store.files.remove_own(
                f"{self.store.root}/data/{write_dir}/_table={name}"
            )
        self.drop(name)

    def drop_partitions(self, name: str, values: Collection[int | bool]) -> None:
        """Drop partitions from a table. Follow with ``append`` to overwrite only those partitions."""
        self.drop_folders(name, self.folders(name, values))

    def drop_folders(self, name: str, folders: Collection[str]) -> None:
        if dropped := set(folders):
            self.tables[name]["folders"] = [
                folder for folder in self.folders(name) if folder not in dropped
            ]

    def _write(
        self,
        rows: DataFrame,
        subdir: str,
        partition_cols: Sequence[str],
        sort_by: str | None,
    ) -> str:
        """Write rows under a new, uniquely named folder and return its name."""
        write_dir = f"_write={uuid4().hex}"
        self.store.own_writes.add(write_dir)
        sorted_df = (
            rows.sortWithinPartitions(*partition_cols, sort_by) if sort_by else rows
        )
        writer = sorted_df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            *partition_cols
        )
        writer.parquet(f"{self.store.root}/data/{write_dir}/{subdir}")
        return write_dir

    def _add(
        self,
        name: str,
        columns: list[tuple[str, str]],
        folder: str,
        partition_by: str | None,
    ) -> DataFrame:
        """Register a written folder, or each of its partitions, with a table and return its rows."""
        entries = self.store.files.names_in(f"{self.store.root}/data/{folder}")
        if partition_by:
            folders = [
                f"{folder}/{entry}"
                for entry in entries
                if entry.startswith(f"{partition_by}=")
            ]
        else:
            folders = [folder] if entries else []
        with self._lock:
            table = self.tables.setdefault(name, {"columns": columns, "folders": []})
            if dict(table["columns"]) != dict(columns):
                raise ValueError(
                    f"{name} has the columns {_to_schema_ddl(table['columns'])}, not {_to_schema_ddl(columns)}"
                )
            table["folders"] = table["folders"] + folders
        return self._scan(columns, folders)


def _to_schema_ddl(columns: Sequence[Sequence[str]]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
