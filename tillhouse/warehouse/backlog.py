"""Pending lines whose parent record, such as the order header, has not arrived, with an index of the missing ids.

Lines are stored in partitions (the ``shelf`` column), each covering an id range for one parent type. The index maps
every missing parent id to its partitions. When parents arrive, the index alone determines which partitions to read and
the rest are left untouched, so lines whose parent never arrives add no cost to later loads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, stored_bytes
from tillhouse.operators.prefilter import IdPrefilter, is_worth_prefiltering
from tillhouse.operators.unions import union_all
from tillhouse.sinks.store import Run, Snapshot
from tillhouse.sources.tables import create_empty_df

# Input of n times this size is split into sqrt(n) partitions.
SHELF_BYTES = 2**16

_SHELF = "_shelf"


@dataclass(frozen=True)
class Backlog:
    """A table of pending lines. Each line waits for at most one parent, identified by one of ``id_columns``."""

    name: str
    schema: str
    id_columns: Sequence[str]

    @property
    def inbox(self) -> str:
        """Name of the temporary table where a run writes lines, with their ``lacks`` column, before ``shelve``."""
        return f"{self.name}_inbox"

    def index(self, snapshot: Snapshot) -> DataFrame:
        """Return one row per missing parent id and partition (``shelf``); the other id columns are null."""
        id_schema = ", ".join(f"{column} bigint" for column in self.id_columns)
        return snapshot.read(self._index, f"{id_schema}, shelf string")

    def peek(self, snapshot: Snapshot, parents: Mapping[str, DataFrame]) -> DataFrame:
        """Read only the partitions that ``take`` would remove, without removing them.

        A small backlog is returned in full, since that is cheaper than querying the index.
        """
        lines_df = snapshot.read(self.name, self.schema)
        return (
            snapshot.read_folders(self.name, self._due(snapshot, parents))
            if is_worth_prefiltering(lines_df)
            else lines_df
        )

    def take(self, run: Run, parents: Mapping[str, DataFrame]) -> DataFrame | None:
        """Remove the partitions with a line waiting for one of ``parents`` (keyed by id column); return their lines.

        Lines that remain pending must be written back with ``shelve`` in the same run.
        Returns None if no partition matches.
        """
        all_partitions = set(run.folders(self.name))
        matched_partitions = self._due(run, parents)
        if not matched_partitions:
            return None
        lines_df = run.read_folders(self.name, matched_partitions)
        run.drop_folders(self.name, matched_partitions)
        obsolete_write_ids = {
            _parse_write_id(folder) for folder in matched_partitions
        } - {_parse_write_id(folder) for folder in all_partitions - matched_partitions}
        run.drop_folders(
            self._index,
            [
                index_folder
                for index_folder in run.folders(self._index)
                if index_folder.rpartition("=")[2] in obsolete_write_ids
            ],
        )
        return lines_df

    def shelve(self, run: Run, lines_df: DataFrame) -> None:
        """Append already persisted lines to the backlog, index them and clear the ``inbox``.

        The ``lacks`` column of each line names the id column of its missing parent.
        """
        columns = create_empty_df(run.spark, self.schema).columns
        existing_partitions = set(run.folders(self.name))
        if (size_bytes := stored_bytes(lines_df)) or self.name not in run.tables:
            missing_id_exprs = [
                F.when(F.col("lacks") == column, F.col(column))
                for column in self.id_columns
            ]
            num_partitions = isqrt(size_bytes // SHELF_BYTES)
            partitioned_df = (
                lines_df.repartitionByRange(
                    num_partitions, *missing_id_exprs, "load_id"
                )
                if num_partitions > 1
                else lines_df.coalesce(1)
            )
            partition_key = F.concat_ws(
                "-", F.coalesce("lacks", F.lit("nothing")), F.spark_partition_id()
            )
            run.append(
                self.name,
                partitioned_df.select(*columns, partition_key.alias(_SHELF)),
                _SHELF,
                sort_by=self.id_columns[0],
            )
        if new_partitions := sorted(set(run.folders(self.name)) - existing_partitions):
            self._add_to_index(run, new_partitions)
        run.discard(self.inbox)

    @property
    def _index(self) -> str:
        return f"{self.name}_index"

    def _due(self, snapshot: Snapshot, parents: Mapping[str, DataFrame]) -> set[str]:
        """Return the partitions with a line waiting for one of ``parents``, plus any unindexed folders."""
        all_partitions = set(snapshot.folders(self.name))
        partitions_to_read = {
            folder for folder in all_partitions if f"/{_SHELF}=" not in folder
        }
        if parents and all_partitions - partitions_to_read:
            matches_df = union_all(
                self._shelves_awaiting(snapshot, column, parent_df)
                for column, parent_df in parents.items()
            )
            partitions_to_read |= all_partitions.intersection(
                partition for (partition,) in matches_df.distinct().collect()
            )
        return partitions_to_read

    def _shelves_awaiting(
        self, snapshot: Snapshot, column: str, parents: DataFrame
    ) -> DataFrame:
        index_df = (
            self.index(snapshot).filter(F.isnotnull(column)).select(column, "shelf")
        )
        candidates_df = IdPrefilter(parents, column).narrow(index_df)
        return lookup(
            candidates_df, parents.select(column), [column], "left_semi"
        ).select("shelf")

    def _add_to_index(self, run: Run, partitions: list[str]) -> None:
        lines_df = run.read_folders(self.name, partitions, {_SHELF: "string"})
        entries_df = (
            lines_df
            if len(partitions) > len(self.id_columns) + 1
            else lines_df.coalesce(1)
        ).selectExpr(
            *(
                f"if(startswith({_SHELF}, '{column}-'), {column}, NULL) AS {column}"
                for column in self.id_columns
            ),
            f"concat('{partitions[0].rpartition('=')[0]}=', {_SHELF}) AS shelf",
            f"'{_parse_write_id(partitions[0])}' AS _shelved_by",
        )
        index_df = entries_df.dropna("all", subset=list(self.id_columns)).distinct()
        run.append(self._index, index_df, "_shelved_by", sort_by=self.id_columns[0])


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0].partition("=")[2]
