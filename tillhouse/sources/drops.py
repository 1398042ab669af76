"""File sources for incremental ingestion. Files stay in place after loading, so callers select which ones to read."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources.csv_files import scan_files
from tillhouse.sources.csv_folders import FolderReader


class FileSource(Protocol):
    def catalogue(self) -> DataFrame:
        """Return each file's ``file_id``, ``folder`` and ``file_name``, plus a ``digest`` for change detection."""

    def pieces(self, selected_files: DataFrame) -> DataFrame:
        """Return the chunks of ``selected_files``, a materialized subset of the catalogue."""


@dataclass(frozen=True)
class TableFileSource:
    """A source backed by the table of files and their contents returned by ``files``."""

    files: Callable[[], DataFrame]

    def catalogue(self) -> DataFrame:
        return self.files().selectExpr(
            "file_id", "folder", "file_name", "sha2(file_bytes, 256) AS digest"
        )

    def pieces(self, selected_files: DataFrame) -> DataFrame:
        return scan_files(
            self.files().join(
                broadcast_if_small(selected_files.select("file_id")),
                "file_id",
                "left_semi",
            )
        )


class FolderFileSource:
    """A source backed by the files in ``folders``, listed once on first access.

    File size and modification time serve as the digest, so unselected files are never opened.
    """

    def __init__(self, spark: SparkSession, folders: Sequence[str]):
        self._spark, self._folders = spark, folders

    def catalogue(self) -> DataFrame:
        return self._reader.files.selectExpr(
            "*", "concat_ws(' ', length, unix_millis(modified_at)) AS digest"
        )

    def pieces(self, selected_files: DataFrame) -> DataFrame:
        return self._reader.pieces(
            selected_files.select("uri").toArrow()["uri"].to_pylist()
        )

    @cached_property
    def _reader(self) -> FolderReader:
        return FolderReader(self._spark, self._folders)
