"""List all files in a set of folders, including those that Spark's file sources skip.

Spark ignores zero-byte files and hidden files (names starting with ``.`` or ``_``). Hidden files are read through
an alias instead: a Hadoop ViewFS mount point that is configured only in the options of that read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillhouse.files import HadoopFileSystem, literally

# A row's source file URI, normalized to match the format used in the listing.
FILE_URI = "regexp_replace(_metadata.file_path, '^([^/]+:)/(?!/)', '$1///')"

_EXTENSION_PATTERN = re.compile(r"(?:\.[A-Za-z0-9]+)?\Z")


class FolderListing:
    """A non-recursive listing of the files in ``folders``, which may be glob patterns."""

    def __init__(self, spark: SparkSession, folders: Sequence[str]):
        self._spark = spark
        mount_table = f"drop{uuid4().hex}"
        hidden_uris = sorted(
            {
                uri
                for folder in folders
                for uri in HadoopFileSystem(spark, folder).files_matching(
                    f"{folder}/[._]*"
                )
            }
        )
        links = {
            f"/file{index}{_EXTENSION_PATTERN.search(uri)[0]}": uri
            for index, uri in enumerate(hidden_uris)
        }
        self._mounts = {
            f"fs.viewfs.mounttable.{mount_table}.link.{name}": uri
            for name, uri in links.items()
        }
        aliases = {f"viewfs://{mount_table}{name}": uri for name, uri in links.items()}

        self._found = self.reader().format("binaryFile").load([*folders, *aliases])
        self._uris = {
            _normalize_uri(aliases.get(uri, uri)): uri
            for uri in sorted(self._found.inputFiles())
        }

    def reader(self, strict: bool = False) -> DataFrameReader:
        """Return a reader with the ViewFS mounts set. Unless ``strict``, it skips the rest of a file on a read error."""
        return self._spark.read.options(
            ignoreCorruptFiles=not strict, ignoreMissingFiles=not strict, **self._mounts
        )

    def files(self) -> DataFrame:
        """Return each file's ``file_id`` (1-based, in path order), ``folder``, ``file_name`` and readable ``uri``."""
        rows = [
            (file_id, *path.rsplit("/", 1), uri)
            for file_id, (path, uri) in enumerate(sorted(self._uris.items()), 1)
        ]
        schema = pa.schema(
            {
                "file_id": pa.int64(),
                "folder": pa.string(),
                "file_name": pa.string(),
                "uri": pa.string(),
            }
        )
        return self._spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )

    def contents(
        self, uris: Sequence[str] | None = None, strict: bool = False
    ) -> DataFrame:
        """Return ``uri``, ``length``, ``modified_at`` and ``content`` for non-empty files, limited to ``uris`` if given.

        A file whose content is read and fails is omitted; with ``strict``, the task fails instead.
        """
        paths = uris and [*map(literal_path, uris)]
        files_df = (
            self.reader(strict).format("binaryFile").load(paths)
            if paths
            else self._found
        )
        return files_df.selectExpr(
            f"{FILE_URI} AS uri", "length", "modificationTime AS modified_at", "content"
        )


def literal_path(uri: str) -> str:
    """Decode and escape a file URI so that Spark does not treat it as a glob pattern."""
    return literally(unquote(uri))


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)
