"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    modified_ms: int
    path: str
    length: int
    is_folder: bool


def literally(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(path)
        )

    def files_matching(self, pattern: str) -> list[str]:
        """Return the URIs of the files matching a glob pattern, including hidden files."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [
            status.getPath().toUri().toString()
            for status in statuses
            if status.isFile()
        ]

    def paths_below(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under ``folder`` that match a glob pattern, relative to ``folder``."""
        statuses = (
            self._system.globStatus(self._path(f"{literally(folder)}/{pattern}")) or []
        )
        depth = pattern.count("/")
        return [
            "/".join(status.getPath().toString().split("/")[-1 - depth :])
            for status in statuses
        ]

    def entries(self, path: str) -> list[FileEntry]:
        """List a folder's direct children, oldest first. For a file, return its own entry."""
        return sorted(
            FileEntry(
                status.getModificationTime(),
                status.getPath().toString(),
                status.getLen(),
                status.isDirectory(),
            )
            for status in self._system.listStatus(self._path(path))
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Cannot move {source} to {target}")

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def read_text(self, file: str) -> str:
        stream = self._system.open(self._path(file))
        try:
            return self._apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, file: str, text: str) -> None:
        """Create ``file`` atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._path(f"{file}.{uuid4().hex}.draft")
        target_path = self._path(file)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(file)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def own_folder(self, folder: str) -> Iterator[None]:
        """Create ``folder``, which must not exist, and delete it when the block exits."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._system.mkdirs(self._path(folder))
        try:
            yield
        finally:
            self.remove_own(folder)

    def remove_own(self, folder: str) -> None:
        """Recursively delete a folder. Use only for randomly named folders created by the current job."""
        self._system.delete(self._path(folder), True)
