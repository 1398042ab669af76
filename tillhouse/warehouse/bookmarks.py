"""Bookmarks for incremental ingestion, so a load reads only the feed files that arrived since the previous load.

A bookmark holds the number of files loaded, oldest first, and a digest of their paths, sizes and timestamps, so its
size does not grow with the folder. If the oldest files no longer match the digest (one was replaced or removed, or an
older file was moved in), the whole folder is reread and batch fingerprints determine what is new.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame

from tillhouse.files import FileEntry
from tillhouse.model.feeds import FEEDS, Feed
from tillhouse.sinks.store import Run, Snapshot, TableStore
from tillhouse.sources.tables import read_table, read_table_files, list_table_files


class IncrementalFeed:
    """Exposes as ``rows`` the feed data that arrived after the bookmark stored under ``name``.

    A feed with subfolders is always read in full.
    """

    def __init__(self, snapshot: Snapshot, name: str, data_dir: str, feed: Feed):
        files = list_table_files(snapshot.spark, data_dir, feed.name)
        self._name = name
        self._next_bookmark = _build_bookmark(files)
        bookmark = snapshot.state.get("bookmarks", {}).get(name, _build_bookmark([]))
        num_files_read = (
            bookmark["files"]
            if _build_bookmark(files[: bookmark["files"]]) == bookmark
            else 0
        )
        if files:
            self.rows = read_table_files(
                snapshot.spark,
                feed.name,
                [file.path for file in files[num_files_read:]],
            )
        else:
            self.rows = read_table(snapshot.spark, data_dir, feed.name)

    def mark_read(self, run: Run) -> None:
        """Advance the bookmark past ``rows``. Takes effect only if the run is published."""
        run.state.setdefault("bookmarks", {})[self._name] = self._next_bookmark


@contextmanager
def unread_feeds(store: TableStore, data_dir: str) -> Iterator[dict[Feed, DataFrame]]:
    """Yield the unread rows of every feed, for loading over several runs. Bookmarks advance only on success."""
    snapshot = store.published()
    incremental_feeds = {
        feed: IncrementalFeed(snapshot, feed.name, data_dir, feed) for feed in FEEDS
    }
    yield {
        feed: incremental_feed.rows
        for feed, incremental_feed in incremental_feeds.items()
    }
    with store.run() as run:
        for incremental_feed in incremental_feeds.values():
            incremental_feed.mark_read(run)


def _build_bookmark(files: Sequence[FileEntry]) -> dict:
    return {
        "files": len(files),
        "digest": sha256(json.dumps(files).encode()).hexdigest(),
    }
