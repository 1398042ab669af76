"""Garbage collection of folders that a table store no longer references."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from pathlib import PurePosixPath

from tillhouse.operators.unions import union_all
from tillhouse.sinks.installing import DRAFTS, SUPERSEDED, get_pending_moves
from tillhouse.sinks.store import Run, Snapshot, TableStore


def find_unused_folders(store: TableStore) -> list[str]:
    """Return the folders that contain only superseded tables and exports, purged staging data or failed-run output.

    A job never deletes what other jobs wrote, because a reader may still be using an older snapshot. These folders can
    be removed with the storage system's own tools once no job is writing to the store and those readers have finished.
    """
    installs = store.published().installs.items()
    pending_drafts = {
        install["draft"]
        for destination, install in installs
        if get_pending_moves(store.files, store.root, destination, install)
    }
    export_folders = [
        f"{parent}/{name}"
        for parent in (DRAFTS, SUPERSEDED)
        for name in _list_folder(store, parent)
    ]
    candidates = [
        *_find_unreferenced_data(store, _list_folder(store, "data")),
        *export_folders,
    ]
    return [
        f"{store.root}/{folder}"
        for folder in candidates
        if folder not in pending_drafts
    ]


def delete_own_unused_folders(
    store: TableStore, since: Snapshot | None = None
) -> list[str]:
    """Delete the unused folders written by this ``store`` instance and return their paths. Call only between runs.

    Adopted files and the output of earlier jobs are left in place. If ``since`` is the snapshot at the previous call,
    writes whose folders from that snapshot are all still referenced are not rescanned.
    """
    previously_referenced = _get_referenced_folders(since) if since else set()
    unchanged_write_ids = _get_write_ids(previously_referenced) - _get_write_ids(
        previously_referenced - _get_referenced_folders(store.published())
    )
    unused_folders = [
        f"{store.root}/{folder}"
        for folder in _find_unreferenced_data(
            store, sorted(store.own_writes - unchanged_write_ids)
        )
    ]
    for folder in unused_folders:
        store.files.remove_own(folder)
        store.own_writes.discard(folder.rpartition("/")[2])
    return unused_folders


def rows_left_on_disk(run: Run, tables: Collection[str]) -> int:
    """Count the rows on disk for the given partitioned tables, including rows in unreferenced files.

    Folders that ``delete_own_unused_folders`` would delete are excluded.
    """
    store, table_dfs = run.store, []
    for name in filter(run.tables.__contains__, tables):
        partition_folders = store.files.paths_below(
            f"{store.root}/data", f"*/_table={name}/*=*"
        )
        other_job_folders = {
            folder
            for folder in partition_folders
            if folder.partition("/")[0] not in store.own_writes
        }
        table_dfs.append(
            run.read_folders(name, other_job_folders.union(run.folders(name))).select()
        )
    return union_all(table_dfs).count() if table_dfs else 0


def _find_unreferenced_data(store: TableStore, write_ids: Iterable[str]) -> list[str]:
    snapshot = store.published()
    referenced_folders = {
        f"data/{folder}" for folder in _get_referenced_folders(snapshot)
    }
    ancestor_folders = {
        str(parent)
        for folder in referenced_folders
        for parent in PurePosixPath(folder).parents
    }

    def walk_unreferenced(parent: str, names: Iterable[str]) -> Iterator[str]:
        for name in names:
            if (folder := f"{parent}/{name}") in ancestor_folders:
                yield from walk_unreferenced(folder, _list_folder(store, folder))
            elif folder not in referenced_folders and name != "_SUCCESS":
                yield folder

    return list(walk_unreferenced("data", write_ids)) if snapshot.number else []


def _get_referenced_folders(snapshot: Snapshot) -> set[str]:
    return {folder for name in snapshot.tables for folder in snapshot.folders(name)}


def _get_write_ids(folders: Iterable[str]) -> set[str]:
    return {folder.partition("/")[0] for folder in folders}


def _list_folder(store: TableStore, folder: str) -> list[str]:
    return store.files.names_in(f"{store.root}/{folder}")
