"""Helpers for inspecting a store's files on disk and the work Spark does to produce them."""

import os
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4


def get_input_files(df):
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def folders_with_removed_files(before, after):
    """Return the sorted names of the folders from which a file was removed."""
    return sorted({file.parent.name for file in before - after})


def read_exports(store):
    """Read the part files under ``exports`` directly from disk, as an external consumer would."""
    return {
        file: file.read_bytes()
        for file in Path(store.root, "exports").glob("**/part-*")
    }


@contextmanager
def unreadable(files):
    """Temporarily corrupt the given files so that any job that reads one fails.

    File sizes and timestamps are preserved.
    """

    def overwrite(file, content):
        original_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        overwrite(file, bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            overwrite(file, content)


def count_spark_jobs(spark, action):
    group_id, sc = uuid4().hex, spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
