"""Bucket tables identically by an id column, so that joins and aggregations on it need no shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import (
    COMPACT_PARQUET_OPTIONS,
    SCRATCH_NAME,
    materialize,
    new_scratch_path,
)
from tillhouse.operators.joins import stored_bytes

# An id with more rows than this would turn its bucket's task into a straggler.
HOT_ROWS = 2**18
# Up to this compact file size, shuffling a table several times is cheaper than bucketing it.
SMALL_TABLE_BYTES = 2**23
# Each bucket adds a task and some files to every downstream step, which only pays off at about this many rows.
BUCKET_ROWS = 2**19

_NEIGHBOUR_BITS = 8


def is_worth_bucketing(table: DataFrame) -> bool:
    return stored_bytes(table) > SMALL_TABLE_BYTES


@dataclass(frozen=True)
class Bucketed:
    """A materialised table. Rows with hot ids, if any, are stored separately and unbucketed in ``spread``."""

    in_buckets: DataFrame | None
    spread: DataFrame | None


class Buckets:
    """A bucketing scheme for ``id_column``. The bucket count and hot ids are derived from ``id_occurrences``.

    Each core gets enough buckets to keep them within ``BUCKET_ROWS``, up to one bucket per shuffle partition.
    The number of hot ids is capped at the bucket count, since any further id has fewer rows than the average bucket.
    """

    def __init__(self, id_occurrences: DataFrame, id_column: str):
        self._spark = id_occurrences.sparkSession
        self._id_column = id_column
        # An id can only be hot if its id range is, and counting by range shuffles far less data than counting by id.
        range_counts = id_occurrences.groupBy(
            F.shiftright(id_column, _NEIGHBOUR_BITS)
        ).count()
        total_rows, max_range_rows = (
            value or 0
            for value in range_counts.agg(F.sum("count"), F.max("count")).first()
        )

        cores = self._spark.sparkContext.defaultParallelism
        limit_configs = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        target_buckets = cores * max(ceil(total_rows / (cores * BUCKET_ROWS)), 1)
        self._count = min(
            target_buckets, *(int(self._spark.conf.get(name)) for name in limit_configs)
        )

        hot_ids = (
            id_occurrences.groupBy(id_column)
            .count()
            .filter(F.col("count") > HOT_ROWS)
            .orderBy(F.desc("count"))
        )
        self._hot = (
            [row[0] for row in hot_ids.take(self._count)]
            if max_range_rows > HOT_ROWS
            else []
        )

    def store(self, rows: DataFrame) -> Bucketed:
        """Write ``rows`` to shared storage. The catalog entry is only needed until the table has been opened."""
        is_hot = F.col(self._id_column).isin(self._hot)
        table_name = f"{SCRATCH_NAME}_{uuid4().hex}"
        partitioned = rows.filter(~is_hot).repartition(self._count, self._id_column)
        writer = (
            partitioned.write.options(**COMPACT_PARQUET_OPTIONS)
            .bucketBy(self._count, self._id_column)
            .sortBy(self._id_column)
        )
        writer.saveAsTable(
            table_name, "parquet", path=new_scratch_path(self._spark, "buckets")
        )
        in_buckets = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return Bucketed(
            in_buckets, materialize(rows.filter(is_hot)) if self._hot else None
        )
