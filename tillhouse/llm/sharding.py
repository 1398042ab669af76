"""Join every word position in a corpus to a lookup table of any size, without shuffling one row per position.

Documents are batched into blocks. Each block's positions are dictionary-encoded, so it looks up each distinct key only
once, which prevents skew from hot keys. Lookup requests are sent to the table's shards as one packed message per block
and shard, and the responses are mapped back to the block's positions. The block itself is shuffled only once, in the
same shuffle as its requests, and is then cogrouped with the responses.

Each shard holds at most about ``SHARD_KEYS`` keys, and there are at least as many shards as shuffle partitions. A task
holds one shard or one block in memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.arrays import (
    unpack_list_array,
    mix64,
    counts_to_offsets,
    split_by_size,
    run_offsets,
    slice_batches,
    unpack_string_array,
)
from tillhouse.llm.packing import pack, pack_batch, unpack, unpack_batch
from tillhouse.llm.words import hash_spans
from tillhouse.llm.workers import prepare_workers

BLOCK_POSITIONS = 2**20
SHARD_KEYS = 2**19
_RESULT_POSITIONS = 2**17
_MESSAGES = "block BIGINT, shard INT, payload BINARY"
_NONE = -1


@dataclass(frozen=True)
class JoinedBatch:
    """A batch of joined documents. Row ``i`` has ``values[slot]`` for each of ``slots[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    offsets: np.ndarray
    slots: np.ndarray
    values: pa.Array


class Shard(Protocol):
    """The partition of a lookup table held by one task."""

    def values_of(self, keys: pa.Array) -> pa.Array:
        """Return a number, or a list of numbers, for each key."""


class NumberShard:
    """One shard of a stored table that maps 64-bit keys to numbers. Missing keys default to 0."""

    def __init__(self, value_type: pa.DataType):
        self._parts = [(pa.array([], pa.int64()), pa.array([], value_type))]

    def add(self, keys: pa.Array, values: pa.Array) -> None:
        self._parts.append((keys, values))

    def values_of(self, keys: pa.Array) -> pa.Array:
        if self._parts:
            stored_keys, values = (
                pa.concat_arrays(column).to_numpy() for column in zip(*self._parts)
            )
            order = np.argsort(stored_keys)
            self._keys = np.append(stored_keys[order], np.iinfo(np.int64).max)
            self._values, self._parts = (
                np.append(values[order], np.zeros(1, values.dtype)),
                [],
            )
        keys = keys.to_numpy()
        indices = np.searchsorted(self._keys, keys)
        return pa.array(
            self._values[np.where(self._keys[indices] == keys, indices, -1)]
        )


def join_positions(
    texts: DataFrame,
    split: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    new_shard: Callable[[], Shard],
    finish: Callable[[JoinedBatch], dict],
    schema: str,
    table: DataFrame | None = None,
    n_keys: int = 0,
) -> DataFrame:
    """Look up the key at every position in ``texts`` and return one row of ``schema`` per input row.

    ``split`` converts a partition into small batches with a list column ``keys`` of strings or 64-bit integers; the
    other columns are passed through as ``JoinedBatch.rows``. ``new_shard`` creates the shard that serves lookups. If a
    ``table`` with ``key`` and ``value`` columns is given, this must be a ``NumberShard``, which is first loaded with
    its partition of the table. ``finish`` returns the columns of ``schema`` by name. Without a table, ``n_keys`` is
    the estimated number of distinct keys.
    """
    prepare_workers(texts.sparkSession)
    n_keys = n_keys if table is None else table.count()
    shards = max(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        -(-n_keys // SHARD_KEYS),
    )

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            _coalesce_batches(split(batches)), TaskContext.get().partitionId() << 32
        ):
            yield _build_lookup_requests(block_id, block, shards)

    def partition_table(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            payloads = _pack_by_shard(
                _shard_numbers(batch["key"], shards), batch["key"], batch["value"]
            )
            yield _build_message_batch(
                [_NONE] * len(payloads), list(payloads), list(payloads.values())
            )

    def serve_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = new_shard()
        for batch in slice_batches(batches, "payload"):
            is_table = pc.equal(batch["block"], _NONE)
            for payload in batch["payload"].filter(is_table).to_pylist():
                shard.add(*unpack(payload))
            if (requests := batch.filter(pc.invert(is_table))).num_rows:
                yield _answers(requests, shard)

    def assemble_output(block: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            pa.record_batch(finish(joined)) for joined in _joined(block, responses)
        )

    messages = texts.mapInArrow(emit_requests, _MESSAGES)
    if not _has_deterministic_order(texts):
        messages = materialize(messages)
    if table is not None:
        messages = messages.union(table.mapInArrow(partition_table, _MESSAGES))

    is_block = F.col("shard") == _NONE
    partition_key = F.when(is_block, F.col("block")).otherwise(
        _shard_partition_keys(texts.sparkSession, shards)[F.col("shard")]
    )
    shuffled = messages.withColumn("address", partition_key).repartition(
        shards, "address"
    )
    responses = (
        shuffled.filter(_without_pushdown(~is_block))
        .sortWithinPartitions("block")
        .mapInArrow(serve_requests, _MESSAGES)
    )
    blocks = shuffled.filter(_without_pushdown(is_block)).groupBy("address")
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        assemble_output, schema
    )


def _shard_partition_keys(spark: SparkSession, shards: int) -> Column:
    """Return an array whose ``i``-th element is a negative key that Spark hash-partitions to partition ``i``."""
    candidates = spark.range(-64 * shards, 0, numPartitions=1)
    partition_keys = (
        candidates.groupBy(F.pmod(F.hash("id"), F.lit(shards)))
        .agg(F.max("id"))
        .collect()
    )
    return F.expr(f"array({', '.join(f'{key}L' for _, key in sorted(partition_keys))})")


def _has_deterministic_order(rows: DataFrame) -> bool:
    """Check whether the rows come directly from a file scan, so that a retried task produces the same blocks."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.deterministic() and plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def _without_pushdown(condition: Column) -> Column:
    """Wrap ``condition`` to prevent predicate pushdown below a shuffle, so that two readers can reuse the exchange."""
    return condition == (F.spark_partition_id() >= 0)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.num_rows + (
            len(batch["keys"].flatten()) if "keys" in batch.column_names else 0
        )
        if size >= BLOCK_POSITIONS:
            block = pa.concat_batches(buffer)
            buffer = []
            size = 0
            yield block
    if size:
        yield pa.concat_batches(buffer)


def _build_lookup_requests(
    number: int, block: pa.RecordBatch, shards: int
) -> pa.RecordBatch:
    """Build one message with the block's rows and slots, plus one request per shard with its distinct keys."""
    flat_keys, offsets = unpack_list_array(block["keys"])
    encoded = flat_keys.dictionary_encode()
    slots = encoded.indices.to_numpy()
    # Assign the lowest slots to the most frequent keys and break ties by key; both improve compression.
    key_counts = pa.table(
        {
            "uses": np.bincount(slots, minlength=len(encoded.dictionary)),
            "key": encoded.dictionary,
        }
    )
    order = pc.sort_indices(
        key_counts, [("uses", "descending"), ("key", "ascending")]
    ).to_numpy()
    keys = encoded.dictionary.take(order)
    slots = _inverse_permutation(order)[slots]

    shard_ids = _shard_numbers(keys, shards)
    packed_rows = pack_batch(block.drop_columns("keys"))
    payloads = {
        _NONE: pack(packed_rows, *map(pa.array, (np.diff(offsets), slots, shard_ids)))
    }
    payloads |= _pack_by_shard(shard_ids, keys)
    return _build_message_batch(
        [number] * len(payloads), list(payloads), list(payloads.values())
    )


def _answers(requests: pa.RecordBatch, shard: Shard) -> pa.RecordBatch:
    requested_keys = [unpack(payload)[0] for payload in requests["payload"].to_pylist()]
    values = shard.values_of(pa.concat_arrays(requested_keys))
    offsets = counts_to_offsets([len(keys) for keys in requested_keys])
    return _build_message_batch(
        requests["block"],
        requests["shard"],
        [pack(values[a:b]) for a, b in zip(offsets, offsets[1:])],
    )


def _joined(block: pa.Table, responses: pa.Table) -> Iterator[JoinedBatch]:
    rows, *index_columns = unpack(block["payload"][0].as_py())
    counts, slots, shard_ids = (column.to_numpy() for column in index_columns)
    shard_values = [
        unpack(payload)[0]
        for payload in responses.sort_by("shard")["payload"].to_pylist()
    ]
    values = pa.concat_arrays(shard_values) if shard_values else pa.array([])
    slots = _inverse_permutation(np.argsort(shard_ids, kind="stable"))[slots]
    rows = unpack_batch(rows)
    offsets = counts_to_offsets(counts)
    for chunk in split_by_size(counts + 1, _RESULT_POSITIONS):
        yield JoinedBatch(
            rows[chunk],
            counts_to_offsets(counts[chunk]),
            slots[offsets[chunk.start] : offsets[chunk.stop]],
            values,
        )


def _shard_numbers(keys: pa.Array, shards: int) -> np.ndarray:
    """Assign keys to shards by hash range, so that the sorted keys in one message share their leading bytes."""
    if pa.types.is_integer(keys.type):
        hashes = keys.to_numpy().view(np.uint64)
    else:
        data, offsets = unpack_string_array(keys)
        hashes = mix64(hash_spans(data, offsets[:-1], offsets[1:]))
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int32
    )


def _pack_by_shard(shard_ids: np.ndarray, *columns: pa.Array) -> dict[int, bytes]:
    order = np.argsort(shard_ids, kind="stable")
    shard_ids, columns = shard_ids[order], [column.take(order) for column in columns]
    offsets = run_offsets(shard_ids)
    return {
        int(shard_ids[a]): pack(*(column[a:b] for column in columns))
        for a, b in zip(offsets, offsets[1:])
    }


def _inverse_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.arange(len(order), dtype=np.int32)
    return inverse


def _build_message_batch(
    block_ids: Iterable[int], shards: Iterable[int], payloads: list[bytes]
) -> pa.RecordBatch:
    columns = [
        pa.array(block_ids, pa.int64()),
        pa.array(shards, pa.int32()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["block", "shard", "payload"])
