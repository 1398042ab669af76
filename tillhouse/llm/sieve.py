"""Bloom filter that separates a corpus's few frequent n-grams from its many rare ones, without shuffling a row each.

Tasks pre-aggregate hash counts and shuffle them by hash range as sorted runs, at a few bytes per hash. Each range
builds one slice of the Bloom filter, sized by its number of frequent hashes. The filter has a bounded size and no false
negatives; the fuller it gets, the more rare hashes pass through as false positives to the exact count downstream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    counts_to_offsets,
    row_sums,
    run_offsets,
    slice_batches,
    unpack_string_array,
)
from tillhouse.llm.workers import prepare_workers

# The filter normally has up to 2 ** 21 64-bit words (16 MiB). It only grows further if the frequent hashes would
# saturate it, up to a limit of 256 MiB.
USUAL_WORD_BITS = 21
MAX_WORD_BITS = 25
# Approximate number of hashes a task sorts at a time; also the target maximum per hash range.
HASHES_AT_ONCE = 2**21

_CELL_BITS = 32
_HASHES_PER_WORD = 4
_MAX_RANGE_BITS = 24
_MAX_COUNT = 255

WeightedHashes = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | int]]


@dataclass(frozen=True)
class FrequencyFilter:
    """Bloom filter keyed on a hash's leading bits: ``range_bits`` for its range, then 32 for its cell in that range.

    The slice for range ``i`` is stored at ``offsets[i]:offsets[i + 1]`` in ``words``.
    """

    words: Broadcast
    offsets: np.ndarray
    range_bits: int

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be frequent."""
        cells = hashes >> np.uint64(64 - self.range_bits - _CELL_BITS)
        range_ids = (cells >> np.uint64(_CELL_BITS)).view(np.int64)
        masks = _bloom_masks(cells)
        word_indices = self.offsets[range_ids] + _places(
            cells, np.diff(self.offsets)[range_ids]
        )
        return self.words.value[word_indices] & masks == masks


def build_frequency_filter(
    rows: DataFrame, hash_fn: WeightedHashes, min_count: int, expected: int
) -> FrequencyFilter:
    """Build a filter that passes every hash whose total weight across ``rows`` is at least ``min_count``.

    ``expected`` is the estimated number of hashes, used to size the ranges and the filter.
    """
    prepare_workers(rows.sparkSession)
    range_bits = min((expected // HASHES_AT_ONCE).bit_length(), _MAX_RANGE_BITS)
    word_bits = min((expected // (4 * min_count) + 1).bit_length(), USUAL_WORD_BITS)
    min_words, max_words = (
        1 << max(bits - range_bits, 0) for bits in (word_bits, MAX_WORD_BITS)
    )

    def emit_sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for hashes, weights in map(hash_fn, slice_batches(batches)):
            cells = hashes >> np.uint64(64 - range_bits - _CELL_BITS)
            buffer.append(
                cells << np.uint64(8)
                | np.minimum(weights, _MAX_COUNT).astype(np.uint64)
            )
            if sum(map(len, buffer)) >= HASHES_AT_ONCE:
                yield _flush_sorted_runs(buffer)
        if any(map(len, buffer)):
            yield _flush_sorted_runs(buffer)

    def build_slice(runs: pa.Table) -> pa.Table:
        cells, counts = (
            unpack_string_array(runs[name].combine_chunks())[0]
            for name in ("cells", "counts")
        )
        cells, counts = _sum_counts_by_cell(
            cells.view(np.uint32).astype(np.uint64) << np.uint64(8) | counts
        )
        frequent_cells = cells[counts >= min(min_count, _MAX_COUNT)]
        words = np.zeros(
            min(max(len(frequent_cells) // _HASHES_PER_WORD, min_words), max_words),
            np.uint64,
        )
        np.bitwise_or.at(
            words, _places(frequent_cells, len(words)), _bloom_masks(frequent_cells)
        )
        return pa.table({"range": runs["range"][:1], "words": [words.tobytes()]})

    by_range = rows.mapInArrow(
        emit_sorted_runs, "range BIGINT, cells BINARY, counts BINARY"
    ).groupBy("range")
    collected = by_range.applyInArrow(
        build_slice, "range BIGINT, words BINARY"
    ).toArrow()
    slices = [bytes(8)] * (1 << range_bits)
    for range_id, part in zip(collected["range"].to_numpy(), collected["words"]):
        slices[range_id] = part.as_buffer()
    words = rows.sparkSession.sparkContext.broadcast(
        np.frombuffer(b"".join(slices), np.uint64)
    )
    return FrequencyFilter(
        words, counts_to_offsets([len(part) // 8 for part in slices]), range_bits
    )


def _sum_counts_by_cell(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and their total counts, capped at ``_MAX_COUNT``. An entry's low byte is its count."""
    entries.sort()
    counts = entries.astype(np.uint8)
    entries >>= np.uint64(8)
    offsets = run_offsets(entries)
    return entries[offsets[:-1]], np.minimum(
        row_sums(counts, offsets, np.int64), _MAX_COUNT
    ).astype(np.uint8)


def _flush_sorted_runs(buffer: list[np.ndarray]) -> pa.RecordBatch:
    """Aggregate ``buffer`` into one row per hash range and clear it."""
    entries = np.concatenate(buffer)
    buffer.clear()
    cells, counts = _sum_counts_by_cell(entries)
    range_ids = (cells >> np.uint64(_CELL_BITS)).view(np.int64)
    run_starts = run_offsets(range_ids)[:-1]
    columns = {"cells": cells.astype(np.uint32), "counts": counts}
    runs = {
        name: [run.tobytes() for run in np.split(values, run_starts[1:])]
        for name, values in columns.items()
    }
    return pa.record_batch({"range": range_ids[run_starts]} | runs)


def _places(cells: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
    """Return each cell's word index within the filter slice for its range."""
    return (cells.view(np.int64) & (1 << _CELL_BITS) - 1) * n_words >> _CELL_BITS


def _bloom_masks(cells: np.ndarray) -> np.ndarray:
    """Return a mask of the three bits each cell sets in its word, derived from the cell's low 18 bits."""
    first, second, third = (
        np.uint64(1) << (cells >> np.uint64(shift) & np.uint64(63))
        for shift in (0, 6, 12)
    )
    return first | second | third
