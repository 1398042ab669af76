"""Exact n-gram counts for a corpus, partitioned into evenly sized cells that tasks can process independently.

N-grams are partitioned by their last two words, so each is co-located with all its suffixes except the unigram. A cell
has only partial statistics for words and contexts. These are aggregated in the owner cell, the one that the word or
context maps to as an n-gram, and sent back. Words are dictionary-encoded per cell, which takes a fraction of the space
of one row per n-gram.

N-gram arrays have one row of word hashes per position, starting at the predicted word and going backwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillhouse.execution import materialize, short_lived_shuffles
from tillhouse.llm.arrays import counts_to_offsets, ranges, run_offsets, slice_batches
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.packing import pack, unpack
from tillhouse.llm.words import WORD_AND_PUNCTUATION_CLASSES, split_words
from tillhouse.llm.workers import prepare_workers
from tillhouse.operators.unions import union_all

CELL_TOKENS = 2**19
# Fewer cells than this do not justify a separate pass over the texts.
CELLS_PER_PASS = 8
MAX_COUNTING_PASSES = 2

_BEGIN = 0x243F6A8885A308D3
_END = 0x13198A2E03707344
_TURN = 11
_BLOCK_TOKENS = 2**20
_WORD_CLASSES = 2**14
# A part is a row holding a cell's n-grams, the aggregated statistics it owns, or a message from another cell.
_PARTS = "cell INT, sender INT, payload BINARY, spectrum ARRAY<BIGINT>"
_NGRAMS, _SUMS = -2, -1
_FIGURES, _SPECTRUM = 5, 6


@dataclass(frozen=True)
class CellLayout:
    """Range-partitions n-grams into equal cells. Each hash bucket of penultimate words spans one position per token.

    The last word selects the position within that range, which spreads a frequent word's n-grams over many cells.
    """

    starts: np.ndarray
    sizes: np.ndarray
    cell_tokens: int
    cells: int

    @classmethod
    def of(cls, texts: DataFrame) -> CellLayout:
        def count_bucket_tokens(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sizes = np.zeros(_WORD_CLASSES, np.int64)
            for batch in slice_batches(batches):
                sizes += np.bincount(
                    _word_hash_buckets(extract_ngrams(batch["text"], 2)[0][1]),
                    minlength=_WORD_CLASSES,
                )
            yield pa.record_batch(
                {"word_class": np.flatnonzero(sizes), "size": sizes[sizes > 0]}
            )

        totals = (
            texts.mapInArrow(count_bucket_tokens, "word_class BIGINT, size BIGINT")
            .groupBy("word_class")
            .sum("size")
            .toArrow()
        )
        sizes = np.zeros(_WORD_CLASSES, np.uint64)
        sizes[totals[0].to_numpy()] = totals[1].to_numpy()
        return cls(
            np.cumsum(sizes) - sizes,
            sizes,
            CELL_TOKENS,
            int(sizes.sum()) // CELL_TOKENS + 1,
        )

    def cells_of(self, words: np.ndarray) -> np.ndarray:
        if len(words) == 1:
            return ((words[0] >> 32) * self.cells >> 32).view(np.int64)
        buckets = _word_hash_buckets(words[1])
        positions = self.starts[buckets] + (
            (words[0] >> 32) * self.sizes[buckets] >> 32
        )
        return (positions // self.cell_tokens).view(np.int64)

    def passes(self, max_passes: int) -> list[range]:
        """Split the cells into at most ``max_passes`` evenly sized ranges."""
        n_passes = min(max_passes, -(-self.cells // CELLS_PER_PASS))
        return [
            range(self.cells * n // n_passes, self.cells * (n + 1) // n_passes)
            for n in range(n_passes)
        ]


class NgramLevel(NamedTuple):
    """A cell's distinct n-grams of one size. ``suffixes`` holds the index of each one's suffix in the level below."""

    words: np.ndarray
    counts: np.ndarray
    suffixes: np.ndarray | None


class NgramStats(NamedTuple):
    """Per n-gram, its unigram count ``as_word`` (if it is a single word) and the number of successor words by count.

    ``often`` counts the successors seen three or more times, and ``beyond`` sums their counts in excess of three.
    """

    as_word: np.ndarray
    once: np.ndarray
    twice: np.ndarray
    often: np.ndarray
    beyond: np.ndarray

    @property
    def total(self) -> np.ndarray:
        return self.once + 2 * self.twice + 3 * self.often + self.beyond


class Cell(NamedTuple):
    """A cell's ``levels``, unigrams first, with corpus-wide statistics in ``figures`` for each word or n-gram context.

    ``keys`` and ``sizes`` list the words and contexts that this cell owns, and ``own`` holds their statistics.
    """

    levels: list[NgramLevel]
    figures: list[NgramStats]
    keys: np.ndarray
    sizes: np.ndarray
    own: NgramStats


@dataclass(frozen=True)
class NgramCounts:
    """Raw counts for the highest order, and continuation counts (distinct preceding words) for the lower orders."""

    order: int
    layout: CellLayout
    parts: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, order: int) -> NgramCounts:
        prepare_workers(documents.sparkSession)
        texts = select_texts(documents).select("text")
        with short_lived_shuffles(documents.sparkSession):
            layout, count_dfs = CellLayout.of(texts), []
            for cells in layout.passes(MAX_COUNTING_PASSES):
                partial_counts_df = _map_to_rows(
                    texts, partial(_count_and_partition, order, layout, cells), _PARTS
                )
                count_dfs.append(
                    materialize(
                        _map_cells(
                            partial_counts_df, cells, partial(_count, order), _PARTS
                        )
                    )
                )
            partial_stats_df = _map_to_rows(
                union_all(count_dfs),
                partial(_scatter_partial_stats, order, layout),
                _PARTS,
            )
            stats_df = materialize(
                _map_cells(
                    partial_stats_df, range(layout.cells), _reduce_partial_stats, _PARTS
                )
            )
        return cls(order, layout, union_all([*count_dfs, stats_df]))

    def spectra(self) -> np.ndarray:
        """Return, per n-gram size, the total count and the number of n-grams with a count of 1, 2, 3, 4 and 5+."""
        totals = dict(
            self.parts.select(F.posexplode("spectrum"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        return np.array(
            [totals.get(pos, 0) for pos in range(self.order * _SPECTRUM)]
        ).reshape(self.order, -1)

    def map_cells(
        self, cells: range, func: Callable[[Cell], dict], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each non-empty cell in ``cells``, returning a row of ``cell`` and the ``schema`` fields."""
        order, layout = self.order, self.layout

        def process_cell(cell_id: int, parts: Iterable[dict]) -> list[dict]:
            payloads = {part["sender"]: part["payload"] for part in parts}
            return [
                {"cell": cell_id} | func(_load_cell(order, layout, cell_id, payloads))
            ]

        parts = self.parts.where(F.col("cell").between(cells[0], cells[-1]))
        return _map_cells(parts, cells, process_cell, f"cell INT, {schema}")


def extract_ngrams(
    texts: pa.Array, order: int, lead: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each token, end marker and ``lead`` positions before a text, and the row offsets."""
    tokens, offsets = split_words(
        texts, WORD_AND_PUNCTUATION_CLASSES, lower=False
    ).padded([_BEGIN] * (order - 1 + lead), [_END])
    counts = np.diff(offsets) - order + 1
    starts = ranges(offsets[:-1], counts)
    return np.stack(
        [tokens[shift:][starts] for shift in reversed(range(order))]
    ), counts_to_offsets(counts)


def ngram_keys(words: np.ndarray) -> np.ndarray:
    keys = words[0].copy()
    for word, rotation in zip(words[1:], range(_TURN, 64, _TURN)):
        keys ^= word << rotation | word >> (64 - rotation)
    return keys


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and the inverse mapping, as in ``np.unique``."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return order[offsets[:-1]], inverse


def _count_and_partition(
    order: int, layout: CellLayout, cells: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[dict]]:
    """Pre-aggregate the n-grams of ``cells`` block by block, and partition each block's counts by cell."""

    def aggregate_block(words: np.ndarray) -> list[dict]:
        words, counts = _merge_counts([(words, np.ones(words.shape[1], np.int64))])
        partitions = _indices_by_cell(layout.cells_of(words))
        return [
            {"cell": cell, "payload": _pack_ngrams(words[:, indices], counts[indices])}
            for cell, indices in partitions
        ]

    block = []
    for batch in slice_batches(batches):
        words, _ = extract_ngrams(batch["text"], order)
        cell_ids = layout.cells_of(words)
        block.append(
            words.compress((cell_ids >= cells.start) & (cell_ids < cells.stop), axis=1)
        )
        if sum(ngrams.shape[1] for ngrams in block) >= _BLOCK_TOKENS:
            words, block = np.hstack(block), []
            yield aggregate_block(words)
    if block:
        yield aggregate_block(np.hstack(block))


def _count(order: int, cell: int, parts: Iterable[dict]) -> list[dict]:
    """Merge a cell's partial counts incrementally, so that memory grows only with its distinct n-grams."""
    buffer, capacity = [], _BLOCK_TOKENS
    for part in parts:
        buffer.append(_unpack_ngrams(part["payload"], order))
        if (capacity := capacity - len(buffer[-1][1])) < 0:
            buffer = [_merge_counts(buffer)]
            capacity = _BLOCK_TOKENS
    words, counts = _merge_counts(buffer)
    spectrum = [0] * _SPECTRUM + [
        n
        for level in _build_levels(words, counts)[1:]
        for n in _count_of_counts(level.counts)
    ]
    return [
        {
            "cell": cell,
            "sender": _NGRAMS,
            "payload": _pack_ngrams(words, counts),
            "spectrum": spectrum,
        }
    ]


def _scatter_partial_stats(
    order: int, layout: CellLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[dict]]:
    """Send each cell's partial word and context statistics to their owner cells."""
    for part in _rows(batches):
        owners, columns, _ = _partial_stats(
            _build_levels(*_unpack_ngrams(part["payload"], order)), layout
        )
        yield [
            {
                "cell": owner,
                "sender": part["cell"],
                "payload": _pack_counts(*(column[indices] for column in columns)),
            }
            for owner, indices in _indices_by_cell(owners)
        ]


def _reduce_partial_stats(cell: int, parts: Iterable[dict]) -> list[dict]:
    """Sum and store the partial statistics sent to a cell, and reply to each sender with the others' contribution."""
    by_sender = {
        part["sender"]: np.stack(_unpack_counts(part["payload"])) for part in parts
    }
    keys, sizes, *stats = np.hstack(list(by_sender.values()))
    unique_indices, group_ids = distinct(keys)
    sums = np.stack([_sum_by_group(group_ids, stat) for stat in stats])
    unigram_keys = keys[unique_indices][sizes[unique_indices] == 1]
    owned_stats = {
        "payload": _pack_counts(unigram_keys, sizes[unique_indices], *sums),
        "spectrum": _count_of_counts(sums[0]),
    }
    deltas = sums.take(group_ids, axis=1) - np.stack(stats).view(np.int64)
    sender_deltas = zip(
        by_sender,
        np.hsplit(
            deltas, np.cumsum([columns.shape[1] for columns in by_sender.values()])
        ),
    )
    replies = [
        {"cell": sender, "sender": cell, "payload": _pack_counts(*delta)}
        for sender, delta in sender_deltas
    ]
    return [{"cell": cell, "sender": _SUMS} | owned_stats, *replies]


def _load_cell(
    order: int, layout: CellLayout, cell: int, payloads: dict[int, bytes]
) -> Cell:
    empty_columns = np.zeros((2 + _FIGURES, 0), np.uint64)
    unigram_keys, sizes, *owned_stats = (
        _unpack_counts(payloads[_SUMS]) if _SUMS in payloads else empty_columns
    )
    levels, level_stats = [], []
    if _NGRAMS in payloads:
        levels = _build_levels(*_unpack_ngrams(payloads[_NGRAMS], order))
        owners, (_, _, *sums), level_indices = _partial_stats(levels, layout)
        for owner, indices in _indices_by_cell(owners):
            for stat, delta in zip(sums, _unpack_counts(payloads[owner])):
                stat[indices] += delta.view(np.int64)
        level_stats = [
            NgramStats(*(stat[indices] for stat in sums)) for indices in level_indices
        ]
    keys = np.sort(
        np.concatenate(
            [unigram_keys, *_multiword_context_keys(order, layout, cell, levels)]
        )
    )
    keys = keys[run_offsets(keys)[:-1]]
    return Cell(
        levels,
        level_stats,
        keys,
        sizes.view(np.int64),
        NgramStats(*np.stack(owned_stats).view(np.int64)),
    )


def _multiword_context_keys(
    order: int, layout: CellLayout, cell: int, levels: list[NgramLevel]
) -> Iterator[np.ndarray]:
    """Yield a cell's multi-word context keys: lower-order n-grams that do not end a text, and start-of-text padding."""
    for level in levels[1:-1]:
        yield ngram_keys(level.words)[level.words[0] != _END]
    for size in range(2, order):
        start_context = np.full((size, 1), _BEGIN, np.uint64)
        if layout.sizes.any() and layout.cells_of(start_context)[0] == cell:
            yield ngram_keys(start_context)


def _build_levels(words: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    if len(words) == 1:
        return [NgramLevel(words, counts, None)]
    unique_indices, suffixes = distinct(ngram_keys(words[:-1]))
    return [
        *_build_levels(words[:-1].take(unique_indices, axis=1), np.bincount(suffixes)),
        NgramLevel(words, counts, suffixes),
    ]


def _partial_stats(
    levels: list[NgramLevel], layout: CellLayout
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Compute the partial statistics of a cell's words and contexts.

    Returns their owner cells, their key, size and ``NgramStats`` columns, and per level each n-gram's index into those.
    """
    words, counts, _ = levels[0]
    level_stats = [(words, [counts, *[np.zeros_like(counts)] * (_FIGURES - 1)])]
    level_indices = [np.arange(len(counts))]
    for words, counts, _ in levels[1:]:
        context_indices, group_ids = distinct(ngram_keys(words[1:]))
        level_indices.append(
            group_ids + sum(ngrams.shape[1] for ngrams, _ in level_stats)
        )
        successor_stats = (
            np.zeros_like(counts),
            counts == 1,
            counts == 2,
            counts > 2,
            np.maximum(counts - 3, 0),
        )
        level_stats.append(
            (
                words[1:].take(context_indices, axis=1),
                [_sum_by_group(group_ids, values) for values in successor_stats],
            )
        )
    rows = [
        (
            layout.cells_of(ngrams),
            ngram_keys(ngrams),
            np.full(ngrams.shape[1], len(ngrams)),
            *stats,
        )
        for ngrams, stats in level_stats
    ]
    owners, *columns = map(np.concatenate, zip(*rows))
    return owners, columns, level_indices


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    words, counts = map(np.hstack, zip(*partial_counts))
    unique_indices, group_ids = distinct(ngram_keys(words))
    return words.take(unique_indices, axis=1), _sum_by_group(group_ids, counts)


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, values.astype(np.float64)).astype(np.int64)


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return [
        int(counts.sum()),
        *np.bincount(np.minimum(counts, _SPECTRUM - 1), minlength=_SPECTRUM)[
            1:
        ].tolist(),
    ]


def _word_hash_buckets(words: np.ndarray) -> np.ndarray:
    return words.view(np.int64) & (_WORD_CLASSES - 1)


def _indices_by_cell(cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(
        cells.astype(np.min_scalar_type(cells.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(cells[order])
    return (
        (int(cells[order[start]]), order[start:end])
        for start, end in zip(offsets, offsets[1:])
    )


def _pack_ngrams(words: np.ndarray, counts: np.ndarray) -> bytes:
    encoded = pa.array(words.ravel()).dictionary_encode()
    word_ids = encoded.indices.to_numpy().reshape(words.shape)
    # Sort by the last two words so that the dictionary indices compress better.
    order = np.argsort(word_ids[:2][-1].astype(np.int64) << 32 | word_ids[0])
    return _pack_counts(
        encoded.dictionary.to_numpy(),
        word_ids.take(order, axis=1).ravel(),
        counts[order],
    )


def _unpack_ngrams(payload: bytes, order: int) -> tuple[np.ndarray, np.ndarray]:
    dictionary, word_ids, counts = (column.to_numpy() for column in unpack(payload))
    return dictionary.astype(np.uint64).take(word_ids).reshape(
        order, -1
    ), counts.astype(np.int64)


def _pack_counts(*columns: np.ndarray) -> bytes:
    return pack(
        *(
            pa.array(column.astype(np.min_scalar_type(column.max(initial=0))))
            for column in columns
        )
    )


def _unpack_counts(payload: bytes) -> list[np.ndarray]:
    return [column.to_numpy().astype(np.uint64) for column in unpack(payload)]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_to_rows(
    rows: DataFrame, func: Callable[..., Iterable[list[dict]]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pylist(x, arrow_schema) for x in func(batches)
        ),
        schema,
    )


def _map_cells(
    parts: DataFrame, cells: range, func: Callable[..., list[dict]], schema: str
) -> DataFrame:
    """Repartition by cell and call ``func`` with each cell's id and an iterator over its parts."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
        return (
            func(cell, cell_parts)
            for cell, cell_parts in groupby(_rows(batches), lambda part: part["cell"])
        )

    return _map_to_rows(
        parts.repartition(len(cells), "cell").sortWithinPartitions("cell"),
        process_partition,
        schema,
    )
