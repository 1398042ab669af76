"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1999), estimated per cell and scored with joins.

The log probability of a text is rewritten as a sum with one weight for each of its n-grams that was seen in training:
the n-gram's log gain over its backoff estimate, plus its log backoff weight as a context. Scoring is then a join
of the corpus's n-grams to the sharded weight table. Two fixed-size structures reduce the join input: the most frequent
n-grams are looked up in a broadcast table, and a Bloom filter drops most n-grams that are not in any shard.

Weights take several times as much storage as the counts they are derived from. For a large model they are therefore
computed and joined in a few passes, each over a subset of the cells, so only one pass's files are on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import (
    materialize,
    materialize_and_clean_up,
    short_lived_shuffles,
)
from tillhouse.llm.arrays import to_list_array, map_slices, row_sums, slice_batches
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.ngram_counts import (
    Cell,
    NgramStats,
    NgramCounts,
    distinct,
    ngram_keys,
    extract_ngrams,
)
from tillhouse.llm.packing import pack, unpack
from tillhouse.llm.sharding import JoinedBatch, NumberShard, join_positions
from tillhouse.operators.unions import union_all

# Cap each broadcast at 12 MiB of frequent n-grams and 8 MiB of Bloom filter, regardless of model size.
MAX_FREQUENT_SLOTS = 2**20
MAX_FILTER_WORDS = 2**20
MAX_SCORING_PASSES = 6

_FILTER_SHIFTS = (21, 27, 33, 39)
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_ROW = ("doc_id", "lang", "text_key", "n_tokens")


@dataclass(frozen=True)
class KneserNeyModel:
    """The n-gram ``counts`` of a trusted corpus, and the ``smoothing`` parameters that convert them to weights.

    Tokens are words and runs of symbols, both unnormalized, plus one end-of-text token per text.
    """

    order: int
    counts: NgramCounts
    smoothing: _Smoothing

    @classmethod
    def fit(cls, trusted_df: DataFrame, order: int = 3) -> KneserNeyModel:
        """Fit on all documents in ``trusted_df``. If it is empty, the model gives every text the same probability."""
        if not 1 <= order <= 6:
            raise ValueError("The order must be from 1 to 6.")
        counts = NgramCounts.of(trusted_df, order)
        return cls(order, counts, _Smoothing.of(counts.spectra()))

    @property
    def unknown(self) -> float:
        """The log10 probability of an out-of-vocabulary word."""
        return log10(self.smoothing.unknown)

    @property
    def weights(self) -> DataFrame:
        """The weight table, with ``key``, ``value`` and ``count`` per n-gram."""
        compute_weights = self.smoothing.weights
        cells = range(self.counts.layout.cells)
        packed_df = self.counts.map_cells(
            cells,
            lambda cell: {"weights": _pack_columns(compute_weights(cell))},
            "weights BINARY",
        )
        return _unpack_weights(packed_df)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``n_tokens`` and ``log10_probability`` for each input row."""
        spark, partial_sums = documents.sparkSession, []
        texts_df = select_texts(
            documents,
            F.col("lang").cast("string"),
            F.xxhash64("text").alias("text_key"),
        )
        for cells in self.counts.layout.passes(MAX_SCORING_PASSES):
            with short_lived_shuffles(spark), ExitStack() as exit_stack:
                partial_sums.append(
                    materialize_and_clean_up(
                        spark, partial(self._sum_weights, texts_df, cells, exit_stack)
                    )
                )

        # Rows with the same grouping key have the same sums, so aggregate them once and explode to restore duplicates.
        copies = (F.count("*") / len(partial_sums)).cast("int").alias("copies")
        aggregated_df = (
            union_all(partial_sums)
            .groupBy(*_ROW)
            .agg(copies, (F.avg("weight") * len(partial_sums)).alias("weight"))
        )
        log_probability = (F.col("n_tokens") * self.unknown + F.col("weight")).alias(
            "log10_probability"
        )
        exploded_df = aggregated_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        return exploded_df.select("doc_id", "lang", "n_tokens", log_probability)

    def _weighed(self, cells: range) -> DataFrame:
        """Return, per cell, its ``region`` of the prefilter for ``cells`` and the ``weights`` not stored in that region."""
        smoothing = self.smoothing
        region_sizes = _region_sizes(cells, self.counts.layout.cell_tokens)

        def compute_cell_weights(cell: Cell) -> dict:
            weights = smoothing.weights(cell)
            region, frequent_indices = _Prefilter.region(*weights, *region_sizes)
            return {
                "weights": _pack_columns(
                    np.delete(column, frequent_indices) for column in weights
                ),
                "region": region,
            }

        return self.counts.map_cells(
            cells, compute_cell_weights, "weights BINARY, region BINARY"
        )

    def _sum_weights(
        self, texts_df: DataFrame, cells: range, exit_stack: ExitStack
    ) -> DataFrame:
        """Return, for each row, the total ``weight`` of its n-grams that belong to ``cells``."""
        order = self.order
        layout = self.counts.layout
        packed_df = materialize(self._weighed(cells))
        prefilter = _Prefilter.of(
            packed_df, cells, *_region_sizes(cells, layout.cell_tokens)
        )
        broadcast_prefilter = texts_df.sparkSession.sparkContext.broadcast(prefilter)
        exit_stack.callback(broadcast_prefilter.destroy)

        def prefilter_ngrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                words, offsets = extract_ngrams(batch["text"], order, lead=1)
                frequent_sums = np.zeros(batch.num_rows)
                lookup_positions = []
                lookup_keys = []
                for size in range(1, order + 1):
                    if size <= 2:
                        regions = layout.cells_of(words[:size]) - cells.start
                        positions = np.flatnonzero(
                            (regions >= 0) & (regions < len(cells))
                        )
                    keys = ngram_keys(words[:size].take(positions, axis=1)).view(
                        np.int64
                    )
                    frequent_weights, needs_lookup = broadcast_prefilter.value.split(
                        regions[positions], keys
                    )
                    frequent_sums += row_sums(
                        frequent_weights, np.searchsorted(positions, offsets)
                    )
                    lookup_positions.append(positions[needs_lookup])
                    lookup_keys.append(keys[needs_lookup])
                positions = np.concatenate(lookup_positions)
                keys = np.concatenate(lookup_keys)
                sort_indices = np.argsort(positions, kind="stable")
                key_lists = to_list_array(
                    keys[sort_indices],
                    np.searchsorted(positions[sort_indices], offsets),
                )
                computed_columns = {
                    "n_tokens": np.diff(offsets) - 1,
                    "so_far": frequent_sums,
                    "keys": key_lists,
                }
                yield pa.record_batch(
                    {name: batch[name] for name in _ROW[:-1]} | computed_columns
                )

        def sum_row_weights(joined: JoinedBatch) -> dict:
            joined_sums = row_sums(
                joined.values.cast(pa.float32()).to_numpy()[joined.slots],
                joined.offsets,
            )
            return {name: joined.rows[name] for name in _ROW} | {
                "weight": joined.rows["so_far"].to_numpy() + joined_sums
            }

        return join_positions(
            texts_df,
            split=prefilter_ngrams,
            new_shard=lambda: NumberShard(pa.float32()),
            finish=sum_row_weights,
            schema="doc_id BIGINT, lang STRING, text_key BIGINT, n_tokens BIGINT, weight DOUBLE",
            table=_unpack_weights(packed_df).select("key", "value"),
        )


@dataclass(frozen=True)
class _Smoothing:
    """The ``discounts`` per n-gram size for counts up to three, the ``total`` unigram count and the ``unknown`` word probability.

    The probability mass discounted from unigrams is spread uniformly over the vocabulary and the unknown word.
    """

    discounts: np.ndarray
    total: int
    unknown: float

    @classmethod
    def of(cls, spectra: np.ndarray) -> _Smoothing:
        discounts = np.array(
            [
                [0, *_estimate_discounts(count_of_counts)]
                for count_of_counts in spectra.tolist()
            ]
        )
        total, n1, n2, *n3_plus = spectra[0].tolist()
        discounted_mass = discounts[0] @ [0, n1, n2, sum(n3_plus)]
        vocab_size = n1 + n2 + sum(n3_plus)
        return cls(
            discounts,
            total,
            float(discounted_mass / total / (vocab_size + 1)) if vocab_size else 1.0,
        )

    def weights(self, cell: Cell) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, weight and count of every n-gram in a cell, sorted by key."""
        is_word = cell.own.as_word > 0
        is_context = cell.own.total > 0
        word_counts = cell.own.as_word[is_word]
        context_stats = NgramStats(*(stat[is_context] for stat in cell.own))
        parts = [
            (
                cell.keys[is_word],
                self._word_probabilities(word_counts) / self.unknown,
                word_counts,
            ),
            (
                cell.keys[is_context],
                self._spared(context_stats, cell.sizes[is_context]),
                context_stats.total,
            ),
        ]
        for context_size, (level, stats) in enumerate(zip(cell.levels, cell.figures)):
            if not context_size:
                probability = self._word_probabilities(stats.as_word)
                continue
            backoff_probability = (
                self._spared(stats, context_size) * probability[level.suffixes]
            )
            probability = (
                self._discounted(level.counts, context_size) / stats.total
                + backoff_probability
            )
            parts.append(
                (
                    ngram_keys(level.words),
                    probability / backoff_probability,
                    level.counts,
                )
            )

        keys, factors, counts = map(np.concatenate, zip(*parts))
        unique_indices, inverse = distinct(keys)
        max_counts = np.zeros(len(unique_indices), np.int64)
        np.maximum.at(max_counts, inverse, counts)
        return (
            keys[unique_indices].view(np.int64),
            np.bincount(inverse, np.log10(factors)).astype(np.float32),
            max_counts,
        )

    def _discounted(self, counts: np.ndarray, context_size: int) -> np.ndarray:
        return counts - self.discounts[context_size][np.minimum(counts, 3)]

    def _word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        return self._discounted(counts, 0) / self.total + self.unknown

    def _spared(
        self, context_stats: NgramStats, context_sizes: np.ndarray | int
    ) -> np.ndarray:
        """Return each context's backoff weight: the probability mass reserved for the lower-order model."""
        _, d1, d2, d3_plus = self.discounts[context_sizes].T
        return (
            d1 * context_stats.once
            + d2 * context_stats.twice
            + d3_plus * context_stats.often
        ) / context_stats.total


@dataclass(frozen=True)
class _Prefilter:
    """One row per cell: a hash table keeping the most frequent n-gram per slot, and a Bloom filter of the rest."""

    keys: np.ndarray
    values: np.ndarray
    bloom: np.ndarray

    @staticmethod
    def region(
        keys: np.ndarray,
        values: np.ndarray,
        counts: np.ndarray,
        num_slots: int,
        words: int,
    ) -> tuple[bytes, np.ndarray]:
        """Return the packed row for one cell and the indices of the n-grams stored in its hash table."""
        max_priorities = np.zeros(num_slots, np.int64)
        bloom = np.zeros(words, np.int64)
        np.maximum.at(
            max_priorities,
            _hash_to_slots(keys, num_slots),
            counts * len(keys) + np.arange(len(keys)),
        )
        indices = max_priorities % len(keys)
        frequent_indices = indices[max_priorities > 0]
        remaining_keys = np.delete(keys, frequent_indices)
        np.bitwise_or.at(
            bloom,
            _hash_to_slots(remaining_keys, words),
            _bloom_filter_bits(remaining_keys),
        )
        return _pack_columns([keys[indices], values[indices], bloom]), frequent_indices

    @classmethod
    def of(
        cls, packed_df: DataFrame, cells: range, num_slots: int, words: int
    ) -> _Prefilter:
        array_specs = (num_slots, np.int64), (num_slots, np.float32), (words, np.int64)
        arrays = [np.zeros((len(cells), size), dtype) for size, dtype in array_specs]
        for row in packed_df.select("cell", "region").toArrow().to_pylist():
            for array, cell_values in zip(arrays, unpack(row["region"])):
                array[row["cell"] - cells.start] = cell_values.to_numpy()
        return cls(*arrays)

    def split(
        self, regions: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's weight from the hash table (0 if absent) and a mask of the keys that need a shard lookup."""
        slots, word_indices = (
            regions * size + _hash_to_slots(keys, size)
            for size in (self.keys.shape[1], self.bloom.shape[1])
        )
        is_frequent = self.keys.take(slots) == keys
        bits = _bloom_filter_bits(keys)
        may_exist = self.bloom.take(word_indices) & bits == bits
        return self.values.take(slots) * is_frequent, may_exist & ~is_frequent


def _region_sizes(cells: range, cell_tokens: int) -> list[int]:
    """Return the number of hash table slots and Bloom filter words allocated to each of the ``cells``."""
    return [
        max(1, min(cell_tokens // 4, limit // len(cells)))
        for limit in (MAX_FREQUENT_SLOTS, MAX_FILTER_WORDS)
    ]


def _hash_to_slots(keys: np.ndarray, size: int) -> np.ndarray:
    """Map each key to an index below ``size``, using the low bits that the Bloom filter bit mask does not use."""
    return (keys & (1 << _FILTER_SHIFTS[0]) - 1) * size >> _FILTER_SHIFTS[0]


def _bloom_filter_bits(keys: np.ndarray) -> np.ndarray:
    return reduce(
        np.bitwise_or, (np.int64(1) << (keys >> shift & 63) for shift in _FILTER_SHIFTS)
    )


def _pack_columns(columns: Iterable[np.ndarray]) -> bytes:
    return pack(*map(pa.array, columns))


def _unpack_weights(packed_df: DataFrame) -> DataFrame:
    def unpack_batch(batch: pa.RecordBatch) -> dict:
        columns = zip(*map(unpack, batch["weights"].to_pylist()))
        return dict(zip(("key", "value", "count"), map(pa.concat_arrays, columns)))

    return map_slices(
        packed_df.select("weights"),
        unpack_batch,
        "key BIGINT, value FLOAT, count BIGINT",
        "weights",
    )


def _estimate_discounts(count_of_counts: list[int]) -> Iterable[float]:
    """Estimate the discounts D1, D2 and D3+, where ``count_of_counts[k]`` is the number of n-grams seen k times."""
    if not all(count_of_counts[1:5]):
        return _FALLBACK_DISCOUNTS
    estimates = [
        k
        - (k + 1)
        * count_of_counts[1]
        / (count_of_counts[1] + 2 * count_of_counts[2])
        * count_of_counts[k + 1]
        / count_of_counts[k]
        for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS
