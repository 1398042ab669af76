"""Generate word k-mer seeds for passage deduplication and join each to the earliest document that contains it."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import map_slices, mix64, ranges
from tillhouse.llm.corpus import DOCUMENT_KEY
from tillhouse.llm.sieve import build_frequency_filter
from tillhouse.llm.words import split_words
from tillhouse.operators.joins import lookup

SOURCE_KEY = ("source_id", "source_key")
PAIR_KEY = (*DOCUMENT_KEY, *SOURCE_KEY)
ALIGNMENT_COLUMNS = (
    "start",
    "end",
    "source_start",
    "source_end",
    "first_word",
    "n_words",
    "n_equal",
)
PASSAGE_SCHEMA = ", ".join(f"{name} BIGINT" for name in (*PAIR_KEY, *ALIGNMENT_COLUMNS))


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. A passage has at least ``min_words`` words, at least ``min_identity`` of which match its source.

    Words are split on whitespace, and ASCII letters match case-insensitively. Every passage must have ``seed_words``
    consecutive matching words, which defaults to the longest guaranteed run. A chain is penalized ``gap_cost`` per
    skipped word, and more than ``max_edit`` consecutive mismatched words end a passage.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int | None = None
    gap_cost: float = 0.05
    max_edit: int = 8

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_identity < 1:
            raise ValueError(
                "Passages cannot be empty, and the identity must lie between 0 and 1."
            )
        guaranteed_run = min(
            ceil(n_equal / n_runs) for n_equal, n_runs in self._worst_passages()
        )
        if self.seed_words is None:
            object.__setattr__(self, "seed_words", guaranteed_run)
        if not 0 < self.seed_words <= guaranteed_run:
            raise ValueError(
                f"A seed must fit the {guaranteed_run} equal words in a row that every passage has."
            )

    @property
    def sparse_words(self) -> int:
        """The k-mer size for the first pass, which uses only the minimizer of each ``window`` of k-mers as a seed."""
        return max(self.min_words // 6, 1)

    @property
    def window(self) -> int:
        return max(self.min_words // 4, 1)

    @property
    def edit_cost(self) -> float:
        """The number of matching words that offset one edit, rounded so that exactly ``min_identity`` qualifies."""
        return round(self.min_identity / (1 - self.min_identity), 9)

    @property
    def max_gap(self) -> int:
        """The maximum number of words a chain may skip, equal to the context already aligned around two seeds."""
        return 2 * self.min_words

    @property
    def min_seeds(self) -> int:
        """The minimum number of seeds a passage shares with its source."""
        return self.min_shared(self.seed_words)

    @property
    def max_unsplit_words(self) -> int:
        """The length above which a passage splits into two parts of ``min_words``, at least one of them a passage."""
        return 2 * self.min_words + self.max_edit

    @property
    def windows_per_passage(self) -> int:
        """The number of sparse k-mer windows in a minimum-length passage."""
        return self.min_words - self.sparse_words - self.window + 2

    def min_equal(self, n_edits: int) -> int:
        """Return the minimum number of matching words in a passage with at least ``n_edits`` edits."""
        return ceil(
            max(self.min_identity * self.min_words, self.edit_cost * n_edits) - 1e-6
        )

    def min_shared(self, size: int) -> int:
        """Return the minimum number of ``size``-word k-mers a passage shares with its source, for any edit positions."""
        return min(
            n_equal - (size - 1) * n_runs for n_equal, n_runs in self._worst_passages()
        )

    def _worst_passages(self) -> list[tuple[int, int]]:
        """Return, for each edit count, a passage's minimum matching words and the maximum runs they can split into."""
        edit_counts = range(self.min_words + 1)
        return [
            (
                max(self.min_words - n_edits, ceil(self.edit_cost * n_edits - 1e-6)),
                n_edits + 1,
            )
            for n_edits in edit_counts
        ]


def find_shared_seeds(
    texts: DataFrame, search: SearchConfig, n_words: int
) -> DataFrame:
    """Return each sparse ``seed`` that may occur more than once, with its document, position ``x`` and ``reach``.

    A first pass builds a frequency filter from the seed hashes alone, and a second regenerates the seeds and filters
    them. ``n_words`` is the approximate total word count of ``texts``.
    """

    def generate_seeds(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        kmers, offsets = split_words(batch["text"]).shingles(search.sparse_words)
        return *minimizers(kmers, offsets, search.window, search.min_words), offsets

    n_seeds = 2 * n_words // (search.window + 1)
    frequency_filter = build_frequency_filter(
        texts.select("text"), lambda batch: (generate_seeds(batch)[1], 1), 2, n_seeds
    )

    def locate_shared_seeds(batch: pa.RecordBatch) -> dict:
        *columns, offsets = generate_seeds(batch)
        mask = frequency_filter.passes(columns[1])
        positions, seeds, reach = (column[mask] for column in columns)
        rows = offsets.searchsorted(positions, "right") - 1
        position_columns = {
            "x": (positions - offsets[rows]).astype(np.int32),
            "reach": reach.astype(np.int32),
        }
        return (
            {name: batch[name].take(rows) for name in DOCUMENT_KEY}
            | {"seed": seeds.view(np.int64)}
            | position_columns
        )

    return map_slices(
        texts,
        locate_shared_seeds,
        "doc_id BIGINT, text_key BIGINT, seed BIGINT, x INT, reach INT",
    )


def anchors_by_document(seeds: DataFrame, **source_aliases: str) -> DataFrame:
    """Collect each document's ``anchors``, the ``seeds`` that also occur in an earlier document, sorted by ``x``.

    An anchor has the seed's columns, the ``SOURCE_KEY`` and hash ``source`` of the earliest document with that seed,
    the seed's first position ``y`` there, and any columns of that row given in ``source_aliases`` as ``alias=column``.
    Each position has one source, so a document never has more anchors than words.
    """
    source_columns = dict(zip(SOURCE_KEY, DOCUMENT_KEY), y="x", **source_aliases)
    occurrence = F.struct(
        *(F.col(column).alias(name) for name, column in source_columns.items())
    )
    first_occurrences = (
        seeds.groupBy("seed")
        .agg(F.min(occurrence).alias("first"))
        .select("seed", "first.*")
    )
    repeats = lookup(
        seeds,
        first_occurrences,
        ["seed"],
        "inner",
        where="NOT (doc_id <=> source_id AND text_key = source_key)",
    )
    anchor = F.struct(
        "x",
        F.xxhash64(*SOURCE_KEY).alias("source"),
        *repeats.drop("x", *DOCUMENT_KEY).columns,
    )
    return repeats.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(anchor)).alias("anchors")
    )


def minimizers(
    kmers: np.ndarray, offsets: np.ndarray, window: int, period: int
) -> tuple[np.ndarray, ...]:
    """Return the position, seed and reach of each k-mer that is the smallest of ``window`` consecutive ones in a text.

    When a k-mer recurs within ``period`` words, its repeats are downsampled and the repeat index is hashed into the
    seed. Periodic text then matches along one diagonal instead of all pairs of repeats. The first repeat represents the
    whole run: a seed's reach is the distance from its position to the start of the last window it may be the minimum of.
    """
    window_minima = _sliding_extreme(np.minimum, kmers, window)
    valid_starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    padded_minima = np.zeros(len(kmers) + window - 1, np.uint64)
    padded_minima[valid_starts + window - 1] = window_minima[valid_starts]
    positions = np.flatnonzero(
        _sliding_extreme(np.maximum, padded_minima, window) == kmers
    )

    positions = positions[np.argsort(kmers[positions], kind="stable")]
    is_run_start = np.ones(len(positions), bool)
    text_ends = offsets[np.searchsorted(offsets, positions, "right")]
    is_run_start[1:] = ~(
        (np.diff(text_ends) == 0)
        & (np.diff(kmers[positions]) == 0)
        & (np.diff(positions) < period)
    )
    repeat_index = (
        positions - positions[is_run_start][np.cumsum(is_run_start) - 1]
    ) // window
    selected = np.flatnonzero(is_run_start | (np.diff(repeat_index, prepend=0) > 0))
    selected = selected[np.argsort(positions[selected])]
    last_positions = positions.copy()
    last_positions[is_run_start] = positions[np.roll(is_run_start, -1)]
    reach = np.minimum(last_positions, text_ends - window) - positions
    return (
        positions[selected],
        mix64(kmers[positions[selected]] + repeat_index[selected].astype(np.uint64)),
        reach[selected],
    )


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Compute the sliding-window minimum or maximum with ``ufunc``, doubling the width each step up to ``window``."""
    width = 1
    while shift := min(width, window - width):
        values = ufunc(values[:-shift], values[shift:])
        width = width + shift
    return values
