"""Narrow a corpus to the segments that could be part of a repeated passage, without any pairwise comparison.

A run of words shared by two texts cannot contain an n-gram that is unique to one text. The recurring n-grams therefore
give an upper bound on how many words can match from each position with a given number of edits. Where that bound is too
low, the text can be neither a passage nor the source of one, and is pruned. Fewer n-grams recur by chance in what
remains, so the step is repeated while it still prunes enough. This also drops boilerplate lines along with the
unrelated words around them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize_with_metrics
from tillhouse.llm.arrays import (
    distinct_per_row,
    map_slices,
    counts_to_offsets,
    ranges,
    offsets_to_row_indices,
    unpack_string_array,
    extract_substrings,
)
from tillhouse.llm.corpus import DOCUMENT_KEY
from tillhouse.llm.reseeding import DOCUMENT_STRIDE, flatten_with_offsets
from tillhouse.llm.seeding import SearchConfig
from tillhouse.llm.sieve import FrequencyFilter, build_frequency_filter
from tillhouse.llm.words import LocatedWords, Words, split_words

# ``first`` and ``begin`` are the segment's word offset and code point offset within its document.
SEGMENT_SCHEMA = "doc_id BIGINT, text_key BIGINT, first BIGINT, begin BIGINT, n_words BIGINT, text STRING"
# Narrowing stops once an iteration retains more than this fraction of the words.
_NARROWING_THRESHOLD = 0.7


def find_candidate_segments(
    texts: DataFrame, search: SearchConfig, n_words: int
) -> DataFrame:
    """Return the ``SEGMENT_SCHEMA`` rows that may contain a repeated passage, excluding ``taken`` words.

    The segments contain both sides of every passage, or of a part of it that also qualifies as a passage. ``n_words``
    is the approximate word count of ``texts``. The first iteration checks only seed-length n-grams, since most shorter
    ones recur.
    """
    segments = texts.selectExpr(
        *DOCUMENT_KEY, "0L AS first", "0L AS begin", "text", "taken"
    )
    sizes = [search.seed_words]
    while True:
        recurring = build_frequency_filter(
            segments, partial(_distinct_ngrams_per_text, sizes), 2, n_words * len(sizes)
        )
        narrowed = map_slices(
            segments,
            partial(_extract_candidate_segments, search, recurring, sizes),
            SEGMENT_SCHEMA,
        ).distinct()
        segments, metrics = materialize_with_metrics(
            narrowed, words=F.coalesce(F.sum("n_words"), F.lit(0))
        )
        if not metrics["words"] or (
            sizes[0] == 1 and metrics["words"] > _NARROWING_THRESHOLD * n_words
        ):
            return segments
        n_words = metrics["words"]
        sizes = range(1, search.seed_words + 1)


def min_passage_lengths(
    run_ends: np.ndarray, text_ends: np.ndarray, search: SearchConfig
) -> np.ndarray:
    """For each word, return how long a minimal passage or its source starting there can be, or 0 if none can start.

    ``run_ends`` is an upper bound on where a run of matching words from each position ends. An edit skips at most one
    word and ending a run early never helps, so the maximum number of matching words with k + 1 edits follows from the
    maximum with k edits.
    """
    positions = np.arange(len(run_ends))
    max_edits = int(search.max_unsplit_words / search.edit_cost)
    dtype = np.min_scalar_type((max_edits + 2) * (search.max_unsplit_words + 1))
    run_lengths = np.minimum(run_ends - positions, search.max_unsplit_words).astype(
        dtype
    )
    resume_positions = np.where(run_ends < text_ends, run_ends, len(positions))
    has_next = positions + 1 < text_ends
    max_matches = run_lengths
    matches_after_edit = np.zeros(len(positions) + 1, dtype)
    lengths = np.zeros_like(run_lengths)
    for edits in range(max_edits + 1):
        if search.min_equal(edits) < search.min_equal(edits + 1):
            np.add(
                max_matches,
                edits,
                out=lengths,
                where=max_matches >= search.min_equal(edits),
            )
        np.maximum(
            max_matches,
            np.roll(max_matches, -1) * has_next,
            out=matches_after_edit[:-1],
        )
        max_matches = run_lengths + matches_after_edit.take(
            resume_positions, mode="clip"
        )
    return np.minimum(lengths, text_ends - positions)


def _extract_candidate_segments(
    search: SearchConfig,
    recurring: FrequencyFilter,
    sizes: Sequence[int],
    batch: pa.RecordBatch,
) -> dict:
    located = LocatedWords(batch["text"])
    words = located.words
    is_uncovered = _uncovered_word_mask(located.words, batch)
    positions, rows = np.arange(len(is_uncovered)), offsets_to_row_indices(
        words.offsets
    )
    text_ends = words.offsets[rows + 1]
    run_limits = np.where(is_uncovered, text_ends, positions)
    for size, ngrams in zip(sizes, _ngram_hashes(words, sizes)):
        np.minimum(
            run_limits,
            positions + size - 1,
            out=run_limits,
            where=~recurring.passes(ngrams),
        )
    lengths = min_passage_lengths(
        np.minimum.accumulate(run_limits[::-1])[::-1], text_ends, search
    )

    candidate_rows = np.where(
        is_uncovered & (np.maximum.accumulate(positions + lengths) > positions),
        rows,
        -1,
    )
    boundaries = np.flatnonzero(np.diff(candidate_rows, prepend=-2, append=-2))
    is_candidate = (candidate_rows[boundaries[:-1]] >= 0) & (
        np.diff(boundaries) >= search.min_equal(0)
    )
    starts = boundaries[:-1][is_candidate]
    ends = boundaries[1:][is_candidate]
    rows, text_starts = rows[starts], words.offsets[rows[starts]]
    return {
        **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
        "first": batch["first"].to_numpy()[rows] + starts - text_starts,
        "begin": batch["begin"].to_numpy()[rows]
        + located.span(rows, starts - text_starts, ends - text_starts)[0],
        "n_words": ends - starts,
        "text": extract_substrings(
            unpack_string_array(batch["text"])[0],
            words.starts[starts],
            words.ends[ends - 1],
        ),
    }


def _distinct_ngrams_per_text(
    sizes: Sequence[int], batch: pa.RecordBatch
) -> tuple[np.ndarray, int]:
    """Return the n-grams starting at uncovered words, deduplicated per text so repeats within a text do not count."""
    words = split_words(batch["text"])
    is_uncovered = _uncovered_word_mask(words, batch)
    offsets = counts_to_offsets(is_uncovered)[words.offsets]
    return (
        np.concatenate(
            [
                distinct_per_row(ngrams[is_uncovered], offsets)[0]
                for ngrams in _ngram_hashes(words, sizes)
            ]
        ),
        1,
    )


def _ngram_hashes(words: Words, sizes: Sequence[int]) -> Iterator[np.ndarray]:
    """For each size, yield the hash of the n-gram starting at every word, or 0 where it would overrun the text."""
    for size in sizes:
        (hashes, offsets), padded_hashes = words.shingles(size), np.zeros_like(
            words.hashes
        )
        padded_hashes[ranges(words.offsets[:-1], np.diff(offsets))] = hashes
        yield padded_hashes


def _uncovered_word_mask(words: Words, batch: pa.RecordBatch) -> np.ndarray:
    is_uncovered = np.ones(len(words.hashes), bool)
    if "taken" in batch.column_names:
        spans, document_offsets = flatten_with_offsets(batch["taken"])
        is_uncovered[
            ranges(
                words.offsets[document_offsets // DOCUMENT_STRIDE] + spans["start"],
                spans["end"] - spans["start"],
            )
        ] = False
    return is_uncovered
