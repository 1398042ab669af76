"""Find the exact duplicate passages that the sparse-seed pass missed.

In periodic text, short seeds match along a single diagonal, which may cover only part of the repeat. Where a contiguous
run of anchors is not yet covered by passages, its seeds are therefore replaced with passage-length seeds in every
document that contains them. The earliest document with a long seed is guaranteed to contain the passage, so no exact
duplicate is missed and each position still maps to one source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.arrays import (
    unpack_list_array,
    map_slices,
    ranges,
    offsets_to_row_indices,
)
from tillhouse.llm.corpus import DOCUMENT_KEY, join_findings
from tillhouse.llm.seeding import (
    PASSAGE_SCHEMA,
    SOURCE_KEY,
    SearchConfig,
    anchors_by_document,
)
from tillhouse.llm.spans import merge_spans
from tillhouse.llm.words import LocatedWords
from tillhouse.operators.joins import lookup, materialize_for_join

# Documents are spaced this many words apart on a batch-wide axis, so one vectorized operation can process them all.
DOCUMENT_STRIDE = 2**32


def covered_word_spans(passages: DataFrame) -> DataFrame:
    """Return the merged word spans covered by each document's passages, in the ``taken`` column."""
    return _spans_by_document(
        passages, F.col("first_word"), F.expr("first_word + n_words"), "taken"
    )


def find_remaining_repeats(
    texts: DataFrame,
    seeds: DataFrame,
    anchors: DataFrame,
    passages: DataFrame,
    search: SearchConfig,
) -> DataFrame:
    """Find additional passages that cover every exact duplicate not fully covered by ``passages``."""
    covered_spans = materialize_for_join(covered_word_spans(passages))
    uncovered_seeds = materialize_for_join(
        _uncovered_seeds(
            lookup(anchors, covered_spans, DOCUMENT_KEY), search
        ).distinct()
    )
    occurrences = lookup(seeds, uncovered_seeds, ["seed"], "left_semi")
    first_window = F.greatest(F.col("x") - search.window + 1, F.lit(0))
    start_spans = _spans_by_document(
        occurrences, first_window, F.expr("x + reach + 1"), "starts"
    )
    long_seeds = materialize(
        _long_seeds(join_findings(texts, start_spans, "inner"), search.min_words)
    )
    repeats = anchors_by_document(long_seeds, source_start="start", source_end="end")
    return _covering_passages(
        lookup(repeats, covered_spans, DOCUMENT_KEY), search.min_words
    )


def _spans_by_document(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    span = F.struct(start.alias("start"), end.alias("end"))
    return df.groupBy(*DOCUMENT_KEY).agg(
        merge_spans(F.collect_set(span)).alias(output_col)
    )


def _uncovered_seeds(documents: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the seeds that could start a repeat not covered by ``taken``. A repeat needs an anchor in every window."""

    def select_seeds(batch: pa.RecordBatch) -> dict:
        anchors, doc_offsets = flatten_with_offsets(batch["anchors"])
        xs = doc_offsets + anchors["x"]
        first = np.maximum(xs - search.window + 1, doc_offsets)
        last = xs + anchors["reach"]
        running_max = np.maximum.accumulate(last)
        is_run_start = np.ones(len(xs), bool)
        is_run_start[1:] = first[1:] > running_max[:-1] + 1
        run_ends = running_max[np.roll(is_run_start, -1)][np.cumsum(is_run_start) - 1]
        last = np.minimum(last, run_ends - search.windows_per_passage + 1)
        is_uncovered = (first <= last) & ~covered_mask(
            batch["taken"], first, last + search.min_words
        )
        return {"seed": np.unique(anchors["seed"][is_uncovered])}

    return map_slices(documents, select_seeds, "seed BIGINT", "anchors")


def _long_seeds(texts: DataFrame, size: int) -> DataFrame:
    """Generate a ``seed`` of ``size`` words, with its code point range, at each position ``x`` within ``starts``."""

    def generate_seeds(batch: pa.RecordBatch) -> dict:
        located, (spans, doc_offsets) = LocatedWords(
            batch["text"]
        ), flatten_with_offsets(batch["starts"])
        seeds, offsets = located.words.shingles(size)
        ends = np.minimum(
            spans["end"],
            located.words.counts[doc_offsets // DOCUMENT_STRIDE] - size + 1,
        )
        rows, xs = np.divmod(
            ranges(doc_offsets + spans["start"], np.maximum(ends - spans["start"], 0)),
            DOCUMENT_STRIDE,
        )
        start, end = located.span(rows, xs, xs + size)
        columns = {
            "seed": seeds[offsets[rows] + xs].view(np.int64),
            "x": xs,
            "start": start,
            "end": end,
        }
        return {name: batch[name].take(rows) for name in DOCUMENT_KEY} | columns

    return map_slices(
        texts,
        generate_seeds,
        "doc_id BIGINT, text_key BIGINT, seed BIGINT, x BIGINT, start BIGINT, end BIGINT",
    )


def _covering_passages(documents: DataFrame, size: int) -> DataFrame:
    """Select a minimal cover of the ``size``-word anchors not covered by ``taken``, merging collinear anchors."""

    def build_passages(batch: pa.RecordBatch) -> dict:
        anchors, doc_offsets = flatten_with_offsets(batch["anchors"])
        xs = doc_offsets + anchors["x"]
        selected = np.flatnonzero(~covered_mask(batch["taken"], xs, xs + size))
        selected = selected[_minimal_cover(xs[selected], size)]
        deltas = np.diff(xs[selected])
        is_start = np.ones(len(selected), bool)
        is_start[1:] = (
            (deltas > size)
            | (deltas != np.diff(anchors["y"][selected]))
            | (np.diff(anchors["source"][selected]) != 0)
        )
        first = selected[is_start]
        last = selected[np.roll(is_start, -1)]
        return {
            **{
                name: batch[name].take(doc_offsets[first] // DOCUMENT_STRIDE)
                for name in DOCUMENT_KEY
            },
            **{
                name: batch["anchors"].flatten().field(name).take(first)
                for name in SOURCE_KEY
            },
            "start": anchors["start"][first],
            "end": anchors["end"][last],
            "source_start": anchors["source_start"][first],
            "source_end": anchors["source_end"][last],
            "first_word": anchors["x"][first],
            **dict.fromkeys(("n_words", "n_equal"), xs[last] - xs[first] + size),
        }

    return map_slices(documents, build_passages, PASSAGE_SCHEMA, "anchors")


def flatten_with_offsets(
    list_array: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Flatten a list-of-structs column into field arrays, with each element's document offset on the batch-wide axis."""
    values, offsets = unpack_list_array(list_array)
    fields = {
        field.name: values.field(field.name).to_numpy(zero_copy_only=False)
        for field in values.type
    }
    return fields, offsets_to_row_indices(offsets) * DOCUMENT_STRIDE


def covered_mask(
    covered_spans: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the intervals on the batch-wide axis that lie entirely within a merged span of their document."""
    spans, doc_offsets = flatten_with_offsets(covered_spans)
    return (
        np.append(-1, doc_offsets + spans["end"])[
            np.searchsorted(doc_offsets + spans["start"], starts, "right")
        ]
        >= ends
    )


def _minimal_cover(starts: np.ndarray, size: int) -> list[int]:
    """Return the indices of the fewest overlapping ``size``-word intervals with the same union; ``starts`` must ascend."""
    last_overlapping = np.searchsorted(starts, starts + size) - 1
    selected, index = [], 0
    while index < len(starts):
        selected.append(index)
        index = max(last_overlapping[index], index + 1)
    return selected
