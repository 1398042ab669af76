"""Exhaustive search for repeated passages among the candidate segments that remain after narrowing.

Every k-mer is used as a seed, and a segment is aligned against all earlier segments that share its seeds until it is
covered. Candidate pairs are never materialized: segments are grouped into blocks, and each task processes a *tile*,
the segments from a pair of blocks that may share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.arrays import (
    to_list_array,
    distinct_per_row,
    map_slices,
    split_by_size,
    ranges,
    offsets_to_row_indices,
    run_offsets,
)
from tillhouse.llm.chaining import find_chains, merge_anchors, passages_along
from tillhouse.llm.corpus import DOCUMENT_KEY
from tillhouse.llm.seeding import (
    ALIGNMENT_COLUMNS,
    PASSAGE_SCHEMA,
    SOURCE_KEY,
    SearchConfig,
    minimizers,
)
from tillhouse.llm.words import LocatedWords, split_words
from tillhouse.operators.joins import salted_lookup
from tillhouse.operators.picking import first_per_key
from tillhouse.operators.ranking import with_rank

# A task holds at most two blocks in memory.
BLOCK_WORDS = 2**17
_WORDS_AT_ONCE = 2**16


def leftover_passages(segments: DataFrame, search: SearchConfig) -> DataFrame:
    """Find the passages in ``segments`` that also occur in a segment of an earlier document.

    Returns ``PASSAGE_SCHEMA`` rows. No such passage remains in the words that these rows leave uncovered.
    """
    segments = materialize(
        segments.withColumn("stretch", F.monotonically_increasing_id())
    )
    assignments = _seats(segments, search).withColumn(
        "pair", F.array_sort(F.array("block", "other"))
    )
    # Tiles are small but compute-heavy, so set an explicit partition count to stop AQE from coalescing them by size.
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        assignments.join(segments, "stretch")
        .repartition(num_partitions, "pair")
        .groupBy("pair")
    )
    passages = tiles.applyInArrow(
        lambda tile: _Tile(tile, search).passages(), PASSAGE_SCHEMA
    )
    return first_per_key(passages, [*DOCUMENT_KEY, "first_word", "n_words"], SOURCE_KEY)


def _seats(segments: DataFrame, search: SearchConfig) -> DataFrame:
    """Assign each segment id (``stretch``) to a ``block`` and list every ``other`` block to compare it with.

    ``other`` may be the segment's own block. A passage and its source share many more k-mers when k is one word shorter
    than a seed. A segment can therefore skip nearly that many of the k-mers that occur in the most blocks, such as
    those of a boilerplate line, and still find the block of every match (prefix filtering).
    """
    kmer_size = max(search.seed_words - 1, 1)

    def extract_kmers(batch: pa.RecordBatch) -> dict:
        kmers, offsets = split_words(batch["text"]).shingles(kmer_size)
        return {
            "stretch": batch["stretch"],
            "kmers": to_list_array(kmers.view(np.int64), offsets),
        }

    segment_kmers = map_slices(
        segments, extract_kmers, "stretch BIGINT, kmers ARRAY<BIGINT>"
    )
    segment_kmers = segment_kmers.selectExpr("stretch", "explode(kmers) AS kmer")
    kmer_stats = segment_kmers.groupBy("kmer").agg(
        F.min("stretch").alias("holder"), F.max("stretch").alias("last")
    )
    shared_kmers = materialize(
        salted_lookup(
            segment_kmers,
            materialize(kmer_stats.filter("holder < last")),
            ["kmer"],
            "stretch",
            "inner",
        )
    )

    # Co-locate segments in one block when most of their k-mers first occur in the same segment.
    neighbours = shared_kmers.groupBy("stretch").agg(
        F.mode("holder").alias("neighbour")
    )
    with_word_counts = materialize(
        neighbours.join(segments.select("stretch", "n_words"), "stretch")
    )
    ranked = with_rank(
        with_word_counts, ["neighbour", "stretch"], "rank", {"so_far": "n_words"}
    )
    blocks = ranked.selectExpr("stretch", f"so_far DIV {BLOCK_WORDS} AS block")
    postings = materialize(
        shared_kmers.select("kmer", "stretch").join(blocks, "stretch")
    )

    blocks_per_kmer = materialize(
        postings.groupBy("kmer").agg(
            F.sort_array(F.collect_set("block")).alias("others")
        )
    )
    block_set_counts = (
        salted_lookup(postings, blocks_per_kmer, ["kmer"], "stretch")
        .groupBy("stretch", "block", "others")
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy("stretch").orderBy(F.size("others").desc(), "others")
    )
    rarest = block_set_counts.withColumn("so_far", running_count).filter(
        F.col("so_far") >= search.min_shared(kmer_size)
    )
    return rarest.selectExpr("stretch", "block", "explode(others) AS other").distinct()


class _Tile:
    """The segments of one or two blocks, sorted by document, with an inverted index of their word bigrams."""

    def __init__(self, rows: pa.Table, search: SearchConfig):
        sort_keys = [(name, "ascending") for name in (*DOCUMENT_KEY, "first")]
        self._rows = rows.sort_by(sort_keys, null_placement="at_start")
        self._search = search
        self._located = LocatedWords(self._rows["text"].combine_chunks())
        words = self._located.words
        self._pair_words = min(2, search.seed_words)

        kmers, offsets = words.shingles(search.seed_words)
        positions, seeds, _ = minimizers(kmers, offsets, 1, search.min_words)
        seed_offsets = positions.searchsorted(offsets)
        self._seeds = np.split(seeds, seed_offsets[1:-1])
        self._places = np.split(
            positions - offsets[offsets_to_row_indices(seed_offsets)],
            seed_offsets[1:-1],
        )

        bigrams, offsets = words.shingles(self._pair_words)
        distinct_bigrams, distinct_offsets = distinct_per_row(bigrams.copy(), offsets)
        bigram_order = np.argsort(distinct_bigrams)
        self._pairs = np.split(bigrams, offsets[1:-1])
        self._held = distinct_bigrams[bigram_order]
        self._holders = offsets_to_row_indices(distinct_offsets)[bigram_order]

    def passages(self) -> pa.Table:
        first_words, char_offsets, blocks, other_blocks = (
            self._rows[name].to_numpy() for name in ("first", "begin", "block", "other")
        )
        first_row_by_document, records = {}, []
        for row, document in enumerate(
            zip(*(self._rows[name].to_pylist() for name in DOCUMENT_KEY))
        ):
            sources = self._sources(
                row, first_row_by_document.setdefault(document, row)
            )
            sources = sources[blocks[sources] == other_blocks[row]]
            for source, passage in self._covering(
                row, self._with_the_words(row, sources)
            ):
                shift = [
                    char_offsets[row],
                    char_offsets[row],
                    char_offsets[source],
                    char_offsets[source],
                    first_words[row],
                    0,
                    0,
                ]
                records.append([row, source, *(passage + shift)])
        rows, sources, *alignment_columns = (
            np.array(records, np.int64).reshape(-1, 2 + len(ALIGNMENT_COLUMNS)).T
        )
        key_columns = [
            self._rows[name].take(indices)
            for indices in (rows, sources)
            for name in DOCUMENT_KEY
        ]
        return pa.table(
            [*key_columns, *alignment_columns],
            names=[*DOCUMENT_KEY, *SOURCE_KEY, *ALIGNMENT_COLUMNS],
        )

    def _sources(self, row: int, num_earlier_rows: int) -> np.ndarray:
        """Return the earlier rows that share enough bigrams with ``row`` to be the source of a passage."""
        shared_counts = np.bincount(
            self._holders[_find_matching_indices(self._pairs[row], self._held)[1]]
        )
        return np.flatnonzero(
            shared_counts[:num_earlier_rows]
            >= self._search.min_shared(self._pair_words)
        )

    def _with_the_words(self, row: int, sources: np.ndarray) -> Iterator[int]:
        """Yield the ``sources`` that contain, in any order, enough words of a span of ``row`` of ``min_words`` or more.

        A passage starts and ends with a matching word, so a word repeated forty times does not make every segment that
        contains it a candidate.
        """
        words, search = self._located.words, self._search
        for chunk in split_by_size(
            words.counts[sources] + len(self._located.hashes(row)), _WORDS_AT_ONCE
        ):
            unique_words, inverse, frequencies = np.unique(
                self._located.hashes(row), return_inverse=True, return_counts=True
            )
            rows = sources[chunk]
            counts = words.counts[sources[chunk]]
            source_indices, word_indices = _find_matching_indices(
                words.hashes[ranges(words.offsets[rows], counts)], unique_words
            )
            flat_indices = (
                np.repeat(np.arange(len(rows)), counts)[source_indices]
                * len(unique_words)
                + word_indices
            )
            source_frequencies = np.bincount(
                flat_indices, minlength=len(rows) * len(unique_words)
            ).reshape(len(rows), len(unique_words))
            has_min_overlap = np.minimum(source_frequencies, frequencies).sum(
                axis=1
            ) >= search.min_equal(0)
            rows = rows[has_min_overlap]
            in_source = (source_frequencies[has_min_overlap] > 0)[:, inverse]
            scores = np.where(in_source, 1, -search.edit_cost).cumsum(axis=1)
            end_scores = np.where(in_source, scores, -np.inf)[:, search.min_words - 1 :]
            min_start_scores = np.minimum.accumulate(
                np.where(in_source, scores - 1, np.inf)[:, : end_scores.shape[1]],
                axis=1,
            )
            yield from rows[(end_scores >= min_start_scores - 1e-6).any(axis=1)]

    def _covering(
        self, row: int, sources: Iterator[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield passages from the earliest ``sources`` until no uncovered span of ``row`` is long enough to be one."""
        search, located = self._search, self._located
        is_uncovered = np.ones(len(located.hashes(row)), bool)
        longest_uncovered = len(is_uncovered)
        for source in sources:
            if longest_uncovered < search.min_words:
                return
            seed_order = np.argsort(self._seeds[source])
            query_indices, source_indices = _find_matching_indices(
                self._seeds[row], self._seeds[source][seed_order]
            )
            if not len(query_indices):
                continue
            matches = merge_anchors(
                self._places[row][query_indices],
                self._places[source][seed_order[source_indices]],
                search.seed_words,
                2,
            )
            for chain in find_chains(
                matches, search.gap_cost, search.seed_words - 1, search.max_gap
            ):
                for passage in passages_along(
                    chain, located, row, located, source, search
                ):
                    *_, first_word, n_words, _ = passage
                    if is_uncovered[first_word : first_word + n_words].any():
                        is_uncovered[first_word : first_word + n_words] = False
                        boundaries = run_offsets(is_uncovered)
                        longest_uncovered = np.diff(boundaries)[
                            is_uncovered[boundaries[:-1]]
                        ].max(initial=0)
                        yield source, passage


def _find_matching_indices(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``values`` and ``sorted_values`` of every pair of equal elements."""
    starts = sorted_values.searchsorted(values)
    counts = sorted_values.searchsorted(values, "right") - starts
    return np.repeat(np.arange(len(values)), counts), ranges(starts, counts)
