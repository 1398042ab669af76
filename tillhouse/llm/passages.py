"""Find and remove exact and near-duplicate passages across documents.

1. Sparse seeds find most duplicates: exact and lightly edited copies. Each seed is joined to the earliest document that
   contains it, so a passage shared by a million documents yields a million document pairs rather than a million
   squared. The seeds of each pair are chained, and only the text around candidate chains is fetched and aligned.
2. Reseeding finds all remaining exact duplicates.
3. Text not yet covered by a passage is narrowed to the segments that could still contain one, and every seed in them is
   matched against every earlier document containing it. This is quadratic only in the documents that share a line long
   enough (about thirty words or more) for chance single-word matches to extend it into a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import (
    materialize,
    materialize_and_clean_up,
    short_lived_shuffles,
)
from tillhouse.llm.arrays import unpack_list_array, map_slices, offsets_to_row_indices
from tillhouse.llm.chaining import Match, find_chains, merge_anchors, passages_along
from tillhouse.llm.corpus import DOCUMENT_KEY, select_keyed_texts, join_findings
from tillhouse.llm.leftovers import leftover_passages
from tillhouse.llm.narrowing import find_candidate_segments
from tillhouse.llm.reseeding import find_remaining_repeats, covered_word_spans
from tillhouse.llm.seeding import (
    ALIGNMENT_COLUMNS,
    PAIR_KEY,
    PASSAGE_SCHEMA,
    SOURCE_KEY,
    SearchConfig,
    anchors_by_document,
    find_shared_seeds,
)
from tillhouse.llm.spans import merge_spans, splice, total_length
from tillhouse.llm.words import LocatedWords
from tillhouse.operators.joins import lookup

# Rough estimate, used only to size the frequency filters.
_BYTES_PER_WORD = 6


def find_repeated_passages(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find passages that also occur in an earlier document, with ``start`` and ``end`` in code points on both sides.

    Any ``min_words`` consecutive words that occur verbatim in an earlier document are fully covered, and the uncovered
    text contains no exact or edited passage shared by two documents. An edited passage is therefore missed only if the
    earlier text it resembles is itself part of a passage and would be removed.

    Documents are ordered by id, nulls first, with ties broken by a hash of the text. Rows with the same id and text
    count as one document. Repetition within a single document is ignored.
    """
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    n_words = (
        documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    with short_lived_shuffles(spark):
        near_repeats = materialize_and_clean_up(
            spark, lambda: _find_near_repeats(texts, search, n_words)
        )
        with_coverage = join_findings(texts, covered_word_spans(near_repeats))
        segments = materialize_and_clean_up(
            spark, lambda: find_candidate_segments(with_coverage, search, n_words)
        )
        return (
            near_repeats
            if segments.isEmpty()
            else near_repeats.union(leftover_passages(segments, search))
        )


def remove_repeats(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Deduplicate passages across documents, keeping the first occurrence and removing later ones from ``text``.

    ``spans`` holds the removed code point ranges, ``n_passages`` counts the passages they were merged from, and
    ``source_ids`` lists their source documents. ``n_copies`` counts passages in other documents whose source is this
    one, and ``has_repeat`` is true if either count is nonzero. Returns one row per input row, even for null or
    duplicate ids. Null text becomes an empty string, texts are never truncated, extra columns are ignored regardless of
    name, and empty input returns no rows.
    """
    passages = materialize_and_clean_up(
        documents.sparkSession, lambda: find_repeated_passages(documents, search)
    )
    copy_counts = passages.groupBy(*SOURCE_KEY).count().toDF(*DOCUMENT_KEY, "copies")
    combined = passages.unionByName(copy_counts, allowMissingColumns=True)
    findings = combined.groupBy(*DOCUMENT_KEY).agg(
        merge_spans(
            F.collect_list(F.when(F.col("start").isNotNull(), F.struct("start", "end")))
        ).alias("spans"),
        F.count("start").alias("n_passages"),
        F.sum("copies").alias("n_copies"),
        F.sort_array(F.collect_set("source_id")).alias("source_ids"),
    )
    return join_findings(select_keyed_texts(documents), findings).select(
        "doc_id",
        F.col("spans").isNotNull().alias("has_repeat"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_passages", "n_copies")
        ),
        total_length(F.col("spans")).alias("n_removed_chars"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "source_ids")),
        splice(F.col("text"), F.col("spans"), lambda _: F.lit("")).alias("text"),
    )


def _find_near_repeats(
    texts: DataFrame, search: SearchConfig, n_words: int
) -> DataFrame:
    """Find passages by matching sparse seeds to their earliest document, then add all remaining exact duplicates."""
    seeds = materialize(find_shared_seeds(texts, search, n_words))
    anchors = materialize(anchors_by_document(seeds))
    chains = materialize(
        _find_seed_chains(anchors.select(*DOCUMENT_KEY, F.inline("anchors")), search)
    )
    passages = materialize(
        _aligned(chains, _extract_excerpts(texts, chains, search), search)
    )
    return passages.union(
        find_remaining_repeats(texts, seeds, anchors, passages, search)
    )


def _find_seed_chains(pair_anchors: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the id, document pair and matches of each chain that spans at least as much as an exact passage's must."""
    min_span = search.windows_per_passage - search.window

    def chain_anchors(batch: pa.RecordBatch) -> dict:
        values, offsets = unpack_list_array(batch["anchors"])
        xs, ys = (values.field(name).to_numpy() for name in ("x", "y"))
        rows, chains = [], []
        for row, row_slice in enumerate(map(slice, offsets, offsets[1:])):
            matches = merge_anchors(
                xs[row_slice], ys[row_slice], search.sparse_words, 2 * search.window
            )
            for chain in find_chains(
                matches, search.gap_cost, search.sparse_words - 1, search.max_gap
            ):
                if (
                    chain[-1].x + chain[-1].size - search.sparse_words - chain[0].x
                    >= min_span
                ):
                    rows.append(row)
                    chains.append([tuple(match) for match in chain])
        rows, match_type = np.array(rows, np.int64), pa.struct(
            dict.fromkeys(Match._fields, pa.int32())
        )
        return {name: batch[name].take(rows) for name in PAIR_KEY} | {
            "chain": pa.array(chains, pa.list_(match_type))
        }

    anchors = F.sort_array(F.collect_list(F.struct("x", "y")))
    span = F.max("x") - F.min("x")
    pairs = (
        pair_anchors.groupBy(*PAIR_KEY)
        .agg(anchors.alias("anchors"), span.alias("span"))
        .filter(F.col("span") >= min_span)
    )
    schema = ", ".join(
        [
            *(f"{name} BIGINT" for name in PAIR_KEY),
            "chain ARRAY<STRUCT<x: INT, y: INT, size: INT>>",
        ]
    )
    return map_slices(pairs, chain_anchors, schema, "anchors").withColumn(
        "chain_id", F.monotonically_increasing_id()
    )


def _extract_excerpts(
    texts: DataFrame, found: DataFrame, search: SearchConfig
) -> DataFrame:
    """Extract the text on both sides of each chain, with surrounding context and its word and code point offsets."""

    def extract_batch(batch: pa.RecordBatch) -> dict:
        word_ranges, offsets = unpack_list_array(batch["wanted"])
        first_word, end_word = (
            word_ranges.field(name).to_numpy() for name in ("first", "end")
        )
        rows = offsets_to_row_indices(offsets)
        batch_texts = batch["text"].to_pylist()
        char_starts, char_ends = LocatedWords(batch["text"]).span(
            rows, first_word, end_word
        )
        excerpts = [
            batch_texts[row][start:end]
            for row, start, end in zip(rows, char_starts, char_ends)
        ]
        keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
        return keys | {
            "first": first_word,
            "end": end_word,
            "begin": char_starts,
            "excerpt": excerpts,
        }

    def select_padded_ranges(key: tuple[str, str], axis: str) -> DataFrame:
        last_match = F.element_at("chain", -1)
        first_word = F.greatest(F.col("chain")[0][axis] - search.min_words, F.lit(0))
        end_word = last_match[axis] + last_match["size"] + search.min_words
        return found.select(*key, first_word, end_word, "chain_id", F.lit(axis)).toDF(
            *range_key, "chain_id", "axis"
        )

    # Deduplicate the ranges so that each is extracted once, even when many chains point to the same source text.
    range_key = [*DOCUMENT_KEY, "first", "end"]
    chain_ranges = select_padded_ranges(DOCUMENT_KEY, "x").union(
        select_padded_ranges(SOURCE_KEY, "y")
    )
    distinct_ranges = chain_ranges.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("first", "end")).alias("wanted")
    )
    schema = "doc_id BIGINT, text_key BIGINT, first INT, end INT, begin BIGINT, excerpt STRING"
    return lookup(
        chain_ranges,
        map_slices(
            join_findings(texts, distinct_ranges, "inner"), extract_batch, schema
        ),
        range_key,
        "inner",
    )


def _aligned(found: DataFrame, excerpts: DataFrame, search: SearchConfig) -> DataFrame:
    def align_batch(batch: pa.RecordBatch) -> dict:
        doc_words = LocatedWords(batch["x_excerpt"])
        source_words = LocatedWords(batch["y_excerpt"])
        rows, passages = [], []
        for row, record in enumerate(
            batch.drop_columns(["x_excerpt", "y_excerpt"]).to_pylist()
        ):
            chain = [
                Match(m["x"] - record["x_first"], m["y"] - record["y_first"], m["size"])
                for m in record["chain"]
            ]
            offsets = [
                record[name]
                for name in ("x_begin", "x_begin", "y_begin", "y_begin", "x_first")
            ] + [0, 0]
            for passage in passages_along(
                chain, doc_words, row, source_words, row, search
            ):
                rows.append(row)
                passages.append(passage + offsets)
        pairs = batch.take(pa.array(rows, pa.int64()))
        alignments = np.array(passages, np.int64).reshape(-1, len(ALIGNMENT_COLUMNS))
        return {name: pairs[name] for name in PAIR_KEY} | dict(
            zip(ALIGNMENT_COLUMNS, alignments.T)
        )

    aggregates = (F.first(name).alias(name) for name in ("first", "begin", "excerpt"))
    excerpt_pairs = (
        excerpts.groupBy("chain_id").pivot("axis", ["x", "y"]).agg(*aggregates)
    )
    return map_slices(
        lookup(found, excerpt_pairs, ["chain_id"], "inner"),
        align_batch,
        PASSAGE_SCHEMA,
        "x_excerpt",
    )
